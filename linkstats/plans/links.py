"""Link-table jobs: import, listing, validation and the change batches.

Every job that changes links writes the new snapshot to a fresh folder and
writes one outcome per change record next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import links as ops
from linkstats.plans import inputs
from linkstats.session import new_output_path
from linkstats.sources.links import check_link_keys as key_violations
from linkstats.sources.links import read_links, save_links
from linkstats.sources.schemas import OUTCOMES

# Seed of the short-code draws of these jobs: codes repeat on a rerun.
CODE_SEED = 1
OWNER = "usr_4f2a"


def _write_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Write outcomes split into ``success=true`` and ``success=false`` folders."""
    outcomes.write.mode("errorifexists").partitionBy("success").parquet(path)
    return outcomes.sparkSession.read.schema(OUTCOMES).parquet(path)


def import_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw export as the typed base snapshot and report key violations."""
    base = new_output_path(spark, "links")
    snapshot = inputs.links(spark, data_dir)
    save_links(snapshot, f"{base}/snapshot")
    saved = read_links(spark, f"{base}/snapshot")
    key_violations(saved).write.mode("errorifexists").parquet(f"{base}/key_violations")
    return saved


def check_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows that break uniqueness of the hash or of the (code, domain) pair."""
    return key_violations(inputs.links(spark, data_dir))


def list_active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links not soft-deleted, expired ones not yet swept included."""
    return ops.list_links(inputs.links(spark, data_dir), deleted=False)


def list_deleted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-deleted links."""
    return ops.list_links(inputs.links(spark, data_dir), deleted=True)


def list_owner_links_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second page (offset 10, limit 50) of one owner's active links by id."""
    return ops.list_links(inputs.links(spark, data_dir), deleted=False, user_id=OWNER, limit=50, offset=10)


def validate_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules broken by each create record."""
    return ops.validation_report(inputs.table(spark, data_dir, "link_creates"), "create")


def validate_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules broken by each update record."""
    return ops.validation_report(inputs.table(spark, data_dir, "link_patches"), "patch")


def validate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules broken by each delete record."""
    return ops.validation_report(inputs.table(spark, data_dir, "link_deletes"), "delete")


def _apply(spark: SparkSession, job: str, outcomes: DataFrame, apply, save: bool = True) -> tuple[DataFrame, DataFrame]:
    """Write one change step: outcomes first (split by success), then the new
    snapshot built from the written outcomes, so the lookups behind the
    outcomes run once.  With ``save=False`` the snapshot stays a plan over
    the input and the written outcomes, for a later step to build on.
    Returns ``(new_links, outcomes)``, outcomes read back."""
    base = new_output_path(spark, job)
    written = _write_outcomes(outcomes, f"{base}/outcomes")
    if not save:
        return apply(written), written
    save_links(apply(written), f"{base}/snapshot")
    return read_links(spark, f"{base}/snapshot"), written


def _create(spark: SparkSession, data_dir: str, job: str, links: DataFrame, as_of: int, save: bool = True) -> tuple[DataFrame, DataFrame]:
    creates = inputs.table(spark, data_dir, "link_creates")
    outcomes = ops.create_outcomes(links, creates, as_of, CODE_SEED)
    return _apply(spark, job, outcomes, lambda o: ops.apply_creates(links, creates, o, as_of), save)


def _update(spark: SparkSession, data_dir: str, job: str, links: DataFrame, as_of: int, save: bool = True) -> tuple[DataFrame, DataFrame]:
    patches = inputs.table(spark, data_dir, "link_patches")
    outcomes = ops.update_outcomes(links, patches)
    return _apply(spark, job, outcomes, lambda o: ops.apply_updates(links, patches, o, as_of), save)


def _delete(spark: SparkSession, data_dir: str, job: str, links: DataFrame, as_of: int, save: bool = True) -> tuple[DataFrame, DataFrame]:
    outcomes = ops.delete_outcomes(links, inputs.table(spark, data_dir, "link_deletes"))
    return _apply(spark, job, outcomes, lambda o: ops.apply_deletes(links, o, as_of), save)


def create_links(spark: SparkSession, data_dir: str, as_of: int = inputs.AS_OF) -> DataFrame:
    """Insert the create batch; returns its outcomes (also written, split by success)."""
    _, outcomes = _create(spark, data_dir, "create_links", inputs.links(spark, data_dir), as_of)
    return outcomes.select("seq", "success", "error", "hash", "short_code", "short_url", "url", "expires_at")


def allocate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated codes for the valid create records without a custom code."""
    return ops.allocated_codes(inputs.links(spark, data_dir), inputs.table(spark, data_dir, "link_creates"), CODE_SEED)


def update_links(spark: SparkSession, data_dir: str, as_of: int = inputs.AS_OF) -> DataFrame:
    """Apply the update batch; returns the new snapshot."""
    snapshot, _ = _update(spark, data_dir, "update_links", inputs.links(spark, data_dir), as_of)
    return snapshot


def delete_links(spark: SparkSession, data_dir: str, as_of: int = inputs.AS_OF) -> DataFrame:
    """Apply the delete batch; returns the new snapshot."""
    snapshot, _ = _delete(spark, data_dir, "delete_links", inputs.links(spark, data_dir), as_of)
    return snapshot


def _write_sweep(spark: SparkSession, swept: DataFrame, path: str, as_of: int) -> int:
    """Write the swept links and a one-row summary with their count.

    The count is observed while the list is written, so it costs no extra
    pass over the table.
    """
    observed = Observation("sweep")
    swept.observe(observed, F.count(F.lit(1)).alias("deleted_count")).write.mode("errorifexists").parquet(f"{path}/swept")
    count = int(observed.get["deleted_count"])
    spark.createDataFrame([(as_of, count)], "as_of long, deleted_count long").coalesce(1).write.json(f"{path}/summary")
    return count


def expire_links(spark: SparkSession, data_dir: str, as_of: int = inputs.AS_OF) -> DataFrame:
    """Sweep expired links; writes the new snapshot, the swept list and the
    swept count; returns the swept list."""
    new_links, swept = ops.expire_links(inputs.links(spark, data_dir), as_of)
    base = new_output_path(spark, "expire_links")
    save_links(new_links, f"{base}/snapshot")
    _write_sweep(spark, swept, base, as_of)
    return spark.read.parquet(f"{base}/swept")


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, successful and failed records of the three batches, each against the import."""
    links = inputs.links(spark, data_dir)
    created = ops.create_outcomes(links, inputs.table(spark, data_dir, "link_creates"), inputs.AS_OF, CODE_SEED)
    updated = ops.update_outcomes(links, inputs.table(spark, data_dir, "link_patches"))
    deleted = ops.delete_outcomes(links, inputs.table(spark, data_dir, "link_deletes"))
    parts = [
        ops.summarize_outcomes(o).select(F.lit(kind).alias("kind"), "total", "success", "failed")
        for kind, o in (("create", created), ("update", updated), ("delete", deleted))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def link_upkeep_daily(spark: SparkSession, data_dir: str, as_of: int = inputs.AS_OF) -> DataFrame:
    """Import, create, update, delete, then sweep, each step on the previous
    step's snapshot; returns the final snapshot.

    Every step writes its outcomes (small, one row per change record) before
    the next step runs, and the next snapshot is the input plus joins with
    those written outcomes.  So no step recomputes an earlier lookup, and
    the link table, the large side, is written once: the final snapshot.
    """
    links = inputs.links(spark, data_dir)
    links, _ = _create(spark, data_dir, "upkeep_create", links, as_of, save=False)
    links, _ = _update(spark, data_dir, "upkeep_update", links, as_of, save=False)
    links, _ = _delete(spark, data_dir, "upkeep_delete", links, as_of, save=False)
    new_links, swept = ops.expire_links(links, as_of)
    base = new_output_path(spark, "upkeep_expire")
    _write_sweep(spark, swept, base, as_of)
    save_links(new_links, f"{base}/snapshot")
    return read_links(spark, f"{base}/snapshot")
