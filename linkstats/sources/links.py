"""Import, save and key checks of link snapshots.

A link snapshot is immutable: every job that changes links writes the next
snapshot to a new folder, so a failed job never leaves a half-written table
and any earlier snapshot can be re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.sources.schemas import LINK_COLUMNS, LINKS, RAW_LINKS


def import_links(raw: DataFrame) -> DataFrame:
    """Raw link export to a typed snapshot.

    Times in seconds become milliseconds, ``is_deleted`` 0/1 becomes a
    boolean, and the ``attribute`` bytes are decoded as UTF-8 (invalid UTF-8
    gives null).  Everything else is copied unchanged, row for row.
    """
    attribute = F.when(
        F.col("attribute").isNotNull(), F.try_validate_utf8(F.col("attribute").cast("string"))
    )
    return raw.select(
        F.col("id").cast("long").alias("id"),
        F.col("url"),
        F.col("user_id"),
        F.col("expires_at").cast("long").alias("expires_at"),
        F.col("hash"),
        F.col("short_code"),
        F.col("domain"),
        attribute.alias("attribute"),
        (F.col("created_at") * 1000).cast("long").alias("created_at"),
        (F.col("updated_at") * 1000).cast("long").alias("updated_at"),
        (F.coalesce(F.col("is_deleted"), F.lit(0)) != 0).alias("is_deleted"),
    )


def load_links(spark, path: str) -> DataFrame:
    """Read a raw link export at ``path`` with its declared schema and import it."""
    return import_links(spark.read.schema(RAW_LINKS).parquet(path))


def save_links(links: DataFrame, path: str) -> None:
    """Write a link snapshot to a new folder (fails if the folder exists)."""
    links.select(*LINK_COLUMNS).write.mode("errorifexists").parquet(path)


def read_links(spark, path: str) -> DataFrame:
    """Read a saved link snapshot."""
    return spark.read.schema(LINKS).parquet(path)


def check_link_keys(links: DataFrame) -> DataFrame:
    """Rows breaking uniqueness of ``hash`` or of ``(short_code, domain)``.

    One row per duplicated key value: ``key_name`` (``hash`` or
    ``code_domain``), ``key_value``, ``n_rows`` and the ascending ``ids``.
    Both keys come from one pass over the table.  Keys are counted first
    with a hash aggregate; ids are gathered only for the keys held more
    than once, so no array is built for the (normally all) unique keys.
    """
    keyed = links.select(
        F.col("id"),
        F.explode(
            F.array(
                F.struct(F.lit("hash").alias("key_name"), F.col("hash").alias("key_value")),
                F.struct(
                    F.lit("code_domain").alias("key_name"),
                    F.concat(F.col("domain"), F.lit(":"), F.col("short_code")).alias("key_value"),
                ),
            )
        ).alias("k"),
    ).select("k.key_name", "k.key_value", "id")
    repeated = (
        keyed.groupBy("key_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    return (
        keyed.join(repeated, ["key_name", "key_value"], "left_semi")
        .groupBy("key_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("id")).alias("ids"))
    )
