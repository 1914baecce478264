"""Link-table upkeep: validation, listing, create, update, delete and expiry.

Each change job maps one immutable snapshot to the next and returns
``(new_links, outcomes)`` with one outcome per input record; a bad record
fails alone and never rejects its batch.  Records are judged against the
input snapshot.

Plans: a change batch is small next to the link table, so lookups put the
batch on the build side of the join: the link table is scanned once and
semi-joined against the batch's keys (a broadcast when the batch is proven
small by statistics, a sort-merge join otherwise), and the few matching keys
come back to the batch.  Applying the changes is one more join of the table
with the per-key result, then a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.keys import drawn_code, link_hash
from linkstats.functions.text import utf16_length
from linkstats.functions.urls import with_url_parts
from linkstats.session import new_output_path
from linkstats.sources.schemas import LINK_COLUMNS

DEFAULT_LIFETIME_MS = 3_600_000
MAX_ATTEMPTS = 15
NOT_FOUND = "Record not found or already deleted"
NO_FIELDS = "No fields to update"
NO_CODE = f"Failed to generate unique hash after {MAX_ATTEMPTS} attempts"

_CODE_RULE = r"^[A-Za-z0-9_\-]{1,50}\z"


def _rules(kind: str) -> list[tuple[str, Column]]:
    """(rule name, failure condition) pairs, in reporting order."""
    def too_long(c: str, n: int) -> Column:
        return F.col(c).isNotNull() & (utf16_length(F.col(c)) > n)

    expires_bad = F.col("expires_at").isNotNull() & (F.col("expires_at") <= 0)
    url_bad_optional = F.col("url").isNotNull() & ~F.col("_url_valid")
    hash_bad = F.col("hash").isNull() | (utf16_length(F.col("hash")) < 1) | (utf16_length(F.col("hash")) > 100)
    if kind == "create":
        return [
            ("url", ~F.col("_url_valid")),
            ("custom_code", F.col("custom_code").isNotNull() & ~F.coalesce(F.col("custom_code").rlike(_CODE_RULE), F.lit(False))),
            ("expires_at", expires_bad),
            ("user_id", too_long("user_id", 100)),
        ]
    if kind == "patch":
        return [
            ("hash", hash_bad),
            ("url", url_bad_optional),
            ("user_id", too_long("user_id", 100)),
            ("expires_at", expires_bad),
        ]
    if kind == "delete":
        return [("hash", hash_bad)]
    raise ValueError(f"kind must be create, patch or delete, got {kind!r}")


def broken_rules(kind: str) -> Column:
    """Array of the names of the rules a record breaks (empty when valid).

    URL rules read a ``_url_valid`` column (see :func:`validate_changes`).
    """
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in _rules(kind)]))


def validate_changes(batch: DataFrame, kind: str) -> DataFrame:
    """Tag each record with ``broken`` rule names and ``valid``, keeping its columns."""
    df = batch
    if kind in ("create", "patch"):
        df = with_url_parts(df, "url", "_url_valid", "_url_host").drop("_url_host")
    out = df.withColumn("broken", broken_rules(kind)).withColumn("valid", F.size("broken") == 0)
    return out.drop("_url_valid") if "_url_valid" in out.columns else out


def validation_report(batch: DataFrame, kind: str) -> DataFrame:
    """``seq, valid, broken`` per record."""
    return validate_changes(batch, kind).select("seq", "valid", "broken")


def list_links(
    links: DataFrame,
    deleted: bool = False,
    user_id: str | None = None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Active (or deleted) links, optionally one owner's, optionally one page.

    Expired links not yet swept count as active.  With paging, rows are
    ordered by id and ``position`` is the 1-based place in the whole list.
    """
    df = links.where(F.col("is_deleted") == F.lit(deleted))
    if user_id is not None:
        df = df.where(F.col("user_id") == F.lit(user_id))
    if limit is None:
        if offset:
            raise ValueError("an offset needs a limit: pages are numbered over offset + limit rows only")
        return df
    page = df.orderBy("id").limit(offset + limit)
    # An unpartitioned window, but over at most offset + limit rows.
    ranked = page.withColumn("position", F.row_number().over(Window.orderBy("id")).cast("long"))
    return ranked.where(F.col("position") > offset)


def expire_links(links: DataFrame, as_of: int) -> tuple[DataFrame, DataFrame]:
    """Soft-delete active links with ``expires_at < as_of`` (0 included, null never).

    Returns ``(new_links, swept)``: one narrow pass over the table, no
    shuffle.  Sweeping the result again at the same ``as_of`` sweeps nothing.
    """
    due = (~F.col("is_deleted")) & F.col("expires_at").isNotNull() & (F.col("expires_at") < F.lit(as_of))
    new_links = links.withColumn("_due", due).select(
        *[
            (F.col("is_deleted") | F.col("_due")).alias(c) if c == "is_deleted"
            else F.when(F.col("_due"), F.lit(as_of)).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
            else F.col(c)
            for c in LINK_COLUMNS
        ]
    )
    swept = links.where(due).select("id", "hash", "short_code", "domain", "expires_at")
    return new_links, swept


def _live_hits(links: DataFrame, batch_hashes: DataFrame) -> DataFrame:
    """Distinct batch hashes held by a non-deleted link (exact match)."""
    wanted = batch_hashes.select("hash").where(F.col("hash").isNotNull()).distinct()
    return (
        links.where(~F.col("is_deleted")).select("hash")
        .join(wanted, "hash", "left_semi")
        .distinct()
        .withColumn("_live", F.lit(True))
    )


def _outcome(df: DataFrame, error: Column) -> DataFrame:
    return df.withColumn("error", error).withColumn("success", F.col("error").isNull())


def delete_outcomes(links: DataFrame, deletes: DataFrame) -> DataFrame:
    """Outcome per delete record: ``seq, hash, success, error``.

    A record fails as ``invalid`` or when no live link has its hash; repeats
    of one hash all succeed or all fail.
    """
    checked = validate_changes(deletes, "delete").join(_live_hits(links, deletes), "hash", "left")
    return _outcome(
        checked,
        F.when(~F.col("valid"), F.lit("invalid")).when(F.col("_live").isNull(), F.lit(NOT_FOUND)),
    ).select("seq", "hash", "success", "error")


def apply_deletes(links: DataFrame, outcomes: DataFrame, as_of: int) -> DataFrame:
    """Soft-delete the links hit by successful delete outcomes."""
    gone = outcomes.where("success").select("hash").distinct().withColumn("_gone", F.lit(True))
    marked = links.join(gone, "hash", "left").withColumn(
        "_gone", F.coalesce(F.col("_gone"), F.lit(False)) & ~F.col("is_deleted")
    )
    return marked.select(
        *[
            (F.col("is_deleted") | F.col("_gone")).alias(c) if c == "is_deleted"
            else F.when(F.col("_gone"), F.lit(as_of)).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
            else F.col(c)
            for c in LINK_COLUMNS
        ]
    )


def delete_links(links: DataFrame, deletes: DataFrame, as_of: int) -> tuple[DataFrame, DataFrame]:
    """Soft-delete links by hash; returns ``(new_links, outcomes)``.

    Jobs that write both should write the outcomes first and pass the
    written table to :func:`apply_deletes`, so the lookup runs once.
    """
    outcomes = delete_outcomes(links, deletes)
    return apply_deletes(links, outcomes, as_of), outcomes


_PATCH_FIELDS = ("url", "user_id", "expires_at")


def update_outcomes(links: DataFrame, patches: DataFrame) -> DataFrame:
    """Outcome per patch: ``seq, hash, success, error``.

    First failure wins: ``invalid``, then not found (or deleted), then no
    fields supplied.
    """
    checked = validate_changes(patches, "patch").join(_live_hits(links, patches), "hash", "left")
    return _outcome(
        checked,
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("_live").isNull(), F.lit(NOT_FOUND))
        .when(~_supplies_any(), F.lit(NO_FIELDS)),
    ).select("seq", "hash", "success", "error")


def _supplies_any() -> Column:
    return (
        F.col("url").isNotNull() | F.col("user_id").isNotNull() | F.col("expires_at").isNotNull()
        | F.col("attribute").isNotNull() | F.coalesce(F.col("clear_attribute"), F.lit(False))
    )


def apply_updates(links: DataFrame, patches: DataFrame, outcomes: DataFrame, as_of: int) -> DataFrame:
    """Apply the successful patches (by ``seq`` in ``outcomes``) to the links.

    Per field, a link takes the value of its highest-``seq`` successful patch
    that supplies it; ``clear_attribute`` supplies a null attribute;
    ``user_id=''`` clears the owner.  Updated links get ``updated_at = as_of``.
    Patches are folded to one row per hash before the join, so the link
    table is joined with at most one row per link.
    """
    clear = F.coalesce(F.col("clear_attribute"), F.lit(False))
    supplies_attr = F.col("attribute").isNotNull() | clear
    ok = patches.join(outcomes.where("success").select("seq"), "seq", "left_semi")

    def latest(value: Column, supplied: Column, name: str) -> Column:
        return F.max(F.when(supplied, F.struct(F.col("seq").alias("s"), value.alias("v")))).alias(name)

    folded = (
        ok.groupBy("hash")
        .agg(
            *[latest(F.col(f), F.col(f).isNotNull(), f"_new_{f}") for f in _PATCH_FIELDS],
            latest(F.when(clear, F.lit(None).cast("string")).otherwise(F.col("attribute")), supplies_attr, "_new_attribute"),
        )
        .withColumn("_patched", F.lit(True))
    )
    joined = links.join(folded, "hash", "left").withColumn(
        "_patched", F.coalesce(F.col("_patched"), F.lit(False)) & ~F.col("is_deleted")
    )

    def pick(name: str) -> Column:
        new = F.col(f"_new_{name}")
        return F.when(F.col("_patched") & new.isNotNull(), new["v"]).otherwise(F.col(name)).alias(name)

    return joined.select(
        *[
            pick(c) if c in (*_PATCH_FIELDS, "attribute")
            else F.when(F.col("_patched"), F.lit(as_of)).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
            else F.col(c)
            for c in LINK_COLUMNS
        ]
    )


def update_links(links: DataFrame, patches: DataFrame, as_of: int) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates to live links; returns ``(new_links, outcomes)``.

    Jobs that write both should write the outcomes first and pass the
    written table to :func:`apply_updates`.
    """
    outcomes = update_outcomes(links, patches)
    return apply_updates(links, patches, outcomes, as_of), outcomes


def _existing(links: DataFrame, hashes: DataFrame) -> DataFrame:
    """Distinct hashes of ``hashes`` held by any link, deleted ones included."""
    wanted = hashes.select("hash").where(F.col("hash").isNotNull()).distinct()
    return links.select("hash").join(wanted, "hash", "left_semi").distinct()


def claim_codes(
    rows: DataFrame,
    links: DataFrame,
    reserved: DataFrame | None = None,
    seed: int = 0,
    attempts: int = MAX_ATTEMPTS,
    fallback: bool = False,
) -> DataFrame:
    """Give every row of ``rows(seq, domain, asked, attempt, ...)`` a code whose hash no other link has.

    A row of attempt 0 asks for the code ``asked``, one of attempt 1 has its
    codes drawn (:func:`drawn_code`), and one without an attempt takes no part.
    A hash is free when no link holds it (deleted ones included) and it isn't
    in ``reserved``; of several rows that claim it the lowest ``(attempt, seq)``
    gets it.  Whoever draws and loses draws again, up to ``attempts`` times, and
    with ``fallback`` so does whoever loses a code asked for.

    Claims are settled in turns, and a turn has only the losers of the one before:
    nearly always there is one.  Each turn is written to the session's shared
    folder, so no claim is worked out twice.  Adds ``short_code``, ``hash``
    (null unless claimed) and ``success`` to the rows.
    """
    spark = rows.sparkSession
    path = new_output_path(spark, "code_claims")
    again = F.col("attempt").between(0 if fallback else 1, attempts - 1)
    asked = F.when(F.col("attempt") == 0, F.col("asked"))
    drawn = F.when(F.col("attempt") > 0, drawn_code(F.lit(seed), F.col("domain"), F.col("seq"), F.col("attempt")))
    turn, schema = 0, None
    while True:
        claims = rows.withColumn("short_code", F.coalesce(asked, drawn))
        claims = claims.withColumn("hash", link_hash(F.col("domain"), F.col("short_code")))
        schema = schema or claims.schema
        claims.write.parquet(f"{path}/claims/turn={turn}")
        claims = spark.read.schema(schema).parquet(f"{path}/claims/turn={turn}")
        first = claims.where("hash is not null").groupBy("hash").agg(F.min(F.struct("attempt", "seq")).alias("_first"))
        free = first.join(_existing(links, first), "hash", "left_anti")
        if reserved is not None:
            free = free.join(reserved.select("hash"), "hash", "left_anti")
        for earlier in range(turn):
            free = free.join(spark.read.schema(schema).parquet(f"{path}/claims/turn={earlier}").select("hash"), "hash", "left_anti")
        won = free.select("hash", F.col("_first.seq").alias("seq"))
        won.write.parquet(f"{path}/won/turn={turn}")
        won = spark.read.schema(won.schema).parquet(f"{path}/won/turn={turn}")
        rows = claims.where(again).join(won, ["hash", "seq"], "left_anti")
        if rows.isEmpty():
            break
        rows = rows.withColumn("attempt", F.col("attempt") + 1).select(schema.names[:-2])
        turn += 1
    won = spark.read.schema(won.schema).parquet(f"{path}/won").drop("turn").withColumn("_won", F.lit(True))
    claims = spark.read.schema(schema).parquet(f"{path}/claims").drop("turn").join(won, ["hash", "seq"], "left")
    # Who lost and draws again has a claim of a later turn.
    settled = claims.withColumn("success", F.col("_won").isNotNull()).drop("_won").where(F.col("success") | F.coalesce(~again, F.lit(True)))
    return settled.withColumns({name: F.when(F.col("success"), F.col(name)) for name in ("short_code", "hash")})


def allocate_codes(
    rows: DataFrame,
    links: DataFrame,
    reserved: DataFrame | None = None,
    seed: int = 0,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Collision-free base-62 codes for rows ``(seq, domain)``.

    Attempt ``a`` draws a code of 8 (a = 1-5), 9 (6-10) or 10 (11-15)
    characters from a seeded digest, so codes repeat for the same inputs and
    never depend on the clock (see :func:`claim_codes`).  Hashes listed in ``reserved``
    are not given out.  Output: ``seq, short_code, hash, attempt, success``.
    """
    drawing = rows.select("seq", "domain", F.lit(None).cast("string").alias("asked"), F.lit(1).alias("attempt"))
    return claim_codes(drawing, links, reserved, seed, attempts).select("seq", "short_code", "hash", "attempt", "success")


def create_claims(links: DataFrame, creates: DataFrame, seed: int = 0) -> DataFrame:
    """Validated create records with the code that each has claimed, custom codes first (see :func:`claim_codes`)."""
    attempt = F.when(F.col("valid"), F.when(F.col("custom_code").isNull(), 1).otherwise(0))
    checked = validate_changes(creates, "create").withColumns({"asked": F.col("custom_code"), "attempt": attempt})
    return claim_codes(checked, links, seed=seed)


def allocated_codes(links: DataFrame, creates: DataFrame, seed: int = 0) -> DataFrame:
    """Generated codes of the valid create records without a custom code,
    as :func:`allocate_codes` reports them, with the batch's custom codes
    reserved first."""
    claims = create_claims(links, creates, seed).where(F.col("valid") & F.col("custom_code").isNull())
    return claims.select("seq", "short_code", "hash", "attempt", "success")


def create_outcomes(links: DataFrame, creates: DataFrame, as_of: int, seed: int = 0) -> DataFrame:
    """Outcome per create record ``(seq, domain, url, custom_code, expires_at,
    user_id, attribute)``.

    Invalid records fail with ``invalid: <rules>``.  A custom code fails when
    its hash is held by any link (deleted included) or claimed by a
    lower-``seq`` valid record; other valid records get drawn codes as
    :func:`allocate_codes` draws them.  Expiry defaults to ``as_of`` + 1
    hour.  Output ``seq, success, error, hash, short_code, short_url, url,
    expires_at``; a failed record's ``hash`` is its custom code or
    ``unknown``.

    The claims are written when this is called (:func:`claim_codes`); the outcomes are a projection of them.
    """
    judged = create_claims(links, creates, seed)
    ok = F.col("success")
    error = (
        F.when(~F.col("valid"), F.concat(F.lit("invalid: "), F.array_join(F.col("broken"), ",")))
        .when(F.col("custom_code").isNotNull() & ~ok,
              F.format_string('Custom short code "%s" already exists for domain %s', F.col("custom_code"), F.col("domain")))
        .when(~ok, F.lit(NO_CODE))
    )
    expires = F.coalesce(F.col("expires_at"), F.lit(as_of + DEFAULT_LIFETIME_MS))
    return judged.select(
        "seq",
        "success",
        error.alias("error"),
        F.coalesce("hash", "custom_code", F.lit("unknown")).alias("hash"),
        "short_code",
        short_url().alias("short_url"),
        F.when(ok, F.col("url")).alias("url"),
        F.when(ok, expires).alias("expires_at"),
    )


def short_url() -> Column:
    """The address of a link's short code; null without one."""
    return F.concat(F.lit("https://"), F.col("domain"), F.lit("/"), F.col("short_code"))


def add_links(links: DataFrame, added: DataFrame, as_of: int) -> DataFrame:
    """The links plus new ones ``(number, url, user_id, domain, attribute, hash, short_code, expires_at)``.

    Their ids are the largest existing id plus ``number``, which is positive and
    unique; the owner defaults to ``''``.  The largest id is a scalar subquery,
    computed once and used as a constant.
    """
    max_id = links.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    values = {
        "id": max_id + F.col("number"),
        "user_id": F.coalesce(F.col("user_id"), F.lit("")),
        "created_at": F.lit(as_of),
        "updated_at": F.lit(as_of),
        "is_deleted": F.lit(False),
    }
    return links.select(*LINK_COLUMNS).unionByName(added.select(*[values.get(c, F.col(c)).alias(c) for c in LINK_COLUMNS]))


def apply_creates(links: DataFrame, creates: DataFrame, outcomes: DataFrame, as_of: int) -> DataFrame:
    """The links plus one new row per successful create outcome, with ids by ``seq`` (see :func:`add_links`)."""
    made = outcomes.where("success").select("seq", "hash", "short_code", "expires_at")
    fields = creates.select("seq", "url", "user_id", "domain", "attribute")
    return add_links(links, made.join(fields, "seq").withColumnRenamed("seq", "number"), as_of)


def create_links(
    links: DataFrame, creates: DataFrame, as_of: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Insert new links; returns ``(new_links, outcomes)``.

    Jobs that write both should write the outcomes first and pass the
    written table to :func:`apply_creates`, so codes are allocated once.
    """
    outcomes = create_outcomes(links, creates, as_of, seed)
    return apply_creates(links, creates, outcomes, as_of), outcomes


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """``total``, ``success`` and ``failed`` counts of an outcome table."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("success"),
    ).withColumn("failed", F.col("total") - F.col("success"))


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(successes, failures)``."""
    return outcomes.where(F.col("success")), outcomes.where(~F.col("success"))
