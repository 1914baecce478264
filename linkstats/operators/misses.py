"""Requests that led nowhere: which codes visitors ask for in vain, and what they may have meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions.keys import fold_code
from linkstats.operators.capture import (
    EXPIRED,
    IP_COLUMNS,
    LOOKUP_COLUMNS,
    NOT_FOUND,
    click_weight,
    distinct_requests,
    request_ip,
    resolve_lookup,
)


def missed_requests(requests: DataFrame, links: DataFrame) -> DataFrame:
    """One row per domain and code that was asked for in vain.

    ``cause`` is ``expired``, ``deleted`` or ``unknown`` (never issued).
    ``clicks_lost`` are the requests, weighted; ``visitors`` their distinct IPs;
    ``first_ms`` and ``last_ms`` when they came.  ``similar_codes`` are the codes of
    the same domain's links that differ in the case of letters A-Z only, as
    when a code was retyped by hand; deleted links aren't among them.

    A code that everybody asks for is counted in two steps, by visitor first, so
    it loads no single task.  Similar codes are looked up once per missed code,
    not per request.
    """
    needed = distinct_requests(requests, *LOOKUP_COLUMNS, *IP_COLUMNS, "sample_interval")
    looked_up = resolve_lookup(needed, links, dedupe=False).where(F.col("status").isin(NOT_FOUND, EXPIRED))
    cause = F.when(F.col("status") == EXPIRED, "expired").when(F.col("link_id").isNotNull(), "deleted").otherwise("unknown")
    missed = (
        looked_up.select("domain", "short_code", "ts_ms", cause.alias("cause"), click_weight().alias("weight"), request_ip().alias("ip"))
        .groupBy("domain", "short_code")
        .agg(
            F.min("cause").alias("cause"),
            F.sum("weight").alias("clicks_lost"),
            F.count_distinct("ip").alias("visitors"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
    folded = fold_code(F.col("short_code")).alias("_folded")
    issued = (
        links.where(~F.col("is_deleted"))
        .groupBy("domain", folded)
        .agg(F.sort_array(F.collect_set("short_code")).alias("_codes"))
    )
    others = F.filter("_codes", lambda code: code != F.col("short_code"))
    return (
        missed.select("*", folded)
        .join(issued, ["domain", "_folded"], "left")
        .withColumn("similar_codes", F.coalesce(others, F.array().cast("array<string>")))
        .drop("_folded", "_codes")
    )
