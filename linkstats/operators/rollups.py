"""A compact daily rollup per link that answers for any range of days without the click log.

A row holds one link's clicks on one UTC day and a sketch of its visitors.
Sketches can be merged, so a visitor of several days counts once in any range,
and so can whole rollups: clicks that arrive late are rolled up by themselves
and merged in.  A sketch takes a few bytes per visitor for small links and 16 KB
at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions.time import utc_date
from linkstats.sources.schemas import LINK_DAYS

#: Sketches have 2^14 registers: their error is about 0.8 %, and below 5 % for practically every link.
SKETCH_BITS = 14


def rollup_days(clicks: DataFrame) -> DataFrame:
    """One row per link and UTC day: ``hash``, ``day``, ``clicks`` and ``visitors`` (a sketch of its IPs)."""
    return clicks.groupBy("hash", utc_date(F.col("ts_ms")).alias("day")).agg(
        F.sum("sample_interval").alias("clicks"), F.hll_sketch_agg("ip", F.lit(SKETCH_BITS)).alias("visitors")
    )


def merge_rollups(rollup: DataFrame, more: DataFrame) -> DataFrame:
    """One rollup of the clicks of both, again with one row per link and day.

    The order of merging makes no difference.  Clicks that are in both count twice.
    """
    return rollup.unionByName(more).groupBy("hash", "day").agg(
        F.sum("clicks").alias("clicks"), F.hll_union_agg("visitors").alias("visitors")
    )


def save_rollup(rollup: DataFrame, path: str) -> None:
    """Write a rollup to a new folder, partitioned by month, so that a range of days reads only its months."""
    month = F.date_format("day", "yyyy-MM").alias("month")
    rows = rollup.select("*", month).hint("rebalance", "month").sortWithinPartitions("month", "hash", "day")
    rows.write.mode("errorifexists").partitionBy("month").parquet(path)


def read_rollup(spark, path: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Read a saved rollup, or only its days from ``first_day`` to ``last_day`` (``YYYY-MM-DD``, both included)."""
    rollup = spark.read.schema(LINK_DAYS).parquet(path)
    if first_day:
        rollup = rollup.where((F.col("day") >= F.lit(first_day).cast("date")) & (F.col("month") >= first_day[:7]))
    if last_day:
        rollup = rollup.where((F.col("day") <= F.lit(last_day).cast("date")) & (F.col("month") <= last_day[:7]))
    return rollup.drop("month")


def link_traffic(rollup: DataFrame, period: Column | None = None) -> DataFrame:
    """Traffic per link from a rollup alone, over all its days or for each ``period`` of them.

    ``clicks`` and ``active_days`` are exact, ``unique_visitors`` is estimated.
    """
    keys = ["hash", *([period] if period is not None else [])]
    return rollup.groupBy(*keys).agg(
        F.sum("clicks").alias("clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("unique_visitors"),
        F.count_distinct("day").cast("int").alias("active_days"),
    )


def link_months(rollup: DataFrame) -> DataFrame:
    """Traffic per link and calendar month (UTC)."""
    return link_traffic(rollup, F.date_format("day", "yyyy-MM").alias("month"))
