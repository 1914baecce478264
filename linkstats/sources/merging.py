"""One click history out of two stores that hold some of the same clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions.time import utc_date
from linkstats.sources.clicks import read_clicks, slots_to_clicks, write_clicks
from linkstats.sources.schemas import CLICK_COLUMNS

_VALUES = [name for name in CLICK_COLUMNS if name != "request_id"]


def single_clicks(clicks: DataFrame) -> DataFrame:
    """Each ``request_id`` once; should its copies differ, the smallest row stays."""
    values = F.min(F.struct(*_VALUES)).alias("row")
    return clicks.distinct().groupBy("request_id").agg(values).select("request_id", "row.*").select(*CLICK_COLUMNS)


def add_slots(history: DataFrame, slots: DataFrame) -> DataFrame:
    """The clicks of a positional export that ``history`` lacks, each once, in the named layout.

    The export has no request ids, so a click is known when all its other
    values are in the history.  Rows are matched by a hash of these values, then
    compared in full; nulls equal nulls.
    """
    key = F.xxhash64(*_VALUES).alias("_key")
    new = slots_to_clicks(slots.distinct()).select("*", key, F.struct(*_VALUES).alias("_new"))
    known = history.select(key, F.struct(*_VALUES).alias("_known"))
    same = (new["_key"] == known["_key"]) & new["_new"].eqNullSafe(known["_known"])
    return new.join(known, same, "left_anti").select(*CLICK_COLUMNS)


def merge_click_stores(spark: SparkSession, clicks: DataFrame, slots: DataFrame, path: str, counts_path: str) -> DataFrame:
    """Write one history of both stores to ``path``, in the named layout, and reconcile it per day.

    Both paths are new folders; ``counts_path`` keeps the first store's counts.  Returns per
    UTC day with any input: ``event_date``, ``from_log`` and ``from_slots`` (clicks of the
    history by store), ``copies`` (rows left out) and ``clicks`` (weighted, of the whole
    history).  Merging an export again into the history adds nothing.
    """
    day = utc_date(F.col("ts_ms")).alias("event_date")
    write_clicks(single_clicks(clicks), path, mode="errorifexists")
    first = read_clicks(spark, path)
    first.groupBy(day).agg(F.count("*").alias("from_log")).write.parquet(counts_path)
    write_clicks(add_slots(first, slots), path)
    slot_day = utc_date(F.col("double3").cast("long")).alias("event_date")
    given = clicks.select(day).unionByName(slots.select(slot_day)).groupBy("event_date").agg(F.count("*").alias("given"))
    kept = read_clicks(spark, path).groupBy(day).agg(F.count("*").alias("kept"), F.sum("sample_interval").alias("clicks"))
    from_log = F.coalesce("from_log", F.lit(0)).alias("from_log")
    counts = spark.read.schema("event_date date, from_log long").parquet(counts_path)
    kept_rows, total = F.coalesce("kept", F.lit(0)), F.coalesce("clicks", F.lit(0)).alias("clicks")
    return given.join(kept, "event_date", "left").join(counts, "event_date", "left").select(
        "event_date", from_log, (kept_rows - from_log).alias("from_slots"), (F.col("given") - kept_rows).alias("copies"), total
    )
