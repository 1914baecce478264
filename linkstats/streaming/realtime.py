"""Live traffic: clicks and active visitors in sliding 24-hour windows.

Windows are 24 hours long and slide by an hour, aligned to UTC hours and
half-open.  The stream keeps one small state row per hour and visitor, spread
over all tasks by both, and never a set of visitors: a window is put together
from its hours when it is read (:func:`read_windows`).  The approximate variant
keeps one mergeable sketch of the visitors per hour instead, which bounds the
state whatever the traffic.

The watermark trails the greatest event time seen by 10 minutes.  An hour
leaves the state once it has passed; rows later than that may be left out (the
click log itself keeps them).  A longer watermark counts later rows, and keeps
that much more state.  Changes stream out in update mode to an append-only
changelog, in which the latest micro-batch's row of an hour and visitor holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.operators.capture import capture_clicks
from linkstats.session import path_exists

HOUR_MS = 3_600_000
#: ``ip`` is null in the approximate variant, ``visitors`` (a sketch) in the exact one.
CHANGELOG_SCHEMA = "hour long, ip string, clicks long, visitors binary, batch_id long"
#: Sketches of 2^14 registers are off by about 0.8 %.
SKETCH_BITS = 14


def _event_time(ts_ms: Column) -> Column:
    return F.timestamp_millis(ts_ms)


def hourly_traffic(
    click_stream: DataFrame, watermark: str = "10 minutes", approximate: bool = False, watermarked: bool = False
) -> DataFrame:
    """Clicks per hour and visitor of a click stream, or per hour with a sketch of its visitors."""
    df = click_stream.withColumn("event_time", _event_time(F.col("ts_ms")))
    if not watermarked:
        df = df.withWatermark("event_time", watermark)
    hour = F.window("event_time", "1 hour")
    clicks = F.sum("sample_interval").cast("long").alias("clicks")
    if approximate:
        agg = df.groupBy(hour).agg(clicks, F.hll_sketch_agg("ip", F.lit(SKETCH_BITS)).alias("visitors"))
        agg = agg.withColumn("ip", F.lit(None).cast("string"))
    else:
        agg = df.groupBy(hour, "ip").agg(clicks).withColumn("visitors", F.lit(None).cast("binary"))
    return agg.select(F.unix_millis(F.col("window.start")).alias("hour"), "ip", "clicks", "visitors")


def live_clicks(request_stream: DataFrame, links: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Clicks of a request stream, deduplicated on ``request_id`` within the
    watermark (a copy arriving after it is late and may be left out)."""
    deduped = (
        request_stream.withColumn("event_time", _event_time(F.col("ts_ms")))
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    return capture_clicks(deduped, links, dedupe=False)


def start_changelog(hours: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the changes of :func:`hourly_traffic` to an append-only changelog at ``path``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = hours.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_realtime(
    click_stream: DataFrame,
    path: str,
    checkpoint: str,
    watermark: str = "10 minutes",
    approximate: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the hourly traffic of a click stream in the changelog at
    ``path``; read its sliding windows with :func:`read_windows`."""
    return start_changelog(hourly_traffic(click_stream, watermark, approximate), path, checkpoint, available_now)


def read_windows(spark: SparkSession, path: str, approximate: bool = False, hours: int = 24) -> DataFrame:
    """Current windows of ``hours`` hours from the changelog: ``window_start``,
    ``window_end``, ``clicks`` and ``active_visitors`` (none before the first
    micro-batch has run).

    An exact count needs no set of visitors.  In each window a visitor
    counts in the first of its hours with a click, so an hour of a visitor counts
    in the windows that start after the visitor's hour before.  Hours that count in the
    same windows are added up first, so only a few rows are spread over windows.
    """
    if path_exists(spark, path):
        log = spark.read.schema(CHANGELOG_SCHEMA).parquet(path)
    else:
        log = spark.createDataFrame([], CHANGELOG_SCHEMA)
    first = F.col("hour") - F.lit((hours - 1) * HOUR_MS)
    start = F.explode(F.sequence(first, F.col("hour"), F.lit(HOUR_MS))).alias("window_start")
    if approximate:
        latest = log.groupBy("hour").agg(F.max_by(F.struct("clicks", "visitors"), "batch_id").alias("h"))
        windows = latest.select(start, "h.clicks", "h.visitors").groupBy("window_start").agg(
            F.sum("clicks").alias("clicks"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("active_visitors")
        )
    else:
        latest = log.groupBy("hour", "ip").agg(F.max_by("clicks", "batch_id").alias("clicks"))
        before = F.lag("hour").over(Window.partitionBy("ip").orderBy("hour"))
        counts_from = F.greatest(first, before + HOUR_MS).alias("counts_from")
        alike = latest.select("hour", "clicks", counts_from).groupBy("hour", "counts_from").agg(
            F.sum("clicks").alias("clicks"), F.count("*").alias("visitors")
        )
        counted = F.when(F.col("window_start") >= F.col("counts_from"), F.col("visitors"))
        windows = alike.select("*", start).groupBy("window_start").agg(
            F.sum("clicks").alias("clicks"), F.sum(counted).alias("active_visitors")
        )
    return windows.select("window_start", (F.col("window_start") + hours * HOUR_MS).alias("window_end"), "clicks", "active_visitors")
