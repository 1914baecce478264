import os
import tempfile

from pyspark.sql import functions as F
from linkstats.plans import capture as capture_jobs
from linkstats.plans import inputs
from linkstats.sources.schemas import CLICK_COLUMNS
from linkstats.streaming.realtime import hourly_traffic, read_windows, start_changelog


def _sorted(df):
    return sorted(df.select(*CLICK_COLUMNS).collect())


def test_late_rows_behind_the_watermark_may_be_dropped_but_not_others(spark):
    folder = tempfile.mkdtemp(prefix="windows-")
    hour = 3_600_000
    schema = "ts_ms long, sample_interval long, ip string"
    src = os.path.join(folder, "in")
    spark.createDataFrame([(100 * hour, 1, "a")], schema).write.parquet(os.path.join(src, "1"))
    spark.createDataFrame([(100 * hour + 30 * 60_000, 1, "b")], schema).write.parquet(os.path.join(src, "2"))
    spark.createDataFrame([(100 * hour + 25 * 60_000, 1, "c")], schema).write.parquet(os.path.join(src, "3"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    q = start_changelog(hourly_traffic(stream), os.path.join(folder, "out"), os.path.join(folder, "cp"))
    q.awaitTermination()
    out = {r["window_start"]: r for r in read_windows(spark, os.path.join(folder, "out")).collect()}
    assert len(out) == 24
    assert out[100 * hour]["clicks"] == 3 and out[100 * hour]["active_visitors"] == 3


def test_export_manifest_counts_written_rows(spark, small):
    manifest = capture_jobs.export_clicks(spark, small).collect()[0]
    expected = inputs.clicks(spark, small).where(
        F.col("ts_ms").between(capture_jobs.EXPORT_START_MS, capture_jobs.EXPORT_END_MS)
    ).count()
    assert manifest["record_count"] == expected and manifest["export_date"] == inputs.AS_OF


def test_path_exists_on_the_default_file_system(spark, tmp_path):
    from linkstats.session import path_exists

    assert not path_exists(spark, str(tmp_path / "nope"))
    assert path_exists(spark, str(tmp_path)) and path_exists(spark, f"file:{tmp_path}")
