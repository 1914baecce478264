"""Export of a time range of clicks with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkstats.operators.reports import filter_clicks
from linkstats.sources.clicks import write_clicks


def export_clicks(clicks: DataFrame, start_ms: int, end_ms: int, path: str, as_of: int) -> DataFrame:
    """Write clicks with ``start_ms <= ts_ms <= end_ms`` to ``path/clicks`` and a
    one-row manifest (export date, range, record count) to ``path/manifest``.

    The count is observed while writing (``Observation``), so the data is read
    once.  Returns the manifest read back.
    """
    spark = clicks.sparkSession
    selected = filter_clicks(clicks, start_ms=start_ms, end_ms=end_ms)
    observed = Observation("export")
    write_clicks(selected.observe(observed, F.count(F.lit(1)).alias("records")), f"{path}/clicks")
    records = int(observed.get["records"])
    manifest = spark.createDataFrame(
        [(int(as_of), int(start_ms), int(end_ms), records)],
        "export_date long, start_ms long, end_ms long, record_count long",
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return spark.read.schema("export_date long, start_ms long, end_ms long, record_count long").json(f"{path}/manifest")
