"""Readers for a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A file stream watches a folder.  When the table is a folder, that folder
    is watched; when it is a single local file, its folder is watched with a
    filter on the file name.  ``files_per_trigger`` or
    ``bytes_per_trigger`` limits a micro-batch.
    """
    import os

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    local = path.startswith("file:") or "://" not in path
    local_path = path[len("file:"):] if path.startswith("file:") else path
    if local and os.path.isfile(local_path):
        return reader.option("pathGlobFilter", os.path.basename(local_path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
