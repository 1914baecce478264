"""Intermediate tables in the shared folder, so that later steps never repeat earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkstats.session import new_output_path


def store(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and return a reader of it.

    The written table cuts the lineage and outlives lost executors.  ``options``
    go to the Parquet writer.
    """
    path = new_output_path(df.sparkSession, f"llm-{name}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
