"""Typed inputs of the jobs and the fixed instants they run at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.sources.links import import_links
from linkstats.sources.tables import read_table

# "Now" for jobs over the shipped tables: 2027-01-05 00:00 UTC, the end of the traffic.
AS_OF = 1_799_107_200_000


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table as imported (typed snapshot)."""
    return import_links(read_table(spark, data_dir, "links"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw redirect request log."""
    return read_table(spark, data_dir, "requests")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored click log, named layout."""
    return read_table(spark, data_dir, "click_log")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other input table, with its declared schema."""
    return read_table(spark, data_dir, name)
