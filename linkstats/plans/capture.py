"""Capture jobs: from the request log to the click log, plus layout conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import capture as ops
from linkstats.operators import misses
from linkstats.operators.reports import top_countries
from linkstats.plans import inputs
from linkstats.session import new_output_path
from linkstats.sources import merging
from linkstats.sources.clicks import read_clicks, slots_to_clicks, write_clicks
from linkstats.sources.exports import export_clicks as export
from linkstats.sources.schemas import CLICK_SLOTS


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect status of every logged request."""
    return ops.resolve_requests(inputs.requests(spark, data_dir), inputs.links(spark, data_dir))


def enrich_request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor IP, referrer host and language of every logged request."""
    return ops.enrich_request_context(inputs.requests(spark, data_dir))


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo labels of every logged request."""
    return ops.enrich_geo(inputs.requests(spark, data_dir))


def enrich_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-agent labels of every logged request."""
    return ops.enrich_user_agents(inputs.requests(spark, data_dir))


def filter_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clicks without bot traffic."""
    return ops.filter_bots(inputs.clicks(spark, data_dir))


def sample_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable quarter sample of stored clicks, reweighted."""
    return ops.sample_clicks(inputs.clicks(spark, data_dir), rate=0.25, seed=7, reweight=True)


def _capture_to_log(spark: SparkSession, data_dir: str, job: str, **options) -> DataFrame:
    clicks = ops.capture_clicks(inputs.requests(spark, data_dir), inputs.links(spark, data_dir), **options)
    path = new_output_path(spark, job)
    write_clicks(clicks, path)
    return read_clicks(spark, path)


def capture_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every redirect of the request log into a new click log."""
    return _capture_to_log(spark, data_dir, "click_log")


def capture_human_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture with bots dropped and a repeatable, reweighted half sample."""
    return _capture_to_log(spark, data_dir, "click_log_human_sample", drop_bots=True, rate=0.5, seed=11, reweight=True)


def render_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview pages (or error statuses) for crawler requests."""
    return ops.render_previews(inputs.requests(spark, data_dir), inputs.links(spark, data_dir))


def link_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview-crawler requests (social shares) per link and platform."""
    return ops.link_shares(inputs.requests(spark, data_dir), inputs.links(spark, data_dir))


def missed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that visitors asked for in vain, with cause, lost traffic and similar codes."""
    return misses.missed_requests(inputs.requests(spark, data_dir), inputs.links(spark, data_dir))


def request_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw requests to a ranking of countries by clicks, in one plan."""
    clicks = ops.capture_clicks(inputs.requests(spark, data_dir), inputs.links(spark, data_dir))
    return top_countries(clicks)


def scan_click_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the slot-layout export into a named click log partitioned by date."""
    clicks = slots_to_clicks(inputs.table(spark, data_dir, "click_slots"))
    path = new_output_path(spark, "click_log_from_slots")
    write_clicks(clicks, path)
    return read_clicks(spark, path)


def write_click_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored clicks in the slot layout and read them back."""
    path = new_output_path(spark, "click_slots")
    write_clicks(inputs.clicks(spark, data_dir), path, layout="slots")
    return spark.read.schema(CLICK_SLOTS).parquet(path)


# December 2026, both ends inclusive.
EXPORT_START_MS = 1_796_083_200_000
EXPORT_END_MS = 1_798_761_599_999


def export_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export December 2026 with a manifest; returns the manifest row."""
    path = new_output_path(spark, "click_export")
    return export(inputs.clicks(spark, data_dir), EXPORT_START_MS, EXPORT_END_MS, path, inputs.AS_OF)


def merge_click_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one history of the click log and the positional export, and reconcile both per day."""
    clicks, slots = inputs.clicks(spark, data_dir), inputs.table(spark, data_dir, "click_slots")
    paths = new_output_path(spark, "click_history"), new_output_path(spark, "click_history_counts")
    return merging.merge_click_stores(spark, clicks, slots, *paths)
