"""Report jobs over the stored click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import campaigns, digests, rollups
from linkstats.operators import reports as ops
from linkstats.plans import inputs
from linkstats.session import new_output_path

SHOWCASE_DOMAIN = "go.shortbox.example"
PARTNER_DOMAIN = "l.northwind.test"
SHOWCASE_OWNER = "usr_4f2a"
NOV_2026 = (1_793_491_200_000, 1_796_083_199_999)
DEC_2026 = (1_796_083_200_000, 1_798_761_599_999)
OWNER_MONTH = (1_793_404_800_000, 1_795_996_800_000)
LAST_WEEK_START = 1_798_502_400_000  # 2026-12-29 00:00 UTC
DASHBOARD_AS_OF = 1_797_433_200_000  # 2026-12-16 15:00 UTC


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by clicks (sum of row weights) with distinct visitors; top 100."""
    return ops.top_countries(inputs.clicks(spark, data_dir))


def top_countries_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second page (offset 2, limit 5) of countries for one domain in December 2026."""
    start, end = DEC_2026
    clicks = ops.filter_clicks(inputs.clicks(spark, data_dir), domain=SHOWCASE_DOMAIN, start_ms=start, end_ms=end)
    return ops.top_countries(clicks, limit=5, offset=2)


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor languages ranked by clicks, with unique visitors."""
    return ops.top_languages(inputs.clicks(spark, data_dir))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer hosts ranked by clicks, direct traffic excluded; top 100."""
    return ops.top_referrers(inputs.clicks(spark, data_dir))


def top_referrers_for_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer hosts ranked by clicks for the links of one short domain."""
    return ops.top_referrers(ops.filter_clicks(inputs.clicks(spark, data_dir), domain=PARTNER_DOMAIN))


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by device type, operating system and browser; top 100 combinations."""
    return ops.devices(inputs.clicks(spark, data_dir))


def browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by browser and browser version; top 100."""
    return ops.browsers(inputs.clicks(spark, data_dir))


def operating_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by operating system; top 100."""
    return ops.operating_systems(inputs.clicks(spark, data_dir))


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links ranked by clicks since 2026-12-29 with code, domain and target of their latest click."""
    return ops.top_links(inputs.clicks(spark, data_dir), start_ms=LAST_WEEK_START)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard at 2026-12-16 15:00 UTC: active links, totals, period clicks, device split, browser map."""
    return ops.dashboard_summary(inputs.clicks(spark, data_dir), inputs.links(spark, data_dir), DASHBOARD_AS_OF)


def link_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-link totals, first and last click, with the fields of the latest click."""
    return ops.link_overview(inputs.clicks(spark, data_dir))


def link_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-link clicks and visitors per UTC day, the earliest 100 days per link."""
    return ops.link_timeseries(inputs.clicks(spark, data_dir), "day", "UTC", 100)


def link_timeseries_hourly_berlin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-link clicks and visitors per local hour in Berlin, the earliest 100 hours per link."""
    return ops.link_timeseries(inputs.clicks(spark, data_dir), "hour", "Europe/Berlin", 100)


def link_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link, the top 10 countries, referrers, device combinations and browser versions."""
    return ops.link_breakdowns(inputs.clicks(spark, data_dir))


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested report row per link and return them read back."""
    report = ops.link_report(inputs.clicks(spark, data_dir))
    path = new_output_path(spark, "link_report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def realtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and active visitors in the 24 hours up to the end of the traffic."""
    return ops.realtime_summary(inputs.clicks(spark, data_dir), inputs.AS_OF)


def recent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest clicks of the 24 hours up to the end of the traffic."""
    return ops.recent_clicks(inputs.clicks(spark, data_dir), inputs.AS_OF)


def filter_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of the showcase domain from Germany in November 2026 (both ends inclusive)."""
    start, end = NOV_2026
    return ops.filter_clicks(
        inputs.clicks(spark, data_dir), domain=SHOWCASE_DOMAIN, country="DE", start_ms=start, end_ms=end
    )


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over all stored clicks: clicks, visitors, links, countries."""
    return ops.overview(inputs.clicks(spark, data_dir))


def overview_for_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals for one link owner over one month of clicks."""
    start, end = OWNER_MONTH
    return ops.overview(ops.filter_clicks(inputs.clicks(spark, data_dir), user_id=SHOWCASE_OWNER, start_ms=start, end_ms=end))


def timeseries_day_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and visitors per UTC day, the earliest 100 days."""
    return ops.timeseries(inputs.clicks(spark, data_dir), "day", "UTC")


def timeseries_hour_new_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and visitors per local hour in New York, the earliest 100 hours."""
    return ops.timeseries(inputs.clicks(spark, data_dir), "hour", "America/New_York")


def timeseries_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and visitors per week, labelled with calendar year and ISO week number."""
    return ops.timeseries(inputs.clicks(spark, data_dir), "week", "UTC")


def timeseries_month_tokyo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and visitors per local calendar month in Tokyo."""
    return ops.timeseries(inputs.clicks(spark, data_dir), "month", "Asia/Tokyo")


def aggregate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile and tablet clicks of three countries by country, device and UTC day."""
    return ops.aggregate_clicks(
        inputs.clicks(spark, data_dir),
        dimensions=("country", "device_type"),
        interval="day",
        filters={"country": ["US", "DE", "JP"], "device_type": ["mobile", "tablet"]},
        limit=1000,
        offset=0,
    )


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, visitors and links per marketing campaign, source and medium."""
    return campaigns.campaign_report(inputs.clicks(spark, data_dir))


def rollup_link_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily rollup of every link, and report each link's months from it."""
    path = new_output_path(spark, "link_days")
    rollups.save_rollup(rollups.rollup_days(inputs.clicks(spark, data_dir)), path)
    return rollups.link_months(rollups.read_rollup(spark, path))


def owner_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly digest of every link owner at the end of the traffic."""
    return digests.owner_digest(inputs.clicks(spark, data_dir), inputs.links(spark, data_dir), inputs.AS_OF)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly visitor cohorts, and how many of each come back in later weeks."""
    return digests.visitor_retention(inputs.clicks(spark, data_dir))
