"""Traffic by marketing campaign, read from the tags in the clicks' target URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions.urls import form_values, url_query

TAGS = {"campaign": "utm_campaign", "source": "utm_source", "medium": "utm_medium"}


def campaign_tags(url: Column) -> Column:
    """A struct of ``campaign``, ``source`` and ``medium``, each empty when the URL lacks it."""
    values = form_values(url_query(url), list(TAGS.values()))
    return F.struct(*(F.coalesce(F.get(values, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(TAGS)))


def campaign_report(clicks: DataFrame) -> DataFrame:
    """Clicks, visitors and links per campaign, source and medium; clicks without any tag are left out.

    Clicks are added up per target, link and visitor first, so each
    different URL is read about once and not for every click on it.
    """
    targets = clicks.where(F.col("target_url").contains("?")).groupBy("target_url", "hash", "ip")
    tagged = (
        targets.agg(F.sum("sample_interval").alias("clicks"))
        # A generator's output: the filter on it doesn't repeat the parsing.
        .select("hash", "ip", "clicks", F.inline(F.array(campaign_tags(F.col("target_url")))))
        .where("campaign <> '' or source <> '' or medium <> ''")
    )
    return tagged.groupBy(*TAGS).agg(
        F.sum("clicks").alias("clicks"),
        F.count_distinct("ip").alias("unique_visitors"),
        F.count_distinct("hash").alias("links"),
    )
