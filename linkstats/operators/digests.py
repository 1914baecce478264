"""Reports that look back over weeks: a digest per link owner, and how many visitors return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.time import DAY_MS, utc_date
from linkstats.operators.chains import current_links, is_live

WEEK_MS = 7 * DAY_MS


def owner_digest(clicks: DataFrame, links: DataFrame, as_of: int, top: int = 10) -> DataFrame:
    """One row per link owner: the week up to ``as_of`` against the week before.

    ``clicks``, ``clicks_last_week`` and ``visitors`` count traffic of all links that the
    owner holds now, deleted ones too.  ``top_links`` are the ``top`` links by clicks
    this week.  ``live_links``, ``silent_links`` (live, but without a click this week)
    and ``expiring_links`` (live, and ending within a week) tell what needs care.

    Clicks are added up per link and visitor before they meet the links, and
    top links are ranked before they are gathered, so neither a hot link nor an
    owner of very many links loads a single task with rows.
    """
    this_week = F.col("ts_ms") >= as_of - WEEK_MS
    days = F.col("event_date").between(*(utc_date(F.lit(ms)) for ms in (as_of - 2 * WEEK_MS, as_of)))
    by_visitor = (
        clicks.where(days & (F.col("ts_ms") >= as_of - 2 * WEEK_MS) & (F.col("ts_ms") < as_of))
        .groupBy("hash", "ip", this_week.alias("recent"))
        .agg(F.sum("sample_interval").alias("n"))
    )
    by_link = by_visitor.groupBy("hash").agg(
        F.sum(F.when(F.col("recent"), F.col("n"))).alias("clicks"),
        F.sum(F.when(~F.col("recent"), F.col("n"))).alias("clicks_last_week"),
    )
    owned = links.where("user_id <> ''").withColumn("live", is_live(as_of))
    # Where links share a code, requests meet one of them, and the clicks are that one's.
    met = current_links(links.select("hash", "id", "is_deleted", "user_id")).where("user_id <> ''").drop("is_deleted")
    traffic = owned.join(met.select("hash", "id").join(by_link, "hash").drop("hash"), "id", "left")
    ending = (F.col("expires_at") != 0) & (F.col("expires_at") < as_of + WEEK_MS)
    count = lambda condition: F.count(F.when(condition, 1))
    totals = traffic.groupBy("user_id").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("clicks_last_week"), F.lit(0)).alias("clicks_last_week"),
        count(F.col("live")).alias("live_links"),
        count(F.col("live") & F.col("clicks").isNull()).alias("silent_links"),
        count(F.col("live") & ending).alias("expiring_links"),
    )
    visitors = (
        by_visitor.where("recent").join(met, "hash")
        .groupBy("user_id").agg(F.count_distinct("ip").alias("visitors"))
    )
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("clicks"), "hash"))
    best = (
        traffic.where("clicks is not null").select("user_id", "hash", "short_code", "domain", "clicks", rank.alias("rank"))
        .where(F.col("rank") <= top)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "hash", "short_code", "domain", "clicks"))).alias("ranked"))
    )
    link = lambda row: F.struct(*(row[name].alias(name) for name in ("hash", "short_code", "domain", "clicks")))
    none = F.array().cast("array<struct<hash:string,short_code:string,domain:string,clicks:bigint>>")
    return totals.join(visitors, "user_id", "left").join(best, "user_id", "left").select(
        "user_id",
        "clicks",
        "clicks_last_week",
        F.coalesce("visitors", F.lit(0)).alias("visitors"),
        F.coalesce(F.transform("ranked", link), none).alias("top_links"),
        "live_links",
        "silent_links",
        "expiring_links",
    )


def visitor_retention(clicks: DataFrame) -> DataFrame:
    """How many of the visitors first seen in a week come back in each later one.

    A visitor is an IP, a week starts on Monday (UTC).  One row per cohort and week
    with any clicks of it: ``cohort_week``, ``weeks_later``, ``cohort_size``, ``visitors``,
    ``clicks`` and ``retention`` (``visitors / cohort_size``).  After one pass over the
    log a visitor has at most a row per week, however many clicks they made.
    """
    monday = F.to_date(F.date_trunc("week", utc_date(F.col("ts_ms")).cast("timestamp_ntz")))
    weeks = clicks.groupBy("ip", monday.alias("week")).agg(F.sum("sample_interval").alias("clicks"))
    first = F.min("week").over(Window.partitionBy("ip")).alias("cohort_week")
    cohorts = (
        weeks.select("week", "clicks", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count("*").alias("visitors"), F.sum("clicks").alias("clicks"))
    )
    # Everybody of a cohort was there in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "visitors", "clicks", (F.col("visitors") / F.col("cohort_size")).alias("retention")
    )
