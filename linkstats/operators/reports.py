"""Traffic reports over the click log.

Two measures recur everywhere: ``clicks`` is the sum of ``sample_interval``
(each stored row stands for that many clicks; never ``count(*)``) and
``unique_visitors`` is the exact number of distinct ``ip`` values, which
cannot be added across groups.

Plans: reports scan with column pruning; filters reach the
Parquet scan, and time ranges also bound ``event_date`` so whole date
partitions are pruned.  Aggregations are partial (map-side) before their
shuffle, which also absorbs hot links.  Top-k uses ``orderBy().limit()``
(``TakeOrderedAndProject``), so only k rows per task reach the final sort;
ranks are numbered over those k rows only.  Per-link reports expand each click
into one row per section and aggregate once, instead of scanning per section;
the latest link fields come from a second, narrow per-link aggregate.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.time import DAY_MS, time_label

DEFAULT_LIMIT = 100
BREAKDOWN_K = 10


def clicks_measure() -> Column:
    return F.coalesce(F.sum("sample_interval"), F.lit(0)).cast("long").alias("clicks")


def visitors_measure(name: str = "unique_visitors") -> Column:
    return F.count_distinct(F.col("ip")).cast("long").alias(name)


def _ms_to_date(ms: int) -> _dt.date:
    return _dt.datetime.fromtimestamp(ms / 1000, tz=_dt.timezone.utc).date()


def filter_clicks(
    clicks: DataFrame,
    hash: str | None = None,
    link_id: str | None = None,
    user_id: str | None = None,
    short_code: str | None = None,
    domain: str | None = None,
    country: str | None = None,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """ANDed exact equalities and a time range inclusive at both ends.

    ``None``, empty strings and 0 mean "no filter".  A ``hash`` must be 64
    lower-case hex digits.  Time bounds also bound ``event_date`` so a log
    partitioned by date is pruned to the range.
    """
    if hash and (len(hash) != 64 or any(ch not in "0123456789abcdef" for ch in hash)):
        raise ValueError("hash must be 64 lower-case hex digits")
    cond = F.lit(True)
    for name, value in (
        ("hash", hash), ("link_id", link_id), ("user_id", user_id),
        ("short_code", short_code), ("domain", domain), ("country", country),
    ):
        if value:
            cond = cond & (F.col(name) == F.lit(value))
    if start_ms:
        cond = cond & (F.col("ts_ms") >= F.lit(int(start_ms)))
        cond = cond & (F.col("event_date") >= F.lit(_ms_to_date(int(start_ms))))
    if end_ms:
        cond = cond & (F.col("ts_ms") <= F.lit(int(end_ms)))
        cond = cond & (F.col("event_date") <= F.lit(_ms_to_date(int(end_ms))))
    return clicks.where(cond)


def _top(agg: DataFrame, ordering: Sequence[Column], limit: int, offset: int) -> DataFrame:
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be non-negative")
    top = agg.orderBy(*ordering).limit(offset + limit)
    # An unpartitioned window, but over at most offset + limit rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.where(F.col("rank") > offset) if offset else ranked


def ranked_breakdown(
    clicks: DataFrame, keys: Sequence[str], limit: int = DEFAULT_LIMIT, offset: int = 0
) -> DataFrame:
    """Both measures per key combination, most clicks first, ties by keys
    ascending; ``rank`` is the position in the whole ordered list."""
    agg = clicks.groupBy(*keys).agg(clicks_measure(), visitors_measure())
    ordering = [F.col("clicks").desc()] + [F.col(k).asc() for k in keys]
    return _top(agg, ordering, limit, offset).select(*keys, "clicks", "unique_visitors", "rank")


def top_countries(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Countries by clicks (``Unknown`` included)."""
    return ranked_breakdown(clicks, ["country"], limit, offset)


def top_referrers(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Referrer hosts by clicks, direct traffic excluded."""
    return ranked_breakdown(
        clicks.where(F.col("referer") != "direct").withColumnRenamed("referer", "referrer"),
        ["referrer"], limit, offset,
    )


def devices(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Clicks by device type, operating system and browser."""
    return ranked_breakdown(clicks, ["device_type", "os", "browser"], limit, offset)


def browsers(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Clicks by browser and browser version."""
    return ranked_breakdown(clicks, ["browser", "browser_version"], limit, offset)


def operating_systems(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Clicks by operating system."""
    return ranked_breakdown(clicks, ["os"], limit, offset)


def top_languages(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Visitor languages (from Accept-Language) by clicks.

    Weights (``;q=``) and case make no difference; ``*`` and blanks are ``unknown``.
    """
    language = F.lower(F.trim(F.substring_index("language", ";", 1)))
    named = F.when(language.isin("", "*"), F.lit("unknown")).otherwise(language)
    return ranked_breakdown(clicks.withColumn("language", named), ["language"], limit, offset)


def overview(clicks: DataFrame) -> DataFrame:
    """One row: total clicks (0 when empty), distinct visitors, links and countries."""
    return clicks.agg(
        clicks_measure().alias("total_clicks"),
        visitors_measure(),
        F.count_distinct("hash").cast("long").alias("unique_links"),
        F.count_distinct("country").cast("long").alias("unique_countries"),
    )


def timeseries(
    clicks: DataFrame,
    interval: str = "day",
    timezone: str = "UTC",
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    iso_year: bool = False,
) -> DataFrame:
    """Both measures per time bucket, labels ascending, the earliest buckets
    kept.  No gap filling.  ``iso_year`` labels weeks with the ISO
    week-numbering year instead of the calendar year."""
    labelled = clicks.withColumn("time_label", time_label(F.col("ts_ms"), interval, timezone, iso_year))
    agg = labelled.groupBy("time_label").agg(clicks_measure(), visitors_measure())
    out = agg.orderBy("time_label").limit(offset + limit)
    if offset:
        # An unpartitioned window, but over at most offset + limit rows.
        out = out.withColumn("_pos", F.row_number().over(Window.orderBy("time_label"))).where(
            F.col("_pos") > offset
        ).drop("_pos")
    return out.select("time_label", "clicks", "unique_visitors")


def aggregate_clicks(
    clicks: DataFrame,
    dimensions: Sequence[str] = ("country",),
    interval: str | None = "day",
    timezone: str = "UTC",
    filters: dict[str, Sequence[str]] | None = None,
    limit: int = 1000,
    offset: int = 0,
) -> DataFrame:
    """Flexible report: measures by any of country, browser, os, device_type,
    referer, short_code and a time bucket, with list filters and paging.

    Order: clicks descending, then the dimensions and the label ascending.
    """
    allowed = {"country", "browser", "os", "device_type", "referer", "short_code", "domain", "hash"}
    unknown = set(dimensions) - allowed
    if unknown:
        raise ValueError(f"unsupported dimensions: {sorted(unknown)}")
    df = clicks
    for name, values in (filters or {}).items():
        if name not in allowed:
            raise ValueError(f"unsupported filter: {name}")
        if values:
            df = df.where(F.col(name).isin(list(values)))
    keys = list(dimensions)
    if interval:
        df = df.withColumn("time_label", time_label(F.col("ts_ms"), interval, timezone))
        keys.append("time_label")
    return ranked_breakdown(df, keys, limit, offset)


def realtime_summary(clicks: DataFrame, as_of: int, window_ms: int = DAY_MS) -> DataFrame:
    """Clicks and active visitors with ``as_of - 24h <= ts_ms <= as_of``.

    Rows after ``as_of`` are ignored, so replaying an old instant is stable.
    """
    recent = filter_clicks(clicks, start_ms=as_of - window_ms, end_ms=as_of)
    return recent.agg(clicks_measure().alias("clicks_last_24h"), visitors_measure("active_visitors"))


def recent_clicks(clicks: DataFrame, as_of: int, n: int = 20, window_ms: int = DAY_MS) -> DataFrame:
    """The ``n`` newest clicks of the last 24 hours (ties by request id, newest first)."""
    recent = filter_clicks(clicks, start_ms=as_of - window_ms, end_ms=as_of)
    ordering = [F.col("ts_ms").desc(), F.col("request_id").desc()]
    top = recent.select("ts_ms", "request_id", "short_code", "country", "device_type", "sample_interval")
    ranked = _top(top, ordering, n, 0)
    return ranked.select(
        "rank", "ts_ms", "short_code", "country", "device_type", F.col("sample_interval").alias("clicks")
    )


def _latest() -> Column:
    """Ordering that picks a link's latest click: greatest ts_ms, then request_id."""
    return F.struct("ts_ms", "request_id")


def for_links(clicks: DataFrame, hashes: DataFrame | None) -> DataFrame:
    """Clicks of the links listed in ``hashes`` (a DataFrame with a ``hash``
    column), or all clicks when ``hashes`` is None.  A semi-join: the list
    is broadcast when its statistics prove it small."""
    return clicks if hashes is None else clicks.join(hashes.select("hash").distinct(), "hash", "left_semi")


def link_info(clicks: DataFrame) -> DataFrame:
    """Per link: ``short_code``, ``domain`` and ``target_url`` of its latest
    click (greatest ts_ms, then request_id).

    ``max_by`` over text keeps a variable-width buffer, which Spark
    aggregates by sorting; it is kept apart from the hash-aggregated
    measures so only these few columns are sorted, once per link.
    """
    return clicks.groupBy("hash").agg(
        F.max_by(F.struct("short_code", "domain", "target_url"), _latest()).alias("info")
    ).select("hash", "info.short_code", "info.domain", "info.target_url")


def top_links(clicks: DataFrame, start_ms: int | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Links by clicks since ``start_ms``, with code, domain and target of
    their latest click."""
    df = filter_clicks(clicks, start_ms=start_ms) if start_ms else clicks
    agg = df.groupBy("hash").agg(clicks_measure(), visitors_measure())
    ordering = [F.col("clicks").desc(), F.col("hash").asc()]
    top = _top(agg, ordering, limit, 0)
    return top.join(link_info(df.join(top.select("hash"), "hash", "left_semi")), "hash").select(
        "hash", "short_code", "domain", "target_url", "clicks", "unique_visitors", "rank"
    )


# Sections of the per-link report and their key columns: each click
# contributes one row per section.
_SECTION_KEYS = {
    "country": ("country", None, None),
    "referrer": ("referer", None, None),
    "device": ("device_type", "os", "browser"),
    "browser": ("browser", "browser_version", None),
}
BREAKDOWN_DIMENSIONS = list(_SECTION_KEYS)


def _link_sections(clicks: DataFrame, sections: Sequence[str], interval: str, timezone: str) -> DataFrame:
    """Aggregate clicks per (hash, section, keys) in one pass.

    Section ``total`` has no keys and carries the first and last click;
    section ``series`` has the time label as key1; the breakdown sections
    have their keys (``referrer`` skips direct rows).  Every aggregate has a
    fixed-width buffer, so this runs as a hash aggregation.
    """
    null = F.lit(None).cast("string")
    entries = []
    for name in sections:
        if name == "total":
            k = (null, null, null)
        elif name == "series":
            k = (time_label(F.col("ts_ms"), interval, timezone), null, null)
        else:
            k = tuple(F.col(c) if c is not None else null for c in _SECTION_KEYS[name])
        entry = F.struct(F.lit(name).alias("dimension"), k[0].alias("key1"), k[1].alias("key2"), k[2].alias("key3"))
        if name == "referrer":
            entry = F.when(F.col("referer") != "direct", entry)
        entries.append(entry)
    exploded = clicks.select(
        "hash", "ip", "sample_interval", "ts_ms",
        F.explode(F.array_compact(F.array(*entries))).alias("s"),
    ).select("*", "s.dimension", "s.key1", "s.key2", "s.key3").drop("s")
    aggs = [clicks_measure(), visitors_measure()]
    if "total" in sections:
        aggs += [F.min("ts_ms").alias("first_click"), F.max("ts_ms").alias("last_click")]
    return exploded.groupBy("hash", "dimension", "key1", "key2", "key3").agg(*aggs)


def _rank_sections(sections: DataFrame, k: int, series_limit: int) -> DataFrame:
    by_clicks = Window.partitionBy("hash", "dimension").orderBy(
        F.col("clicks").desc(), F.col("key1").asc(), F.col("key2").asc(), F.col("key3").asc()
    )
    by_label = Window.partitionBy("hash", "dimension").orderBy(F.col("key1").asc())
    rank = F.when(F.col("dimension") == "series", F.row_number().over(by_label)).otherwise(
        F.row_number().over(by_clicks)
    )
    ranked = sections.withColumn("rank", rank)
    keep = F.when(F.col("dimension") == "series", F.col("rank") <= series_limit).when(
        F.col("dimension") == "total", F.lit(True)
    ).otherwise(F.col("rank") <= k)
    return ranked.where(keep)


def link_overview(clicks: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """Per link with clicks: totals, first and last click, and the code,
    domain and target of its latest click.  ``hashes`` restricts the links."""
    clicks = for_links(clicks, hashes)
    totals = clicks.groupBy("hash").agg(
        clicks_measure().alias("total_clicks"),
        visitors_measure(),
        F.min("ts_ms").alias("first_click"),
        F.max("ts_ms").alias("last_click"),
    )
    return totals.join(link_info(clicks), "hash").select(
        "hash", "short_code", "domain", "target_url", "total_clicks", "unique_visitors", "first_click", "last_click",
    )


def link_timeseries(
    clicks: DataFrame,
    interval: str = "day",
    timezone: str = "UTC",
    limit: int = DEFAULT_LIMIT,
    hashes: DataFrame | None = None,
) -> DataFrame:
    """Both measures per (link, bucket); the earliest ``limit`` buckets per link."""
    labelled = for_links(clicks, hashes).withColumn("time_label", time_label(F.col("ts_ms"), interval, timezone))
    agg = labelled.groupBy("hash", "time_label").agg(clicks_measure(), visitors_measure())
    pos = F.row_number().over(Window.partitionBy("hash").orderBy("time_label"))
    return agg.withColumn("_pos", pos).where(F.col("_pos") <= limit).drop("_pos")


def link_breakdowns(clicks: DataFrame, k: int = BREAKDOWN_K, hashes: DataFrame | None = None) -> DataFrame:
    """Per link, the top ``k`` countries, referrers (direct excluded), device
    combinations and browser versions by clicks."""
    s = _rank_sections(_link_sections(for_links(clicks, hashes), BREAKDOWN_DIMENSIONS, "day", "UTC"), k, 0)
    return s.select(
        "hash", "dimension", F.col("rank").cast("int").alias("rank"), "key1", "key2", "key3",
        "clicks", "unique_visitors",
    )


def _section_array(name: str, fields: dict[str, str]) -> Column:
    entry = F.struct(F.col("rank"), *[F.col(src).alias(dst) for dst, src in fields.items()],
                     F.col("clicks"), F.col("unique_visitors"))
    collected = F.array_sort(F.collect_list(F.when(F.col("dimension") == name, entry)))
    return F.transform(
        collected,
        lambda e: F.struct(*[e[dst].alias(dst) for dst in fields], e["clicks"].alias("clicks"),
                           e["unique_visitors"].alias("unique_visitors")),
    )


def link_report(
    clicks: DataFrame,
    interval: str = "day",
    timezone: str = "UTC",
    limit: int = DEFAULT_LIMIT,
    k: int = BREAKDOWN_K,
    hashes: DataFrame | None = None,
) -> DataFrame:
    """One nested row per link with clicks: link info, overview, time series
    and the four top-``k`` breakdowns.  Empty sections are empty arrays.
    ``hashes`` restricts the links.

    The measures are one expanded hash aggregation and one ranking, joined
    per link with the latest link fields; every array is bounded (``limit``
    labels, ``k`` entries).
    """
    clicks = for_links(clicks, hashes)
    sections = _link_sections(clicks, ["total", "series", *BREAKDOWN_DIMENSIONS], interval, timezone)
    ranked = _rank_sections(sections, k, limit)
    total = F.col("dimension") == "total"
    grouped = ranked.groupBy("hash").agg(
        F.max(F.when(total, F.col("clicks"))).alias("total_clicks"),
        F.max(F.when(total, F.col("unique_visitors"))).alias("total_visitors"),
        F.max(F.when(total, F.col("first_click"))).alias("first_click"),
        F.max(F.when(total, F.col("last_click"))).alias("last_click"),
        _section_array("series", {"time_label": "key1"}).alias("timeseries"),
        _section_array("country", {"country": "key1"}).alias("top_countries"),
        _section_array("referrer", {"referrer": "key1"}).alias("top_referrers"),
        _section_array("device", {"device_type": "key1", "os": "key2", "browser": "key3"}).alias("top_devices"),
        _section_array("browser", {"browser": "key1", "browser_version": "key2"}).alias("top_browsers"),
    )
    return grouped.join(link_info(clicks), "hash").select(
        "hash",
        F.struct(
            F.col("short_code").alias("short_code"),
            F.col("domain").alias("domain"),
            F.col("target_url").alias("target_url"),
        ).alias("link_info"),
        F.struct(
            F.col("total_clicks").alias("total_clicks"),
            F.col("total_visitors").alias("unique_visitors"),
            F.col("first_click").alias("first_click"),
            F.col("last_click").alias("last_click"),
        ).alias("overview"),
        "timeseries", "top_countries", "top_referrers", "top_devices", "top_browsers",
    )


def _period_starts(as_of: int, timezone: str = "UTC") -> tuple[int, int, int]:
    """Instants (ms) at which ``as_of``'s local day, ISO week and month began."""
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(timezone)
    local = _dt.datetime.fromtimestamp(as_of / 1000, tz=_dt.timezone.utc).astimezone(zone)
    day = local.date()
    week = day - _dt.timedelta(days=day.weekday())
    month = day.replace(day=1)

    def ms(d: _dt.date) -> int:
        return int(_dt.datetime(d.year, d.month, d.day, tzinfo=zone).timestamp() * 1000)

    return ms(day), ms(week), ms(month)


def dashboard_summary(clicks: DataFrame, links: DataFrame, as_of: int, timezone: str = "UTC") -> DataFrame:
    """One-row dashboard at ``as_of``: active links, totals, clicks since the
    start of the day, ISO week and month in ``timezone``, the device-type
    split and a map from browser to clicks.  Clicks after ``as_of`` are
    ignored.

    The totals are one aggregation; the active-link count and the browser
    map (one entry per browser label, a small set) are scalar subqueries.
    """
    day_ms, week_ms, month_ms = _period_starts(as_of, timezone)
    counted = clicks.where(F.col("ts_ms") <= as_of).where(F.col("event_date") <= F.lit(_ms_to_date(as_of)))
    si = F.col("sample_interval")

    def clicks_if(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, si)), F.lit(0)).cast("long").alias(name)

    device = F.col("device_type")
    totals = counted.agg(
        clicks_measure().alias("total_clicks"),
        visitors_measure(),
        clicks_if(F.col("ts_ms") >= day_ms, "clicks_today"),
        clicks_if(F.col("ts_ms") >= week_ms, "clicks_week"),
        clicks_if(F.col("ts_ms") >= month_ms, "clicks_month"),
        clicks_if(device == "desktop", "desktop"),
        clicks_if(device == "mobile", "mobile"),
        clicks_if(device == "tablet", "tablet"),
        clicks_if(~device.isin("desktop", "mobile", "tablet") | device.isNull(), "other"),
    )
    browser_map = (
        counted.groupBy("browser")
        .agg(clicks_measure())
        .agg(
            F.coalesce(
                F.map_from_entries(F.collect_list(F.struct("browser", "clicks"))),
                F.create_map().cast("map<string,bigint>"),
            )
        )
    )
    active = links.agg(F.count_if(~F.col("is_deleted")).cast("long"))
    return totals.select(
        active.scalar().alias("active_links"),
        "total_clicks", "unique_visitors", "clicks_today", "clicks_week", "clicks_month",
        "desktop", "mobile", "tablet", "other",
        browser_map.scalar().alias("browsers"),
    )
