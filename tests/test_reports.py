import datetime as dt

import pytest
from pyspark.sql import functions as F
from linkstats.operators import reports as ops
from linkstats.plans import inputs
from tests.helpers import as_dicts, clicks
from tests.helpers import links as link_rows


def ms(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1000)


def labels(spark, ts_list, interval, tz):
    df = clicks(spark, [{"ts_ms": t} for t in ts_list])
    return [r["time_label"] for r in ops.timeseries(df, interval, tz).collect()]


def test_week_labels_pair_calendar_year_with_iso_week(spark):
    got = labels(spark, [ms(2024, 1, 1), ms(2024, 12, 30), ms(2021, 1, 1), ms(2027, 1, 4)], "week", "UTC")
    assert got == ["2021-W53", "2024-W01", "2027-W01"]
    clicks_per_label = {r["time_label"]: r["clicks"] for r in ops.timeseries(
        clicks(spark, [{"ts_ms": ms(2024, 1, 1)}, {"ts_ms": ms(2024, 12, 30)}]), "week").collect()}
    assert clicks_per_label == {"2024-W01": 2}


def test_repeated_hour_at_fall_back_is_one_label(spark):
    assert labels(spark, [1730611800000, 1730615400000], "hour", "America/New_York") == ["2024-11-03 01:00:00"]
    assert labels(spark, [ms(2026, 12, 31, 15, 30)], "month", "Asia/Tokyo") == ["2027-01"]
    assert labels(spark, [ms(2026, 12, 31, 14, 59)], "month", "Asia/Tokyo") == ["2026-12"]


def test_filter_range_is_inclusive(spark):
    df = clicks(spark, [{"ts_ms": 100, "user_id": "u-3"}, {"ts_ms": 200, "user_id": "u-3"}, {"ts_ms": 201, "user_id": "u-4"}])
    assert ops.filter_clicks(df, start_ms=100, end_ms=200).count() == 2
    assert ops.filter_clicks(df, user_id="u-3", end_ms=0).count() == 2


def test_overview_of_nothing_is_zeros(spark):
    empty = clicks(spark, [{}]).where("false")
    assert ops.overview(empty).collect()[0].asDict() == {
        "total_clicks": 0, "unique_visitors": 0, "unique_links": 0, "unique_countries": 0,
    }
    assert ops.realtime_summary(empty, 10).collect()[0].asDict() == {"clicks_last_24h": 0, "active_visitors": 0}


def test_ties_by_key_and_offset(spark):
    df = clicks(spark, [{"country": "JP"}, {"country": "DE"}, {"country": "US", "sample_interval": 5}])
    rows = [(r["country"], r["rank"]) for r in ops.top_countries(df).orderBy("rank").collect()]
    assert rows == [("US", 1), ("DE", 2), ("JP", 3)]
    assert [(r["country"], r["rank"]) for r in ops.top_countries(df, limit=1, offset=1).collect()] == [("DE", 2)]


def test_realtime_window_is_inclusive_and_capped(spark):
    as_of = 10 * 86_400_000
    df = clicks(spark, [{"ts_ms": as_of - 86_400_000, "ip": f"ip{i % 3}"} for i in range(150)]
                + [{"ts_ms": as_of + 1}, {"ts_ms": as_of - 86_400_001}])
    assert ops.realtime_summary(df, as_of).collect()[0].asDict() == {"clicks_last_24h": 150, "active_visitors": 3}


def test_breakdowns_add_up_to_overview(spark, small):
    df = inputs.clicks(spark, small)
    total = ops.overview(df).collect()[0]["total_clicks"]
    for breakdown in (ops.devices, ops.browsers, ops.operating_systems, ops.top_countries):
        assert breakdown(df, limit=10_000).agg(F.sum("clicks")).collect()[0][0] == total
    direct = df.where("referer = 'direct'").agg(F.sum("sample_interval")).collect()[0][0] or 0
    assert ops.top_referrers(df, limit=10_000).agg(F.sum("clicks")).collect()[0][0] == total - direct


def test_link_report_equals_its_parts(spark, small):
    df = inputs.clicks(spark, small)
    report = {r["hash"]: r for r in ops.link_report(df).collect()}
    overview = as_dicts(ops.link_overview(df), "hash")
    assert set(report) == set(overview)
    series = {}
    for r in ops.link_timeseries(df).orderBy("time_label").collect():
        series.setdefault(r["hash"], []).append((r["time_label"], r["clicks"], r["unique_visitors"]))
    tops = {}
    for r in ops.link_breakdowns(df).orderBy("rank").collect():
        keys = tuple(k for k in (r["key1"], r["key2"], r["key3"]) if k is not None)
        tops.setdefault((r["hash"], r["dimension"]), []).append((*keys, r["clicks"], r["unique_visitors"]))
    for h, row in report.items():
        o = overview[h]
        assert row["link_info"].asDict() == {k: o[k] for k in ("short_code", "domain", "target_url")}
        assert row["overview"]["total_clicks"] == o["total_clicks"] and row["overview"]["last_click"] == o["last_click"]
        assert [tuple(e) for e in row["timeseries"]] == series[h]
        for section, dim in (("top_countries", "country"), ("top_referrers", "referrer"),
                             ("top_devices", "device"), ("top_browsers", "browser")):
            assert [tuple(e) for e in row[section]] == tops.get((h, dim), [])


def test_link_with_only_direct_clicks_has_empty_referrers(spark):
    df = clicks(spark, [{"hash": "only-direct"}, {"hash": "mixed", "referer": "a.example"}])
    report = {r["hash"]: r for r in ops.link_report(df).collect()}
    assert report["only-direct"]["top_referrers"] == []
    assert [e["referrer"] for e in report["mixed"]["top_referrers"]] == ["a.example"]


def test_dashboard_against_python(spark, small):
    as_of = ms(2026, 12, 16, 15)
    rows = [r for r in inputs.clicks(spark, small).collect() if r["ts_ms"] <= as_of]
    out = ops.dashboard_summary(inputs.clicks(spark, small), inputs.links(spark, small), as_of).collect()[0]

    def total(pred):
        return sum(r["sample_interval"] for r in rows if pred(r))

    assert out["total_clicks"] == total(lambda r: True)
    assert out["unique_visitors"] == len({r["ip"] for r in rows})
    assert out["clicks_today"] == total(lambda r: r["ts_ms"] >= ms(2026, 12, 16))
    assert out["clicks_week"] == total(lambda r: r["ts_ms"] >= ms(2026, 12, 14))
    assert out["clicks_month"] == total(lambda r: r["ts_ms"] >= ms(2026, 12, 1))
    assert out["tablet"] == total(lambda r: r["device_type"] == "tablet")
    assert out["desktop"] + out["mobile"] + out["tablet"] + out["other"] == out["total_clicks"]
    browsers = {}
    for r in rows:
        browsers[r["browser"]] = browsers.get(r["browser"], 0) + r["sample_interval"]
    assert out["browsers"] == browsers
    assert out["active_links"] == inputs.links(spark, small).where("not is_deleted").count()


def test_iso_year_option_and_link_restriction(spark):
    df = clicks(spark, [{"ts_ms": ms(2027, 1, 1), "hash": "a"}, {"ts_ms": ms(2027, 1, 1), "hash": "b"}])
    assert [r["time_label"] for r in ops.timeseries(df, "week", iso_year=True).collect()] == ["2026-W53"]
    only_a = spark.createDataFrame([("a",)], "hash string")
    assert [r["hash"] for r in ops.link_report(df, hashes=only_a).collect()] == ["a"]
    assert [r["hash"] for r in ops.link_overview(df, hashes=only_a).collect()] == ["a"]


def test_dashboard_periods_follow_the_zone(spark):
    as_of = ms(2026, 12, 1, 3)  # 2026-11-30 22:00 in New York
    df = clicks(spark, [{"ts_ms": ms(2026, 12, 1, 1)}, {"ts_ms": ms(2026, 11, 30, 4)}, {"ts_ms": ms(2026, 11, 30, 6)}])
    links_df = link_rows(spark, [{"short_code": "a"}])
    utc = ops.dashboard_summary(df, links_df, as_of).collect()[0]
    ny = ops.dashboard_summary(df, links_df, as_of, "America/New_York").collect()[0]
    assert (utc["clicks_today"], utc["clicks_month"]) == (1, 1)
    assert (ny["clicks_today"], ny["clicks_month"]) == (2, 3)


def test_languages_ignore_weights_and_case(spark):
    rows = [{"language": x, "ip": str(i)} for i, x in enumerate(["fr", "fr;q=0.8", "FR", "*", "", "*;q=0.5", "de"])]
    found = [(r.language, r.clicks, r.unique_visitors, r["rank"]) for r in ops.top_languages(clicks(spark, rows)).collect()]
    assert found == [("fr", 3, 3, 1), ("unknown", 3, 3, 2), ("de", 1, 1, 3)]
