"""Daily rollups, missed codes, campaigns and links named by slugs."""

import hashlib
import math
import random
from urllib.parse import parse_qsl

from pyspark.sql import functions as F

from linkstats.functions.urls import form_decode
from linkstats.operators import misses, rollups, slug_links
from linkstats.operators.campaigns import campaign_report
from linkstats.operators.links import claim_codes
from linkstats.plans import inputs
from linkstats.plans import reports as report_jobs
from tests.helpers import clicks, links, requests

DAY = 86_400_000


def exact_months(df):
    month = F.date_format(F.timestamp_add("MILLISECOND", F.col("ts_ms"), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM")
    return df.groupBy("hash", month.alias("month")).agg(
        F.sum("sample_interval").alias("clicks"), F.count_distinct("ip").alias("visitors"),
        F.count_distinct("event_date").alias("days"))


def assert_months(found, expected):
    found = {(row.hash, row.month): row for row in found.collect()}
    expected = expected.collect()
    assert len(found) == len(expected)
    for row in expected:
        got = found[row.hash, row.month]
        assert (got.clicks, got.active_days) == (row.clicks, row.days)
        assert abs(got.unique_visitors - row.visitors) <= math.ceil(0.05 * row.visitors), (got, row)


def test_months_come_from_the_rollup_alone(spark, medium):
    assert_months(report_jobs.rollup_link_days(spark, medium), exact_months(inputs.clicks(spark, medium)))


def test_merged_rollups_count_returning_visitors_once(spark, tmp_path):
    # 60,000 visitors of one link on two days, half of them on both, and a small link.
    ids = spark.range(90_000)
    many = ids.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("day"), "id").where("id between day * 30000 and day * 30000 + 59999")
    rows = many.select(
        F.lit("big").alias("hash"), F.col("id").cast("string").alias("ip"), F.lit(2).cast("long").alias("sample_interval"),
        ((F.col("day") + 30).cast("long") * DAY).alias("ts_ms")).unionByName(clicks(spark, [
            {"hash": "small", "ip": ip, "ts_ms": day * DAY + 5} for ip, day in [("a", 0), ("a", 1), ("b", 1), ("a", 40)]
        ]).select("hash", "ip", "sample_interval", "ts_ms"))
    parts = [rollups.rollup_days(rows.where(F.xxhash64("ip") % 3 == i)) for i in (0, -1, -2, 1, 2)]
    merged = parts[0]
    for part in parts[1:]:
        merged = rollups.merge_rollups(part, merged)
    assert merged.groupBy("hash", "day").count().where("count > 1").isEmpty()
    rollups.save_rollup(merged, str(tmp_path / "rollup"))
    saved = rollups.read_rollup(spark, str(tmp_path / "rollup"))
    assert saved.agg(F.max(F.length("visitors"))).first()[0] < 20_000
    found = {row.hash: tuple(row)[1:] for row in rollups.link_traffic(saved).collect()}
    assert found["small"] == (4, 2, 3)
    assert found["big"][0] == 240_000 and abs(found["big"][1] - 90_000) < 4_500 and found["big"][2] == 2
    # 1970-01-02 to 1970-01-31: one day of the big link, one of the small one.
    some = rollups.read_rollup(spark, str(tmp_path / "rollup"), "1970-01-02", "1970-01-31")
    found = {row.hash: tuple(row)[1:] for row in rollups.link_traffic(some).collect()}
    assert found["small"] == (2, 2, 1) and found["big"][0] == 120_000 and abs(found["big"][1] - 60_000) < 3_000
    assert {(row.hash, row.month) for row in rollups.link_months(saved).collect()} == {
        ("big", "1970-01"), ("big", "1970-02"), ("small", "1970-01"), ("small", "1970-02")}


def test_missed_requests_name_cause_and_similar_codes(spark):
    table = links(spark, [
        {"short_code": "Spring"}, {"short_code": "spring", "is_deleted": True}, {"short_code": "SPRING", "domain": "other.example"},
        {"short_code": "sPring", "expires_at": 500}, {"short_code": "Ärger"},
    ])
    log = requests(spark, [
        {"short_code": "spring", "ts_ms": 10, "connecting_ip": "a", "sample_interval": 10},
        {"short_code": "spring", "ts_ms": 30, "connecting_ip": "", "forwarded_for": "b"},
        {"short_code": "spring", "ts_ms": 20, "connecting_ip": "a", "sample_interval": 0},
        {"short_code": "SPRING", "host": "S.example:443"},
        {"short_code": "sPring", "ts_ms": 501}, {"short_code": "sPring", "ts_ms": 500},
        {"short_code": "Spring"}, {"short_code": "ärger"}, {"short_code": "SPRINg", "user_agent": "Twitterbot/1.0"},
    ])
    found = {row.short_code: tuple(row)[2:] for row in misses.missed_requests(log.unionByName(log.limit(1)), table).collect()}
    assert found == {
        "spring": ("deleted", 12, 2, 10, 30, ["Spring", "sPring"]),
        "SPRING": ("unknown", 1, 1, 1000, 1000, ["Spring", "sPring"]),
        "sPring": ("expired", 1, 1, 501, 501, ["Spring"]),
        "ärger": ("unknown", 1, 1, 1000, 1000, []),
    }


def test_form_decoding_matches_the_standard(spark):
    pick = random.Random(3)
    pieces = ["a", "+", "%", "%2", "%C3", "%a9", "%E2%82%AC", "%F0%9F", "%80", "%zz", "é", "%25", "%00", "😀", "="]
    texts = ["", "%", *("".join(pick.choices(pieces, k=pick.randint(1, 8))) for _ in range(400))]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", form_decode(F.col("t")).alias("d")).collect()
    for text, decoded in found:
        assert decoded == dict(parse_qsl("x=" + text, keep_blank_values=True))["x"], text


def test_campaigns_by_first_tags(spark):
    rows = [
        ("https://t/?utm_source=a+b&utm_medium=%C3%A9&utm_campaign=X&utm_source=late", "1", "h1", 1),
        ("https://t/?utm_medium=%C3%A9&utm_campaign=X&utm_source=a%20b#?utm_source=no", "2", "h2", 10),
        ("https://t/?x=?utm_source=no&utm%5Fsource=hidden&UTM_SOURCE=no", "1", "h1", 1),
        ("https://t/?utm_source=&utm_source=second&utm_medium", "1", "h1", 1),
        ("https://t/#?utm_source=no", "1", "h1", 1),
        ("https://t/?utm_campaign=%FF%zz=1&&=", "1", "h1", 1),
        ("https://t/?utm_campaign=%FF%zz=1", "1", "h1", 1),
    ]
    table = clicks(spark, [{"target_url": u, "ip": ip, "hash": h, "sample_interval": n} for u, ip, h, n in rows])
    found = {tuple(row)[:3]: tuple(row)[3:] for row in campaign_report(table).collect()}
    assert found == {("X", "a b", "é"): (11, 2, 2), ("", "hidden", ""): (1, 1, 1), ("�%zz=1", "", ""): (2, 1, 1)}


def test_campaign_job_matches_the_standard_library(spark, medium):
    groups = {}
    for row in inputs.clicks(spark, medium).collect():
        query = row.target_url.partition("#")[0].partition("?")[2]
        first = {}
        for name, value in parse_qsl(query, keep_blank_values=True):
            first.setdefault(name, value)
        key = tuple(first.get(name, "") for name in ("utm_campaign", "utm_source", "utm_medium"))
        if any(key):
            n, ips, hashes = groups.setdefault(key, [0, set(), set()])
            groups[key][0] = n + row.sample_interval
            ips.add(row.ip)
            hashes.add(row.hash)
    found = {tuple(row)[:3]: tuple(row)[3:] for row in report_jobs.campaign_report(spark, medium).collect()}
    assert found == {key: (n, len(ips), len(hashes)) for key, (n, ips, hashes) in groups.items()}


def test_slug_links_fall_back_to_drawn_codes(spark):
    schema = "url string, success boolean, slug string, method string, error string"
    slugs = spark.createDataFrame([
        ("https://b", True, "twice", "ai", None), ("https://a", True, "twice", "cache", None),
        ("https://c", True, "held", "ai", None), ("https://d", False, None, None, "Slug too short"),
        ("nope", False, None, None, "Invalid URL format"), ("https://e", True, "free", "ai", None),
    ], schema)
    table = links(spark, [{"short_code": "held", "is_deleted": True}, {"short_code": "free", "domain": "other.example", "id": 70}])
    new, outcomes = slug_links.create_slug_links(table, slugs, "s.example", as_of=1000, seed=3)
    found = {row.url: row for row in outcomes.collect()}
    named = {url: (row.method, row.slug, row.short_code) for url, row in found.items() if row.slug}
    assert named == {"https://a": ("cache", "twice", "twice"), "https://e": ("ai", "free", "free")}
    assert tuple(found["nope"]) == ("nope", False, None, None, None, None, None, None, "Invalid URL format")
    for url in ("https://b", "https://c", "https://d"):
        row = found[url]
        assert row.success and row.method == "fallback" and len(row.short_code) == 8 and row.error is None
        assert row.hash == hashlib.sha256(f"s.example:{row.short_code}".encode()).hexdigest()
        assert row.short_url == f"https://s.example/{row.short_code}" and row.expires_at == 3_601_000
    again = slug_links.slug_link_outcomes(table, slugs, "s.example", as_of=1000, seed=3)
    assert sorted(again.collect(), key=str) == sorted(found.values(), key=str)
    snapshot = new.collect()
    assert sorted(row.id for row in snapshot) == [1, 70, 71, 72, 73, 74, 75]
    assert {row.hash for row in snapshot[2:]} == {row.hash for row in found.values() if row.hash}


def test_only_losers_draw_again(spark):
    rows = spark.createDataFrame([(i, "s.example", "same", 0) for i in range(200)], "seq long, domain string, asked string, attempt int")
    claimed = claim_codes(rows, links(spark, []), fallback=True).collect()
    assert len(claimed) == 200 == len({row.hash for row in claimed})
    assert sorted(row.attempt for row in claimed) == [0] + [1] * 199
    assert next(row.seq for row in claimed if row.attempt == 0) == 0
    refused = claim_codes(rows, links(spark, [])).collect()
    assert sorted((not row.success, row.seq) for row in refused)[0] == (False, 0) and sum(row.success for row in refused) == 1
    assert len(refused) == 200
