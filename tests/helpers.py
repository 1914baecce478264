"""Builders of small typed DataFrames for tests."""

from pyspark.sql import Row

from linkstats.sources.schemas import CLICKS, LINKS, REQUESTS


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def requests(spark, rows):
    base = {"ts_ms": 1_000, "host": "s.example", "short_code": "c1"}
    return frame(spark, REQUESTS, [{**base, "request_id": i + 1, **r} for i, r in enumerate(rows)])


def links(spark, rows):
    base = {"url": "https://t.example/x", "user_id": "", "domain": "s.example", "created_at": 0, "updated_at": 0, "is_deleted": False}
    out = []
    for i, r in enumerate(rows):
        row = {**base, "id": i + 1, "short_code": f"c{i + 1}", **r}
        if "hash" not in row:
            import hashlib

            row["hash"] = hashlib.sha256(f"{row['domain']}:{row['short_code']}".encode()).hexdigest()
        out.append(row)
    return frame(spark, LINKS, out)


def clicks(spark, rows):
    base = {
        "hash": "h1", "link_id": "1", "user_id": "u", "short_code": "c1", "domain": "s.example",
        "target_url": "https://t.example/x", "user_agent": "ua", "ip": "1.1.1.1", "referer": "direct",
        "country": "US", "region": "US", "city": "US", "timezone": "UTC", "language": "en", "os": "Unknown",
        "browser": "Unknown", "browser_version": "0", "device_type": "desktop", "device_model": "Unknown",
        "colo": "Unknown", "latitude": 0.0, "longitude": 0.0, "ts_ms": 1_000, "sample_interval": 1,
    }
    import datetime

    out = []
    for i, r in enumerate(rows):
        row = {**base, "request_id": i + 1, **r}
        row["event_date"] = datetime.datetime.fromtimestamp(row["ts_ms"] / 1000, datetime.timezone.utc).date()
        out.append(row)
    return frame(spark, CLICKS, out)


def as_dicts(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


__all__ = ["frame", "requests", "links", "clicks", "as_dicts", "Row"]
