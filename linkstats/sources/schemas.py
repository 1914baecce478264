"""Declared schemas of every table the jobs read or write.

Schemas are fixed, never inferred: readers pass them to ``spark.read.schema``
so a file with a drifted type fails loudly instead of silently changing a
report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()

# Raw export of the link table: times in seconds, soft delete as 0/1, attribute as bytes.
RAW_LINKS = _struct(
    ("id", L), ("url", S), ("user_id", S), ("expires_at", L), ("hash", S),
    ("short_code", S), ("domain", S), ("attribute", BinaryType()),
    ("created_at", L), ("updated_at", L), ("is_deleted", L),
)

# Typed link snapshot: times in epoch milliseconds, boolean soft delete, text attribute.
LINKS = _struct(
    ("id", L), ("url", S), ("user_id", S), ("expires_at", L), ("hash", S),
    ("short_code", S), ("domain", S), ("attribute", S),
    ("created_at", L), ("updated_at", L), ("is_deleted", B),
)
LINK_COLUMNS = [f.name for f in LINKS.fields]

# A link with the values it had during a span of time (see operators.history).
LINK_VERSIONS = _struct(
    ("hash", S), ("id", L), ("url", S), ("expires_at", L), ("short_code", S), ("domain", S),
    ("user_id", S), ("valid_from", L), ("valid_to", L),
)

# Daily rollup per link: clicks and a mergeable sketch of the visitors, partitioned by month.
LINK_DAYS = _struct(("hash", S), ("day", DateType()), ("clicks", L), ("visitors", BinaryType()), ("month", S))

# Raw redirect request log, one row per delivered request.
REQUESTS = _struct(
    ("request_id", L), ("ts_ms", L), ("host", S), ("short_code", S),
    ("user_agent", S), ("connecting_ip", S), ("forwarded_for", S), ("real_ip", S),
    ("referer", S), ("accept_language", S), ("country", S), ("region", S), ("city", S),
    ("timezone", S), ("colo", S), ("latitude", S), ("longitude", S), ("sample_interval", L),
)

# Stored click events in the named layout.
CLICKS = _struct(
    ("hash", S), ("link_id", S), ("user_id", S), ("short_code", S), ("domain", S),
    ("target_url", S), ("user_agent", S), ("ip", S), ("referer", S), ("country", S),
    ("region", S), ("city", S), ("timezone", S), ("language", S), ("os", S),
    ("browser", S), ("browser_version", S), ("device_type", S), ("device_model", S),
    ("colo", S), ("latitude", D), ("longitude", D), ("ts_ms", L), ("sample_interval", L),
    ("request_id", L), ("event_date", DateType()),
)
CLICK_COLUMNS = [f.name for f in CLICKS.fields]

# The click store's positional layout: index1 is the hash, blob1..blob19 the text fields
# in the order below, double1..double3 latitude, longitude and click time in ms.
SLOT_TEXT_COLUMNS = [
    "link_id", "user_id", "short_code", "domain", "target_url", "user_agent", "ip",
    "referer", "country", "region", "city", "timezone", "language", "os", "browser",
    "browser_version", "device_type", "device_model", "colo",
]
CLICK_SLOTS = StructType(
    [StructField("index1", S, True)]
    + [StructField(f"blob{i}", S, True) for i in range(1, 20)]
    + [StructField(f"double{i}", D, True) for i in range(1, 4)]
    + [StructField("_sample_interval", L, True)]
)

# Change batches against the link table.
LINK_CREATES = _struct(
    ("seq", L), ("domain", S), ("url", S), ("custom_code", S), ("expires_at", L),
    ("user_id", S), ("attribute", S),
)
LINK_PATCHES = _struct(
    ("seq", L), ("hash", S), ("url", S), ("user_id", S), ("expires_at", L),
    ("attribute", S), ("clear_attribute", B),
)
LINK_DELETES = _struct(("seq", L), ("hash", S))

# One outcome per change record.
OUTCOMES = _struct(
    ("seq", L), ("hash", S), ("success", B), ("error", S), ("short_code", S),
    ("short_url", S), ("url", S), ("expires_at", L),
)

# Slug model replies and the slug memo.
SLUG_REPLIES = _struct(("url", S), ("draw", IntegerType()), ("response", S))
SLUG_MEMO = _struct(("url", S), ("slug", S), ("confidence", D), ("cached_at", L))

TABLES = {
    "links": RAW_LINKS,
    "requests": REQUESTS,
    "click_log": CLICKS,
    "click_slots": CLICK_SLOTS,
    "link_creates": LINK_CREATES,
    "link_patches": LINK_PATCHES,
    "link_deletes": LINK_DELETES,
    "slug_replies": SLUG_REPLIES,
    "slug_memo": SLUG_MEMO,
}
