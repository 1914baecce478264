import hashlib
import os

import pytest
from pyspark.sql import functions as F
from linkstats.plans import inputs
from tests.helpers import links, requests


def _code_hash(domain, code):
    return hashlib.sha256(f"{domain}:{code}".encode()).hexdigest()


def test_plain_referrer_shortcut_equals_full_parse(spark, medium):
    from linkstats.functions.urls import with_referrer_host, with_url_parts

    refs = inputs.requests(spark, medium).select("referer").distinct()
    extra = spark.createDataFrame(
        [(r,) for r in ["https://a.b.", "https://A.B.example/x", "http://x.y.z?q", "https://1.2.3.4/", "https://a..b/",
                        "https://a.b#f", "https://a.b:8080/", "https://u@a.b/", "https://a.b\\\\c", "https://0x1.ab/"]],
        "referer string",
    )
    refs = refs.unionByName(extra)
    short = with_referrer_host(refs, "referer", "host")
    full = with_url_parts(refs, "referer", "valid", "h").select(
        "referer", F.when(F.col("valid") & (F.col("h") != ""), F.col("h")).otherwise(F.lit("direct")).alias("host")
    )
    diff = short.select("referer", "host").exceptAll(full).collect()
    assert not diff, diff[:5]
