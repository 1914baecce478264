"""Short links that lead to other short links: where they end, and which go round in circles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.session import new_output_path


def is_live(as_of: int) -> Column:
    """Whether a link is neither deleted nor expired at ``as_of``."""
    return ~F.col("is_deleted") & (F.col("expires_at").isNull() | (F.col("expires_at") == 0) | (F.col("expires_at") >= as_of))


def short_url(domain: str = "domain", short_code: str = "short_code") -> Column:
    return F.concat(F.lit("https://"), F.col(domain), F.lit("/"), F.col(short_code))


def current_links(links: DataFrame) -> DataFrame:
    """One link per hash: the one that requests meet, so a deleted one only if no other has its code."""
    values = F.struct(*(name for name in links.columns if name != "hash"))
    return links.groupBy("hash").agg(F.min_by(values, F.struct("is_deleted", "id")).alias("link")).select("hash", "link.*")


def _saved(df: DataFrame) -> DataFrame:
    path = new_output_path(df.sparkSession, "link_chains")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def follow(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``steps(node, next)`` until they lead to a node without a step of its own.

    Returns ``(node, next, hops)`` for the nodes whose way ends there, and the same
    columns for those whose way never ends.  Each turn doubles the length of all
    ways, so it takes as many turns as the longest chain's length has binary digits.
    """
    ways = steps.select("node", "next", F.lit(1).alias("hops"), F.lit(True).alias("open"))
    left = None
    while True:
        ahead = ways.select(F.col("node").alias("next"), F.col("next").alias("further"), F.col("hops").alias("more"))
        ways = _saved(
            ways.join(ahead, "next", "left").select(
                "node",
                F.coalesce("further", "next").alias("next"),
                (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
                F.col("further").isNotNull().alias("open"),
            )
        )
        # A longer way that ends has shorter ones within it: once no way ends in a turn, none will.
        before, left = left, ways.where("open").count()
        if left in (0, before):
            return ways.where("not open").drop("open"), ways.where("open").drop("open")


def circles(steps: DataFrame) -> DataFrame:
    """The nodes of ``steps(node, next)`` that lie on a circle, with its ``length``, if no way ends.

    After enough steps every way is on its circle, and has seen the circle's smallest node.
    """
    ways = steps.select("node", "next", F.col("next").alias("least"))
    before = None
    while True:
        reached = ways.select(F.col("next").alias("node")).distinct()
        on_circle = ways.join(reached, "node", "left_semi")
        lengths = on_circle.groupBy("least").agg(F.count("*").cast("int").alias("length"))
        now = on_circle.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first()
        if now == before:
            return on_circle.join(lengths, "least").select("node", "length")
        before = now
        ahead = ways.select(F.col("node").alias("next"), F.col("next").alias("further"), F.col("least").alias("other"))
        ways = _saved(
            ways.join(ahead, "next").select("node", F.col("further").alias("next"), F.least("least", "other").alias("least"))
        )


def trace_chains(links: DataFrame, as_of: int) -> DataFrame:
    """Where each live link leads whose target is another short link.

    ``outcome`` is ``ok`` (the way ends at ``final_url``, which is no short link), ``dead``
    (it meets a link that is deleted or expired at ``as_of``) or ``loop``.  ``hops``
    counts the different live links on the way, the first included.  Chains may have
    any length.  Of links that share a code, the one that requests meet counts.
    """
    table = current_links(links).select("hash", "url", short_url().alias("short_url"), is_live(as_of).alias("live"))
    targets = table.select(F.col("short_url").alias("url"), F.col("hash").alias("next"))
    steps = _saved(table.where("live").join(targets, "url").select(F.col("hash").alias("node"), "next"))
    # A way stops at a dead link by itself, since only live ones have steps.
    ended, endless = follow(steps)
    ends = table.select(F.col("hash").alias("next"), "url", "live")
    traced = ended.join(ends, "next").select(
        F.col("node").alias("hash"),
        F.when(F.col("live"), "ok").otherwise("dead").alias("outcome"),
        F.when(F.col("live"), F.col("url")).alias("final_url"),
        (F.col("hops") + F.col("live").cast("int")).alias("hops"),
    )
    if endless.isEmpty():
        return traced
    endless = _saved(steps.join(endless.select("node"), "node", "left_semi"))
    on_circle = _saved(circles(endless))
    into, _ = follow(endless.join(on_circle, "node", "left_anti"))
    entries = on_circle.select(F.col("node").alias("next"), "length")
    hops = on_circle.select("node", "length").unionByName(
        into.join(entries, "next").select("node", (F.col("hops") + F.col("length")).alias("length"))
    )
    loops = hops.select(
        F.col("node").alias("hash"), F.lit("loop").alias("outcome"), F.lit(None).cast("string").alias("final_url"), F.col("length").alias("hops")
    )
    return traced.unionByName(loops)
