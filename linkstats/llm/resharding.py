"""Resharding: even out the bytes of shards by moving as few of them as possible."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.llm.storage import store

#: Each old shard is cut into so many blocks by hash; sizes are added up per block.
BLOCK_BITS = 12
#: Documents over this part of a shard come first in their order, so that cuts fall between small ones.
LARGE = 1 / 1000


def solve_transfers(sizes: dict[int, int], shards: int) -> list[tuple[int, int, int]]:
    """The cheapest flow of bytes from old shards to ``shards`` new ones of equal capacity.

    A byte that stays in its shard costs nothing and any other move costs one.
    The shortest augmenting paths are therefore those that stay, until a shard
    or its capacity is used up, and after them any from a surplus to a gap: all
    cost the same, so the flow is least in cost whichever are taken.

    Returns ``(old, new, bytes)``, the part that stays first for each old shard.
    """
    total = sum(sizes.values())
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = []
    for old in sorted(sizes):
        stays = min(sizes[old], room[old]) if 0 <= old < shards else 0
        if stays:
            flow.append((old, old, stays))
            room[old] -= stays
    left = {old: size - sum(n for i, _, n in flow if i == old) for old, size in sizes.items()}
    new = 0
    for old in sorted(left):
        while left[old]:
            while not room[new]:
                new += 1
            moved = min(left[old], room[new])
            flow.append((old, new, moved))
            left[old] -= moved
            room[new] -= moved
    return sorted(flow, key=lambda x: (x[0], x[0] != x[1], x[1]))


def _cuts(sized: DataFrame, flow: list[tuple[int, int, int]]) -> dict[int, list[tuple[int, int]]]:
    """Where each old shard's order is cut: the first key and the new shard of each part."""
    parts: dict[int, list[tuple[int, int]]] = {}
    for old, new, size in flow:
        parts.setdefault(old, []).append((new, size))
    due = [
        (old, new, at)
        for old, part in parts.items()
        for (new, _), at in zip(part[1:], accumulate(size for _, size in part))
    ]
    cuts = {old: [(0, part[0][0])] for old, part in parts.items()}
    if due:
        blocks = sized.groupBy("old", "block").agg(F.sum("size").alias("bytes"))
        ahead = Window.partitionBy("old").orderBy("block")
        blocks = blocks.withColumn("before", F.sum("bytes").over(ahead) - F.col("bytes"))
        wanted = sized.sparkSession.createDataFrame(due, "old int, new int, at long")
        cut = blocks.join(wanted, "old").where("at >= before and at < before + bytes")
        within = Window.partitionBy("old", "block", "new").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
        rows = sized.join(cut, ["old", "block"]).withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        first = rows.groupBy("old", "new").agg(
            F.coalesce(F.min(F.when(F.col("middle") >= F.col("at"), F.col("key"))), F.max("key") + 1).alias("key")
        )
        for row in first.collect():
            cuts[row["old"]].append((row["key"], row["new"]))
    order = {(old, new): place for old, part in parts.items() for place, (new, _) in enumerate(part)}
    return {old: sorted(part, key=lambda x: order[old, x[1]]) for old, part in cuts.items()}


def reshard(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """Spread the rows of ``docs(doc_id, text, shard)`` over ``shards`` shards of nearly equal bytes.

    A row's size is the UTF-8 bytes of its text plus one.  Shards that gain or
    lose rows are written to ``path``, a new folder, with a sub-folder each;
    shards that stay as they are aren't written again.  Rows with one id and
    text stay together; a row without a shard counts as one of shard -1.

    Returns a row per row of ``docs``: ``doc_id``, ``text``, ``old`` (its shard
    before), ``shard`` and ``slot`` (its place there, from 0 without gaps).
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    old = F.coalesce(F.col("shard"), F.lit(-1)).cast("int")
    rows = docs.select(F.col("doc_id"), "text", old.alias("old"), size.alias("size"), spread.alias("spread"))
    narrow = store(rows.drop("text"), "shard-sizes")
    sizes = {row["old"]: row["bytes"] for row in narrow.groupBy("old").agg(F.sum("size").alias("bytes")).collect()}
    flow = solve_transfers(sizes, shards)
    # Keys of large documents come before those of all others.
    rest = F.when(F.col("size") > LARGE * sum(sizes.values()) / shards, 0).otherwise(1 << 62)
    key = F.col("spread") + rest.cast("long")
    block = F.shiftright("key", 63 - BLOCK_BITS)
    keyed = lambda df: df.withColumn("key", key).withColumn("block", block)
    target = _target(_cuts(keyed(narrow), flow))
    parts = ["shard", "old", "block"]
    counts = keyed(narrow).withColumn("shard", target).groupBy(*parts).agg(F.count("*").alias("rows"))
    ahead = Window.partitionBy("shard").orderBy("old", "block")
    offsets = store(counts.select(*parts, (F.sum("rows").over(ahead) - F.col("rows")).alias("offset")), "shard-offsets")
    within = Window.partitionBy(*parts).orderBy("key", "doc_id")
    placed = (
        keyed(rows)
        .withColumn("shard", target)
        .repartitionByRange(*parts)
        .withColumn("slot", F.row_number().over(within) - 1)
        .join(offsets, parts)
        .select("doc_id", "text", "old", (F.col("slot") + F.col("offset")).alias("slot"), "shard")
    )
    changed = sorted({x for a, b, _ in flow if a != b for x in (a, b)})
    affected = F.col("shard").isin(changed)
    placed.where(affected).write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    return written if len(changed) >= shards else written.unionByName(placed.where(~affected))


def _target(cuts: dict[int, list[tuple[int, int]]]) -> Column:
    """The new shard of a row with ``old`` and ``key``."""
    chosen = F.lit(None).cast("int")
    for old, part in cuts.items():
        new = F.lit(part[0][1])
        for first, shard in part[1:]:
            new = F.when(F.col("key") >= F.lit(first), F.lit(shard)).otherwise(new)
        chosen = F.when(F.col("old") == old, new).otherwise(chosen)
    return chosen.cast("int")
