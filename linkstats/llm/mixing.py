"""Mixing sources to target weights, in shuffled shards, with DataFrame functions alone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.llm.storage import store

#: White space is what separates words.
WORD = r"[^\x20\x09-\x0D]+"
#: Blocks per source: the grain at which shards draw from it.
BLOCKS = 1024


def _uniform(*seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) * F.lit(2.0**-53)


def _ln_factorial(n: Column) -> Column:
    """Stirling's series at n + 9, stepped back by the factors between."""
    z = n.cast("double") + 9
    series = 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3))) + 1 / (1260 * F.pow(z, F.lit(5)))
    between = F.lit(1.0)
    for k in range(1, 9):
        between = between * (z - k)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - F.log(between)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(uniform: Column, good: Column, bad: Column, draws: Column) -> Column:
    """How many good ones are among ``draws`` of ``good + bad``: the quantile at ``uniform``.

    Sums the probabilities from twelve standard deviations below the mean, so
    the work grows with the root of the counts.
    """

    def quantile(of: Column) -> Column:
        good, bad, draws, low, high = (of[x] for x in ("good", "bad", "draws", "low", "high"))
        above = F.array(good, bad, draws, good + bad - draws)
        below = F.array(low, good - low, draws - low, bad - draws + low, good + bad)
        add = lambda total, n: total + _ln_factorial(n)
        begin = F.exp(F.aggregate(above, F.lit(0.0), add) - F.aggregate(below, F.lit(0.0), add))

        def step(state: Column, k: Column) -> Column:
            ratio = (good - k) * (draws - k) / ((k + 1) * F.greatest(bad - draws + k + 1, F.lit(1)))
            return F.struct(
                (state["left"] - state["p"]).alias("left"),
                (state["p"] * ratio).cast("double").alias("p"),
                F.when(state["left"] >= state["p"], F.least(k + 1, high)).otherwise(state["x"]).cast("long").alias("x"),
            )

        start = F.struct(of["uniform"].cast("double").alias("left"), begin.cast("double").alias("p"), low.alias("x"))
        return F.aggregate(F.sequence(low, high), start, step, lambda state: state["x"])

    every = F.greatest(good + bad, F.lit(1))
    mean = draws * good / every
    reach = 12 * F.sqrt(mean * (bad / every) * (every - draws) / F.greatest(every - 1, F.lit(1))) + 12

    def limits(x: Column) -> Column:
        low = F.greatest(F.lit(0), x["draws"] - x["bad"], F.floor(x["mean"] - x["reach"])).cast("long")
        high = F.least(x["good"], x["draws"], F.ceil(x["mean"] + x["reach"])).cast("long")
        kept = [x[name].alias(name) for name in ("uniform", "good", "bad", "draws")]
        return F.struct(*kept, low.alias("low"), F.greatest(high, low).alias("high"))

    given = F.struct(
        *(uniform.alias("uniform"), good.alias("good"), bad.alias("bad"), draws.alias("draws")),
        *(mean.alias("mean"), reach.alias("reach")),
    )
    return _let(_let(given, limits), quantile)


def _split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the block quotas of all sources to shards by a tree of random splits.

    ``quotas`` has one row with an array ``q``.  Each node of the tree parts its
    quotas between two halves of its shards as if it drew blocks blindly: the
    counts follow a multivariate hypergeometric law, and their sums are exact.
    Returns ``shard``, ``q``.
    """
    total = F.aggregate("q", F.lit(0).cast("long"), lambda a, b: a + b)
    nodes = quotas.select(F.lit(0).alias("a"), F.lit(shards).alias("b"), "q", total.alias("total"))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.floor((F.col("a") + F.col("b")) / 2).cast("int")
        upto = lambda shard: F.floor(shard * F.col("total") / shards)
        own = F.aggregate("q", F.lit(0).cast("long"), lambda a, b: a + b)

        def draw(state: Column, i: Column) -> Column:
            good = F.get("q", i)
            bad = state["rest"] - good
            taken = hypergeometric(_uniform(F.lit(seed), F.col("a"), F.col("b"), i), good, bad, state["draws"])
            return _let(
                taken,
                lambda x: F.struct(
                    bad.alias("rest"),
                    (state["draws"] - x).alias("draws"),
                    F.concat(state["out"], F.array(x)).alias("out"),
                ),
            )

        start = F.struct(
            own.alias("rest"),
            (upto(middle) - upto(F.col("a"))).cast("long").alias("draws"),
            F.array().cast("array<long>").alias("out"),
        )
        left = F.aggregate(F.sequence(F.lit(0), F.size("q") - 1), start, draw, lambda state: state["out"])
        halves = F.array(
            F.struct("a", F.col("m").alias("b"), F.col("left").alias("q")),
            F.struct(F.col("m").alias("a"), "b", F.zip_with("q", "left", lambda x, y: x - y).alias("q")),
        )
        parted = nodes.withColumn("m", middle).withColumn("left", F.when(F.col("b") - F.col("a") > 1, left))
        nodes = parted.select(
            F.explode(F.when(F.col("left").isNull(), F.array(F.struct("a", "b", "q"))).otherwise(halves)).alias("node"),
            "total",
        ).select("node.*", "total")
    return nodes.select(F.col("a").alias("shard"), "q")


def share_targets(sizes: DataFrame, weights: list[int], most: float = 3.0) -> DataFrame:
    """Share the sum of ``sizes(source, size)`` among its sources by weight.

    Sources take ``weights`` in turn, ordered by code point with null last.  No
    target exceeds ``most`` times its source's size; what that leaves over goes
    to the others by weight.  Adds ``place`` (the order, from 0) and ``target``.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    filling = Window.orderBy("full_at", "place")
    return (
        sizes.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("full_at", most * F.col("size") / F.col("weight"))
        # The level at which all sources not yet full use up what the full ones leave.
        .withColumn("full", F.sum("size").over(filling) - F.col("size"))
        .withColumn("open", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(filling) + F.col("weight"))
        .withColumn("level", (F.sum("size").over(Window.partitionBy()) - most * F.col("full")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least(most * F.col("size"), F.col("level") * F.col("weight")).cast("double"))
        .select("source", "size", "place", "target")
    )


def _row_key() -> Column:
    """128 bits that tell rows apart by id, source and text; only equal rows share them."""
    parts = [part for name in ("doc_id", "source", "text") for part in (F.isnull(name), F.col(name))]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def mix_sources(docs: DataFrame, weights: list[int], shards: int = 16, seed: int = 1) -> DataFrame:
    """Plan a mix of ``docs(doc_id, source, text)`` in which each source has its target's number of words.

    The documents of a source are permuted and cut into blocks.  It gives its
    blocks in that order, again from the first when all are used (at most three
    times), until its target is met to the word: only the last document is cut.
    Shards of equal block counts draw disjoint runs of these blocks.

    Returns a row per row of ``docs``: ``row_key`` (the same for equal rows only),
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its
    source; see ``share_targets``) and ``draws``: for each time that the mix takes
    it, ``shard``, ``words`` taken and ``place``, a random number to sort the shard
    by.  Null texts have no words and are never drawn; a null source is a source.
    Reruns agree.
    """
    # Rows without an id are permuted by their texts.
    key = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text")))
    sized = store(
        docs.select(
            _row_key().alias("row_key"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            key.alias("key"),
            F.pmod(key, F.lit(BLOCKS)).cast("int").alias("block"),
        ),
        "sizes",
    )
    blocks = store(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = share_targets(blocks.groupBy("source").agg(F.sum("words").alias("size")), weights)
    turns = (
        targets.withColumn("due", F.round("target").cast("long"))
        .withColumn("rounds", F.coalesce(F.expr("due div size"), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("due") - F.col("rounds") * F.col("size"))
        .withColumnRenamed("size", "source_size")
    )
    before = Window.partitionBy("place").orderBy("block")
    laid = store(
        blocks.join(turns, blocks["source"].eqNullSafe(turns["source"])).select(
            blocks["source"],
            "place",
            "block",
            "source_size",
            "target",
            "rounds",
            (F.col("rest") - F.sum("words").over(before) + F.col("words")).alias("left"),
        ),
        "block-turns",
    )
    quotas = laid.groupBy("place").agg(
        (F.first("rounds") * BLOCKS + F.coalesce(F.max(F.when(F.col("left") > 0, F.col("block") + 1)), F.lit(0)))
        .cast("long")
        .alias("q")
    )
    row = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "q"))), lambda x: x["q"]).alias("q"))
    dealt = _split_quotas(row.where("size(q) > 0"), shards, seed).select("shard", F.posexplode("q").alias("place", "q"))
    runs = dealt.withColumn("end", F.sum("q").over(Window.partitionBy("place").orderBy("shard")))
    ends = runs.groupBy("place").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"]).alias("ends"))
    turn = lambda n: F.size(F.filter("ends", lambda e: e <= n * BLOCKS + F.col("block")))
    plan = store(
        laid.join(ends, "place").select(
            *("source", "block", "source_size", "target", "left"),
            F.transform(F.sequence(F.lit(0), F.col("rounds")), turn).alias("shards"),
        ),
        "block-plan",
    )
    within = Window.partitionBy("source", "block").orderBy("key", "doc_id", "size", "row_key")
    # By rows, as equal ones each have their own turn.
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = sized.withColumn("before", F.sum("size").over(within) - F.col("size"))
    last = F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("before")))
    draws = F.transform(
        "shards",
        lambda shard, n: F.struct(
            shard.alias("shard"),
            F.when(n < F.size("shards") - 1, F.col("size")).otherwise(last).alias("words"),
            F.xxhash64("key", n).alias("place"),
        ),
    )
    same = sized["source"].eqNullSafe(plan["source"]) & (sized["block"] == plan["block"])
    return sized.join(plan, same).select(
        *("row_key", "doc_id", sized["source"], "size", "source_size", "target"),
        F.filter(draws, lambda x: x["words"] > 0).alias("draws"),
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Lay out the documents of a plan by ``mix_sources``, shuffled within their shards.

    Returns the columns of ``docs``, once for each draw, in the order of
    ``shard`` and ``place``; a document that is drawn in part keeps its first words.
    Ids may be null or repeated: each row is laid out as often as it is drawn.
    """
    drawn = plan.select("row_key.*", "size", F.explode("draws").alias("draw"))
    drawn = drawn.select("a", "b", F.when(F.col("draw.words") < F.col("size"), F.col("draw.words")).alias("cut"), "draw")
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(F.slice(words, F.lit(1), F.col("cut").cast("int")), ""))
    # Plain columns as keys: the join then takes over how the copies were dealt out.  The
    # document is in a column of its own, so that its names are free.
    key = _row_key()
    rows = docs.select(key["a"].alias("a"), key["b"].alias("b"), F.struct(*docs.columns).alias("doc"))
    return (
        # Equal rows are one row here, which the draws of all of them join.
        rows.dropDuplicates(["a", "b"]).join(drawn, ["a", "b"])
        .withColumn("text", text)
        .repartitionByRange("draw.shard", "draw.place")
        .sortWithinPartitions("draw.shard", "draw.place")
        .select(*(F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))
    )
