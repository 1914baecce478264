"""Near-duplicate vectors: a pigeonhole join over blocks of rotated dimensions, confirmed exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.components import connected_components, join_labels
from linkstats.llm.groups import meetings, whole_groups
from linkstats.llm.storage import store

#: Blocks of dimensions.  One dimension of each lays its grid: any more adds copies of the rows, and
#: brings hardly fewer together, since within a block's share rows may lie as far apart as most do in one dimension.
BLOCKS = 4
MEETING = 32_768
#: Distances held at once.
TILE = 1 << 21


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads any difference evenly over all dimensions."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    # Twice: the first step keeps huge and tiny components within range.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cut(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _packed(x: np.ndarray) -> pa.Array:
    """The rows of ``x`` as bytes, which Spark moves as they are."""
    ends = np.arange(len(x) + 1, dtype=np.int32) * (x.shape[1] * x.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(x))])


def _unpacked(rows: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), kind).reshape(len(rows), -1)


def _cells(least: float, kind: str):
    """Put each vector into its grid cell of every block, and as a visitor into the next cell if that is in reach."""
    apart = 2 - 2 * least

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in map(int, np.unique(sizes)):
                some = batch.filter(pa.array(sizes == size))
                given = some.column("vector").flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)
                x, packed = _unit(given) @ _rotation(size), _packed(given)
                for number, block in enumerate(_cut(size)):
                    reach = np.sqrt(apart * (block.stop - block.start) / size) + 1e-9
                    line = x[:, block.start]
                    home = np.floor(line / (2 * reach)).astype(np.int64)
                    after = np.flatnonzero(np.floor((line + reach) / (2 * reach)) > home)
                    for rows, step in ((np.arange(len(x)), 0), (after, 1)):
                        columns = [
                            pa.array((home[rows] + step) * 1024 + number + (size << 48)),
                            pa.array(np.full(len(rows), step == 0)),
                            pa.array(np.full(len(rows), number, np.int32)),
                            *(column.take(pa.array(rows)) for column in (some.column("id"), some.column("n"), packed)),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["cell", "home", "number", "id", "n", "vector"])

    return run


def close_pairs(part: np.ndarray, hosts: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``hosts`` and any row whose parts keep to the squared distance ``budget``."""
    part = part.astype(np.float32)
    norms, ones = (part * part).sum(axis=1), np.ones(len(part), np.float32)
    # One product gives the squared distances themselves.
    left = np.column_stack([-2 * part, norms, ones])[hosts]
    right = np.ascontiguousarray(np.column_stack([part, ones, norms]).T)
    step = max(1, TILE // len(part))
    for at in range(0, len(hosts), step):
        found = np.flatnonzero(left[at : at + step] @ right <= budget + 1e-4)
        if len(found):
            yield hosts[at + found // len(part)], found % len(part)


def _links(least: float, kind: str):
    apart = 2 - 2 * least

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys = table.column("meeting").to_numpy()
            for group in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
                yield from compare(table.slice(int(group[0]), len(group)))

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, n = rows.column("id").to_numpy(), rows.column("n").to_numpy()
        home, side = rows.column("home").to_numpy(), rows.column("block").to_numpy()
        across, number = rows.column("across")[0].as_py(), rows.column("number")[0].as_py()
        unit = _unit(_unpacked(rows.column("vector"), kind))
        x = unit @ _rotation(unit.shape[1])
        blocks = _cut(unit.shape[1])
        budgets = np.array([apart * (b.stop - b.start) / unit.shape[1] for b in blocks]) + 1e-9
        linked, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in close_pairs(x[:, blocks[number]], np.flatnonzero(home), budgets[number]):
            due = (~home[b] | (a < b)) & ((not across) | (side[a] != side[b]))
            a, b = a[due], b[due]
            for start in range(0, len(a), 1 << 16):
                i, j = a[start : start + (1 << 16)], b[start : start + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
                i, j = i[near], j[near]
                # Each pair counts in the first block that brings it together.
                gaps = x[i] - x[j]
                within = np.column_stack([np.einsum("ij,ij->i", gaps[:, s], gaps[:, s]) for s in blocks]) <= budgets
                first = (within.argmax(axis=1) == number) & within[:, number]
                i, j = i[first], j[first]
                linked += np.bincount(i, n[j], len(ids)).astype(np.int64) + np.bincount(j, n[i], len(ids)).astype(np.int64)
                labels = join_labels(labels, i, j)
        found = np.flatnonzero(linked)
        columns = [pa.array(ids[found]), pa.array(ids[labels[found]]), pa.array(linked[found])]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "linked"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link the vectors of ``vectors(vec_id, embedding)`` whose cosine is at least ``least``.

    If two unit vectors are that close, then in one block of dimensions at least
    their squared distance keeps to the block's share of what is allowed.  Rows
    meet in cells along one of a block's dimensions; of these, the pairs that keep
    to the block's share in all its dimensions are confirmed in double precision.
    In data without any structure most rows share a cell, so time then grows
    with the square of the rows, at about a nanosecond per pair and block.

    Returns a row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id that links lead to, itself
    included) and ``kept`` (whether that is its own id).  Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Equal vectors are compared as one.  A row
    without an id is kept, in no group.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col("embedding")).alias("vector")
    )
    equal = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = store(equal.withColumn("size", F.size("vector")), "vector-classes")
    kind = "<f4" if dict(rows.dtypes)["vector"] == "array<float>" else "<f8"
    cells = "cell long, home boolean, number int, id long, n long, vector binary"
    met = meetings(store(classes.mapInArrow(_cells(least, kind), cells), "cells"), "cell", "id", MEETING)
    found = store(met.mapInArrow(_links(least, kind), "a long, b long, linked long"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    sums = found.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    known = store(
        classes.join(sums, "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector-groups",
    )
    return (
        rows.join(known, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
