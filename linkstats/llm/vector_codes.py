"""Vector compression: each part of a vector becomes the number of the nearest entry of that part's codebook."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.storage import store

#: Scaled components are cut to this size, so that no sum of squares overflows.
MOST = 1 << 20
#: So many neighbouring leaves of a trie are reached together.
RUN = 2048


def sorted_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``parts`` in lexicographic order, how often each occurs, and the place of each row."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places = np.empty(len(parts), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(places), places


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of the distinct, sorted ``leaves``, and its squared distance.

    The leaves form a trie with a level per dimension.  It is walked depth
    first, a run of neighbouring leaves at a time.  A node holds the distances
    of its prefix to all entries, which the nodes below it build upon, so leaves
    with a common prefix share that work.  Ties go to the first entry.
    """
    differs = np.ones(leaves.shape, bool)
    differs[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
    found, distances = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), RUN):
        run, new = leaves[start : start + RUN], differs[start : start + RUN]
        new[0] = True
        reached, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(run), np.int64)
        for depth in range(leaves.shape[1]):
            first = np.flatnonzero(new[:, depth])
            step = run[first, depth, None] - entries[:, depth]
            reached = reached[node[first]] + step * step
            node = np.cumsum(new[:, depth]) - 1
        best = reached.argmin(axis=1)
        found[start : start + RUN] = best
        distances[start : start + RUN] = reached[np.arange(len(run)), best]
    return found, distances


def _parts(batch: pa.RecordBatch, count: int) -> np.ndarray:
    cells = batch.column("cells").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return cells.reshape(batch.num_rows, count, -1)


def refine_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move each entry to the mean, rounded down, of the parts nearest to it; entries without any stay.

    Tasks send sums per entry, so what is gathered doesn't grow with the vectors.
    """
    count, entries, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            parts = _parts(batch, count)
            for at in range(count):
                leaves, weights, _ = sorted_parts(parts[:, at])
                found, _ = nearest_entries(leaves, codebooks[at])
                np.add.at(sums[at], found, np.column_stack([leaves, np.ones_like(weights)]) * weights[:, None])
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums.ravel()[held])], ["at", "n"])

    totals = vectors.select("cells").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(count * entries * (width + 1), np.int64)
    sums[[row["at"] for row in totals]] = [row["n"] for row in totals]
    sums = sums.reshape(count, entries, width + 1)
    used = sums[:, :, -1:]
    return np.where(used > 0, sums[:, :, :-1] // np.maximum(used, 1), codebooks)


def compress_vectors(
    embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for ``embeddings(vec_id, embedding, label)`` and encode every vector with them.

    Components become whole numbers, ``floor(scale * x)``, and vectors are cut
    into ``parts`` parts of equal length.  The codebook of a part starts with the
    vectors of the ``entries`` (256 at most) smallest ids, and is refined ``rounds`` times.

    Returns a row per vector: ``vec_id``, ``label``, ``code`` (a byte per part),
    ``error`` (squared distance to what the code stands for) and ``label_error``
    (summed over all vectors of its label, or of none); and the codebooks by
    part, entry and place.  Left out are null vectors, those with null or
    non-finite components, and those whose length isn't that of the first one or
    can't be cut evenly.  Repeated ids are vectors of their own.  An empty table
    gives no rows and empty codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.size("embedding")
    sound = embeddings.where(F.col("embedding").isNotNull() & (size > 0) & (size % parts == 0) & finite)
    first = F.struct(F.col("vec_id").isNull(), "vec_id", size)
    width = sound.agg(F.min_by(size, first).alias("size")).first()["size"]
    cell = lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(x.cast("double") * scale))).cast("int")
    vectors = store(
        sound.where(size == F.lit(width)).select("vec_id", "label", F.transform("embedding", cell).alias("cells")),
        "vector-cells",
    )
    smallest = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "cells").limit(entries).collect()
    start = np.array([row["cells"] for row in smallest], np.int64).reshape(len(smallest), parts, -1 if smallest else 0)
    codebooks = start.transpose(1, 0, 2)
    for _ in range(rounds if smallest else 0):
        codebooks = refine_codebooks(vectors, codebooks)
    coded = store(_encode(vectors, codebooks), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    together = coded["label"].eqNullSafe(sums["_label"])
    return coded.join(sums, together).select("vec_id", "label", "code", "error", "label_error"), codebooks


def _encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch, len(codebooks))
            codes, errors = np.empty(parts.shape[:2], np.uint8), np.zeros(len(parts), np.int64)
            for at, entries in enumerate(codebooks):
                leaves, _, places = sorted_parts(parts[:, at])
                found, distances = nearest_entries(leaves, entries)
                codes[:, at] = found[places]
                errors += distances[places]
            columns = [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], names)

    names = ["vec_id", "label", "code", "error"]
    types = dict(vectors.dtypes)
    return vectors.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")
