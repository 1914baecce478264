"""Finding benchmark passages in a corpus through a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.llm.storage import store
from linkstats.llm.tokens import LETTERS_AND_DIGITS, slices, word_hashes

#: A block of items searched at a time, in characters of text: what one task holds besides its segment.
ITEM_CHARS = 4 << 20
#: Text that one segment of the index covers.
SEGMENT_BYTES = 2 << 20

_INDEX = "rows array<long>, doc_ids array<long>, starts array<long>, terms binary, ends binary, postings binary"
_MATCH = "row long, item_id string, start long, end long"


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 36
    for batch in slices(batches, SEGMENT_BYTES):
        hashes, starts = word_hashes(batch.column("text"), LETTERS_AND_DIGITS)
        order = np.argsort(hashes, kind="stable").astype(np.uint32)
        ordered = hashes[order]
        last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(order) else np.empty(0, np.int64)
        blobs = [ordered[last], (last + 1).astype(np.uint32), order]
        columns = [
            pa.array([np.arange(row, row + batch.num_rows)], pa.list_(pa.int64())),
            pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
            pa.array([starts], pa.list_(pa.int64())),
            *(pa.array([x.tobytes()], pa.binary()) for x in blobs),
        ]
        row += batch.num_rows
        yield pa.RecordBatch.from_arrays(columns, ["rows", "doc_ids", "starts", "terms", "ends", "postings"])


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positional index of ``docs(doc_id, text)``: one row per segment of some megabytes of text.

    A segment holds whole documents: their ids, where each one's words start,
    and per term (a hash) the sorted positions at which it stands.  Words are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Building it moves no text between tasks, and a frequent term's positions lie
    spread over all segments.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Segments are large rows, so the writer must look at its buffers after each one.
    each = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}
    return store(texts.mapInArrow(_index, _INDEX), "phrase-index", **each)


class _Segment:
    def __init__(self, row: dict):
        self.rows, self.starts = np.array(row["rows"]), np.array(row["starts"])
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["ends"], np.uint32).astype(np.int64)
        self.order = np.frombuffer(row["postings"], np.uint32)

    def lists(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's positions begin and end in ``order``; an empty range if it doesn't occur."""
        at = np.minimum(self.terms.searchsorted(words), max(len(self.terms) - 1, 0))
        known = self.terms[at] == words if len(self.terms) else np.zeros(len(words), bool)
        ends = self.ends[at] if len(self.terms) else at
        begins = np.where(at > 0, self.ends[at - 1], 0) if len(self.terms) else at
        return np.where(known, begins, 0), np.where(known, ends, 0)

    def find(self, begins: np.ndarray, ends: np.ndarray, slop: int) -> np.ndarray:
        """First positions of a phrase, given its words' lists: rarest first, each shifted by its place."""
        found = None
        for k in np.argsort(ends - begins, kind="stable"):
            positions = self.order[begins[k] : ends[k]].astype(np.int64) - k
            if found is None:
                found = positions
            else:
                near = positions.searchsorted(found - slop)
                near[near == len(positions)] = len(positions) - 1
                found = found[np.abs(positions[near] - found) <= slop]
            if not len(found):
                return found
        doc = self.starts.searchsorted(found, side="right") - 1
        inside = (found >= 0) & (found + len(begins) <= self.starts[np.minimum(doc + 1, len(self.starts) - 1)])
        return found[inside]


def _search(ids: list, words: np.ndarray, splits: np.ndarray, window: int, slop: int):
    names = ["row", "item_id", "start", "end"]

    def runs(segment: _Segment, starts: np.ndarray, length: int):
        """Join overlapping windows of one item into runs of words of one document."""
        starts = np.unique(starts)
        doc = segment.starts.searchsorted(starts, side="right") - 1
        new = np.append(True, (np.diff(starts) > length) | (np.diff(doc) > 0))
        last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
        base = segment.starts[doc[new]]
        return segment.rows[doc[new]], starts[new] - base, starts[last] + length - base

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.slice(i, 1).to_pylist() for b in batches for i in range(b.num_rows)):
            segment = _Segment(row)
            begins, ends = segment.lists(words)
            absent = np.append(0, np.cumsum(begins == ends))
            out = []
            for item, first, last in zip(ids, splits[:-1], splits[1:]):
                length = min(window, last - first)
                if not length:
                    continue
                at = np.arange(first, last - length + 1)
                at = at[absent[at + length] == absent[at]]
                found = [segment.find(begins[k : k + length], ends[k : k + length], slop) for k in at]
                if sum(map(len, found)):
                    hit = runs(segment, np.concatenate(found), length)
                    out.append([hit[0], np.full(len(hit[0]), item, object), hit[1], hit[2]])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names)

    return run


def _item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    held, size = [], 0
    for item in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        if held and size + len(item.text or "") > ITEM_CHARS:
            yield held
            held, size = [], 0
        held.append(item)
        size += len(item.text or "")
    if held:
        yield held


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Find where documents of an index hold passages of ``items(item_id, text)``.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  With ``slop`` 0 it must stand in the document word for word;
    else each word may stand up to ``slop`` places from where it is expected.
    The positions of its rarest word are narrowed by those of the next ones.

    Returns ``row`` (the document in the index), ``item_id`` (text), and
    ``start`` and ``end`` of each run of words covered by passages of the item.
    Items are searched in blocks of bounded size, each against all segments.
    """
    found = None
    for block in _item_blocks(items):
        words, splits = word_hashes(pa.array([x.text for x in block], pa.string()), LETTERS_AND_DIGITS)
        part = index.mapInArrow(_search([x.item_id for x in block], words, splits, window, slop), _MATCH)
        found = part if found is None else found.unionByName(part)
    return index.sparkSession.createDataFrame([], _MATCH) if found is None else found


def passage_overlap(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Measure how much of each document repeats passages of ``items``.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage found), ``items`` (sorted ids, as text, of the items with
    passages in it) and ``contaminated`` (``n_hit`` > 0).  A null or empty text
    has no words; items without words match nothing; an item without an id
    counts its words but is not listed.  Other columns are not read.
    """
    index = build_index(docs)
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = find_passages(index, items, window, slop).withColumn("before", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = runs.groupBy("row").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    counts = F.expr("transform(sequence(1, size(rows)), i -> starts[i] - starts[i - 1])")
    rows = index.where("size(rows) > 0").select(F.explode(F.arrays_zip("rows", "doc_ids", counts.alias("n"))).alias("x"))
    return (
        rows.select(F.col("x.rows").alias("row"), F.col("x.doc_ids").alias("doc_id"), F.col("x.n").alias("n_words"))
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
