"""Exact duplicates: an extendible hash index of whole texts, kept in shared files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.storage import store
from linkstats.llm.tokens import slices

#: Runs of these count as one space.
SPACE = r"[\x20\x09-\x0D]+"
#: A task holds so many characters of different texts at a time to join their copies.
HELD = 1 << 25
#: Copies of one text are written in runs of so many ids.
RUN = 1 << 16


def grow_directory(sizes: np.ndarray, most: float) -> np.ndarray:
    """The directory of an extendible hash table: the bucket of every slot.

    ``sizes`` are the bytes under each prefix of the key, a power of two of them.
    There is one bucket at first.  While any holds over ``most`` bytes, the
    directory doubles: the two slots of such a bucket part, all others still
    share theirs.  A bucket of a single prefix is never split.
    """
    directory = np.zeros(1, np.int64)
    while len(directory) < len(sizes):
        under = sizes.reshape(len(directory), -1).sum(axis=1)
        overfull = np.bincount(directory, under)[directory] > most
        if not overfull.any():
            break
        parted = np.repeat(2 * directory, 2)
        parted[1::2] += overfull
        directory = np.cumsum(np.diff(parted, prepend=0) != 0)
    return directory


def slot_owners(sizes: np.ndarray, owners: int) -> np.ndarray:
    """Which task owns each slot of the directory: whole buckets, in runs of nearly equal bytes."""
    directory = grow_directory(sizes, sizes.sum() / owners / 4)
    held = np.bincount(directory, sizes.reshape(len(directory), -1).sum(axis=1))
    middle = np.cumsum(held) - held / 2
    return np.minimum(middle * owners // max(held.sum(), 1), owners - 1).astype(np.int32)[directory]


def _join_copies(owner_of_slot: np.ndarray, held: int):
    """List the ids of equal texts under one copy of the text, as far as a task meets them together."""
    shift = np.uint64(65 - len(owner_of_slot).bit_length())

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        keys = np.array([key for key, _ in found], np.int64)
        slots = keys.view(np.uint64) >> shift if len(owner_of_slot) > 1 else np.zeros(len(keys), np.int64)
        columns = [owner_of_slot[slots], keys, [text for _, text in found], list(found.values())]
        types = [pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64())]
        batch = pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["owner", "key", "text", "ids"])
        yield from slices([batch])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = {}, 0
        for batch in slices(batches):
            for doc_id, key, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "key", "text"))):
                ids = found.setdefault((key, text), [])
                size += 8 if ids else 100 + len(text)
                ids.append(doc_id)
            if size > held:
                yield from rows(found)
                found, size = {}, 0
        yield from rows(found)

    return run


class _Link:
    """One of the different texts under a key, with the ids not yet written."""

    def __init__(self, text: str) -> None:
        self.text, self.ids, self.parts, self.size, self.least = text, [], 0, 0, None

    def cut(self) -> list[int | None]:
        """Take the ids for writing, the smallest first."""
        ids = sorted(self.ids, key=lambda x: (x is None, x or 0))
        first = (ids[0] is None, ids[0] or 0, self.parts)
        self.least = first if self.least is None else min(first, self.least)
        self.size += len(ids)
        self.parts += 1
        self.ids = []
        return ids


def _chain_texts(run_length: int):
    """Compare texts with the same key in full; rows come sorted by it."""

    def close(key: int, chain: list[_Link]) -> Iterator[tuple]:
        for at, link in enumerate(chain):
            ids = link.cut()
            missing, least, part = link.least
            digest = sha256(link.text.encode()).hexdigest()
            yield key, at, link.parts - 1, ids, None if missing else least, part, link.size, digest

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, last = [], None
        for batch in slices(batches):
            written = []
            for key, text, ids in zip(*(batch.column(name).to_pylist() for name in ("key", "text", "ids"))):
                if key != last:
                    written += close(last, chain)
                    chain, last = [], key
                at = next((i for i, link in enumerate(chain) if link.text == text), len(chain))
                if at == len(chain):
                    chain.append(_Link(text))
                link = chain[at]
                if link.ids and len(link.ids) + len(ids) > run_length:
                    part = link.parts
                    written.append((key, at, part, link.cut(), None, None, None, None))
                link.ids += ids
            yield to_batch(written)
        yield to_batch(list(close(last, chain)))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, schema.types)), schema.names)

    longs = ["keep_id", "keep_part", "group_size"]
    schema = pa.schema(
        [("key", pa.int64()), ("link", pa.int64()), ("part", pa.int64()), ("ids", pa.list_(pa.int64()))]
        + [(name, pa.int64()) for name in longs]
        + [("text_sha256", pa.string())]
    )
    return run


def index_texts(docs: DataFrame, held: int = HELD, run_length: int = RUN) -> DataFrame:
    """Write an index of the different texts of ``docs(doc_id, text)`` to shared files, and return a reader of it.

    The hash of a text is its key.  Each task owns a range of keys, dealt by the
    directory (see ``grow_directory``).  Copies are joined before they are sent
    there, so a text with many copies arrives about once from each task.

    A row has ``key``, ``link`` (texts that differ but share a key are told apart
    by their links), ``part`` and ``ids``.  The last part of a text also has
    ``keep_id``, ``keep_part`` (the part whose first id that is), ``group_size``
    and ``text_sha256``.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    bits = owners.bit_length() + 3
    prefix = F.shiftrightunsigned(F.xxhash64("text"), 64 - bits).alias("prefix")
    found = texts.groupBy(prefix).agg(F.sum(F.octet_length("text") + 8).alias("bytes")).toPandas()
    sizes = np.zeros(1 << bits)
    sizes[found["prefix"].to_numpy(np.int64)] = found["bytes"]
    joined = texts.withColumn("key", F.xxhash64("text")).mapInArrow(
        _join_copies(slot_owners(sizes, owners), held), "owner int, key long, text string, ids array<long>"
    )
    owned = joined.repartitionById(owners, F.col("owner")).sortWithinPartitions("key")
    chained = owned.mapInArrow(
        _chain_texts(run_length),
        "key long, link long, part long, ids array<long>, keep_id long, keep_part long, group_size long, text_sha256 string",
    )
    return store(chained, "text-index")


def exact_duplicates(docs: DataFrame, held: int = HELD, run_length: int = RUN) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose whole texts are equal, runs of white space counting as one space.

    Returns a row per row: ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text with single spaces).
    One row of each group is kept, also if several have its smallest id.  Null
    texts count as empty; a null id comes after all others.
    """
    index = index_texts(docs, held, run_length)
    whole = index.where("group_size is not null")
    totals = whole.where("part > 0").drop("part", "ids")
    rest = index.where("group_size is null").select("key", "link", "part", "ids").join(totals, ["key", "link"])
    rows = whole.unionByName(rest).select("*", F.posexplode("ids").alias("place", "doc_id"))
    kept = (F.col("part") == F.col("keep_part")) & (F.col("place") == 0)
    return rows.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
