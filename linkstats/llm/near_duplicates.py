"""Near-duplicate texts: banded MinHash, odd sketches to weigh candidates, full sets to confirm them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.components import connected_components, join_labels
from linkstats.llm.groups import meetings, pairs, whole_groups
from linkstats.llm.storage import store
from linkstats.llm.tokens import NOT_SPACE, mix, slices, word_hashes

#: Two texts with similarity 0.8 miss each other in all 32 bands of 5 once in 300,000 times.
BANDS, ROWS = 32, 5
#: One-permutation samples, and bits of the parity bitmap they are folded into.
SAMPLES, BITS = 1024, 2048
MEETING = 512

_PLACES = np.random.default_rng(5).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES = np.random.default_rng(7).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's distinct runs of ``words`` words (of all its words if fewer).

    Returns the sorted hashes of all texts in a row, and where each text's begin.
    """
    hashes, splits = word_hashes(texts, NOT_SPACE)
    places = mix(_PLACES[:1] + np.arange(words, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[: len(hashes) - k] += hashes[k:] * places[k]
    counts = np.diff(splits)
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        few = hashes[splits[i] : splits[i + 1]]
        runs[splits[i]] = (few * places[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
    runs = mix(runs)
    ends = splits[:-1] + np.maximum(counts - words + 1, np.minimum(counts, 1))
    new = np.zeros(len(runs), bool)
    for start, end in zip(splits[:-1], ends):
        own = runs[start:end]
        own.sort()
        new[start:end][1:] = own[1:] != own[:-1]
        new[start:end][:1] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[splits]


def odd_sketches(shingles: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold each set's smallest hash in each of ``SAMPLES`` ranges into a bitmap of parities.

    Returns a row of 64-bit pieces and the number of samples per set.
    """
    sets = len(splits) - 1
    owner = np.repeat(np.arange(sets), np.diff(splits))
    ranges = owner * SAMPLES + (shingles >> np.uint64(54)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    owner = owner[first]
    bits = owner * BITS + (mix(shingles[first]) >> np.uint64(53)).astype(np.int64)
    odd = (np.bincount(bits, minlength=sets * BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64).reshape(sets, -1), np.bincount(owner, minlength=sets)


def may_match(n_a, n_b, samples_a, samples_b, odd, least: float) -> np.ndarray:
    """Whether pairs may reach similarity ``least``, given the bits ``odd`` in which their sketches differ.

    Sizes alone rule out some pairs for certain.  The rest pass unless the
    estimate lies more than about six standard deviations below ``least``.
    """
    differing = -BITS / 2 * np.log(np.maximum(1 - 2 * odd / BITS, 1e-9))
    shared = (samples_a + samples_b - differing) / 2
    drawn = SAMPLES * -np.expm1(-(n_a + n_b) / (1 + least) / SAMPLES)
    sized = np.minimum(n_a, n_b) >= least * np.maximum(n_a, n_b) - 1e-9
    return sized & (shared >= least * drawn - 2.5 * np.sqrt(drawn) - 1)


def band_keys(shingles: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` keys per set, each over ``ROWS`` MinHash values."""
    least = np.full((len(splits) - 1, BANDS * ROWS), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for own, start, end in zip(least, splits[:-1], splits[1:]):
        for at in range(start, end, 2048):
            np.minimum(own, np.multiply.outer(_HASHES, short[at : min(at + 2048, end)]).min(axis=1), out=own)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * _PLACES[k] + least[:, k::ROWS])
    return keys.view(np.int64)


def _signatures(words: int):
    names = ["doc_id", "text_hash", "n_shingles", "digest", "samples", "sketch", "bands"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, splits = shingle_sets(batch.column("text"), words)
            sketches, samples = odd_sketches(shingles, splits)
            sizes = np.diff(splits)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) if b > a else None for a, b in zip(splits[:-1], splits[1:])
            ]
            keys = pa.array(band_keys(shingles, splits).ravel())
            columns = [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(samples, pa.int32()),
                pa.array([row.tobytes() for row in sketches], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), keys),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _star(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """One link from each row to the first row of its group."""
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])


def _alike_by_sketch(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            n, samples = table.column("n_shingles").to_numpy(), table.column("samples").to_numpy()
            bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(n), -1)
            labels = np.arange(len(n))
            for a, b in pairs(table):
                apart = labels[a] != labels[b]
                a, b = a[apart], b[apart]
                odd = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                close = may_match(n[a], n[b], samples[a], samples[b], odd, least)
                labels = join_labels(labels, a[close], b[close])
            yield _star(table.column("doc_id").to_numpy(), labels)

    return run


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    at = np.minimum(a.searchsorted(b), len(a) - 1)
    shared = int((a[at] == b).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _alike_in_full(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            shingles, splits = shingle_sets(table.column("text").combine_chunks(), words)
            sets = np.split(shingles, splits[1:-1])
            bits, samples = odd_sketches(shingles, splits)
            n = np.diff(splits)
            found = []
            for a, b in pairs(table):
                odd = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                close = may_match(n[a], n[b], samples[a], samples[b], odd, percent / 100)
                found.append(np.stack([odd[close], a[close], b[close]]))
            labels = np.arange(len(n))
            left = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
            left = left[1:, np.argsort(left[0], kind="stable")]  # likeliest first: they settle most of the rest
            while left.shape[1]:
                now, left = left[:, :256], left[:, 256:]
                sure = np.array([_similar(sets[a], sets[b], percent) for a, b in now.T])
                labels = join_labels(labels, *now[:, sure])
                left = left[:, labels[left[0]] != labels[left[1]]]
            yield _star(table.column("doc_id").to_numpy(), labels)

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group the texts of ``docs(doc_id, text)`` that are linked by near-equal sets of shingles.

    A text's set holds its distinct runs of ``words`` words, or all its words
    if they are fewer.  Words are what white space parts, with A-Z lower-cased.
    Two texts are linked when their sets share ``percent`` % of their union (80
    or more; confirmed on the full sets), and groups are what links connect.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group), ``kept`` (whether that is
    this row's id) and ``text_hash`` (``xxhash64`` of its text).  A text that is
    null or has no words links with nothing, like a row without an id, whose
    group is null and which is kept.  Rows with one id count as one document.
    Other columns of ``docs`` are not read.

    Equal sets are one class from the start, so copies cost no comparisons.
    Classes that share a MinHash band are weighed by their odd sketches into
    rough groups; inside these, full sets confirm links until all are settled.
    """
    if percent < 80:
        raise ValueError("bands are laid out for a similarity of 80 % or more")
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, samples int, sketch binary, bands array<long>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    signed = store(hashed.mapInArrow(_signatures(words), schema), "signatures")
    known = signed.where("doc_id is not null and digest is not null")
    # One row stands for all with its set, however often it is repeated.
    head = F.min_by(F.struct("doc_id", "n_shingles", "samples", "sketch", "bands"), "doc_id").alias("head")
    heads = store(known.groupBy("digest").agg(head).select("digest", "head.*"), "heads")
    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = store(banded.groupBy("band").agg(F.count("*").alias("_n")).where("_n > 1").select("band"), "bands")
    # Stored, as the meetings below read it twice.
    met = store(banded.join(shared, "band"), "shared-bands")
    banded = met.join(heads.select("doc_id", "n_shingles", "samples", "sketch"), "doc_id")
    pair = "a long, b long"
    rough = connected_components(
        meetings(banded, "band", "doc_id", MEETING).mapInArrow(_alike_by_sketch(percent / 100), pair)
    )
    inside = texts.join(rough.withColumnRenamed("id", "doc_id"), "doc_id").distinct()
    sure = connected_components(
        meetings(inside, "component", "doc_id", MEETING).mapInArrow(_alike_in_full(words, percent), pair)
    )
    groups = heads.select("doc_id", "digest").join(sure.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest", "text_hash")
        .join(store(groups, "groups"), "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
            "text_hash",
        )
    )
