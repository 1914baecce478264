"""Token files: each document's ids compressed on their own with a shared dictionary.

A file holds, in this order: the magic ``TOKZ0001``; the SHA-256 of the
dictionary; the documents' Zstandard frames; an index of little-endian 64-bit
integers with a row each for the documents' ids, the ends of their frames (as
offsets from the first) and their token counts; and at the very end the number
of documents, the bytes per token id and the smallest id (which stands for a
missing ``doc_id``), again 64 bits each.  ``dictionary`` lies beside the files.
A reader of one short document reads the index and that document's frame.
"""

from __future__ import annotations

import hashlib
import os
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.storage import store
from linkstats.llm.tokens import AS_WRITTEN, hash_words, slices, word_bounds

MAGIC = b"TOKZ0001"
NO_ID = np.iinfo(np.int64).min
#: The dictionary is trained on so many documents at most, and so many ids of each.
SAMPLE_DOCS, SAMPLE_IDS, DICTIONARY_BYTES = 2000, 4096, 64 << 10
#: Words whose ids a worker remembers (about 40 bytes each) before it forgets those that it met in one place only.
REMEMBERED = 1_000_000
#: Rare characters, of which the first that a tokenizer turns into a single id parts words.
MARKS = "¬¦¶§♥★|"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Distinct words go through the tokenizer once, as long as they are
    remembered; the texts' ids are then put together from the words' ids.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        marks = {x: self._tokenizer.encode(x, add_special_tokens=False).ids for x in MARKS}
        self._mark, self._mark_id = next(((x, ids[0]) for x, ids in marks.items() if len(ids) == 1), (None, -1))
        # The words' hashes in order, whether each was met again, and where its ids lie.
        self._known, self._again = np.empty(0, np.uint64), np.empty(0, bool)
        self._begins = self._counts = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; some words go in one text, with a mark after each."""
        texts = words
        if self._mark and len(words) > 1:
            after = f" {self._mark} "
            texts = [after.join([*words[i : i + 16], ""]) for i in range(0, len(words), 16)]
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        if texts is words:
            return ids, np.array([len(x) for x in found], np.int64)
        marks = np.flatnonzero(ids == self._mark_id)
        if len(marks) == len(words):
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        half = len(words) // 2  # a word has the mark itself
        parts = self._encode(words[:half]), self._encode(words[half:])
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered words in a row, and where each word's begin."""
        counts = self._counts[at]
        ends = np.append(0, np.cumsum(counts))
        places = np.repeat(self._begins[at] - ends[:-1], counts)
        places += np.arange(ends[-1])
        return self._ids[places], ends

    def _forget(self) -> None:
        """Keep the words that were met again since the last time, as far as they leave room for others."""
        keep = np.flatnonzero(self._again)[: REMEMBERED // 2]
        self._ids, ends = self._ids_of(keep)
        self._known, self._counts, self._begins = self._known[keep], self._counts[keep], ends[:-1]
        self._again = np.zeros(len(keep), bool)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = [self._encode(words[i : i + 1024]) for i in range(0, len(words), 1024)]
        found, counts = (np.concatenate(x) for x in zip(*parts))
        begins = len(self._ids) + np.cumsum(counts) - counts
        self._ids = np.concatenate([self._ids, found])
        places = self._known.searchsorted(hashes)
        self._known = np.insert(self._known, places, hashes)
        self._again = np.insert(self._again, places, False)
        self._begins = np.insert(self._begins, places, begins)
        self._counts = np.insert(self._counts, places, counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        data, starts, lengths, splits = word_bounds(texts, AS_WRITTEN)
        # Sorted hashes are found much faster among the known ones.
        codes, distinct = pd.factorize(hash_words(data, starts, lengths), sort=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        at = self._known.searchsorted(distinct)
        old = self._known.searchsorted(distinct, side="right") > at
        self._again[at[old]] = True
        new = np.flatnonzero(~old)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn(distinct[new], [data[starts[i] : starts[i] + lengths[i]].decode() for i in first[new]])
            at = self._known.searchsorted(distinct)
        ids, ends = self._ids_of(at[codes])
        return ids, ends[splits]


def _encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder, kept from task to task.

    Each task brings its own copy of this module, so a module that the worker holds keeps the encoder.
    """
    kept = sys.modules.setdefault("linkstats_kept_encoder", ModuleType("linkstats_kept_encoder"))
    if getattr(kept, "tokenizer_json", None) != tokenizer_json:
        # Tasks already keep all cores busy.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        kept.encoder, kept.tokenizer_json = WordEncoder(tokenizer_json), tokenizer_json
    return kept.encoder


def _documents(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int):
    encoder = _encoder(tokenizer_json)
    for batch in slices(batches):
        ids, splits = encoder.encode(batch.column("text"))
        for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), splits[:-1], splits[1:]):
            yield doc_id, np.append(ids[start:end], np.uint32(end_id))


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path) if ":/" in path else (LocalFileSystem(), path)


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, width: int) -> bytes:
    """Train a Zstandard dictionary on the serialized ids of a bounded sample of documents."""
    picked = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)

    def heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in _documents(batches, tokenizer_json, end_id):
            yield pa.RecordBatch.from_arrays([pa.array([ids[:SAMPLE_IDS].astype(f"<u{width}").tobytes()])], ["ids"])

    rows = docs.join(picked, "doc_id", "left_semi").mapInArrow(heads, "ids binary").limit(SAMPLE_DOCS).collect()
    samples = [bytes(row.ids) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to train on: the samples themselves serve
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write the ids to token files in order of ``doc_id``.

    Each document ends with ``end_id``.  A null text is empty; a missing id
    comes first; rows with one id all stay, one after the other.  ``path`` is a
    new folder on storage that all executors reach.  A file appears under its
    name only when it is complete, so a task that is run again changes nothing.

    Returns a row per file: ``file``, ``docs`` and ``tokens``.
    """
    tokenizer_json = Path(tokenizer_file).read_text()
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(texts, tokenizer_json, end_id, width)
    folder, root = _open(path)
    folder.create_dir(root)
    with folder.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True).compress
        fs, root = _open(path)
        name = f"part-{TaskContext.get().partitionId():06d}.tokens"
        draft = f"{root}/.{name}-{uuid.uuid4().hex}"
        index, end = [], 0
        with fs.open_output_stream(draft) as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest())
            for doc_id, ids in _documents(batches, tokenizer_json, end_id):
                frame = compress(ids.astype(f"<u{width}").tobytes())
                out.write(frame)
                end += len(frame)
                index.append((NO_ID if doc_id is None else doc_id, end, len(ids)))
            out.write(np.array(index, "<i8").reshape(-1, 3).T.tobytes())
            out.write(np.array([len(index), width, NO_ID], "<i8").tobytes())
        if index:
            fs.move(draft, f"{root}/{name}")
            row = [[name], [len(index)], [sum(n for *_, n in index)]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["file", "docs", "tokens"])
        else:
            fs.delete_file(draft)

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(ordered.mapInArrow(write, "file string, docs long, tokens long"), "token-manifest")


class TokenFile:
    """Random access to one token file."""

    def __init__(self, path: str, name: str):
        fs, root = _open(path)
        with fs.open_input_stream(f"{root}/dictionary") as source:
            dictionary = source.read()
        self._file = fs.open_input_file(f"{root}/{name}")
        head = self._file.read(len(MAGIC) + 32)
        if head != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token file, or was written with another dictionary")
        self._first, size = len(head), self._file.size()
        count, self._width, _ = np.frombuffer(self._file.read_at(24, size - 24), "<i8")
        index = self._file.read_at(int(count) * 24, size - 24 - int(count) * 24)
        self.doc_ids, self._ends, self.counts = np.frombuffer(index, "<i8").reshape(3, -1)
        self._expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the index."""
        start = int(self._ends[row - 1]) if row else 0
        frame = self._file.read_at(int(self._ends[row]) - start, self._first + start)
        return np.frombuffer(self._expand(frame), f"<u{self._width}").astype("<u4")


def read_token_digests(spark: SparkSession, path: str, manifest: DataFrame) -> DataFrame:
    """Read token files back and describe every document in them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                tokens = TokenFile(path, name)
                crc = [zlib.crc32(tokens.ids(i).tobytes()) for i in range(len(tokens.doc_ids))]
                columns = [
                    pa.array(tokens.doc_ids, mask=tokens.doc_ids == NO_ID),
                    pa.array(base + np.cumsum(tokens.counts) - tokens.counts),
                    pa.array(tokens.counts),
                    pa.array(crc, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.withColumn("base", F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens"))
    spread = files.select("file", "base").repartition(max(manifest.count(), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
