"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Byte tables that turn what separates words into spaces; all but the first lower-case A-Z.
AS_WRITTEN = bytes.maketrans(b"\t\n\v\f\r", b"     ")
NOT_SPACE = AS_WRITTEN.translate(bytes.maketrans(_UPPER, _UPPER.lower()))
LETTERS_AND_DIGITS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in NOT_SPACE)

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input moves every bit of the result."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[1]
    values = (values ^ (values >> np.uint64(29))) * _ODD[2]
    return values ^ (values >> np.uint64(32))


def release_memory() -> None:
    """Give freed memory back to the system, as a Python worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of ``text`` (or one row).

    Runs are copies, so whoever still holds one doesn't hold its whole batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start, rows = 0, batch.num_rows
        while start < rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.take(pa.array(np.arange(start, min(stop, rows))))
            start = stop
        del batch
        release_memory()


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each text starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data is not None and len(offsets) else b""
    return held, offsets - offsets[0]


def word_bounds(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts lie.

    Returns the texts' bytes mapped by ``table``, the first byte and the length
    of every word, and the index at which each text's words start.
    """
    data, offsets = text_bytes(texts)
    data = data.translate(table)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = np.frombuffer(data, np.uint8) != 32
    first = np.ones(len(data) + 1, bool)
    np.logical_not(inside[:-1], out=first[1:])
    first[offsets] = True  # words never run on into the next text
    starts = np.flatnonzero(first & inside)
    last = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:]))
    return data, starts, last + 1 - starts, np.searchsorted(starts, offsets)


def hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, the same in every process; reads eight bytes at a time."""
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) * _ODD[0]
    live, at = np.arange(len(starts)), 0
    while len(live):
        left = lengths[live] - at
        read = eights[starts[live] + at]
        short = left < 8
        read[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[live] = mix(hashes[live] ^ read)
        live, at = live[left > 8], at + 8
    return hashes


def word_hashes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in a row, and the index at which each text's words start."""
    data, starts, lengths, splits = word_bounds(texts, table)
    return hash_words(data, starts, lengths), splits
