"""Exact copies, vector codes and moved middles, each against a plain calculation."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from linkstats.llm.exact_duplicates import _chain_texts, exact_duplicates, grow_directory, slot_owners
from linkstats.llm.infilling import UnitList, fill_in_middle, restored_text
from linkstats.llm.vector_codes import compress_vectors, nearest_entries, sorted_parts


@pytest.mark.parametrize("limits", [{}, {"held": 500, "run_length": 2}])
def test_exact_duplicates_match_brute_force(spark, docs, no_docs, rows, limits):
    # Copies with other white space, one of them many times over, under ids out of order.
    more = [(1000 - i, " a\t\tb\n" if i % 2 else " a b ", None, None, None, None, i) for i in range(300)]
    table = docs.unionByName(spark.createDataFrame(more, docs.schema)).repartition(7)
    groups = defaultdict(list)
    for doc_id, text, *_ in [*rows, *more]:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = defaultdict(list)
    for text, ids in groups.items():
        least = min((i for i in ids if i is not None), default=None)
        for doc_id in ids:
            expected[doc_id].append((least, len(ids), sha256(text.encode()).hexdigest()))
    found, kept = defaultdict(list), defaultdict(list)
    for row in exact_duplicates(table, **limits).collect():
        found[row.doc_id].append((row.keep_id, row.group_size, row.text_sha256))
        if row.kept:
            kept[row.text_sha256].append((row.doc_id, row.keep_id))
    assert {k: sorted(v, key=str) for k, v in found.items()} == {k: sorted(v, key=str) for k, v in expected.items()}
    assert len(kept) == len(groups) and all(len(v) == 1 and v[0][0] == v[0][1] for v in kept.values())
    assert exact_duplicates(no_docs).count() == 0


def test_texts_with_one_key_are_compared_in_full():
    given = pa.RecordBatch.from_pydict({"key": [7, 7, 7, 9], "text": ["a", "b", "a", "a"], "ids": [[4], [2, None], [3], [1]]})
    found = [row for batch in _chain_texts(10)([given]) for row in batch.to_pylist()]
    assert [(row["key"], row["link"], row["ids"], row["keep_id"]) for row in found] == [
        (7, 0, [3, 4], 3), (7, 1, [2, None], 2), (9, 0, [1], 1)]


def test_directory_splits_only_overfull_buckets():
    sizes = np.array([1, 1, 1, 1, 9, 1, 1, 1])
    assert grow_directory(sizes, 100).tolist() == [0]
    assert grow_directory(sizes, 8).tolist() == [0, 0, 0, 0, 1, 2, 3, 3]  # one prefix alone is never split
    assert grow_directory(np.zeros(4), 0).tolist() == [0]
    owners = slot_owners(np.full(64, 10), 4)
    assert (np.diff(owners) >= 0).all() and len(set(np.bincount(owners))) == 1
    assert slot_owners(np.zeros(8), 3).tolist() == [0]


def plain_codes(vectors, parts, entries, rounds):
    """Every part against every entry."""
    cut = np.floor(np.array([v for _, v, _ in vectors]) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()
    for turn in range(rounds + 1):
        apart = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=1)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books)):
                    if (codes[:, p] == e).any():
                        books[e, p] = np.floor(cut[codes[:, p] == e, p].mean(axis=0))
    return codes, apart.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(300, 12)) / 4, 2).astype(np.float32)
    x[50:90] = x[5]
    vectors = [(i, [float(c) for c in v], [None, 1, 2][i % 3]) for i, v in enumerate(x)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 8]
    table = spark.createDataFrame(
        [(*row, 0, "x") for row in vectors + [(1000 + i, v, 1) for i, v in enumerate(odd)]],
        "vec_id long, embedding array<float>, label int, error int, cells string",
    ).repartition(4)
    codes, errors, books = plain_codes(vectors, parts=4, entries=20, rounds=2)
    coded, found_books = compress_vectors(table, parts=4, entries=20, rounds=2)
    found = {row.vec_id: row for row in coded.collect()}
    assert found_books.tolist() == books.tolist() and len(found) == len(vectors)
    labels = np.array([-1 if label is None else label for *_, label in vectors])
    for i in range(len(vectors)):
        assert list(found[i].code) == codes[i].tolist() and found[i].error == errors[i]
        assert found[i].label_error == errors[labels == labels[i]].sum()
    few, _ = compress_vectors(table.where("vec_id < 3"), parts=4, entries=20)
    assert [row.error for row in few.collect()] == [0, 0, 0]
    assert compress_vectors(table.limit(0), parts=4)[0].count() == 0


def test_trie_takes_the_first_of_equally_near_entries():
    parts = np.array([[0, 0], [2, 1], [0, 0], [0, 2]])
    leaves, counts, places = sorted_parts(parts)
    assert leaves[places].tolist() == parts.tolist() and counts.tolist() == [2, 1, 1]
    found, distances = nearest_entries(leaves, np.array([[0, 1], [0, 1], [2, 1]]))
    assert found.tolist() == [0, 0, 2] and distances.tolist() == [1, 1, 0]


def plain_move(doc_id, text):
    h = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    return (n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else (n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_moved_middles_match_plain_slices(spark, docs, no_docs, rows):
    more = [(100 + i, text, None, None, None, None, 0) for i, text in enumerate(["a<M>b", "<<P", "S><", "😀é́\r\n", ">", "\\E|"] * 9)]
    moved = fill_in_middle(docs.unionByName(spark.createDataFrame(more, docs.schema)))
    found = moved.withColumn("restored", restored_text("output", "form")).collect()
    expected = sorted(((i, *plain_move(i, text or ""), text or "") for i, text, *_ in [*rows, *more]), key=str)
    assert sorted(map(tuple, found), key=str) == expected
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


def test_cuts_between_words(docs):
    words = re.compile(r"\S+")
    text = " ".join("x" * (i % 7 + 1) for i in range(5000))
    ends = [found.start() for found in words.finditer(text)] + [len(text)]
    units = UnitList("  " + text, words)
    assert len(units) == 5000 and [units.place(i) for i in range(5001)] == [0, *(end + 2 for end in ends[1:])]
    assert len(UnitList("", words)) == 0 and len(UnitList(" ", words)) == 1 and UnitList("").place(0) == 0
    for row in fill_in_middle(docs, unit=r"\S+", percent=100).where("form = 'psm'").collect():
        assert re.search(r"(^<P>|\s)<S>", row.output)  # the prefix ends before a word
