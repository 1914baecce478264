"""Near duplicates and passages against brute force."""

import re

import numpy as np

from linkstats.llm.near_duplicates import near_duplicates
from linkstats.llm.phrases import passage_overlap
from linkstats.llm.vectors import close_pairs, near_vectors


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_brute_force(docs, no_docs, rows):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    alike = lambda a, b: a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0
    links = {(a, b) for a in sets for b in sets if alike(a, b)}
    group = smallest_reachable(sorted(sets), lambda a, b: (a, b) in links)
    found = near_duplicates(docs, percent=85).collect()
    assert len(found) == len(rows) and links
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert tuple(row)[1:4] == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    assert near_duplicates(no_docs).count() == 0


def test_passages_match_brute_force(spark, docs, no_docs, rows):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    long = split(rows[25][1])
    items = {"1": " ".join(long[40:65]), "2": "TWO, words", "3": None, "4": "", "5": " ".join(long[3:12]) + " nowhere"}
    table = spark.createDataFrame([(int(k), v, "x") for k, v in items.items()], "item_id long, text string, n string")
    found = {row.doc_id: row for row in passage_overlap(docs, table).collect()}
    for doc_id, text, *_ in rows:
        own, hit, names = split(text), set(), set()
        for name, item in items.items():
            item = split(item)
            length = min(10, len(item))
            windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if item else set()
            for i in range(len(own) - length + 1):
                if tuple(own[i : i + length]) in windows:
                    hit.update(range(i, i + length))
                    names.add(name)
        assert tuple(found[doc_id])[1:] == (len(own), len(hit), sorted(names), bool(hit))
    assert found[25].n_hit == 25 and found[37].contaminated
    assert passage_overlap(no_docs, table).count() == 0
    assert not any(row.contaminated for row in passage_overlap(docs, table.limit(0)).collect())


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12, 16))
    x = np.concatenate([x, x[:6] + rng.normal(size=(6, 16)) * 0.2, x[:1] * 5])
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame([*rows, (None, rows[0][1], "x")], "vec_id long, embedding array<double>, n string")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = smallest_reachable(range(len(x)), lambda a, b: linked[a, b])
    found = {row.vec_id: row for row in near_vectors(table).collect()}
    assert linked.any() and len(found) == len(rows) + 1
    for i in range(len(x)):
        assert tuple(found[i])[1:] == (linked[i].sum(), group[i], group[i] == i)
    for i in range(len(odd)):
        assert tuple(found[100 + i])[1:] == (0, 100 + i, True)
    assert near_vectors(table.limit(0)).count() == 0


def test_few_pairs_keep_to_the_share_of_a_block():
    x = np.random.default_rng(2).normal(size=(3000, 64))
    x = np.concatenate([x, x[:50] + 0.01]) / 8
    block = x[:, :16]
    found = np.concatenate([np.column_stack(pair) for pair in close_pairs(block, np.arange(len(x)), 0.025)])
    gaps = ((block[:200, None] - block) ** 2).sum(axis=2)
    assert {tuple(pair) for pair in found if pair[0] < 200} == {*zip(*np.nonzero(gaps <= 0.025))}
    assert len(x) + 100 <= len(found) < len(x) + 200


def test_vectors_at_the_threshold_are_linked(spark):
    # The first two have a cosine of exactly 0.5.
    rows = [(1, [1.0, 1.0, 1.0, 1.0]), (2, [1.0, 1.0, 1.0, -1.0]), (3, [1.0, -1.0, -1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {row.vec_id: tuple(row)[1:] for row in near_vectors(table, least=0.5).collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True)}
