"""Scoring text with a masked language model: how well each word fits the words on both sides of it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.storage import store
from linkstats.llm.tokens import NOT_SPACE, mix, slices, word_hashes

#: A word is predicted by a path of choices among so many branches; all words are parted into so many cells first.
BRANCHES, CELLS = 64, 4096
#: So many frequent words have a vector each as neighbours; others add up two, a pair that no other word has.
NEIGHBOURS = 4096
#: Every task knows the ranks of so many words; those of rarer ones are joined.
COMMON = 1 << 19
#: The network's weights are averaged in so many parts.
PARTS = 32
WIDTH = 32
#: How far the network looks to either side.
REACH = 2
BATCH = 4096
UNSEEN = -1

#: By number of branches: what is added to the logarithms of their weights, so that those beyond it have none.
_ABSENT = np.where(np.arange(BRANCHES) >= np.arange(BRANCHES + 1)[:, None], np.float32(-1e9), np.float32(0))


def rank_words(docs: DataFrame) -> DataFrame:
    """Count every word of the texts: ``key`` (its 64-bit hash), ``n`` and ``rank``, from 0 for the most frequent."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, counts = np.unique(word_hashes(batch.column("text"), NOT_SPACE)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counts = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    order = [F.desc("n"), F.asc("key")]
    placed = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store(placed.withColumn("place", F.monotonically_increasing_id()), "word-places")
    part = F.shiftright("place", 33).cast("int")
    sizes = {row.part: row["count"] for row in placed.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]).tolist()
    rank = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + F.get(F.lit(before), part)
    return placed.select("key", "n", rank.cast("long").alias("rank"))


def _pack(codes: np.ndarray) -> bytes:
    """Compress 32-bit numbers, most of them small: all first bytes, all second ones, and so on."""
    return pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: pa.Buffer, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def _ranked(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The texts as runs of documents, with the rank of every word; words that the corpus lacks are ``UNSEEN``.

    Tasks know the ``COMMON`` most frequent words.  Only the others are joined:
    ``codes`` has a common word's rank, or -1 - i for the run's i-th other word,
    whose rank is in ``ranks``.
    """
    known = words.where(F.col("rank") < COMMON).select("key", "rank").toArrow()
    keys, ranks = (known.column(name).to_numpy() for name in ("key", "rank"))
    order = np.argsort(keys)
    # The last entry is for searches that end beyond the others.
    known_keys, known_ranks = np.r_[keys[order], 0], np.r_[ranks[order], UNSEEN].astype(np.int32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, splits = word_hashes(batch.column("text"), NOT_SPACE)
            keys, codes = np.unique(hashes.view(np.int64), return_inverse=True)
            at = np.searchsorted(known_keys[:-1], keys)
            ranks = np.where(known_keys[at] == keys, known_ranks[at], UNSEEN)
            others = np.flatnonzero(ranks == UNSEEN)
            ranks[others] = -1 - np.arange(len(others))
            row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
            columns = [
                row(batch.column("doc_id")),
                pa.array([splits.astype(np.int64).tobytes()]),
                pa.array([_pack(ranks[codes])]),
                row(keys[others]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "splits", "codes", "keys"])

    types = "ids array<long>, splits binary, codes binary, keys array<long>"
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None)
    lists = docs.select(doc_id.cast("long").alias("doc_id"), "text").mapInArrow(run, types)
    lists = store(lists.withColumn("run", F.monotonically_increasing_id()), "word-lists")
    asked = lists.select("run", F.posexplode("keys").alias("at", "key"))
    pair = F.struct("at", F.coalesce("rank", F.lit(UNSEEN)).alias("rank"))
    rare = words.where(F.col("rank") >= COMMON).select("key", "rank")
    found = asked.join(rare, "key", "left").groupBy("run").agg(F.collect_list(pair).alias("found"))
    ranks = F.coalesce(F.sort_array("found")["rank"], F.array().cast("array<long>"))
    return lists.drop("keys").join(found, "run", "left").select("ids", "splits", "codes", ranks.alias("ranks"))


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The ids of each run's documents, the ranks of all its words, and where each document's words start."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, splits, codes, others = (batch.column(name)[i] for name in ("ids", "splits", "codes", "ranks"))
            splits = np.frombuffer(splits.as_buffer(), np.int64)
            ranks = _unpack(codes.as_buffer(), int(splits[-1])).astype(np.int64)
            rare = np.flatnonzero(ranks < 0)
            ranks[rare] = others.values.to_numpy(zero_copy_only=False)[-1 - ranks[rare]]
            yield ids.values, ranks, splits


def _subtract(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Subtract each value from its row, where rows repeat."""
    # Numbers one by one are much faster here than rows.
    places = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.subtract.at(table.reshape(-1), places.ravel(), values.ravel())


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by 128 rows: larger products wake threads that cost more than they save."""
    out = np.empty((len(a), b.shape[1]), np.float32)
    for at in range(0, len(a), 128):
        np.matmul(a[at : at + 128], b, out=out[at : at + 128])
    return out


@dataclass
class Network:
    """Predicts a word from its neighbours, by choices that lead from all words down to the one.

    Words in order of frequency are cut into cells of about equal weight.  Two
    choices lead to the cell, and more to the word in it, as many as it takes.
    """

    starts: np.ndarray  # first rank of each cell, and the number of words
    base: int  # of the two digits that stand for a rare neighbour
    unseen: float  # probability of a word that the corpus lacks
    weights: list[np.ndarray]

    @classmethod
    def start(cls, runs: list[tuple[int, int]]) -> Network:
        """Begin with the words' frequencies; ``runs`` has how many words occur ``n`` times, for each ``n``."""
        n, many = np.array(sorted(runs, reverse=True), np.int64).reshape(-1, 2).T
        ranks, weight = np.r_[0, np.cumsum(many)], np.r_[0, np.cumsum(n * many)]
        cuts = np.interp(np.arange(CELLS) / CELLS * weight[-1], weight, ranks)
        starts = np.unique(np.r_[np.floor(cuts).astype(np.int64), max(ranks[-1], 1)])
        cells = np.zeros(BRANCHES * BRANCHES)
        cells[: len(starts) - 1] = np.diff(np.interp(starts, ranks, weight))
        cells = cells.reshape(BRANCHES, BRANCHES)
        base = max(NEIGHBOURS, int(np.ceil(np.sqrt(ranks[-1]))))
        rng = np.random.default_rng(11)
        shapes = [(2 * REACH, NEIGHBOURS + 2 * base + 3, WIDTH), (1 + BRANCHES + CELLS, WIDTH), (BRANCHES + 1, WIDTH)]
        weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in [*shapes, (3, WIDTH, BRANCHES)]]
        weights[0][:, -1] = weights[2][-1] = 0
        bias = np.zeros((1 + BRANCHES + CELLS, BRANCHES), np.float32)
        bias[0], bias[1 : 1 + BRANCHES] = np.log(cells.sum(axis=1) + 1e-3), np.log(cells + 1e-3)
        once = int(many[n == 1].sum())
        return cls(starts, base, (once + 1) / (weight[-1] + 2), [*weights, bias])

    def contexts(self, ranks: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """The neighbours of every word: two rows for each place, with a mark beyond a text's ends."""
        owner = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
        unseen, end, none = (NEIGHBOURS + 2 * self.base + i for i in range(3))
        rare = ranks >= NEIGHBOURS
        high = np.where(rare, NEIGHBOURS + ranks // self.base, np.where(ranks == UNSEEN, unseen, ranks))
        rows = np.stack([high, np.where(rare, NEIGHBOURS + self.base + ranks % self.base, none)], axis=1)
        out = np.full((len(ranks), 2 * REACH, 2), [end, none])
        for k in range(1, REACH + 1):
            same = owner[k:] == owner[:-k]
            out[k:, k - 1][same] = rows[:-k][same]
            out[:-k, REACH + k - 1][same] = rows[k:][same]
        return out

    def choices(self, ranks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The choices that lead to each word.

        Yields the level, which words have the choice, its node, the branch
        taken before it within the cell, the branch taken, and how many there are.
        """
        cell = np.searchsorted(self.starts, ranks, side="right") - 1
        every, cells = np.arange(len(ranks)), len(self.starts) - 1
        top, none = cell // BRANCHES, np.full(len(ranks), BRANCHES)
        yield 0, every, np.zeros_like(top), none, top, np.full(len(ranks), -(-cells // BRANCHES))
        yield 1, every, 1 + top, none, cell % BRANCHES, np.minimum(BRANCHES, cells - top * BRANCHES)
        at, size = ranks - self.starts[cell], np.diff(self.starts)[cell]
        unit = 1
        while len(every := np.flatnonzero(size > unit)):
            i, n = at[every], size[every]
            above = i // (unit * BRANCHES)
            count = -(-(np.minimum(n, (above + 1) * unit * BRANCHES) - above * unit * BRANCHES) // unit)
            before = np.where(n > unit * BRANCHES, above % BRANCHES, BRANCHES)
            yield 2, every, 1 + BRANCHES + cell[every], before, i // unit % BRANCHES, count
            unit *= BRANCHES

    def _near(self, context: np.ndarray) -> np.ndarray:
        words, total = self.weights[0], np.zeros((len(context), WIDTH), np.float32)
        for k in range(2 * REACH):
            total += words[k].take(context[:, k, 0], axis=0)
            rare = np.flatnonzero(context[:, k, 1] != words.shape[1] - 1)
            total[rare] += words[k].take(context[rare, k, 1], axis=0)
        return total

    def _weigh(self, near, level, nodes, before, count) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The hidden layer, the logarithm of each branch's weight, the weights, and their sums."""
        _, node, digit, out, bias = self.weights
        hidden = near + (node.take(nodes, axis=0) if level else node[0])
        if level == 2:
            deep = np.flatnonzero(before != BRANCHES)
            hidden[deep] += digit[before[deep]]
        np.tanh(hidden, out=hidden)
        logits = _times(hidden, out[level])
        logits += bias.take(nodes, axis=0) if level else bias[0]
        if count.min(initial=BRANCHES) < BRANCHES:
            logits += _ABSENT.take(count, axis=0)
        weights = np.exp(logits)
        sums = weights.sum(axis=1)
        if not (sums.min(initial=1) > 1e-30 and sums.max(initial=1) < 1e30):
            logits -= logits.max(axis=1, keepdims=True)
            weights = np.exp(logits)
            sums = weights.sum(axis=1)
        return hidden, logits, weights, sums

    def _choose(self, near, level, nodes, before, count) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the log-probability of each branch."""
        hidden, logits, _, sums = self._weigh(near, level, nodes, before, count)
        return hidden, logits - np.log(sums)[:, None]

    def learn(self, context: np.ndarray, ranks: np.ndarray, rate: float) -> None:
        words, node, digit, out, bias = self.weights
        near, total = self._near(context), np.zeros((len(ranks), WIDTH), np.float32)
        step = np.float32(rate / len(ranks))
        for level, which, nodes, before, taken, count in self.choices(ranks):
            hidden, _, error, sums = self._weigh(near[which], level, nodes, before, count)
            error *= (step / sums)[:, None]
            error[np.arange(len(taken)), taken] -= step
            back = _times(error, out[level].T)
            back *= 1 - hidden * hidden
            total[which] += back
            for at in range(0, len(error), 128):
                out[level] -= hidden[at : at + 128].T @ error[at : at + 128]
            if level == 0:
                bias[0] -= error.sum(axis=0)
                node[0] -= back.sum(axis=0)
                continue
            _subtract(bias, nodes, error)
            _subtract(node, nodes, back)
            if len(deep := np.flatnonzero(before != BRANCHES)):
                _subtract(digit, before[deep], back[deep])
        for k in range(2 * REACH):
            _subtract(words[k], context[:, k, 0], total)
            rare = np.flatnonzero(context[:, k, 1] != words.shape[1] - 1)
            if len(rare):
                _subtract(words[k], context[rare, k, 1], total[rare])

    def word_logs(self, ranks: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """The log-probability of every word given its neighbours."""
        context = self.contexts(ranks, splits)
        logs = np.full(len(ranks), np.log(self.unseen))
        seen = np.flatnonzero(ranks != UNSEEN)
        for start in range(0, len(seen), BATCH):
            own = seen[start : start + BATCH]
            near, total = self._near(context[own]), np.full(len(own), np.log1p(-self.unseen))
            for level, which, nodes, before, taken, count in self.choices(ranks[own]):
                total[which] += self._choose(near[which], level, nodes, before, count)[1][np.arange(len(taken)), taken]
            logs[own] = total
        return logs


@dataclass
class MaskedModel:
    words: DataFrame  # see rank_words
    network: Network
    docs: DataFrame  # that it learned from
    ranked: DataFrame  # the same with their words' ranks, stored


def hidden_places(count: int, number: int, rounds: int) -> np.ndarray:
    """Which of ``count`` words are predicted in a round: all rounds together take each word once."""
    return np.flatnonzero(mix(np.arange(count, dtype=np.uint64)) % np.uint64(rounds) == number)


def learn_model(docs: DataFrame, rounds: int = 2, rate: float = 2.0) -> MaskedModel:
    """Train on every word of ``docs``: each is hidden and predicted in one of the rounds.

    In each round every partition trains a copy of the network on its own words,
    and the copies are averaged by their numbers of words.  Each part of the
    weights is averaged on its own, so the driver gets a single network.
    """
    words = rank_words(docs)
    runs = [(row.n, row["count"]) for row in words.groupBy("n").count().collect()]
    network = Network.start(runs)
    ranked = store(_ranked(docs, words), "ranked-words")
    shapes = [w.shape for w in network.weights]

    for number in range(rounds):

        def train(batches: Iterable[pa.RecordBatch], network=network, number=number) -> Iterator[pa.RecordBatch]:
            network = replace(network, weights=[w.copy() for w in network.weights])
            seen = 0
            for _, ranks, splits in _runs(batches):
                hidden = hidden_places(len(ranks), number, rounds)
                context = network.contexts(ranks, splits)
                for at in range(0, len(hidden), 512):
                    own = hidden[at : at + 512]
                    network.learn(context[own], ranks[own], rate / (1 + number))
                seen += len(hidden)
            if seen:
                parts = np.array_split(np.concatenate([w.ravel() for w in network.weights]), PARTS)
                columns = [np.arange(PARTS), np.full(PARTS, seen), [part.tobytes() for part in parts]]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["part", "n", "weights"])

        def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, totals = Counter(), {}
            for batch in batches:
                for part, n, weights in zip(*(batch.column(name) for name in ("part", "n", "weights"))):
                    part, n = part.as_py(), n.as_py()
                    seen[part] += n
                    totals[part] = totals.get(part, 0) + np.frombuffer(weights.as_buffer(), np.float32) * np.float64(n)
            for part, total in totals.items():
                mean = (total / seen[part]).astype(np.float32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([mean])], ["part", "weights"])

        copies = ranked.mapInArrow(train, "part long, n long, weights binary").repartition(PARTS, "part")
        means = sorted(copies.mapInArrow(average, "part long, weights binary").collect())
        if means:
            mean = np.concatenate([np.frombuffer(row["weights"], np.float32) for row in means])
            parts = np.split(mean, np.cumsum([np.prod(s) for s in shapes])[:-1])
            network = replace(network, weights=[part.reshape(shape) for part, shape in zip(parts, shapes)])
    return MaskedModel(words, network, docs, ranked)


def score_texts(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score every whole text by its pseudo-likelihood under the model.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (summed over the words,
    each given its neighbours) and ``per_word``, its mean; null where a text is
    null or has no words.
    """
    network = model.network

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, ranks, splits in _runs(batches):
            counts = np.diff(splits)
            total = np.diff(np.cumsum(np.r_[0, network.word_logs(ranks, splits)])[splits])
            columns = [ids, pa.array(counts), pa.array(total), pa.array(total / np.maximum(counts, 1), mask=counts == 0)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_likelihood", "per_word"])

    ranked = model.ranked if docs is model.docs else _ranked(docs, model.words)
    return ranked.mapInArrow(run, "doc_id long, n_words long, log_likelihood double, per_word double")
