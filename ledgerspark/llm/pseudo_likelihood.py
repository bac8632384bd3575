"""Score texts by masked pseudo-likelihood.

A small network sees the two words before and the two after a place and predicts
the word between them. A text's score is the sum of the log-probabilities of all
its words. The network predicts the word's output class, and corpus counts give the
word's share of it. Common words share a class with words of like frequency, rare
ones by hash, so that a task knows every word's class without a list of all words;
their counts are joined to the texts. Vocabulary and classes grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import shingles
from ledgerspark.llm.arrow import slices
from ledgerspark.llm.tables import written

KNOWN, WIDTH = 4096, 16  # fewest words with an id of their own; numbers of an embedding
AROUND = (-2, -1, 1, 2)
STEP, RATE = 2048, 0.5
# Weights are averaged in pieces of this many numbers.
PIECE = 1 << 14


@dataclass
class Vocabulary:
    """The commonest words of a corpus have ids of their own, the others share ids by hash."""

    words: np.ndarray     # hashes, sorted
    ids: np.ndarray
    classes: np.ndarray   # by id
    share: np.ndarray     # by id: log-probability within its class; for a rare word, of one occurrence
    counts: DataFrame | None = None  # occurrences of every word

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, rare: np.ndarray) -> "Vocabulary":
        """From counts in descending order and the occurrences of all other words by shared id."""
        classes = int(np.sqrt(len(rare)))
        total = max(1, counts.sum() + rare.sum())
        common = int(np.clip(round(classes * counts.sum() / total), 1, classes - 1))
        mass = np.cumsum(counts) - counts
        own = np.append((mass * common // max(1, counts.sum())).astype(int),
                        common + np.arange(len(rare)) % (classes - common))
        inside = np.log(np.maximum(1, np.bincount(own, np.append(counts, rare), classes)))
        order = np.argsort(words)
        return cls(words[order], order, own, np.append(np.log(counts), np.zeros(len(rare))) - inside[own])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        shared = len(self.words) + hashes.view(np.int64) % (len(self.classes) - len(self.words))
        if not len(self.words):
            return shared
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ids[at], shared)


class Network:
    """Embeddings for each place around the missing word, a hidden layer and class scores."""

    def __init__(self, words: Vocabulary, weights: np.ndarray | None = None):
        rows, classes = len(words.classes) + 1, int(words.classes.max()) + 1  # the last row is the space outside a text
        shapes = [(len(AROUND), rows, WIDTH), (WIDTH, classes), (classes,)]
        if weights is None:
            rng = np.random.default_rng(5)
            weights = np.concatenate([rng.normal(0, 0.1, int(np.prod(s))) for s in shapes[:2]] + [np.zeros(classes)])
        self.weights = weights.astype(np.float32)
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        self.place, self.out, self.bias = (w.reshape(s) for w, s in zip(np.split(self.weights, cuts), shapes))

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and each class's log-probability, from ids (places, rows)."""
        hidden = np.tanh(sum(table[ids] for table, ids in zip(self.place, around)))
        scores = hidden @ self.out + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def learn(self, around: np.ndarray, classes: np.ndarray) -> None:
        """One gradient step; every embedding moves by the mean of its own gradients."""
        hidden, log = self.predict(around)
        error = np.exp(log)
        error[np.arange(len(classes)), classes] -= 1
        back = (error @ self.out.T) * (1 - hidden * hidden)
        self.out -= RATE * (hidden.T @ error) / len(classes)
        self.bias -= RATE * error.mean(axis=0)
        for table, ids in zip(self.place, around):
            order = np.argsort(ids, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
            count = np.diff(np.append(starts, len(ids)))
            table[ids[order][starts]] -= RATE * np.add.reduceat(back[order], starts) / (count + 8)[:, None]


def _places(hashes: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Every word's id and the ids around it, within its own text."""
    ids, counts = vocabulary.look_up(hashes), np.diff(at)
    first, end = np.repeat(at[:-1], counts), np.repeat(at[1:], counts)
    where = np.arange(len(ids)) + np.array(AROUND)[:, None]
    inside = (where >= first) & (where < end)
    return ids, np.where(inside, ids[np.clip(where, 0, max(0, len(ids) - 1))], len(vocabulary.classes))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, counts = np.unique(shingles.words(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Count the words of every whole text; more of them get their own id in a larger corpus."""
    counts = written(docs.select("text").mapInArrow(_count, "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = max(KNOWN, round(16 * total ** (1 / 3)))
    top = counts.orderBy(F.desc("n"), "word").limit(known).toPandas()
    words, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    rare = np.zeros(known, np.int64)
    for row in counts.groupBy(F.pmod("word", F.lit(known)).alias("id")).agg(F.sum("n").alias("n")).collect():
        rare[row["id"]] = row["n"]
    np.subtract.at(rare, words % known, n)
    return replace(Vocabulary.of(words.view(np.uint64), n, rare), counts=counts)


def _averaged(parts: DataFrame) -> DataFrame:
    """Means of the weights, piece by piece; first within groups of tasks, then over all."""
    def mean(group: pa.Table) -> pa.Table:
        n = group["n"].to_numpy().astype(float)
        weights = np.stack([np.frombuffer(w, np.float32) for w in group["weights"].to_pylist()])
        average = (n[:, None] * weights).sum(axis=0) / n.sum()
        return pa.table({"piece": group["piece"].slice(0, 1), "n": [int(n.sum())],
                         "weights": [average.astype(np.float32).tobytes()]})
    schema = "piece int, n long, weights binary"
    near = parts.groupBy("piece", F.pmod("task", F.lit(64))).applyInArrow(lambda _, t: mean(t), schema)
    return near.groupBy("piece").applyInArrow(mean, schema)


def train(docs: DataFrame, words: Vocabulary) -> Network:
    """One pass over every word of every text; each task trains a copy, the copies are averaged."""
    shared = docs.sparkSession.sparkContext.broadcast(replace(words, counts=None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(shared.value), 0
        for batch in slices(batches, "text"):
            ids, around = _places(*shingles.words(batch["text"]), shared.value)
            order = np.random.default_rng(seen).permutation(len(ids))
            for start in range(0, len(ids), STEP):
                step = order[start:start + STEP]
                network.learn(around[:, step], shared.value.classes[ids[step]])
            seen += len(ids)
        if seen:
            pieces = [network.weights[i:i + PIECE].tobytes() for i in range(0, len(network.weights), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([TaskContext.get().partitionId()] * len(pieces), pa.int32()),
                 pa.array([seen] * len(pieces)), pa.array(pieces)], ["piece", "task", "n", "weights"])

    parts = docs.select("text").mapInArrow(run, "piece int, task int, n long, weights binary")
    pieces = _averaged(parts).orderBy("piece").collect()  # one network's weights
    return Network(words, np.frombuffer(b"".join(bytes(p["weights"]) for p in pieces), np.float32) if pieces else None)


def score(docs: DataFrame, words: Vocabulary, network: Network) -> DataFrame:
    """The pseudo-likelihood of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, log_likelihood`` and ``per_word``, its mean. A missing
    text or one without words has likelihood 0 and no mean. Equal texts score alike;
    other columns are ignored. A word that the vocabulary's corpus lacks counts as
    half an occurrence.
    """
    shared = docs.sparkSession.sparkContext.broadcast((replace(words, counts=None), network.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, net = shared.value[0], Network(*shared.value)
        for batch in slices(batches, "text"):
            hashes, at = shingles.words(batch["text"])
            ids, around = _places(hashes, at, known)
            log = np.zeros(len(ids) + 1)
            for start in range(0, len(ids), STEP):
                own = ids[start:start + STEP]
                predicted = net.predict(around[:, start:start + STEP])[1]
                log[start:start + len(own)] = predicted[np.arange(len(own)), known.classes[own]] + known.share[own]
            total = np.where(np.diff(at) > 0, np.add.reduceat(log, at[:-1]), 0.0)
            rare = ids >= len(known.words)
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[at], pa.int32()),
                                            pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(at)), pa.array(total), rest],
                                             ["doc_id", "n_words", "seen", "rare"])

    scored = written(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, seen double, rare array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "class-scores")
    # Whole millionths, so that the order of adding does not show.
    part = F.round(F.log(F.coalesce("n", F.lit(0.5))) * 1_000_000).cast("long")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words.counts, "word", "left")
            .groupBy("row").agg((F.sum(part) / 1_000_000).alias("more")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("seen") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "per_word", F.try_divide("log_likelihood", "n_words"))
