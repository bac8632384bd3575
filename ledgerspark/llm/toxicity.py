"""Score texts for toxicity by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text, the other on what toxic text says more
often. Each window of a text is compressed with the ordinary dictionary and with
both; the bytes that the toxic one saves are evidence. A calibrated logistic curve
turns the savings of a text's windows into a score from 0 to 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import whole_text, written

WINDOW = 96  # bytes compressed at a time; short, so that one word shows
LEVEL = 12
GRAM = 5     # characters of a fragment whose frequency in both classes is compared
CHUNK = 1 << 20
TOXIC = 0.3  # score from which a text counts as toxic


def windows(text: str) -> Iterator[bytes]:
    """The whole text, lower-cased, in windows that end between words where they can."""
    for start in range(0, max(1, len(text)), CHUNK):
        data, i = text[start:start + CHUNK].lower().encode("utf-8", "replace"), 0
        while i < len(data) or not data:
            end = min(len(data), i + WINDOW)
            if end < len(data):
                space = data.rfind(b" ", i + WINDOW // 2, end)
                end = space if space > 0 else end
            yield data[i:end]
            i = end
            if not data:
                break


def _grams(word: str) -> list[str]:
    return [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]


def _telling(texts: pd.Series, toxic: np.ndarray) -> set[str]:
    """Fragments of words that toxic texts use at least 20 times as often as others."""
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic):
        counts[label].update({g for w in set(text.lower().split()) for g in _grams(f" {w} ")})
    rows = np.bincount(toxic, minlength=2)
    return {g for g, n in counts[1].items()
            if n >= max(3, rows[1] / 100) and n / rows[1] >= 20 * (counts[0][g] + 0.5) / rows[0]}


def _fragments(text: str, telling: set[str]) -> bytes:
    """The parts of a text's words that telling fragments cover."""
    out = []
    for word in text.lower().split():
        grams = [i for i, g in enumerate(_grams(f" {word} ")) if g in telling]
        if grams:
            out.append(f" {word} "[grams[0]:grams[-1] + GRAM])
    return " ".join(out).encode("utf-8", "replace")


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: keep all of it
        return b" ".join(samples)[-size:]


@dataclass
class Model:
    """The two dictionaries and the calibration; small enough for every task."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0, 0, 0, 0]))

    @classmethod
    def trained(cls, texts: pd.Series, toxic: np.ndarray) -> "Model":
        telling = _telling(texts, toxic)
        ordinary = [w for t in texts[toxic == 0] for w in windows(t)]
        fragments = [f for t in texts[toxic == 1] if (f := _fragments(t, telling))]
        return cls(_dictionary(1 << 14, ordinary), _dictionary(1 << 12, fragments))

    def features(self, texts: pd.Series) -> np.ndarray:
        """Largest, mean and number of savings of each text, and its length."""
        def compressor(content: bytes):
            content = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                            write_dict_id=False).compress
        # The toxic part comes first: distances to ordinary text stay the same, so only
        # its own matches change a window's length.
        plain, both = compressor(self.ordinary), compressor(self.toxic + self.ordinary)
        out = np.ones((len(texts), 5))
        for i, text in enumerate(texts):
            saved = np.fromiter((len(plain(w)) - len(both(w)) for w in windows(text)), float)
            out[i, 1:] = saved.max(), saved.mean(), np.log1p((saved >= 3).sum()), np.log1p(len(saved))
        return out

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, lightly held towards zero."""
    w, hold = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.1
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (weight * p * (1 - p))[:, None]).T @ x + hold
        w -= np.linalg.solve(slope, x.T @ (weight * (p - y)) + hold @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Model:
    """Learn from the texts of labelled documents, at most ``sample`` of each label.

    ``labels`` has one row per ``doc_id`` with ``toxic`` 0 or 1; other values, and ids
    that ``docs`` lacks, are ignored. The sample is drawn from ids alone, so only the
    chosen texts ever leave the scan. With fewer than two rows of either label the
    model scores every text close to 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    present = written(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled")
    total = {r["toxic"]: r["count"] for r in present.groupBy("toxic").count().collect()}
    if min(total.get(0, 0), total.get(1, 0)) < 2:
        return Model()
    drawn = [present.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (0, 1)]
    # At most twice ``sample`` ids, however many documents there are.
    chosen = F.broadcast(written(drawn[0].union(drawn[1]), "sample"))
    texts = written(docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id"), "sample")
    # Copies of a text teach nothing new; they only weigh more.
    both = (texts.groupBy("text", "toxic").agg(F.count("*").alias("copies"))
            .orderBy("toxic", F.xxhash64("text"), "text").toPandas())
    toxic, copies = (both[c].to_numpy().astype(int) for c in ("toxic", "copies"))
    # Calibrate on savings measured with dictionaries that have not seen the text.
    half = np.arange(len(both)) % 2
    seen = np.zeros((len(both), 5))
    for part in (0, 1):
        other = half != part
        seen[half == part] = Model.trained(both["text"][other], toxic[other]).features(both["text"][half == part])
    weight = copies * np.array([total[t] for t in toxic]) / np.bincount(toxic, copies)[toxic]
    model = Model.trained(both["text"], toxic)
    model.weights = _logistic(seen, toxic, weight)
    return model


def scored(docs: DataFrame, model: Model) -> Column:
    """The toxicity, from 0 to 1, of each whole text of ``docs``; a missing text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return toxicity(whole_text())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with :func:`scored` as ``toxicity``; an older column of that name is replaced."""
    return docs.withColumn("toxicity", scored(docs, model))
