"""Toxicity scores from character n-grams weighted by naive Bayes.

The classifier sees which character n-grams a text holds. Each is scaled by
its log-count ratio, the logarithm of how much more often toxic than clean
training texts hold it, and a logistic regression over the scaled features
gives the score. N-grams are hashed into a fixed number of buckets; only those
whose counts differ by more than chance stay in the model, so a long text does
not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 21
ORDERS = range(3, 7)


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of every character n-gram of a text in lower case, with repeats."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    found, code = [], points
    for n in range(2, ORDERS.stop):
        if len(points) < n:
            break
        code = code[:-1] * np.uint64(0x100000001B3) + points[n - 1 :]
        if n in ORDERS:
            found.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """The buckets that matter, what each adds to the log odds, and the log odds of a text without any."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[self.buckets] = self.weights
        odds = np.full(len(texts), self.intercept)
        for i, text in enumerate(texts):
            buckets = ngram_buckets(text)
            odds[i] += table[np.unique(buckets[table[buckets] != 0])].sum()
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(
    features: list[np.ndarray], toxic: np.ndarray, toxic_share: float, surprise: float = 8.0, rounds: int = 200
) -> ToxicityModel:
    """Fits the classifier to texts given as their distinct buckets.

    ``toxic_share`` is the share of toxic texts outside the training sample,
    which the intercept is set for. A bucket stays in the model if its counts
    in toxic and clean texts differ by ``surprise`` standard deviations. With
    one class only, every text gets that share as its score.
    """
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    n_toxic, n = int(toxic.sum()), len(toxic)
    if not 0 < n_toxic < n:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    of_toxic, of_clean = np.zeros((2, 1 << BITS), dtype=np.float32)
    for found, label in zip(features, toxic, strict=True):
        (of_toxic if label else of_clean)[found] += 1
    rate = (of_toxic + of_clean) / n
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1 / n) * (1 / n_toxic + 1 / (n - n_toxic)))
    kept = np.flatnonzero(np.abs(of_toxic / n_toxic - of_clean / (n - n_toxic)) > surprise * spread)
    ratio = np.log((of_toxic[kept] + 1) / (n_toxic + 2)) - np.log((of_clean[kept] + 1) / (n - n_toxic + 2))
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[kept] = np.arange(len(kept))
    held = np.zeros((n, len(kept)), dtype=np.float32)
    for row, f in zip(held, features, strict=True):
        row[place[f][place[f] >= 0]] = 1
    held *= ratio.astype(np.float32)
    step = 4 / ((held**2).sum(axis=1).mean() + 1)
    weights, pace, intercept, drift = np.zeros(len(kept), dtype=np.float32), 0.0, 0.0, 0.0
    for _ in range(rounds):  # gradient descent with momentum
        off = toxic - 1 / (1 + np.exp(-np.clip(held @ weights + intercept, -50, 50)))
        pace = 0.9 * pace + step * ((off @ held) / n - 1e-4 * weights)
        drift = 0.9 * drift + off.mean()
        weights, intercept = weights + pace, intercept + drift
    intercept += np.log(share / (1 - share)) - np.log(n_toxic / (n - n_toxic))
    return ToxicityModel(kept, weights * ratio, float(intercept))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str, text: str, sample: int = 1500
) -> ToxicityModel:
    """Fits the classifier to at most ``sample`` toxic and ``sample`` clean labelled texts.

    ``labels`` has the columns ``id_col`` and toxic (1, 0 or null); of those
    rows only the ones where ``learn_from`` holds count. The sample goes by a
    hash of the id, so reruns choose the same texts. It is small enough to send
    to every executor and to fit on the driver.
    """
    usable = labels.where(learn_from & F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("labelled"), "toxic")
    share = usable.agg(F.avg("toxic")).first()[0]
    chosen = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("labelled"), "labelled").limit(sample) for t in (1, 0)]
    few = F.broadcast(chosen[0].unionAll(chosen[1]).dropDuplicates(["labelled"]))

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [np.unique(ngram_buckets(t)).astype("<u4").tobytes() for t in b[text]]
            yield pd.DataFrame({"toxic": b["toxic"], "found": found})

    rows = (
        docs.select(id_col, text)
        .join(few, F.col(id_col) == F.col("labelled"))
        .select(text, F.col("toxic").cast("int"))
        .mapInPandas(buckets, "toxic int, found binary")
        .collect()
    )
    features = [np.frombuffer(r["found"], dtype="<u4") for r in rows]
    return fit(features, np.array([r["toxic"] for r in rows]), 0.0 if share is None else share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the probability, by the model, that it is toxic.

    Null and empty texts hold no n-gram that matters and get the score of an
    unremarkable text.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({id_col: b[id_col], "score": model.scores(b[text])})

    return docs.select(id_col, text).mapInPandas(
        score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    )
