"""Language identification by prediction by partial matching.

For every language a context tree counts which byte follows each context of
up to three bytes. A byte's code length comes from the longest context that
has seen it; every longer context that has not adds the cost of its escape.
The language whose frozen statistics give a text the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
LETTER = re.compile(r"[^\W\d_]")


def _grams(text: str, n: int) -> np.ndarray:
    """Every run of ``n`` bytes of a text in lower case, as one number each."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    code = data[: max(len(data) - n + 1, 0)]
    for i in range(1, n):
        code = code << np.uint32(8) | data[i : i + len(code)]
    return code


def count_grams(docs: DataFrame, text: str, lang: str, rarest: float = 1e-6) -> DataFrame:
    """How often every language's texts hold each run of four bytes: (lang, gram, n).

    Every text counts. Runs rarer than ``rarest`` of a language are left out,
    so a language keeps at most 1 / ``rarest`` of them whatever the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, group in b.groupby(lang):
                grams, n = np.unique(np.concatenate([_grams(t, ORDER + 1) for t in group[text]]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": n})

    counted = (
        docs.select(text, lang)
        .where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counted.groupBy("lang").agg((F.sum("n") * rarest).alias("least")).withColumnRenamed("lang", "of")
    return counted.join(totals, F.col("lang") == F.col("of")).where("n >= least").select("lang", "gram", "n")


@dataclass(frozen=True)
class ContextTrees:
    """The languages' context trees as tables of code lengths in bits.

    ``grams[k]`` lists the runs of k + 1 bytes that any language has seen,
    ``lengths[k]`` what their last byte costs in each language after the other
    k, and ``escapes[k]`` what it costs to leave the context that the whole run
    forms; languages that have not seen that context leave it for free.
    """

    languages: list[str]
    grams: list[np.ndarray]
    lengths: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def grow(cls, counts: pd.DataFrame) -> ContextTrees:
        """Builds the trees from the counts of the longest runs, of which shorter ones are prefixes."""
        languages = sorted(counts["lang"].unique())
        column = {name: i for i, name in enumerate(languages)}
        grams, place = np.unique(counts["gram"].to_numpy(dtype=np.int64), return_inverse=True)
        seen = np.zeros((len(grams), len(languages)))
        seen[place, counts["lang"].map(column).to_numpy(dtype=np.int64)] = counts["n"]
        levels = [(grams, seen)]
        for _ in range(ORDER):
            # A byte counts after its shorter context wherever it counts after the longer one.
            shorter, place = np.unique(grams & ((1 << 8 * (ORDER - len(levels) + 1)) - 1), return_inverse=True)
            total = np.zeros((len(shorter), len(languages)))
            np.add.at(total, place, seen)
            grams, seen = shorter, total
            levels.insert(0, (grams, seen))
        lengths, escapes = [], []
        shorter_cost = np.full((1, len(languages)), 8.0)
        for k, (grams, seen) in enumerate(levels):
            context, place = np.unique(grams >> 8, return_inverse=True)
            total, kinds = (np.zeros((len(context), len(languages))) for _ in range(2))
            np.add.at(total, place, seen)
            np.add.at(kinds, place, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                leave = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                direct = np.log2((total + kinds)[place] / seen)
            if k:
                lower = shorter_cost[np.searchsorted(levels[k - 1][0], grams & ((1 << 8 * k) - 1))]
                outer = np.zeros((len(levels[k - 1][0]), len(languages)))
                at = np.searchsorted(levels[k - 1][0], context)
                known = (at < len(outer)) & (levels[k - 1][0][np.minimum(at, len(outer) - 1)] == context)
                outer[at[known]] = leave[known]
                escapes.append(outer.astype(np.float32))
            else:
                lower = shorter_cost
                escapes.append(leave.astype(np.float32))
            shorter_cost = np.where(seen > 0, direct, leave[place] + lower)
            lengths.append(shorter_cost.astype(np.float32))
        return cls(languages, [g.astype(np.uint32) for g, _ in levels], lengths, escapes)

    def code_length(self, text: str) -> np.ndarray:
        """Bits that each language needs for a text, from its fourth byte on or, if shorter, from its last context."""
        order = min(ORDER, len(text.encode("utf-8", "replace")) - 1)
        bits, left = np.zeros(len(self.languages)), _grams(text, order + 1)
        for k in range(order, -1, -1):
            at = np.minimum(np.searchsorted(self.grams[k], left), len(self.grams[k]) - 1)
            found = self.grams[k][at] == left
            bits += self.lengths[k][at[found]].sum(axis=0, dtype=np.float64)
            left = left[~found]
            if not len(left):
                return bits
            if k:
                context = left >> np.uint32(8)
                at = np.minimum(np.searchsorted(self.grams[k - 1], context), len(self.grams[k - 1]) - 1)
                bits += self.escapes[k][at[self.grams[k - 1][at] == context]].sum(axis=0, dtype=np.float64)
                left = left & np.uint32((1 << 8 * k) - 1)
            else:
                bits += len(left) * (self.escapes[0][0] + 8.0)
        return bits

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter or a learned language."""
        if not text or not self.languages or not LETTER.search(text):
            return "und", 0.0
        bits = self.code_length(text)
        odds = np.exp2(np.maximum(bits.min() - bits, -1000))
        return self.languages[int(bits.argmin())], float(odds.max() / odds.sum())


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> ContextTrees:
    """Grows the context trees from every row of ``docs`` that has a text and a language."""
    return ContextTrees.grow(count_grams(docs, text, lang).toPandas())


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the probability of that language."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [sent.value.identify(t) for t in b[text]]
            yield pd.DataFrame({id_col: b[id_col], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return docs.select(id_col, text).mapInPandas(
        identify, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    )
