"""Mixing sources to target weights with balanced sampling.

Every source gets a target number of words. A document is taken a whole
number of times plus, with the fraction that remains, once more. The cube
method turns those fractions into yes or no: it moves three documents'
fractions at a time along the direction that changes neither the number of
documents nor the number of words taken, until one of them reaches 0 or 1. The
expected number of copies stays what it was, and both totals stay put. Chunks
of a source settle independently; their few open documents meet again in the
next level, and only a small landing problem is left for the whole source.
"""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.llm.text import words
from roadsight.session import cut_lineage

CLOSE = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together
    they get ``share`` of all words by weight; a source stops at ``most`` times
    its size and leaves the rest to the others by weight. With the sources
    sorted by how soon they stop, the level at which the others share is the
    highest of the levels that result when the first few sources have stopped.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    by_stop = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    stopped = F.coalesce(F.sum("source_size").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    sharing = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighted.withColumn("level", (share * F.sum("source_size").over(everything) - stopped) / sharing)
    target = F.least(most * F.col("source_size"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def flight(chances: list[float], sizes: list[int], open_at_most: int, seed: int) -> list[float]:
    """Moves fractions to 0 or 1 until at most ``open_at_most`` (2 or more) are open.

    Each step changes three fractions by a multiple of a vector that is
    orthogonal to both (1, 1, 1) and their sizes, as far as one way or the
    other goes; chance decides the way so that each fraction keeps its mean.
    """
    chances, rng = list(chances), random.Random(seed)
    waiting = [i for i, p in enumerate(chances) if CLOSE < p < 1 - CLOSE][::-1]
    left, moving = len(waiting), []
    while left > open_at_most:
        while len(moving) < 3:
            moving.append(waiting.pop())
        a, b, c = (sizes[i] for i in moving)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - chances[i]) / u if u > 0 else chances[i] / -u for i, u in zip(moving, way, strict=True) if u)
        down = min(chances[i] / u if u > 0 else (1 - chances[i]) / -u for i, u in zip(moving, way, strict=True) if u)
        step = up if rng.random() * (up + down) < down else -down
        for i, u in zip(moving, way, strict=True):
            chances[i] += step * u
        moving = [i for i in moving if CLOSE < chances[i] < 1 - CLOSE]
        left = len(waiting) + len(moving)
    return [float(round(p)) if p <= CLOSE or p >= 1 - CLOSE else p for p in chances]


def land(before: list[float], chances: list[float], sizes: list[int]) -> list[float]:
    """Settles the last few fractions and evens out what they leave over.

    Of all yes-or-no choices, the one whose words come closest to the
    expected total wins. If a long document still leaves a gap, documents that
    had a fraction ``before`` change sides one by one while that narrows it.
    """
    size, chosen = np.array(sizes, dtype=float), np.array(chances)
    last = np.flatnonzero((chosen > 0) & (chosen < 1))
    choices = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
    words_off = np.abs(choices @ size[last] - chosen[last] @ size[last])
    docs_off = np.abs(choices.sum(axis=1) - chosen[last].sum())
    chosen[last] = choices[np.lexsort((docs_off, words_off))[0]]
    free = np.array([CLOSE < p < 1 - CLOSE for p in before])
    while free.any():
        gap = (np.array(before) - chosen) @ size
        after = np.where(free, np.abs(gap - size * (1 - 2 * chosen)), np.inf)
        if after.min() > abs(gap) - 0.5:
            break
        chosen[after.argmin()] = 1 - chosen[after.argmin()]
    return chosen.tolist()


def _settle(rows: DataFrame, final: bool, landing: int = 12) -> DataFrame:
    """Runs the flight, and at last the landing, in every (source, chunk) of ``rows``."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "order"], ascending=[False, True], kind="stable")
        sizes, key = group["size"].tolist(), f"{group['source'].iloc[0]}/{group['chunk'].iloc[0]}"
        before = group["chance"].tolist()
        chances = flight(before, sizes, landing if final else 2, zlib.crc32(key.encode()))
        return group.assign(chance=land(before, chances, sizes) if final else chances)

    return rows.groupBy("source", "chunk").applyInPandas(settle, rows.schema)


def settle_fractions(rows: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """Turns every ``chance`` of (row, source, size, chance, order) into 0 or 1, balanced within each source.

    A chunk is about ``chunk_rows`` rows whatever the source's size; the
    number of levels grows with the logarithm of the largest source.
    """
    per_source = rows.groupBy("source").agg(F.ceil(F.count("*") / chunk_rows).alias("chunks"))
    spread = (
        rows.withColumnRenamed("source", "s")
        .join(per_source, F.col("s").eqNullSafe(F.col("source")))
        .select("row", "source", "size", "chance", "order", F.pmod("order", "chunks").alias("chunk"))
    )
    chunks = per_source.agg(F.max("chunks")).first()[0] or 1
    settled = None
    while chunks > 1:
        level = cut_lineage(_settle(spread, final=False))
        done = level.where(F.col("chance").isin(0.0, 1.0))
        settled = done if settled is None else settled.unionAll(done)
        spread = level.where(~F.col("chance").isin(0.0, 1.0)).withColumn("chunk", F.floor(F.col("chunk") / (chunk_rows // 2)))
        chunks = math.ceil(chunks / (chunk_rows // 2))
    last = _settle(spread.withColumn("chunk", F.lit(0).cast("long")), final=True)
    return (last if settled is None else settled.unionAll(last)).select("row", "chance")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    order_by: str | None = None,
) -> DataFrame:
    """How often to take each document so that every source comes near its target number of words.

    One row per document: id, source, size in words, source_size, target and
    copies, which is 0, 1 or up to ``most``. A null text has no words; null
    sources form one source. Ids may be null or repeat; every row counts.
    Chance goes by a hash of ``order_by``, by default the id, and the size, so
    results depend on the rows alone, not on their order or partitions.
    """
    measured = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"),
            F.col(order_by or id_col).alias("order_by"), F.monotonically_increasing_id().alias("row"),
        )
    )
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = cut_lineage(targets.withColumnRenamed("source", "of_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + CLOSE)
    planned = measured.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "id", "row", "order_by", "source", "size", "source_size", "target", whole.alias("whole"), F.greatest(rate - whole, F.lit(0.0)).alias("chance")
    )
    order = F.xxhash64("order_by", "size").alias("order")
    once_more = settle_fractions(planned.select("row", "source", "size", "chance", order)).withColumnRenamed("row", "settled")
    copies: Column = (F.col("whole") + F.col("chance")).cast("long")
    return planned.drop("chance").join(once_more, F.col("row") == F.col("settled")).select(
        F.col("id").alias(id_col), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies")
    )
