"""Exact top-k inner-product search by histogram selection.

Every query is scored against every vector, block by block. Instead of moving
scores, each block reports a histogram of them. The summed histograms show in
which bin a query's k-th best score lies; the next round divides that bin,
until it is a single whole number. A last pass picks the vectors that reach it
and breaks ties by id. Queries and vectors are both split into blocks, so
neither has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.session import cut_lineage

BIN_BITS = 9
QUERIES_AT_ONCE = 256
QUERIES_A_PART = 1 << 16


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for vectors with a missing or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _at_least(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a number that at least ``k`` of its scores reach, from the highest of every few columns."""
    width = scores.shape[1] // (4 * k)
    if width < 2:
        return np.full(len(scores), -np.inf, dtype=scores.dtype)
    highest = scores[:, : 4 * k * width].reshape(len(scores), 4 * k, width).max(axis=2)
    return np.partition(highest, -k, axis=1)[:, -k]


def _score(queries: DataFrame, vectors: DataFrame, blocks: int, parts: int, number: str, report: Callable, schema: str) -> DataFrame:
    """Scores all queries against all vectors and returns the columns that ``report`` makes of the scores.

    The vectors are dealt over ``blocks``, the queries over ``parts``; each
    block meets each part once, so no task holds more than one of both.
    ``queries`` says where each k-th score lies: from ``low``, with ``sought``
    scores still to be found. ``report`` gets the scores (one row a query),
    the vectors' ids in ascending order and the queries' ids, lows and numbers
    sought.
    """

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, every)
        return placed.repartition(blocks * parts, "block", "part").groupBy("block", "part")

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().astype(number).reshape(len(table), -1)

    def score(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [report(np.zeros((0, 0)), *[np.zeros(0, dtype=np.int64)] * 4)]
        if len(asking) and len(held):
            held = held.sort_by("id")
            ids, against = held["id"].to_numpy(), matrix(held).T
            for at in range(0, len(asking), QUERIES_AT_ONCE):
                some = asking.slice(at, QUERIES_AT_ONCE)
                q_ids, lows, sought = (some[c].to_numpy() for c in ("id", "low", "sought"))
                scores = matrix(some) @ against
                own = np.searchsorted(ids, q_ids), np.searchsorted(ids, q_ids, "right")
                for q, (first, last) in enumerate(zip(*own, strict=True)):
                    scores[q, first:last] = -np.inf
                found.append(report(scores, ids, q_ids, lows, sought))
        return pa.table({name: np.concatenate([f[name] for f in found]).astype(np.int64) for name in found[0]})

    return dealt(queries, "part", parts, "block", blocks).cogroup(dealt(vectors, "block", blocks, "part", parts)).applyInArrow(score, schema)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector: str = "embedding", block: int = 8192
) -> DataFrame:
    """Each query's ``k`` highest inner products with all vectors but itself, ties to the smaller id.

    Returns query_id, rank from 1, the vector's id and score. Components are
    turned into whole numbers first. Null vectors and those with a null or
    non-finite component take no part, nor do vectors of another length than
    most. ``id_col`` must be unique; ``is_query`` is a condition on the columns
    of ``vectors``.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("vector"), is_query.alias("asks")
    ).where("vector is not null and size(vector) > 0")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score long")
    usable = usable.where(F.size("vector") == lengths[0]["n"])
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    rows, asked, most = usable.agg(F.count("*"), F.count_if("asks"), F.max(squares)).first()
    bits = BIN_BITS * -(-(2 * most + 1).bit_length() // BIN_BITS)
    # No component and no part of a score is beyond the longest vector's length and its square.
    stored = "short" if most < 1 << 30 else "int" if most < 1 << 62 else "long"
    number = "f4" if most < 1 << 24 else "f8"  # whole numbers below 2 ** 24 and 2 ** 53 stay exact
    usable = cut_lineage(usable.withColumn("vector", F.col("vector").cast(f"array<{stored}>")))
    # Renamed, so that Spark can tell the two sides of the search apart.
    queries = usable.where("asks").toDF("id", "vector", "asks").select("id", "vector")
    sizes = (-(-rows // block), max(1, -(-asked // QUERIES_A_PART)), number)
    # No score is beyond the longest vector's inner product with itself.
    state = queries.select("id", F.lit(-most).cast("long").alias("low"), F.lit(k).cast("long").alias("sought"))

    def scored(state: DataFrame, report: Callable, schema: str) -> DataFrame:
        return _score(queries.join(state, "id"), usable.select("id", "vector"), *sizes, report, schema)

    for shift in range(bits - BIN_BITS, -1, -BIN_BITS):

        def histogram(scores, ids, q_ids, lows, sought, shift=shift) -> dict[str, np.ndarray]:
            # What k scores of this block exceed cannot be among the k best.
            q, at = np.nonzero(scores >= np.maximum(_at_least(scores, k), lows)[:, None])
            bins = (scores[q, at].astype(np.int64) - lows[q]) >> shift
            q, bins = q[bins < 1 << BIN_BITS], bins[bins < 1 << BIN_BITS]
            counts = np.bincount((q << BIN_BITS) + bins, minlength=len(q_ids) << BIN_BITS).reshape(len(q_ids), 1 << BIN_BITS)
            better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            # Below a bin with which this block alone has enough scores, no bin can hold the k-th.
            q, at = np.nonzero((counts > 0) & (better < sought[:, None]))
            return {"id": q_ids[q], "bin": at, "n": counts[q, at], "low": lows[q], "sought": sought[q]}

        found = scored(state, histogram, "id long, bin long, n long, low long, sought long")
        summed = found.groupBy("id", "bin", "low", "sought").agg(F.sum("n").alias("n"))
        per_query = Window.partitionBy("id")
        reached = F.sum("n").over(per_query.orderBy(F.desc("bin")))
        enough = F.least("sought", F.sum("n").over(per_query))
        state = cut_lineage(
            summed.withColumns({"reached": reached, "enough": enough})
            .where("reached >= enough and reached - n < enough")
            .select("id", (F.col("low") + F.col("bin") * (1 << shift)).alias("low"), (F.expr("enough - (reached - n)")).alias("sought"))
        )

    def pick(scores, ids, q_ids, lows, sought) -> dict[str, np.ndarray]:
        q, at = np.nonzero(scores >= lows[:, None])
        ties = scores[q, at] == lows[q]
        so_far = np.append(0, ties.cumsum())  # the ids are in ascending order
        first = ~ties | (so_far[1:] - so_far[np.searchsorted(q, q)] <= sought[q])
        q, at = q[first], at[first]
        return {"query_id": q_ids[q], "id": ids[at], "score": scores[q, at]}

    best = scored(state, pick, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
