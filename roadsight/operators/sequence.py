"""Order-dependent scans per key that stay parallel when one key is hot.

A window partitioned by camera alone puts every frame of a camera into one
task; a camera may hold a third of the log. These operators split each key's
rows into time buckets, work inside each (key, bucket) partition, and carry
the one value needed across bucket borders through a small per-bucket summary
(one row per key and bucket). The results are exact, not approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 300


def _keyed(df: DataFrame, by: list[str]) -> DataFrame:
    """Add ``_key``: struct of the key columns. It is never NULL, and rows whose keys
    are NULL in the same places still share it, so a plain equi-join on it is
    null-safe while keeping the hash partitioning the windows produced."""
    return df.withColumn("_key", F.struct(*[F.col(c) for c in by]))


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: floor(epoch / seconds)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def previous_row(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    bucket: Column,
    out: str = "prev",
    eligible: Column | None = None,
) -> DataFrame:
    """Add ``out``: struct(order..., payload...) of the row just before in ``order`` within ``by``.

    Only rows where ``eligible`` is true take part: they get the previous
    eligible row, other rows get NULL and are never anyone's previous row.
    ``bucket`` must be non-decreasing along ``order`` (for example a time bucket
    of the leading order column). NULL for the first row of a key.
    """
    by, order, payload = list(by), list(order), list(payload)
    rec_cols = order + [c for c in payload if c not in order]
    el = F.coalesce(eligible, F.lit(False)) if eligible is not None else F.lit(True)
    # Rows that take no part may lack a bucket; any will do, and many keep them out of one task.
    anywhere = F.pmod(F.xxhash64(*order), F.lit(1024))
    d = (_keyed(df, by).withColumn("_el", el)
           .withColumn("_bkt", F.when(F.col("_el"), bucket).otherwise(F.coalesce(bucket, anywhere))))
    rec = F.when(F.col("_el"), F.struct(*[F.col(c) for c in rec_cols]))
    last = d.where("_el").groupBy("_key", "_bkt").agg(F.max_by(rec, F.struct(*[F.col(c) for c in order])).alias("_last"))
    w = (Window.partitionBy("_key", "_bkt").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    # Moved before the records are built, so that no payload is shuffled twice.
    d = d.repartition("_key", "_bkt").withColumn("_prev_in", F.last(rec, ignorenulls=True).over(w))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("_key").orderBy("_bkt"))
    ).drop("_last")
    joined = d.join(carry, ["_key", "_bkt"], "left")
    return joined.withColumn(out, F.when(F.col("_el"), F.coalesce("_prev_in", "_carry"))).drop(
        "_key", "_el", "_bkt", "_prev_in", "_carry"
    )


def running_max_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly before in ``order`` within ``by``.

    ``bucket`` must be non-decreasing along ``order``. NULL when no earlier row
    has a non-null value.
    """
    by, order = list(by), list(order)
    d = _keyed(df, by).withColumn("_bkt", bucket)
    w = (Window.partitionBy("_key", "_bkt").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_max_in", F.max(value).over(w))
    per_bucket = d.groupBy("_key", "_bkt").agg(F.max(value).alias("_bmax"))
    wb = (Window.partitionBy("_key").orderBy("_bkt")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.withColumn("_carry", F.max("_bmax").over(wb)).drop("_bmax")
    joined = d.join(carry, ["_key", "_bkt"], "left")
    return joined.withColumn(out, F.greatest("_max_in", "_carry")).drop(
        "_key", "_bkt", "_max_in", "_carry"
    )


def ordered_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "rank",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within ``by``.

    Rows are numbered inside each (key, bucket) and offset by the row count of
    the key's earlier buckets, taken from a per-bucket count table.
    ``bucket`` must be non-decreasing along ``order``.
    """
    by, order = list(by), list(order)
    d = _keyed(df, by).withColumn("_bkt", bucket)
    d = d.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_key", "_bkt").orderBy(*[F.col(c) for c in order])))
    counts = d.groupBy("_key", "_bkt").agg(F.count("*").alias("_c"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_key").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_c")
    joined = d.join(offsets, ["_key", "_bkt"], "left")
    return joined.withColumn(out, (F.col("_rn") + F.col("_off")).cast("long")).drop(
        "_key", "_bkt", "_rn", "_off")
