"""Exact order statistics per group without sorting a whole group in one task.

``exact_quantiles`` finds, for each group and probability p, the value at
0-based position floor(n * p) of the group's ascending values. It works in
two aggregation passes:

1. values are counted per (group, value bucket) where buckets are fine,
   monotone slices of the value range (logarithmic for positive values), so
   the partial aggregation happens before any shuffle;
2. cumulative counts over the (small) bucket table locate the bucket holding
   each wanted position, and only the values of those buckets are counted per
   distinct value and ranked.

No group is ever collected whole, so a hot group does not make a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 4096


def value_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bucket number that never decreases as the value grows."""
    step = F.lit(float(per_octave))
    pos = F.floor(F.log2(v) * step).cast("long")
    neg = F.floor(F.log2(-v) * step).cast("long")
    big = F.lit(1 << 40)
    return (F.when(v > 0, big + pos)
            .when(v < 0, -big - neg)
            .otherwise(F.lit(0).cast("long")))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Columns by..., n, and one column per name: the value at position floor(n * p)."""
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    vals = vals.withColumn("_b", value_bucket(F.col("_v")))
    buckets = vals.groupBy(*by, "_b").agg(F.count("*").alias("_c"))
    wb = Window.partitionBy(*by).orderBy("_b")
    buckets = (buckets.withColumn("_cum", F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(*by))))
    targets = None
    for p, name in zip(probs, names):
        pos = F.floor(F.col("_n") * F.lit(p)).cast("long")  # 0-based wanted position
        t = buckets.where((F.col("_cum") - F.col("_c") <= pos) & (pos < F.col("_cum"))).select(
            *by, "_b", "_n", F.lit(name).alias("_q"), (pos - (F.col("_cum") - F.col("_c"))).alias("_k"))
        targets = t if targets is None else targets.unionByName(t)
    counted = vals.join(targets.select(*by, "_b").distinct(), [*by, "_b"]).groupBy(*by, "_b", "_v").agg(
        F.count("*").alias("_vc"))
    ranked = counted.join(targets, [*by, "_b"])
    wv = Window.partitionBy(*by, "_q").orderBy("_v")
    ranked = ranked.withColumn("_vcum", F.sum("_vc").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = ranked.where((F.col("_vcum") - F.col("_vc") <= F.col("_k")) & (F.col("_k") < F.col("_vcum")))
    wide = picked.groupBy(*by).pivot("_q", list(names)).agg(F.first("_v"))
    sizes = buckets.groupBy(*by).agg(F.first("_n").alias("n"))
    return sizes.join(wide, by, "left").select(*by, "n", *names)
