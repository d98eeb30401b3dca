"""Detector training logs: per-run summaries, rankings and convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["train_box_loss", "train_cls_loss", "train_dfl_loss", "val_box_loss",
           "precision", "recall", "map50", "map50_95"]


def training_run_metrics(epochs: DataFrame) -> DataFrame:
    """Final-epoch losses and validation metrics per run (blank metrics become 0.0).

    ``max(struct(epoch, m))`` picks, per metric, the largest non-null value of
    the final epoch in one aggregation pass (structs order by epoch first, and
    a null metric orders below any value).
    """
    aggs = [F.max(F.struct("epoch", F.col(m).alias("v"))).alias(f"_{m}") for m in METRICS]
    g = epochs.groupBy("run_id").agg(F.max("epoch").alias("final_epoch"),
                                     F.count("*").alias("epochs_logged"), *aggs)
    return g.select("run_id", F.col("final_epoch").cast("int").alias("final_epoch"), "epochs_logged",
                    *[F.coalesce(F.col(f"_{m}.v"), F.lit(0.0)).alias(m) for m in METRICS])


def best_training_runs(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k runs with the highest final mAP50-95 (ties by run id)."""
    top = metrics.orderBy(F.col("map50_95").desc(), F.col("run_id").asc()).limit(k)
    w = Window.orderBy(F.col("map50_95").desc(), F.col("run_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "map50_95", "map50",
                      "final_epoch")


def training_convergence(epochs: DataFrame) -> DataFrame:
    has = F.col("map50_95").isNotNull()
    g = epochs.groupBy("run_id").agg(
        F.max_by(F.when(has, F.col("epoch")), F.when(has, F.struct(F.col("map50_95"), -F.col("epoch"))))
        .alias("best_epoch"),
        F.max("map50_95").alias("best_map50_95"),
        F.max(F.when(has, F.col("epoch"))).alias("final_epoch"),
        (F.count("epoch") > F.count_distinct("epoch")).alias("resumed"),
        F.count_if(has).alias("_n"),
    )
    return g.where(F.col("_n") > 0).select(
        "run_id", F.col("best_epoch").cast("int").alias("best_epoch"), "best_map50_95",
        F.col("final_epoch").cast("int").alias("final_epoch"),
        (F.col("best_epoch") == F.col("final_epoch")).alias("ended_at_best"), "resumed")
