"""Readers for the raw forms inputs arrive in: a message broker or log files,
road-shape JSON files and per-run training-log CSV files. Each returns the
table layout declared in ``sources.tables``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.sources.tables import FRAME_LOG, ROAD_GEOMETRY


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The whole frame log as a bounded table, earliest to latest.

    ``fmt='kafka'`` reads a topic between offsets (``options`` carry the servers,
    topic and offsets; the connector must be on the classpath); otherwise
    ``path`` holds log files in the table layout.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        raw = spark.read.format("kafka").options(**opts).load()
        return raw.select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                          F.col("timestamp").alias("log_time"), F.col("key").alias("msg_key"),
                          F.col("value").alias("msg_value"))
    return spark.read.schema(FRAME_LOG).options(**opts).format(fmt).load(path)


SHAPE_FILE = T.StructType([
    T.StructField("shapes", ROAD_GEOMETRY["shapes"].dataType),
])


def read_road_shape_files(spark: SparkSession, path: str) -> DataFrame:
    """Road geometry from JSON files ``{"shapes": [{"label", "points"}]}``, one file per geometry.

    The geometry id is the file name without its extension.
    """
    df = spark.read.schema(SHAPE_FILE).option("multiLine", True).json(path)
    name = F.col("_metadata.file_name")
    return df.select(F.regexp_replace(name, r"\.[^.]*$", "").alias("geometry_id"),
                     name.alias("source_file"), "shapes")


# Column names of a per-epoch training results file and the table columns they fill.
TRAINING_LOG_COLUMNS = {
    "epoch": "epoch",
    "train/box_loss": "train_box_loss",
    "train/cls_loss": "train_cls_loss",
    "train/dfl_loss": "train_dfl_loss",
    "metrics/precision(B)": "precision",
    "metrics/recall(B)": "recall",
    "metrics/mAP50(B)": "map50",
    "metrics/mAP50-95(B)": "map50_95",
    "val/box_loss": "val_box_loss",
    "val/cls_loss": "val_cls_loss",
    "val/dfl_loss": "val_dfl_loss",
}


def read_training_logs(spark: SparkSession, path: str) -> DataFrame:
    """Per-epoch results of many training runs (``<run>/results.csv``) in the epoch_metrics layout.

    Values are found by the header of their own file, so runs may log other
    columns or another order. Headers may carry padding spaces; blank values
    become NULL. The run id is the name of the folder holding each file.
    """
    files = spark.read.text(path, wholetext=True)
    run = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    lines = F.split("value", "\r?\n")
    rows = files.select(
        run.alias("run_id"),
        F.transform(F.split(F.get(lines, F.lit(0)), ","), lambda name: F.trim(name)).alias("header"),
        F.explode(F.slice(lines, F.lit(2), F.size(lines))).alias("line"),
    ).where(F.trim("line") != "")

    def value(name: str) -> Column:
        return F.trim(F.get(F.split("line", ","), F.array_position("header", name).cast("int") - 1))

    return rows.select(
        "run_id",
        *[value(src).try_cast("int" if dst == "epoch" else "double").alias(dst) for src, dst in TRAINING_LOG_COLUMNS.items()],
    )


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Frame images stored as files, decoded by Spark's image source (invalid files dropped).

    Columns: origin (file path), width, height, n_channels, mode, data (pixel
    bytes in BGR order).
    """
    return spark.read.format("image").option("dropInvalid", True).load(path).select("image.*")
