"""Declared schemas of the input tables and a reader that applies them.

Tables are read with their schema declared, never inferred, so a change in
the files shows up as an error at the scan instead of a silent type drift.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRAME_LOG = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

DETECTOR_OUTPUT = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("boxes", T.ArrayType(T.StructType([
        *[T.StructField(corner, T.DoubleType()) for corner in ("x1", "y1", "x2", "y2")],
        T.StructField("class_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("track_id", T.LongType()),
    ]))),
])

FRAME_STORE = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("image", T.BinaryType()),
    T.StructField("boxes", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

CAMERAS = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("geometry_id", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

ROAD_GEOMETRY = T.StructType([
    T.StructField("geometry_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("shapes", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("points", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]))),
])

GROUND_CALIBRATION = T.StructType([
    T.StructField("calib_id", T.StringType()),
    T.StructField("point_no", T.IntegerType()),
    T.StructField("pixel_u", T.DoubleType()),
    T.StructField("pixel_v", T.DoubleType()),
    T.StructField("ground_x_m", T.DoubleType()),
    T.StructField("ground_y_m", T.DoubleType()),
])

SEND_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("send_s", T.DoubleType()),
])

QUERY_PROGRESS = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("progress", T.StringType()),
])

EPOCH_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_box_loss", T.DoubleType()),
    T.StructField("train_cls_loss", T.DoubleType()),
    T.StructField("train_dfl_loss", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("map50", T.DoubleType()),
    T.StructField("map50_95", T.DoubleType()),
    T.StructField("val_box_loss", T.DoubleType()),
    T.StructField("val_cls_loss", T.DoubleType()),
    T.StructField("val_dfl_loss", T.DoubleType()),
])

SCHEMAS = {
    "frame_log": FRAME_LOG,
    "image_log": FRAME_LOG,
    "detector_output": DETECTOR_OUTPUT,
    "frame_store": FRAME_STORE,
    "cameras": CAMERAS,
    "road_geometry": ROAD_GEOMETRY,
    "ground_calibration": GROUND_CALIBRATION,
    "send_log": SEND_LOG,
    "query_progress": QUERY_PROGRESS,
    "epoch_metrics": EPOCH_METRICS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
