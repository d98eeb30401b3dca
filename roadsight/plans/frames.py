"""Jobs over single frames and boxes of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions import messages as M
from roadsight.operators import frames as FR
from roadsight.plans.inputs import log_frames, parsed_log
from roadsight.sources.frame_log import PARSED_COLUMNS


def parse_frame_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per log row: status ok/rejected and the decoded message fields."""
    return parsed_log(spark, base_dir).select(*PARSED_COLUMNS)


def frame_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per object of every non-empty frame, with its box state."""
    return FR.frame_boxes(log_frames(spark, base_dir)).select(
        "log_partition", "log_offset", "obj_no", "camera_id", "event_time", "class_id",
        "box_state", "xc", "yc", "w", "h")


def box_class_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live and batch class names of every usable box."""
    return FR.box_class_names(log_frames(spark, base_dir))


def box_pixel_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-pixel centre, size and area of every usable box on the 1280x720 live frame."""
    return FR.box_pixel_sizes(log_frames(spark, base_dir))


def box_corners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch-path pixel corners and area of every usable box with a class."""
    return FR.box_corners(log_frames(spark, base_dir))


def frame_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each frame classified empty / ok / error the way the live monitor does."""
    return FR.frame_validity(log_frames(spark, base_dir))


def frame_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable boxes per known class in every frame."""
    return FR.frame_class_counts(log_frames(spark, base_dir))


def frame_time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute bucket, UTC date, hour and fractional hour of every timed frame."""
    return FR.frame_time_buckets(log_frames(spark, base_dir))


def frame_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and parsed event time of every frame and what kind of text it was."""
    f = log_frames(spark, base_dir)
    return f.select("log_partition", "log_offset", "camera_id", "raw_time", "event_time",
                    M.time_kind_of(F.col("raw_time"), F.col("event_time")).alias("time_kind"))


def unknown_class_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boxes of classes outside 0-3 per camera and class, for annotation checks."""
    return FR.unknown_class_boxes(log_frames(spark, base_dir))


def class_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each class among usable boxes per camera and day."""
    return FR.class_mix_daily(log_frames(spark, base_dir))
