"""Data-quality jobs over the frame log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators import quality as Q
from roadsight.plans.inputs import log_frames, parsed_log, table


def deduplicated_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per camera and image id: the first-arrived copy and the number of copies."""
    return Q.deduplicated_frames(log_frames(spark, base_dir))


def late_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames that arrived after a later frame of their camera, with their lateness."""
    return Q.late_frames(log_frames(spark, base_dir))


def frame_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of 20 seconds or more between consecutive frames of a camera."""
    return Q.frame_gaps(log_frames(spark, base_dir))


def camera_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume, empty, broken, late and missing frames per camera."""
    return Q.camera_health_daily(log_frames(spark, base_dir))


def input_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of messages, frames, cameras and boxes; no row for an empty log."""
    return Q.input_census(parsed_log(spark, base_dir))


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How messages and keys spread over log partitions."""
    return Q.partition_skew_report(table(spark, base_dir, "frame_log"))
