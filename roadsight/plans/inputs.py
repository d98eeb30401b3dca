"""Loading the inputs every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.sources.frame_log import frames, parse_frame_log, spread
from roadsight.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def parsed_log(spark: SparkSession, base_dir: str, name: str = "frame_log") -> DataFrame:
    """Every row of a message log with its message decoded and a status."""
    return parse_frame_log(spread(read_table(spark, base_dir, name)))


def log_frames(spark: SparkSession, base_dir: str, name: str = "frame_log") -> DataFrame:
    """Frames: the log rows whose message parsed."""
    return frames(parsed_log(spark, base_dir, name))
