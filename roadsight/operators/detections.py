"""The detections fact table: one row per batch box with its track, ground
position, road overlap and track speed. The batch reports read it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.functions import timecols as TC
from roadsight.operators import geometry as GE
from roadsight.operators import tracks as TK
from roadsight.operators.frames import box_corners


def detections(frames: DataFrame, cameras: DataFrame, road_geometry: DataFrame,
               calibration: DataFrame, boxes: DataFrame | None = None) -> DataFrame:
    """Tracked, projected and measured boxes (columns of ``tracks.DETECTION_COLUMNS``
    plus the segment columns).

    ``boxes`` defaults to the message annotations (batch corners of usable
    boxes); a detector's boxes in the same layout can be passed instead.
    """
    if boxes is None:
        boxes = box_corners(frames.where(F.col("event_time").isNotNull()),
                            keep=("camera_id", "event_time", "log_time"))
    b = GE.ground_positions(boxes, cameras, calibration)
    b = GE.box_road_overlap(b, cameras, road_geometry)
    tracked = TK.annotation_tracks(b)
    return TK.with_track_speed(TK.with_track_segments(tracked))


def tracked_detections(boxes: DataFrame, cameras: DataFrame, road_geometry: DataFrame, calibration: DataFrame) -> DataFrame:
    """The same table for timed boxes that come with their ``track_no``, numbered within a camera's minute.

    Boxes in no track (-1) have no speed.
    """
    b = GE.box_road_overlap(GE.ground_positions(boxes, cameras, calibration), cameras, road_geometry)
    b = b.withColumn("minute_bucket", TC.minute_bucket(F.col("event_time")))
    speeds = TK.with_track_speed(TK.with_track_segments(b))
    return speeds.withColumn("avg_speed", F.when(F.col("track_no") == TK.UNTRACKED, F.lit(0.0)).otherwise(F.col("avg_speed")))


def detections_table(det: DataFrame) -> DataFrame:
    return det.select(*TK.DETECTION_COLUMNS)


def write_detections(det: DataFrame, path: str) -> None:
    """Write the fact table partitioned by event date, replacing only the dates present."""
    from roadsight.functions.timecols import utc_date
    (detections_table(det).withColumn("event_date", utc_date(F.col("event_time")))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date").parquet(path))
