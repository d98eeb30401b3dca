"""Batch report jobs: tracks, the detections fact table and the reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators import detections as DE
from roadsight.operators import geometry as GE
from roadsight.operators import reports as R
from roadsight.operators import tracks as TK
from roadsight.operators.frames import box_corners
from roadsight.operators.monitor import box_matches
from roadsight.plans.inputs import log_frames, table
from roadsight.plans.monitor import monitored_frames
from roadsight.session import cut_lineage


def _detections(spark: SparkSession, base_dir: str, materialize: bool = True) -> DataFrame:
    """The detections fact table; materialised in the shared checkpoint folder when
    reports read it in more than one branch, so tracking runs once."""
    det = DE.detections(log_frames(spark, base_dir), table(spark, base_dir, "cameras"),
                        table(spark, base_dir, "road_geometry"), table(spark, base_dir, "ground_calibration"))
    return cut_lineage(DE.detections_table(det)) if materialize else det


def _box_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timed box with the road area it covers; density needs neither tracks nor positions."""
    boxes = box_corners(log_frames(spark, base_dir).where(F.col("event_time").isNotNull()),
                        keep=("camera_id", "event_time"))
    return GE.box_road_overlap(boxes, table(spark, base_dir, "cameras"), table(spark, base_dir, "road_geometry"))


def _density(spark: SparkSession, base_dir: str, det: DataFrame) -> DataFrame:
    areas = GE.camera_road_area(table(spark, base_dir, "cameras"), table(spark, base_dir, "road_geometry"))
    return R.frame_road_density(det, areas)


def annotation_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track numbers of annotated boxes across consecutive frames of a camera-minute."""
    boxes = box_corners(log_frames(spark, base_dir).where(F.col("event_time").isNotNull()),
                        keep=("camera_id", "event_time", "log_time"))
    return TK.annotation_tracks(boxes).select(
        "log_partition", "log_offset", "obj_no", "camera_id", "minute_bucket", "track_no")


def track_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive ground-position steps of each track with length, duration and speed."""
    return TK.track_segments(_detections(spark, base_dir, materialize=False))


def track_average_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean plausible segment speed of every track."""
    return TK.track_average_speed(_detections(spark, base_dir, materialize=False))


def traffic_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detections fact table: track, ground position, road overlap and speed per box."""
    return DE.detections_table(_detections(spark, base_dir, materialize=False))


def frame_road_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of the road covered by boxes in each frame with detections."""
    return _density(spark, base_dir, _box_overlaps(spark, base_dir))


def window_class_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicles and mean speed per class in sliding one-minute windows."""
    return R.window_class_stats(_detections(spark, base_dir, materialize=False))


def window_road_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean frame road density in sliding one-minute windows."""
    return R.window_road_density(frame_road_density(spark, base_dir))


def traffic_stats_1min(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sliding one-minute traffic report: vehicles and speeds per class plus density."""
    det = _detections(spark, base_dir)
    return R.traffic_stats_1min(R.window_class_stats(det), R.window_road_density(_density(spark, base_dir, det)))


def traffic_stats_1min_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-minute report with the originally published counting and speed averaging."""
    det = _detections(spark, base_dir)
    return R.traffic_stats_1min_compat(det, R.window_road_density(_density(spark, base_dir, det)))


def congested_hour_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congested frames (density over 50%) per camera, date and hour."""
    return R.congested_hour_slots(frame_road_density(spark, base_dir))


def peak_congestion_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each camera-day's peak congestion hour and last congested time of day."""
    return R.peak_congestion_hour(frame_road_density(spark, base_dir))


def congestion_hours(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """Hours of congestion per camera and day."""
    return R.congestion_hours(frame_road_density(spark, base_dir), fps)


def daily_vehicle_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicles and detection-weighted mean speed per camera and day."""
    return R.daily_vehicle_totals(_detections(spark, base_dir, materialize=False))


def traffic_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily traffic summary per camera."""
    det = _detections(spark, base_dir)
    return R.traffic_daily_summary(det, _density(spark, base_dir, det))


def traffic_daily_summary_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily summary with the originally published vehicle count and peak hour."""
    det = _detections(spark, base_dir)
    return R.traffic_daily_summary_compat(det, _density(spark, base_dir, det))


def position_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """50x50 histogram of ground positions per camera and day."""
    return R.position_heatmap(_detections(spark, base_dir))


def thinned_heatmap_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ground positions with large camera-days thinned to every second point."""
    return R.thinned_heatmap_positions(_detections(spark, base_dir))


def heatmap_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One catalog entry per camera-day heatmap."""
    return R.heatmap_catalog(position_heatmap(spark, base_dir))


def approx_daily_distinct_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct vehicle estimates per camera and day."""
    return R.approx_daily_distinct_vehicles(_detections(spark, base_dir, materialize=False))


def approx_speed_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile live box speeds per camera and day."""
    return R.approx_speed_percentiles(box_matches(monitored_frames(spark, base_dir), "camera_id", "event_time").select(
        "camera_id", "event_time", "m.*"))
