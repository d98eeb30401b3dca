"""Live monitor jobs over a bounded log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators import geometry as GE
from roadsight.operators import monitor as MO
from roadsight.plans.inputs import log_frames, table
from roadsight.session import cut_lineage


def _live_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return GE.road_pixel_area(table(spark, base_dir, "cameras"), table(spark, base_dir, "road_geometry"))


def frame_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frame with occupancy, status and counts."""
    return MO.frame_status(log_frames(spark, base_dir), _live_areas(spark, base_dir))


def monitored_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frame with occupancy, status, counts, previous-frame link and speeds."""
    return MO.monitor_frames(log_frames(spark, base_dir), _live_areas(spark, base_dir))


def realtime_monitor_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live monitor rows for the whole log: counts, speeds, occupancy and status per frame."""
    return MO.monitor_rows(monitored_frames(spark, base_dir))


def frame_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole box pixel area over the camera's road pixel area, per frame."""
    return MO.frame_occupancy(MO.with_occupancy(log_frames(spark, base_dir), _live_areas(spark, base_dir)))


def frame_traffic_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic status and alert text of every frame."""
    return MO.frame_traffic_status(frame_status(spark, base_dir))


def previous_frame_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable frame linked to its camera's previous usable frame."""
    return MO.previous_frame_link(monitored_frames(spark, base_dir))


def box_nearest_match_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed of each box from the nearest same-class box of the previous frame."""
    return MO.box_nearest_match_speeds(monitored_frames(spark, base_dir))


def frame_class_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean matched speed per known class in every frame."""
    return MO.frame_class_speeds(monitored_frames(spark, base_dir))


def camera_last_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each camera's last usable frame and its boxes."""
    return MO.camera_last_state(frame_status(spark, base_dir))


def congestion_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive congested frames per camera."""
    status = frame_status(spark, base_dir).select(
        "camera_id", "event_time", "log_time", "log_partition", "log_offset", "traffic_status", "density")
    return MO.congestion_episodes(cut_lineage(status))


def hourly_status_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic status counts and density per camera, date and hour."""
    return MO.hourly_status_profile(frame_status(spark, base_dir))


def hourly_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched live speeds per camera, date, hour and class, for the dashboard."""
    return MO.hourly_speed_profile(monitored_frames(spark, base_dir))
