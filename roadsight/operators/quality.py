"""Data-quality operators over the frame log: duplicates, late arrivals,
outages, per-camera health and input counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions import boxes as B
from roadsight.functions import timecols as TC
from roadsight.operators.frames import with_validity
from roadsight.operators.sequence import previous_row, running_max_before, time_bucket
from roadsight.session import cut_lineage

ARRIVAL_ORDER = ["log_time", "log_partition", "log_offset"]
GAP_SECONDS = 20.0


def deduplicated_frames(frames: DataFrame) -> DataFrame:
    """One row per (camera_id, image_id): the first-arrived copy and copy statistics."""
    f = frames.where(F.col("camera_id").isNotNull() & F.col("image_id").isNotNull())
    kept = F.min_by(F.struct("log_partition", "log_offset"), F.struct(*ARRIVAL_ORDER))
    return f.groupBy("camera_id", "image_id").agg(
        kept.alias("k"), F.count("*").alias("copies"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"),
    ).select("camera_id", "image_id", F.col("k.log_partition").alias("kept_partition"),
             F.col("k.log_offset").alias("kept_offset"), "copies", "first_event_time", "last_event_time")


def _decoded_once(frames: DataFrame, *also: str) -> DataFrame:
    """The columns that ordered scans need, written to the shared checkpoint folder, because a scan reads them twice."""
    return cut_lineage(frames.select(*ARRIVAL_ORDER, "camera_id", "image_id", "event_time", *also))


def with_prior_max(frames: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Add prior_max: the latest event time among earlier arrivals of the same camera."""
    f = frames.where(F.col("camera_id").isNotNull() & F.col("event_time").isNotNull())
    return running_max_before(
        _decoded_once(f), ["camera_id"], ARRIVAL_ORDER, "event_time",
        time_bucket(F.col("log_time"), bucket_seconds), out="prior_max")


def late_frames(frames: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Frames that arrived after a later frame of the same camera had arrived."""
    f = with_prior_max(frames, bucket_seconds)
    return f.where(F.col("prior_max") > F.col("event_time")).select(
        "log_partition", "log_offset", "camera_id", "image_id", "event_time", "prior_max",
        TC.seconds_between(F.col("prior_max"), F.col("event_time")).alias("lateness_s"))


def _distinct_time_steps(frames: DataFrame, by: list[str], bucket_seconds: int) -> DataFrame:
    """Consecutive distinct event times per ``by``: columns by..., t, prev_t, step_s."""
    times = frames.where(F.col("camera_id").isNotNull() & F.col("event_time").isNotNull()).select(
        *by, F.col("event_time").alias("t")).distinct()
    linked = previous_row(cut_lineage(times), by, ["t"], [], time_bucket(F.col("t"), bucket_seconds), out="p")
    return linked.select(*by, "t", F.col("p.t").alias("prev_t")).withColumn(
        "step_s", TC.seconds_between(F.col("t"), F.col("prev_t")))


def frame_gaps(frames: DataFrame, min_gap_s: float = GAP_SECONDS, bucket_seconds: int = 300) -> DataFrame:
    """Outages: consecutive distinct frame times of a camera at least ``min_gap_s`` apart."""
    steps = _distinct_time_steps(frames, ["camera_id"], bucket_seconds)
    return steps.where(F.col("step_s") >= min_gap_s).select(
        "camera_id", F.col("prev_t").alias("gap_start"), F.col("t").alias("gap_end"),
        F.col("step_s").alias("gap_s"))


def camera_health_daily(frames: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per camera and UTC day: volume, empty, broken, late frames, distinct images, longest gap.

    Lateness comes from the running maximum over earlier arrivals computed on
    the same rows, so every figure is one aggregation over one pass.
    """
    timed = _decoded_once(with_validity(frames.where(F.col("event_time").isNotNull())), "validity").withColumn(
        "event_date", TC.utc_date(F.col("event_time")))
    v = running_max_before(timed, ["camera_id"], ARRIVAL_ORDER, "event_time",
                           time_bucket(F.col("log_time"), bucket_seconds), out="prior_max")
    late = F.col("camera_id").isNotNull() & (F.col("prior_max") > F.col("event_time"))
    daily = v.groupBy("camera_id", "event_date").agg(
        F.count("*").alias("frames"),
        F.count_if(F.col("validity") == B.VALIDITY_EMPTY).alias("empty_frames"),
        F.count_if(F.col("validity") == B.VALIDITY_ERROR).alias("error_frames"),
        F.count_if(late).alias("late_frames"),
        F.count_distinct("image_id").alias("distinct_images"),
    )
    steps = _distinct_time_steps(timed, ["camera_id", "event_date"], bucket_seconds)
    gaps = steps.groupBy("camera_id", "event_date").agg(F.max("step_s").alias("max_gap_s"))
    return daily.join(gaps, ["camera_id", "event_date"], "left")


def input_census(parsed: DataFrame) -> DataFrame:
    """One row of input counts over the whole log; no row when the log is empty."""
    ok = F.col("status") == "ok"
    usable = F.coalesce(F.size(B.usable_objects(F.col("objects"))), F.lit(0))
    out = parsed.agg(
        F.count("*").alias("messages"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok).alias("frames"),
        F.count_distinct(F.when(ok, F.col("camera_id"))).alias("cameras"),
        F.count_if(ok & (F.col("objects").isNull() | (F.size("objects") == 0))).alias("empty_frames"),
        F.sum(F.when(ok, usable)).cast("long").alias("boxes"),
        F.count_if(ok & F.col("has_image")).alias("images"),
    )
    return out.where(F.col("messages") > 0).withColumn("boxes", F.coalesce("boxes", F.lit(0).cast("long")))


def partition_skew_report(log: DataFrame) -> DataFrame:
    """Messages, keys and offset/time ranges per log partition, with each partition's share."""
    per = log.groupBy("log_partition").agg(
        F.count("*").alias("messages"), F.count_distinct("msg_key").alias("keys"),
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"),
        F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"),
    )
    total = F.sum("messages").over(Window.partitionBy())
    return per.withColumn("share", F.col("messages") / total).select(
        "log_partition", "messages", "keys", "share", "first_offset", "last_offset", "first_time", "last_time")
