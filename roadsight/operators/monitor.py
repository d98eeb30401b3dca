"""The live monitor: per-frame occupancy, congestion status, class counts and
speeds from frame-to-frame box matching, plus reports built on its rows.

Speeds need each camera's previous usable frame. In batch that is an exact
ordered scan (``sequence.previous_row``) that stays parallel for a hot
camera; in a stream the same expressions run per micro-batch, next to a stored
state (``streaming.monitor``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.functions import boxes as B
from roadsight.functions import timecols as TC
from roadsight.operators.frames import class_count_columns, with_validity
from roadsight.operators.geometry import LIVE_DEFAULT_ROAD_PX
from roadsight.operators.joins import dimension_join
from roadsight.operators.sequence import previous_row, running_max_before, time_bucket
from roadsight.session import cut_lineage

# Speed matching constants of the live monitor.
PIXELS_PER_METRE = 20.0
MAX_MATCH_PX = 400.0
STILL_PX = 2.0
MIN_DT_S = 0.01
MAX_DT_S = 20.0

FRAME_ORDER = ["event_time", "log_time", "log_partition", "log_offset"]


def with_occupancy(frames: DataFrame, live_areas: DataFrame) -> DataFrame:
    """Add validity columns, boxes (usable, in pixels), road_px, box_px, density_raw, density.

    ``live_areas`` has camera_id and road_px; unknown cameras use 921,600.
    """
    f = with_validity(frames).withColumn("boxes", B.indexed_usable_pixels(F.col("objects")))
    f = dimension_join(f, live_areas.select("camera_id", "road_px"), "camera_id")
    err = F.col("validity") == B.VALIDITY_ERROR
    box_px = F.when(~err, F.coalesce(F.aggregate(
        "boxes", F.lit(0).cast("long"), lambda acc, b: acc + F.coalesce(b["area"], F.lit(0))), F.lit(0).cast("long")))
    return (f.withColumn("road_px", F.coalesce("road_px", F.lit(LIVE_DEFAULT_ROAD_PX).cast("long")))
            .withColumn("box_px", box_px)
            .withColumn("density_raw", F.when(err, F.lit(0.0))
                        .otherwise(F.try_divide(F.col("box_px").cast("double"), F.col("road_px"))))
            .withColumn("density_raw", F.coalesce("density_raw", F.lit(0.0)))
            .withColumn("density", F.round("density_raw", 4))
            .withColumn("traffic_status", B.traffic_status(F.col("validity"), F.col("density_raw")))
            .withColumn("alert_message", B.alert_message(F.col("traffic_status"), F.col("reason"))))


def is_link_candidate() -> Column:
    """Frames that can act as, or look for, a previous frame: timed and validity 'ok'."""
    return F.col("event_time").isNotNull() & (F.col("validity") == B.VALIDITY_OK)


def with_previous_frame(f: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Add prev (struct with event_time, log_partition, log_offset, boxes), dt_s and linked.

    Only usable frames (``is_link_candidate``) take part; other rows get NULLs.
    """
    linked = previous_row(
        f, by=["camera_id"], order=FRAME_ORDER, payload=["boxes"],
        bucket=time_bucket(F.col("event_time"), bucket_seconds), eligible=is_link_candidate(),
    )
    dt = TC.seconds_between(F.col("event_time"), F.col("prev.event_time"))
    return (linked.withColumn("dt_s", dt)
            .withColumn("linked", F.when(is_link_candidate(), F.coalesce(
                (F.col("dt_s") > MIN_DT_S) & (F.col("dt_s") < MAX_DT_S), F.lit(False)))))


def match_speeds(boxes: Column, prev_boxes: Column, dt_s: Column) -> Column:
    """Per current box: struct(obj_no, class_id, d_px, matched, speed_kmh).

    The candidate is the nearest previous box of the same class (null matches
    null); several boxes may match the same previous box.
    """
    def nearest(b: Column) -> Column:
        squares = F.transform(prev_boxes, lambda p: F.when(
            p["class_id"].eqNullSafe(b["class_id"]),
            F.pow((b["cx"] - p["cx"]).cast("double"), 2) + F.pow((b["cy"] - p["cy"]).cast("double"), 2)))
        d = F.sqrt(F.array_min(squares))
        return F.struct(b["obj_no"].alias("obj_no"), b["class_id"].alias("class_id"), d.alias("d_px"))

    def speed(m: Column) -> Column:
        matched = F.coalesce(m["d_px"] < MAX_MATCH_PX, F.lit(False))
        speed = F.when(matched, F.when(m["d_px"] < STILL_PX, F.lit(0.0))
                       .otherwise(m["d_px"] / PIXELS_PER_METRE / dt_s * 3.6))
        return F.struct(m["obj_no"].alias("obj_no"), m["class_id"].alias("class_id"),
                        m["d_px"].alias("d_px"), matched.alias("matched"), speed.alias("speed_kmh"))

    # In two steps, because every use of a distance within one would search the previous boxes again.
    return F.transform(F.transform(boxes, nearest), speed)


def class_speed(matches: Column, class_id: int) -> Column:
    """Mean matched speed of one class rounded to 2 decimals; 0.0 when none."""
    m = F.filter(matches, lambda x: x["matched"] & (x["class_id"] == class_id))
    total = F.aggregate(m, F.lit(0.0), lambda acc, x: acc + x["speed_kmh"])
    return F.coalesce(F.when(F.size(m) > 0, F.round(total / F.size(m), 2)), F.lit(0.0))


def with_speeds(f: DataFrame) -> DataFrame:
    """Add matches and speed_<class>; speeds NULL on error frames, 0.0 when not linked."""
    f = f.withColumn("matches", F.when(
        F.col("linked"), match_speeds(F.col("boxes"), F.col("prev.boxes"), F.col("dt_s"))))
    err = F.col("validity") == B.VALIDITY_ERROR
    for i, name in enumerate(B.LIVE_CLASSES):
        f = f.withColumn(f"speed_{name}", F.when(err, F.lit(None).cast("double")).otherwise(
            F.coalesce(class_speed(F.col("matches"), i), F.lit(0.0))))
    return f


def frame_status(frames: DataFrame, live_areas: DataFrame) -> DataFrame:
    """The frames with status, occupancy and class counts, and what linking them needs; nothing else of the message."""
    return with_occupancy(frames, live_areas).select(
        *FRAME_ORDER, "camera_id", "raw_time", "validity", "traffic_status", "density", "alert_message", "boxes", *class_count_columns())


def monitor_frames(frames: DataFrame, live_areas: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Every frame with occupancy, status, counts, previous-frame link and speeds.

    Linking reads the frames twice, for the rows and for what passes between
    their time buckets, so they are written to the shared checkpoint folder
    first and every message is decoded once.
    """
    return with_speeds(with_previous_frame(cut_lineage(frame_status(frames, live_areas)), bucket_seconds))


MONITOR_COLUMNS = [
    "log_partition", "log_offset", "camera_id", "timestamp", "traffic_status", "density",
    "alert_message", "count_motorbike", "count_car", "count_bus", "count_container",
    "speed_motorbike", "speed_car", "speed_bus", "speed_container",
]


def monitor_rows(f: DataFrame) -> DataFrame:
    """The realtime_monitor table layout."""
    return f.select(
        "log_partition", "log_offset", "camera_id", F.col("raw_time").alias("timestamp"),
        "traffic_status", F.col("density").cast("float").alias("density"), "alert_message",
        *[F.col(f"count_{n}") for n in B.LIVE_CLASSES],
        *[F.col(f"speed_{n}").cast("float").alias(f"speed_{n}") for n in B.LIVE_CLASSES],
    )


def previous_frame_link(f: DataFrame) -> DataFrame:
    return f.where(is_link_candidate()).select(
        "log_partition", "log_offset", "camera_id", "event_time",
        F.col("prev.log_partition").alias("prev_partition"),
        F.col("prev.log_offset").alias("prev_offset"), "dt_s", "linked")


def box_matches(f: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the speed match ``m`` of each box of the linked frames.

    An outer explode, because for an inner one the optimizer first looks for
    frames without matches, which matches all boxes once more per condition.
    """
    return f.where(F.col("linked")).select(*keep, F.explode_outer("matches").alias("m")).where(F.col("m").isNotNull())


def box_nearest_match_speeds(f: DataFrame) -> DataFrame:
    return box_matches(f, "log_partition", "log_offset").select("log_partition", "log_offset", "m.obj_no", "m.class_id", "m.d_px", "m.matched", "m.speed_kmh")


def frame_class_speeds(f: DataFrame) -> DataFrame:
    return f.select("log_partition", "log_offset", *[f"speed_{n}" for n in B.LIVE_CLASSES])


def frame_occupancy(f: DataFrame) -> DataFrame:
    return f.select("log_partition", "log_offset", "camera_id", "road_px", "box_px",
                    "density_raw", "density")


def frame_traffic_status(f: DataFrame) -> DataFrame:
    return f.select("log_partition", "log_offset", "camera_id", "traffic_status", "alert_message")


def camera_last_state(f: DataFrame) -> DataFrame:
    """Each camera's last usable frame: the state a restarted monitor resumes from."""
    cand = f.where(is_link_candidate())
    last = cand.groupBy("camera_id").agg(F.max_by(
        F.struct("event_time", "log_partition", "log_offset", "boxes"),
        F.struct(*FRAME_ORDER)).alias("s"))
    return last.select(
        "camera_id", "s.event_time", "s.log_partition", "s.log_offset",
        F.transform("s.boxes", lambda b: F.struct(b["class_id"].alias("class_id"),
                                                  b["cx"].alias("cx"), b["cy"].alias("cy"))).alias("objects"))


def congestion_episodes(f: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Maximal runs of consecutive CROWDED/JAMMED frames per camera (ERROR rows skipped)."""
    rows = f.where(F.col("event_time").isNotNull() & (F.col("traffic_status") != "ERROR")).select(
        "camera_id", "event_time", "log_time", "log_partition", "log_offset", "traffic_status", "density",
        F.col("traffic_status").isin("CROWDED", "JAMMED").alias("hot"))
    bucket = time_bucket(F.col("event_time"), bucket_seconds)
    with_prev = previous_row(rows, ["camera_id"], FRAME_ORDER, ["hot"], bucket, out="p")
    starts = with_prev.withColumn(
        "start_key", F.when(F.col("hot") & ~F.coalesce(F.col("p.hot"), F.lit(False)),
                            F.struct(*FRAME_ORDER))).drop("p")
    # the episode of a hot row is the latest start at or before it; the start
    # keys grow along the order, so it is a running maximum
    tagged = running_max_before(
        starts.withColumn("_k", F.struct(*FRAME_ORDER)), ["camera_id"], ["_k"], "start_key", bucket,
        out="prior_start")
    tagged = tagged.where("hot").withColumn("episode", F.coalesce("start_key", "prior_start"))
    return tagged.groupBy("camera_id", "episode").agg(
        F.count("*").alias("frames"),
        F.count_if(F.col("traffic_status") == "JAMMED").alias("jammed_frames"),
        F.max("event_time").alias("end_time"),
        F.max(F.col("density").cast("float").cast("double")).alias("max_density"),
    ).select("camera_id", F.col("episode.log_partition").alias("start_partition"),
             F.col("episode.log_offset").alias("start_offset"),
             F.col("episode.event_time").alias("start_time"), "end_time", "frames",
             "jammed_frames", "max_density")


def hourly_status_profile(f: DataFrame) -> DataFrame:
    g = f.where(F.col("event_time").isNotNull()).withColumn(
        "event_date", TC.utc_date(F.col("event_time"))).withColumn(
        "hour_of_day", TC.utc_hour(F.col("event_time")))
    ok = F.col("traffic_status") != "ERROR"
    # the density published in the monitor rows is a 32-bit float
    dens = F.col("density").cast("float").cast("double")
    return g.groupBy("camera_id", "event_date", "hour_of_day").agg(
        F.count("*").alias("frames"),
        F.count_if(F.col("traffic_status") == "NORMAL").alias("normal"),
        F.count_if(F.col("traffic_status") == "CROWDED").alias("crowded"),
        F.count_if(F.col("traffic_status") == "JAMMED").alias("jammed"),
        F.count_if(~ok).alias("errors"),
        F.avg(F.when(ok, dens)).alias("avg_density"),
        F.max(F.when(ok, dens)).alias("max_density"),
    )


INSIGHT_SCHEMA = (
    "counts struct<motorbike:int,car:int,bus:int,container:int>, "
    "speeds struct<motorbike:double,car:double,bus:double,container:double>, "
    "density double, traffic_status string, alert_message string"
)


def flatten_insights(df: DataFrame, column: str = "insights") -> DataFrame:
    """Read monitor rows stored as insight JSON text into the typed monitor columns.

    Counts become int, speeds and density float, status and alert text; the
    JSON is parsed once and the other columns of ``df`` are kept.
    """
    parsed = df.withColumn("_i", F.from_json(F.col(column), INSIGHT_SCHEMA))
    return parsed.select(
        *[c for c in df.columns if c != column],
        F.col("_i.traffic_status").alias("traffic_status"),
        F.col("_i.density").cast("float").alias("density"),
        F.col("_i.alert_message").alias("alert_message"),
        *[F.col(f"_i.counts.{n}").alias(f"count_{n}") for n in B.LIVE_CLASSES],
        *[F.col(f"_i.speeds.{n}").cast("float").alias(f"speed_{n}") for n in B.LIVE_CLASSES],
    )


def hourly_speed_profile(f: DataFrame) -> DataFrame:
    """Matched live box speeds per camera, UTC date, hour and live class.

    One row per (camera_id, event_date, hour_of_day, class_name) with matched
    boxes: boxes, mean and maximum speed, and the share of boxes standing
    still (speed 0.0). Built from the speed matches of linked frames.
    """
    m = box_matches(f, "camera_id", "event_time").where(F.col("m.matched"))
    m = (m.withColumn("event_date", TC.utc_date(F.col("event_time")))
         .withColumn("hour_of_day", TC.utc_hour(F.col("event_time")))
         .withColumn("class_name", B.live_class_name(F.col("m.class_id"))))
    return m.groupBy("camera_id", "event_date", "hour_of_day", "class_name").agg(
        F.count("*").alias("boxes"),
        F.avg("m.speed_kmh").alias("avg_speed_kmh"),
        F.max("m.speed_kmh").alias("max_speed_kmh"),
        (F.count_if(F.col("m.speed_kmh") == 0.0) / F.count("*")).alias("still_share"),
    )
