"""Frame- and box-level operators over parsed frames (``sources.frame_log``).

Frames stay one row per message; box-level views explode the object list with
its position (``obj_no``) so every box keeps a stable key
(log_partition, log_offset, obj_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions import boxes as B
from roadsight.functions import timecols as TC
from roadsight.functions.messages import BOX_OK


def with_validity(frames: DataFrame) -> DataFrame:
    """Add validity ('empty' / 'ok' / 'error'), reason and usable_boxes."""
    v = B.validity(F.col("objects"))
    return (frames.withColumn("validity", v)
            .withColumn("reason", B.error_reason(F.col("objects"), F.col("validity")))
            .withColumn("usable_boxes", F.when(
                F.col("validity") != B.VALIDITY_ERROR,
                F.coalesce(F.size(B.usable_objects(F.col("objects"))), F.lit(0))).cast("int")))


def frame_validity(frames: DataFrame) -> DataFrame:
    return with_validity(frames).select(
        "log_partition", "log_offset", "camera_id", "validity", "usable_boxes", "reason")


def class_count_columns(objects_col: str = "objects", validity_col: str = "validity") -> list:
    """count_<live class> columns; NULL on error frames."""
    return [
        F.when(F.col(validity_col) != B.VALIDITY_ERROR, B.class_count(F.col(objects_col), i))
        .alias(f"count_{name}")
        for i, name in enumerate(B.LIVE_CLASSES)
    ]


def frame_class_counts(frames: DataFrame) -> DataFrame:
    return with_validity(frames).select("log_partition", "log_offset", *class_count_columns())


def frame_boxes(frames: DataFrame) -> DataFrame:
    """One row per element of a non-empty object list, with obj_no and box_state."""
    ex = frames.where(F.size("objects") > 0).select(
        "log_partition", "log_offset", "log_time", "camera_id", "image_id", "event_time",
        F.posexplode("objects").alias("obj_no", "o"),
    )
    ok = F.col("o.box_state") == BOX_OK
    return ex.select(
        "log_partition", "log_offset", F.col("obj_no").cast("int").alias("obj_no"),
        "camera_id", "image_id", "event_time", "log_time",
        F.col("o.class_id").alias("class_id"), F.col("o.box_state").alias("box_state"),
        *[F.when(ok, F.col("o.bbox")[i]).alias(n) for i, n in enumerate(["xc", "yc", "w", "h"])],
    )


def usable_boxes(frames: DataFrame) -> DataFrame:
    return frame_boxes(frames).where(F.col("box_state") == BOX_OK)


def box_class_names(frames: DataFrame) -> DataFrame:
    b = usable_boxes(frames)
    return b.select(
        "log_partition", "log_offset", "obj_no", "class_id",
        B.live_class_name(F.col("class_id")).alias("live_name"),
        B.batch_class_name(F.col("class_id")).alias("batch_name"),
        F.coalesce(F.col("class_id").between(0, 3), F.lit(False)).alias("known"),
    )


def box_pixel_sizes(frames: DataFrame) -> DataFrame:
    b = usable_boxes(frames)
    cx, cy, wp, hp = B.pixel_centre_size(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"))
    return b.select(
        "log_partition", "log_offset", "obj_no",
        cx.alias("cx"), cy.alias("cy"), wp.alias("w_px"), hp.alias("h_px"),
        (wp.cast("long") * hp.cast("long")).alias("area_px"),
    )


def box_corners(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Batch-path corners x1, y1, x2, y2 and bbox_area of usable boxes with a class."""
    b = usable_boxes(frames).where(F.col("class_id").isNotNull())
    x1, y1, x2, y2 = B.corners(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"))
    return b.select(
        "log_partition", "log_offset", "obj_no", *keep, "class_id",
        x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
    ).withColumn("bbox_area", (F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1")))


def frame_time_buckets(frames: DataFrame) -> DataFrame:
    t = F.col("event_time")
    return frames.where(t.isNotNull()).select(
        "log_partition", "log_offset", "event_time",
        TC.minute_bucket(t).alias("minute_bucket"),
        TC.utc_date(t).alias("event_date"),
        TC.utc_hour(t).alias("hour_of_day"),
        TC.frac_hour(t).alias("frac_hour"),
    )


def unknown_class_boxes(frames: DataFrame) -> DataFrame:
    """Boxes whose class is outside 0-3 (or null), per camera and class."""
    b = usable_boxes(frames).where(F.col("class_id").isNull() | ~F.col("class_id").between(0, 3))
    return b.groupBy("camera_id", "class_id").agg(
        F.count("*").alias("boxes"),
        F.count_distinct("log_partition", "log_offset").alias("frames"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def class_mix_daily(frames: DataFrame) -> DataFrame:
    """Share of each class among usable boxes per camera and UTC day."""
    b = usable_boxes(frames).where(F.col("event_time").isNotNull()).withColumn(
        "event_date", TC.utc_date(F.col("event_time")))
    per = b.groupBy("camera_id", "event_date", "class_id").agg(F.count("*").alias("boxes"))
    day = Window.partitionBy("camera_id", "event_date")
    return per.withColumn("share", F.col("boxes") / F.sum("boxes").over(day))
