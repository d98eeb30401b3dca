"""Reading the frame message log.

``parse_frame_log`` turns raw log rows (partition, offset, append time, key,
value bytes) into one typed row per message. A message is 'ok' when its value
is a JSON object with a string ``camera_id``; everything else is 'rejected'
and goes to a quarantine table with its offsets, so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.functions import messages as M
from roadsight.functions.timecols import utc_date

#: A log that scans into this many partitions is never spread further.
FEW = 16
STATUS_OK = "ok"
STATUS_REJECTED = "rejected"

PARSED_COLUMNS = [
    "log_partition", "log_offset", "log_time", "status", "camera_id", "image_id",
    "event_time", "has_image", "n_objects",
]

PARSED_SCHEMA = (
    "log_partition int, log_offset long, log_time timestamp, status string, camera_id string, image_id string, "
    "event_time timestamp, has_image boolean, n_objects int"
)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over more cores when the scan yields only a few partitions.

    Decoding messages costs far more than reading them; a small log stored in
    a few large row groups would otherwise be decoded by a few tasks. A log
    that scans into ``FEW`` partitions or more is never moved, however many
    cores there are, so at most a few gigabytes are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW):
        return df.repartition(cores)
    return df


def parse_frame_log(log: DataFrame) -> DataFrame:
    """One row per log row with the message decoded.

    Columns: the log coordinates, ``msg_key``, ``status``, ``camera_id``,
    ``image_id``, ``raw_time``, ``event_time``, ``has_image``, ``image`` (base64
    text), ``n_objects`` and ``objects`` (see ``messages.objects_of``). For
    rejected rows every message field is NULL. Unused columns are pruned by
    the optimizer, so callers only pay for the fields they read.
    """
    coords = ["log_partition", "log_offset", "log_time", "msg_key"]
    text = F.col("msg_value").cast("string")
    parsed = evaluate_once(log, coords, _text=text, _m=M.decode_message(text)).select(
        "*", M.string_value(F.col("_m.camera_id")).alias("_cam"), M.string_value(F.col("_m.timestamp")).alias("_time"))
    cam, raw_time = F.col("_cam"), F.col("_time")
    message = F.struct(
        cam.alias("camera_id"),
        F.variant_get(F.col("_m.image_id"), "$", "string").alias("image_id"),
        raw_time.alias("raw_time"),
        M.event_time_of(raw_time).alias("event_time"),
        M.string_value(F.col("_m.image")).alias("image"),
        M.objects_of(F.col("_m"), F.col("_text")).alias("objects"),
    )
    ok = cam.isNotNull() & M.is_one_value(F.col("_text"), F.col("_m"))
    decoded = evaluate_once(parsed, coords, _ok=F.when(ok, message))
    image, objects = F.col("_ok.image"), F.col("_ok.objects")
    found = F.col("_ok").isNotNull()
    return decoded.select(
        *coords, F.when(found, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_REJECTED)).alias("status"),
        F.col("_ok.camera_id").alias("camera_id"), F.col("_ok.image_id").alias("image_id"),
        F.col("_ok.raw_time").alias("raw_time"), F.col("_ok.event_time").alias("event_time"),
        F.when(found, image.isNotNull()).alias("has_image"),
        image.alias("image"), F.when(objects.isNotNull(), F.size(objects)).alias("n_objects"), objects.alias("objects"),
    )


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus ``exprs``, evaluated once per row.

    The optimizer pushes filters below projections by copying the projected
    expressions into the filter. For the JSON decode that would run the parse
    again for every predicate. Producing the values through a one-element
    ``inline`` keeps them as generator output, which filters cannot be pushed
    through, so each message is decoded exactly once.

    The values are computed in a projection of their own, because Spark
    compiles projections but interprets what stands within a generator.
    """
    values = df.select(*keep, *[e.alias(k) for k, e in exprs.items()])
    return values.select(*keep, F.inline(F.array(F.struct(*exprs))))


def frames(parsed: DataFrame) -> DataFrame:
    """Messages that parsed ('ok'): the frames every other job reads."""
    return parsed.where(F.col("status") == STATUS_OK)


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the log coordinates and raw key of each rejected message."""
    return parsed.where(F.col("status") == STATUS_REJECTED).select(
        "log_partition", "log_offset", "log_time", "msg_key"
    )


def write_parsed(parsed: DataFrame, frames_path: str, quarantine_path: str) -> None:
    """Write parsed frames partitioned by event date, and rejected messages to quarantine.

    Dynamic partition overwrite replaces only the dates present, so a rerun
    over the same log replaces its rows instead of duplicating them.
    """
    (frames(parsed).drop("msg_key")
        .withColumn("event_date", utc_date(F.col("event_time")))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date").parquet(frames_path))
    rejected(parsed).write.mode("overwrite").parquet(quarantine_path)
