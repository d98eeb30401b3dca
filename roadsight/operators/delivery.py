"""Comparing what the producer sent with what arrived in the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.functions.timecols import seconds_between


def delivery_audit(send_log: DataFrame, frames: DataFrame) -> DataFrame:
    """Frames lost, repeated or never logged as sent, and the delivery delay, per camera.

    A frame is a (camera_id, image_id). Both sides are reduced to one row per
    frame before they meet, so a camera that sends much costs no more than its
    frames. A frame's delay runs from its first send to its first arrival; a
    repeat is an arrival beyond the number of times the frame was sent.
    """
    frame = ["camera_id", "image_id"]
    sent = send_log.groupBy(*frame).agg(
        F.count("*").alias("sends"), F.count_if(F.col("send_s").isNull()).alias("failed_sends"),
        F.min("sent_at").alias("first_sent"))
    arrived = frames.where(F.col("camera_id").isNotNull() & F.col("image_id").isNotNull()).groupBy(*frame).agg(
        F.count("*").alias("arrivals"), F.min("log_time").alias("first_arrival"))
    both = sent.join(arrived, frame, "full")
    was_sent, has_arrived = F.col("sends").isNotNull(), F.col("arrivals").isNotNull()
    delivered = was_sent & has_arrived
    delay = F.when(delivered, seconds_between(F.col("first_arrival"), F.col("first_sent")))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return both.groupBy("camera_id").agg(
        total("sends"), total("failed_sends"), total("arrivals"),
        F.count_if(was_sent).alias("sent"), F.count_if(delivered).alias("delivered"),
        F.count_if(was_sent & ~has_arrived).alias("lost"), F.count_if(~was_sent).alias("unsent"),
        F.coalesce(F.sum(F.when(delivered, F.greatest(F.col("arrivals") - F.col("sends"), F.lit(0)))), F.lit(0)).alias("repeats"),
        F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"))
