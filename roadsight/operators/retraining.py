"""The daily decision whether the detector has enough new messages to train on again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.operators.dataset import BATCH_SIZE, EPOCHS, IMAGE_SIZE, RETRAIN_THRESHOLD, retrain_gate
from roadsight.session import cut_lineage

DAY_MICROS = 86_400_000_000
OFFSETS = "array<struct<log_partition:int,log_offset:bigint>>"
CHECKS = "array<struct<day:bigint,new_messages:bigint,requested:boolean>>"


def retraining_schedule(log: DataFrame, threshold: int = RETRAIN_THRESHOLD) -> DataFrame:
    """One check per UTC midnight of the log's history, with the messages that are new at it.

    Messages carry over from check to check until ``threshold`` of them have
    come together; that check requests training and records the last offset
    of every log partition. The log is counted by day first, and only the
    daily counts are walked through in order.
    """
    day = F.floor(F.unix_micros("log_time") / DAY_MICROS).cast("long") + 1
    daily = log.groupBy(day.alias("day"), "log_partition").agg(
        F.count("*").alias("messages"), F.max("log_offset").alias("log_offset"))
    counted = daily.groupBy("day").agg(F.sum("messages").alias("messages"))
    history = counted.agg(F.map_from_entries(F.collect_list(F.struct("day", "messages"))).alias("counts"),
                          F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")

    def check(so_far: Column, today: Column) -> Column:
        new = so_far["waiting"] + F.coalesce(F.try_element_at("counts", today), F.lit(0))
        due = new >= threshold
        row = F.struct(today.alias("day"), new.alias("new_messages"), due.alias("requested"))
        return F.struct(F.when(due, F.lit(0)).otherwise(new).cast("long").alias("waiting"),
                        F.concat(so_far["checks"], F.array(row)).cast(CHECKS).alias("checks"))

    start = F.struct(F.lit(0).cast("long").alias("waiting"), F.array().cast(CHECKS).alias("checks"))
    checks = history.select(F.inline(F.aggregate(F.sequence("first", "last"), start, check, lambda end: end["checks"])))

    # A partition's last offset holds from its day until the partition's next day with messages.
    by_day = Window.partitionBy("log_partition").orderBy("day")
    last_day = F.coalesce(F.lead("day").over(by_day) - 1, checks.agg(F.max("day")).scalar())
    held = daily.select("log_partition", "day", F.max("log_offset").over(by_day).alias("log_offset"), last_day.alias("until"))
    offsets = (held.select("log_partition", "log_offset", F.explode(F.sequence("day", "until")).alias("day"))
               .groupBy("day").agg(F.array_sort(F.collect_list(F.struct("log_partition", "log_offset"))).alias("offsets")))
    return checks.join(offsets, "day", "left").select(
        F.timestamp_micros(F.col("day") * DAY_MICROS).alias("check_time"), "new_messages", "requested",
        F.when(F.col("requested"), F.col("offsets")).alias("offsets"))


def publish_requests(schedule: DataFrame, path: str) -> None:
    """Write one training request per requesting check, with the offsets it counted up to.

    Every check has a folder of its own that a rerun replaces, so no request
    is published twice.
    """
    (schedule.where("requested")
        .select(F.date_format("check_time", "yyyy-MM-dd").alias("check_date"), "check_time", "new_messages", "offsets",
                F.lit(EPOCHS).alias("epochs"), F.lit(BATCH_SIZE).alias("batch_size"), F.lit(IMAGE_SIZE).alias("image_size"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("check_date").json(path))


def _counted_before(spark: SparkSession, path: str) -> dict[int, int]:
    """The last offset per log partition that the requests below ``path`` counted."""
    try:
        stored = spark.read.schema(f"offsets {OFFSETS}").json(path)
    except AnalysisException:  # nothing published yet
        return {}
    last = stored.select(F.inline("offsets")).groupBy("log_partition").agg(F.max("log_offset").alias("log_offset"))
    return {row.log_partition: row.log_offset for row in last.collect()}


def request_training(log: DataFrame, path: str, threshold: int = RETRAIN_THRESHOLD) -> DataFrame:
    """Counts the messages since the last request below ``path`` and publishes a new one if they are enough.

    A request records the offsets it counted up to, so the next check starts
    after them, and a check that runs again publishes nothing twice. Returns
    the gate's row as it was before publishing.
    """
    gate = cut_lineage(retrain_gate(log, _counted_before(log.sparkSession, path), threshold))
    last = log.groupBy("log_partition").agg(F.max("log_offset").alias("log_offset"))
    offsets = last.agg(F.array_sort(F.collect_list(F.struct("log_partition", "log_offset"))).alias("offsets"))
    gate.where("should_train").drop("threshold", "should_train").join(offsets).write.mode("append").json(path)
    return gate
