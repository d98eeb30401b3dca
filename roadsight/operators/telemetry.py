"""Pipeline telemetry: producer send statistics and streaming progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions import timecols as TC
from roadsight.operators.quantiles import exact_quantiles

# A send that blocks longer than this counts as blocked; longer than SLOW as slow.
BLOCKED_S = 0.05
SLOW_S = 0.2
# A batch falls behind when it processes slower than this share of its input rate.
LAG_RATIO = 0.8


def _sent(send_log: DataFrame) -> DataFrame:
    return send_log.where(F.col("send_s").isNotNull())


def camera_send_stats(send_log: DataFrame) -> DataFrame:
    s = F.col("send_s")
    return _sent(send_log).groupBy("camera_id").agg(
        F.count("*").alias("frames"), F.avg(s).alias("avg_send_s"), F.min(s).alias("min_send_s"),
        F.max(s).alias("max_send_s"), F.count_if(s > BLOCKED_S).alias("blocked"),
        F.sum(F.when(s > BLOCKED_S, s)).alias("blocked_s"),
        F.count_if(s > SLOW_S).alias("slow"),
    ).select("camera_id", "frames", "avg_send_s", "min_send_s", "max_send_s", "blocked",
             F.coalesce("blocked_s", F.lit(0.0)).alias("blocked_s"),
             (100.0 * F.col("blocked") / F.col("frames")).alias("blocked_pct"), "slow")


def ingest_summary(send_log: DataFrame) -> DataFrame:
    s = F.col("send_s")
    out = _sent(send_log).groupBy("run_id").agg(
        F.count_distinct("camera_id").alias("cameras"), F.count("*").alias("frames"),
        F.avg(s).alias("avg_send_s"), F.max(s).alias("max_send_s"),
        F.count_if(s > BLOCKED_S).alias("blocked"), F.count_if(s > SLOW_S).alias("slow"),
        F.min("sent_at").alias("_first"), F.max("sent_at").alias("_last"),
    )
    elapsed = TC.seconds_between(F.col("_last"), F.col("_first"))
    return out.select(
        "run_id", "cameras", "frames", "avg_send_s", "max_send_s", "blocked",
        (100.0 * F.col("blocked") / F.col("frames")).alias("blocked_pct"), "slow",
        elapsed.alias("elapsed_s"),
        F.when(elapsed != 0, F.col("frames") / elapsed).alias("frames_per_s"))


def send_latency_percentiles(send_log: DataFrame) -> DataFrame:
    """Exact p50/p95/p99 per run: the value at 0-based position floor(n * p)."""
    return exact_quantiles(_sent(send_log), ["run_id"], "send_s", [0.5, 0.95, 0.99],
                           ["p50_s", "p95_s", "p99_s"])


def approx_send_latency_percentiles(send_log: DataFrame, accuracy: int = 20000) -> DataFrame:
    """One-pass percentile estimates per camera (rank error about 1/accuracy of n)."""
    q = F.percentile_approx("send_s", [0.5, 0.95, 0.99], accuracy)
    return _sent(send_log).groupBy("camera_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "camera_id", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
        F.col("q")[2].alias("p99_s"))


PROGRESS_SCHEMA = (
    "timestamp string, batchId long, numInputRows long, inputRowsPerSecond double, "
    "processedRowsPerSecond double, durationMs map<string,long>, sources array<string>"
)


def batch_progress(progress: DataFrame) -> DataFrame:
    """One typed row per micro-batch from the JSON progress records."""
    p = progress.withColumn("_p", F.from_json("progress", PROGRESS_SCHEMA))
    d = F.col("_p.durationMs")

    def ms(key: str):
        return F.coalesce(F.try_element_at(d, F.lit(key)), F.lit(0)).cast("long")

    return p.select(
        "query_id", "run_id", "batch_id",
        F.col("_p.timestamp").try_cast("timestamp").alias("event_time"),
        F.coalesce("_p.numInputRows", F.lit(0)).cast("long").alias("num_input_rows"),
        F.coalesce("_p.inputRowsPerSecond", F.lit(0.0)).alias("input_rate"),
        F.coalesce("_p.processedRowsPerSecond", F.lit(0.0)).alias("process_rate"),
        ms("triggerExecution").alias("trigger_execution_ms"),
        ms("addBatch").alias("add_batch_ms"), ms("getBatch").alias("get_batch_ms"),
        F.coalesce(F.aggregate(F.map_values(d), F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x, F.lit(0))),
                   F.lit(0)).cast("long").alias("total_duration_ms"),
        F.coalesce(F.size("_p.sources"), F.lit(0)).cast("int").alias("n_sources"),
    )


def lagging_batches(bp: DataFrame, ratio: float = LAG_RATIO) -> DataFrame:
    c = (F.col("num_input_rows") > 0) & (F.col("input_rate") > 0) & (F.col("process_rate") > 0) & (
        F.col("process_rate") < ratio * F.col("input_rate"))
    return bp.where(c).select(
        "run_id", "batch_id", "num_input_rows", "input_rate", "process_rate",
        (F.col("input_rate") - F.col("process_rate")).alias("gap"),
        (F.col("process_rate") / F.col("input_rate")).alias("ratio"))


def cumulative_progress(bp: DataFrame) -> DataFrame:
    """Running totals of each run from its first data batch on."""
    w = Window.partitionBy("run_id")
    first = F.min(F.when(F.col("num_input_rows") > 0, F.col("batch_id"))).over(w)
    f = bp.withColumn("_first", first).where(F.col("batch_id") >= F.col("_first"))
    wr = Window.partitionBy("run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    first_time = F.min_by("event_time", "batch_id").over(w)
    f = (f.withColumn("running_rows", F.sum("num_input_rows").over(wr).cast("long"))
         .withColumn("batches_since_first", F.count("*").over(wr))
         .withColumn("elapsed_s", TC.seconds_between(F.col("event_time"), first_time)))
    return f.select("run_id", "batch_id", "running_rows", "batches_since_first", "elapsed_s",
                    F.when(F.col("elapsed_s") != 0, F.col("running_rows") / F.col("elapsed_s")).alias("overall_rate"))


def first_data_batches(bp: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` data batches of each run and how many data batches followed.

    The top-k is a ranked filter (limited per partition before the shuffle);
    the per-run total is a separate aggregation joined back on the few rows.
    """
    d = bp.where(F.col("num_input_rows") > 0)
    w = Window.partitionBy("run_id").orderBy("batch_id")
    top = d.withColumn("seq", F.row_number().over(w)).where(F.col("seq") <= k)
    totals = d.groupBy("run_id").agg(F.count("*").alias("_total"))
    return top.join(totals, "run_id").select(
        "run_id", F.col("seq").cast("int").alias("seq"), "batch_id", "num_input_rows", "process_rate",
        F.greatest(F.col("_total") - k, F.lit(0)).cast("long").alias("remaining"))


def stream_run_summary(bp: DataFrame) -> DataFrame:
    data = F.col("num_input_rows") > 0

    def over_data(c):
        return F.when(data, c)

    out = bp.groupBy("run_id").agg(
        F.count_if(data).alias("data_batches"), F.count_if(~data).alias("empty_batches"),
        F.min(over_data(F.col("batch_id"))).alias("first_data_batch"),
        F.max(over_data(F.col("batch_id"))).alias("last_data_batch"),
        F.sum(over_data(F.col("num_input_rows"))).cast("long").alias("total_rows"),
        F.sum(over_data(F.col("trigger_execution_ms"))).cast("long").alias("total_trigger_ms"),
        F.avg(over_data(F.col("trigger_execution_ms"))).alias("mean_trigger_ms"),
        F.avg(over_data(F.col("add_batch_ms"))).alias("mean_add_batch_ms"),
        F.avg(over_data(F.col("process_rate"))).alias("avg_process_rate"),
        F.max(over_data(F.col("process_rate"))).alias("peak_process_rate"),
        F.min(F.when(data & (F.col("process_rate") != 0), F.col("process_rate"))).alias("min_process_rate"),
    )
    return out.select(
        "run_id", "data_batches", "empty_batches", "first_data_batch", "last_data_batch", "total_rows",
        F.when(F.col("data_batches") > 0, F.col("total_rows") / F.col("data_batches")).alias("mean_rows"),
        "total_trigger_ms", "mean_trigger_ms", "mean_add_batch_ms", "avg_process_rate",
        "peak_process_rate", "min_process_rate",
        F.try_divide(F.col("total_rows"), F.col("total_trigger_ms") / 1000.0).alias("throughput"))


def restarted_batches(bp: DataFrame) -> DataFrame:
    g = bp.groupBy("query_id", "batch_id").agg(
        F.count_distinct("run_id").alias("runs"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"), F.min("num_input_rows").alias("min_rows"),
        F.max("num_input_rows").alias("max_rows"))
    return g.where(F.col("runs") >= 2).withColumn("same_rows", F.col("min_rows") == F.col("max_rows"))
