"""Jobs over the producer send log and the streaming progress log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators import delivery
from roadsight.operators import telemetry as T
from roadsight.operators import training as TR
from roadsight.plans.inputs import log_frames, table


def camera_send_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send times and blocking per camera."""
    return T.camera_send_stats(table(spark, base_dir, "send_log"))


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cameras, frames, send times, blocking and frames per second of each producer run."""
    return T.ingest_summary(table(spark, base_dir, "send_log"))


def send_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 send times per producer run."""
    return T.send_latency_percentiles(table(spark, base_dir, "send_log"))


def approx_send_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass send-time percentile estimates per camera."""
    return T.approx_send_latency_percentiles(table(spark, base_dir, "send_log"))


def batch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per micro-batch of the streaming monitor."""
    return T.batch_progress(table(spark, base_dir, "query_progress"))


def lagging_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-batches that processed slower than 0.8 of their input rate."""
    return T.lagging_batches(batch_progress(spark, base_dir))


def cumulative_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rows, batches and rate of each stream run from its first data batch."""
    return T.cumulative_progress(batch_progress(spark, base_dir))


def first_data_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten data batches of each stream run."""
    return T.first_data_batches(batch_progress(spark, base_dir))


def stream_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data and empty batches, rows, phase times and rates per stream run."""
    return T.stream_run_summary(batch_progress(spark, base_dir))


def restarted_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-batches recorded under more than one run (re-run after a restart)."""
    return T.restarted_batches(batch_progress(spark, base_dir))


def training_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final-epoch losses and validation metrics of each detector training run."""
    return TR.training_run_metrics(table(spark, base_dir, "epoch_metrics"))


def best_training_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten training runs with the best final mAP50-95."""
    return TR.best_training_runs(training_run_metrics(spark, base_dir))


def training_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: the epoch of peak validation quality and whether training ended there."""
    return TR.training_convergence(table(spark, base_dir, "epoch_metrics"))


def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per camera: frames lost, repeated or never logged as sent, and how long delivery took."""
    return delivery.delivery_audit(table(spark, base_dir, "send_log"), log_frames(spark, base_dir))
