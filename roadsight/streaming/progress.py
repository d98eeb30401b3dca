"""Recording streaming progress as a table, the input of the telemetry jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from roadsight.sources.tables import QUERY_PROGRESS


class ProgressRecorder(StreamingQueryListener):
    """Appends every progress event of the session's queries to a query_progress table.

    One small row per micro-batch (query id, run id, batch id, the progress
    JSON), written by the listener on the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        row = [(str(p.id), str(p.runId), int(p.batchId), p.json)]
        self.spark.createDataFrame(row, QUERY_PROGRESS).write.mode("append").parquet(self.path)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def record_progress(spark: SparkSession, path: str) -> ProgressRecorder:
    """Start recording progress of all streaming queries of ``spark`` to ``path``."""
    recorder = ProgressRecorder(spark, path)
    spark.streams.addListener(recorder)
    return recorder
