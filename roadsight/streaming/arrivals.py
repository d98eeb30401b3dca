"""Reading a stored message log as a stream in the order in which its messages arrived.

Spark's file source admits files, in the order in which they were written. What
a file holds may have arrived at any time, and one large file is one batch.
``ArrivalRanges`` admits stretches of arrival time instead. Each micro-batch gets
the start and end of one stretch and reads its messages from the log with
Spark's own reader, which skips what lies outside. How many files hold the log
makes no difference.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from roadsight.sources.frame_log import spread

MAX_ROWS = 5_000_000
MINUTE = 60_000_000


@dataclass
class LogFeed:
    """A stream, and how to get the log rows that belong to one of its micro-batches."""

    stream: DataFrame
    rows: Callable[[DataFrame], DataFrame]


class RangePartition(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start, self.stop = start, stop


class RangeReader(DataSourceStreamReader):
    """Offsets are arrival times in microseconds: everything before them has been read."""

    def __init__(self, options: dict):
        self.stops = [int(s) for s in options["stops"].split(",")]
        self.follow_s = float(options["follow_s"]) if "follow_s" in options else None
        self.at = self.stops[0]

    def initialOffset(self) -> dict:
        return {"before": self.stops[0]}

    def latestOffset(self) -> dict:
        """One stretch ahead of what has been planned, so that a backlog is read in steps."""
        later = next((s for s in self.stops if s > self.at), None)
        if later is None and self.follow_s is not None:
            later = max(self.at, int((time.time() - self.follow_s) * 1e6))
        return {"before": self.at if later is None else later}

    def partitions(self, start: dict, end: dict) -> list[RangePartition]:
        # a restarted stream calls this with its stored position before it asks for new data
        self.at = end["before"]
        return [] if start == end else [RangePartition(start["before"], end["before"])]

    def read(self, partition: RangePartition) -> Iterator[tuple]:
        yield partition.start, partition.stop


class ArrivalRanges(DataSource):
    """Stretches of arrival time that end at the given ``stops``; with ``follow_s`` the clock sets later ones."""

    @classmethod
    def name(cls) -> str:
        return "arrival_ranges"

    def schema(self) -> str:
        return "start long, stop long"

    def streamReader(self, schema) -> RangeReader:
        return RangeReader(self.options)


def arrival_stops(log: DataFrame, max_rows: int = MAX_ROWS) -> list[int]:
    """Whole minutes that cut the log into stretches of about ``max_rows`` rows, as microseconds.

    A stretch never ends within a minute, so a minute with more rows makes a
    larger one. Only the cuts reach the driver.
    """
    minutes = log.groupBy(F.floor(F.unix_micros("log_time") / MINUTE).alias("minute")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.orderBy("minute"))
    parts = minutes.select("minute", F.floor((total - 1) / max_rows).alias("part"))
    cuts = parts.groupBy("part").agg(F.min("minute").alias("first"), F.max("minute").alias("last")).orderBy("first").collect()
    return [c["first"] * MINUTE for c in cuts[:1]] + [(c["last"] + 1) * MINUTE for c in cuts]


def arrival_feed(spark: SparkSession, log: DataFrame, max_rows: int = MAX_ROWS, follow_s: float | None = None) -> LogFeed:
    """The stored ``log`` as a stream in arrival order.

    By default the stream ends with the log as it is now. With ``follow_s`` it
    goes on with what is added, that many seconds behind the clock: a message
    stored later than that after its arrival is missed.
    """
    spark.dataSource.register(ArrivalRanges)
    stops = arrival_stops(log, max_rows) or [0]
    options = {"stops": ",".join(map(str, stops))} | ({} if follow_s is None else {"follow_s": follow_s})
    stream = spark.readStream.format("arrival_ranges").options(**options).load()

    def rows(ranges: DataFrame) -> DataFrame:
        start, stop = ranges.agg(F.min("start"), F.max("stop")).first()
        return spread(log.where((F.col("log_time") >= F.timestamp_micros(F.lit(start))) & (F.col("log_time") < F.timestamp_micros(F.lit(stop)))))

    return LogFeed(stream, rows)


def direct_feed(log_stream: DataFrame) -> LogFeed:
    """A stream of log rows, such as a broker's, whose own order and batches are good enough."""
    return LogFeed(log_stream, lambda batch: batch)
