"""The live monitor as a stream: speeds need each camera's previous frame, which is kept in a state table.

Every micro-batch is an ordinary Spark job over its messages, so a busy camera
is spread over many tasks and nothing of it is held in memory. What one batch
passes to the next is each camera's last usable frame. That state lies outside
the stream's checkpoint: a stream with a new checkpoint, for instance after an
upgrade, goes on where another one ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadsight.operators import monitor as MO
from roadsight.operators.joins import dimension_join
from roadsight.operators.sequence import previous_row, time_bucket
from roadsight.session import cut_lineage
from roadsight.sources.frame_log import frames, parse_frame_log
from roadsight.streaming.arrivals import LogFeed

MICRO_BATCH = "15 seconds"
ARRIVAL_ORDER = ["log_time", "log_partition", "log_offset"]
FRAME = [*ARRIVAL_ORDER, "event_time", "boxes"]
STATE_SCHEMA = (
    "camera_id string, frame struct<log_time: timestamp, log_partition: int, log_offset: bigint, event_time: timestamp, "
    "boxes: array<struct<obj_no: int, class_id: int, cx: int, cy: int, area: bigint>>>")
SNAPSHOT_SCHEMA = f"{STATE_SCHEMA}, stream string, batch long, saved_at timestamp, run string, slot int"


class CameraState:
    """Snapshots of each camera's last usable frame, in a folder that several streams may share one after the other.

    A run keeps its last two snapshots, so one is whole whenever the run ends.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.run = spark, path, uuid.uuid4().hex
        self._write(spark.createDataFrame([], STATE_SCHEMA), "", -1, 2)

    def _write(self, cameras: DataFrame, stream: str, batch: int, slot: int) -> None:
        tagged = cameras.select("*", F.lit(stream).alias("stream"), F.lit(batch).cast("long").alias("batch"), F.current_timestamp().alias("saved_at"))
        tagged.write.mode("overwrite").parquet(f"{self.path}/run={self.run}/slot={slot}")

    def before(self, stream: str, batch: int) -> DataFrame:
        """The newest snapshot, passing over those that an earlier attempt of this batch left."""
        saved = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.path).where((F.col("stream") != stream) | (F.col("batch") < batch))
        newest = saved.agg(F.max(F.struct("saved_at", "run", "slot"))).first()[0]
        at = F.lit(False) if newest is None else (F.col("run") == newest["run"]) & (F.col("slot") == newest["slot"])
        return saved.where(at).select("camera_id", "frame")

    def save(self, cameras: DataFrame, stream: str, batch: int) -> None:
        self._write(cameras, stream, batch, batch % 2)


def link_arrivals(f: DataFrame, before: DataFrame, expire_s: float | None = None) -> DataFrame:
    """Adds prev, dt_s, linked and speeds to frames with occupancy.

    ``prev`` is the camera's last usable frame that arrived earlier, in these
    frames or else in the state ``before`` them. A late frame gets no speeds but
    is the previous frame of the next one. With ``expire_s`` a frame is
    forgotten that many seconds after its arrival.
    """
    usable = MO.is_link_candidate()
    linked = previous_row(f, ["camera_id"], ARRIVAL_ORDER, ["event_time", "boxes"], time_bucket(F.col("log_time")), eligible=usable)
    linked = dimension_join(linked, before.select("camera_id", F.col("frame").alias("stored")), "camera_id")
    prev = F.coalesce("prev", "stored")
    fresh = F.lit(True) if expire_s is None else F.unix_micros("log_time") - F.unix_micros(prev["log_time"]) < int(expire_s * 1e6)
    linked = linked.withColumn("prev", F.when(usable & fresh, prev)).drop("stored")
    dt = (F.unix_micros("event_time") - F.unix_micros("prev.event_time")) / 1e6
    near = F.coalesce((dt > MO.MIN_DT_S) & (dt < MO.MAX_DT_S), F.lit(False))
    return MO.with_speeds(linked.withColumn("dt_s", dt).withColumn("linked", usable & near))


def last_frames(f: DataFrame, before: DataFrame, expire_s: float | None = None) -> DataFrame:
    """The state after these frames: each camera's last usable frame by arrival, expired ones left out."""
    usable = f.where(MO.is_link_candidate()).select("camera_id", F.struct(*FRAME).alias("frame"))
    arrival = F.struct(*[F.col(f"frame.{c}") for c in ARRIVAL_ORDER])
    state = usable.unionByName(before).groupBy("camera_id").agg(F.max_by("frame", arrival).alias("frame"))
    now = f.agg(F.max(F.unix_micros("log_time"))).first()[0] if expire_s is not None else None
    return state if now is None else state.where(now - F.unix_micros("frame.log_time") < int(expire_s * 1e6))


def write_batches(path: str, stream: str) -> Callable[[DataFrame, int], None]:
    """A writer of one folder per micro-batch below ``path``; a batch that runs again replaces its own."""
    return lambda rows, batch: rows.write.mode("overwrite").parquet(f"{path}/stream={stream}/batch={batch}")


def start_monitor(
    feed: LogFeed, live_areas: DataFrame, table: str, state: str, checkpoint: str, expire_s: float | None = None,
    report: Callable[[DataFrame], DataFrame] = MO.monitor_rows, write: Callable[[DataFrame, int], None] | None = None,
    trigger: str = MICRO_BATCH,
) -> StreamingQuery:
    """Starts the live monitor over a feed of the log.

    ``report`` picks what is written of each linked frame, by default the
    monitor's row, to the folder ``table``. ``write`` sends it elsewhere; it gets
    the rows and the batch number, and has to replace what an earlier attempt of
    that batch wrote. ``state`` is the folder of the camera state. The stream
    restarts from ``checkpoint`` without losing or repeating a row.
    """
    spark = feed.stream.sparkSession
    stream = sha256(checkpoint.encode()).hexdigest()[:16]
    cameras, write = CameraState(spark, state), write or write_batches(table, stream)

    def run(batch: DataFrame, number: int) -> None:
        f = cut_lineage(MO.frame_status(frames(parse_frame_log(feed.rows(batch))), live_areas))  # decoded once for the three steps below
        before = cameras.before(stream, number)
        write(report(link_arrivals(f, before, expire_s)), number)
        cameras.save(last_frames(f, before, expire_s), stream, number)

    writer = feed.stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=trigger).start()


def drain(query: StreamingQuery) -> None:
    """Lets a query read all there is and stops it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
