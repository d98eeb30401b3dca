"""Vehicle tracks across consecutive frames, and the detections fact table.

Tracks are assigned per (camera, minute) group, the unit the batch reports
count vehicles in: boxes of consecutive frames are linked greedily by IoU.
That step is sequential within a group, so it runs as a grouped pandas
function over box columns only (no images); groups are bounded by one
minute of one camera. Everything after it (segments, speeds, the fact
table) is window arithmetic on the same partitioning, without a new shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.functions import timecols as TC

MIN_IOU = 0.3
#: The track number of boxes that no track holds.
UNTRACKED = -1
# Segment speeds outside (0, MAX_PLAUSIBLE_KMH) are ignored in a track's mean.
MAX_PLAUSIBLE_KMH = 150.0

FRAME_ORDER = ["event_time", "log_time", "log_partition", "log_offset"]
TRACK_KEY = ["camera_id", "minute_bucket", "track_no"]
#: The columns that decide the track of a box, besides the order of rows.
TRACKED_BY = ["camera_id", "minute_bucket", "log_partition", "log_offset", "obj_no", "class_id", "x1", "y1", "x2", "y2"]


def iou(a: tuple, b: tuple) -> float:
    """IoU of two boxes (x1, y1, x2, y2); 0 when either has no positive area."""
    aa = (a[2] - a[0]) * (a[3] - a[1])
    ab = (b[2] - b[0]) * (b[3] - b[1])
    if aa <= 0 or ab <= 0:
        return 0.0
    iw = min(a[2], b[2]) - max(a[0], b[0])
    ih = min(a[3], b[3]) - max(a[1], b[1])
    if iw <= 0 or ih <= 0:
        return 0.0
    inter = iw * ih
    return inter / (aa + ab - inter)


class GroupTracker:
    """Greedy IoU tracking over frames fed in order, one (camera, minute) group at a time.

    The first frame of a group starts a track per box. In each later frame,
    pairs of a box and a track of the preceding frame with equal class and
    IoU >= ``min_iou`` (boxes without a positive area have none) are taken by
    descending IoU (ties: lower obj_no, then lower track_no), skipping boxes and tracks already taken; other boxes start
    new tracks. Track numbers count from 1 in creation order within the group.
    """

    def __init__(self, min_iou: float = MIN_IOU):
        self.min_iou = min_iou
        self.group = None
        self.prev: list[tuple] = []  # (x1, y1, x2, y2, area, class_id, track_no) of the preceding frame
        self.next_no = 1

    def frame(self, group, boxes: list[tuple], classes: list, objs: list) -> list[int]:
        if group != self.group:
            self.group, self.prev, self.next_no = group, [], 1
        pairs = []
        # The IoU of ``iou``, written out because a call for each pair takes longer than the sums.
        areas = [(x2 - x1) * (y2 - y1) for x1, y1, x2, y2 in boxes]
        for c, (x1, y1, x2, y2) in enumerate(boxes):
            k, area = classes[c], areas[c]
            for px1, py1, px2, py2, parea, pk, t in self.prev:
                if k != pk or area <= 0 or parea <= 0:
                    continue
                iw = (px2 if px2 < x2 else x2) - (px1 if px1 > x1 else x1)
                if iw <= 0:
                    continue
                ih = (py2 if py2 < y2 else y2) - (py1 if py1 > y1 else y1)
                if ih <= 0:
                    continue
                v = iw * ih / (area + parea - iw * ih)
                if v >= self.min_iou:
                    pairs.append((-v, objs[c], t, c))
        tracks = [0] * len(boxes)
        if pairs:
            pairs.sort()
            used = set()
            for _, _, t, c in pairs:
                if tracks[c] or t in used:
                    continue
                tracks[c] = t
                used.add(t)
        for c in range(len(boxes)):
            if not tracks[c]:
                tracks[c] = self.next_no
                self.next_no += 1
        self.prev = [(*box, area, k, t) for box, area, k, t in zip(boxes, areas, classes, tracks)]
        return tracks


def _frames_of(pdf: pd.DataFrame) -> list[tuple[int, int]]:
    """(start, end) row ranges of consecutive rows with the same frame key."""
    part = pdf["log_partition"].to_numpy()
    off = pdf["log_offset"].to_numpy()
    new = np.ones(len(pdf), dtype=bool)
    new[1:] = (part[1:] != part[:-1]) | (off[1:] != off[:-1])
    starts = np.flatnonzero(new).tolist()
    return list(zip(starts, starts[1:] + [len(pdf)]))


def _track_rows(pdf: pd.DataFrame, tracker: GroupTracker, frames: list[tuple[int, int]]) -> np.ndarray:
    boxes = list(zip(pdf["x1"].tolist(), pdf["y1"].tolist(), pdf["x2"].tolist(), pdf["y2"].tolist()))
    cls = pdf["class_id"].tolist()
    obj = pdf["obj_no"].tolist()
    cam = pdf["camera_id"].tolist()
    minute = pdf["minute_bucket"].tolist()
    out = np.zeros(len(pdf), dtype=np.int32)
    for s, e in frames:
        out[s:e] = tracker.frame((cam[s], minute[s]), boxes[s:e], cls[s:e], obj[s:e])
    return out


def track_sorted_batches(batches, min_iou: float = MIN_IOU):
    """Track rows sorted by (camera, minute, frame order, obj_no), batch by batch.

    The last frame of each batch may continue in the next one, so it is held
    back and tracked with the next batch; the tracker state carries over.
    """
    tracker = GroupTracker(min_iou)
    pending = None
    for pdf in batches:
        df = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
        if len(df) == 0:
            continue
        frames = _frames_of(df)
        keep = frames[-1][0]
        done = df.iloc[:keep].reset_index(drop=True)
        if len(done):
            yield done.assign(track_no=_track_rows(done, tracker, frames[:-1]))
        pending = df.iloc[keep:].reset_index(drop=True)
    if pending is not None and len(pending):
        yield pending.assign(track_no=_track_rows(pending, tracker, _frames_of(pending)))


def with_track_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted Arrow batches with their ``track_no``; only the columns that tracking reads become Python values."""
    waiting: list[pa.RecordBatch] = []

    def read() -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting.append(batch)
            yield batch.select(TRACKED_BY).to_pandas()

    for tracked in track_sorted_batches(read()):
        rows = pa.Table.from_batches(waiting)
        done = rows.slice(0, len(tracked)).append_column("track_no", pa.array(tracked["track_no"], pa.int32()))
        waiting[:] = rows.slice(len(tracked)).to_batches()
        yield from done.to_batches()


def assign_tracks(pdf: pd.DataFrame, min_iou: float = MIN_IOU) -> pd.DataFrame:
    """Tracks for boxes held in memory; without camera_id or minute_bucket all rows form one group."""
    pdf = pdf.copy()
    for col, default in (("camera_id", ""), ("minute_bucket", 0)):
        if col not in pdf:
            pdf[col] = default
    pdf = pdf.sort_values(["camera_id", "minute_bucket"] + FRAME_ORDER + ["obj_no"],
                          kind="mergesort").reset_index(drop=True)
    return pd.concat(list(track_sorted_batches([pdf], min_iou)), ignore_index=True)


def annotation_tracks(boxes: DataFrame) -> DataFrame:
    """Add minute_bucket and track_no to batch boxes.

    ``boxes`` needs camera_id, event_time (non-null), log_time, log_partition,
    log_offset, obj_no, class_id, x1, y1, x2, y2; other columns pass through.
    Rows are hash-partitioned by (camera, minute) and sorted inside each
    partition by Spark; one pass over the sorted Arrow batches assigns tracks,
    so there is no per-group Python call and no group is held whole.
    """
    b = boxes.where(F.col("event_time").isNotNull()).withColumn(
        "minute_bucket", TC.minute_bucket(F.col("event_time")))
    b = b.repartition("camera_id", "minute_bucket").sortWithinPartitions(
        "camera_id", "minute_bucket", *FRAME_ORDER, "obj_no")
    schema = T.StructType(b.schema.fields + [T.StructField("track_no", T.IntegerType())])

    return b.mapInArrow(with_track_numbers, schema)


def with_track_segments(tracked: DataFrame) -> DataFrame:
    """Add seg_dt_s, seg_dist_m, seg_speed_kmh: the step from the track's previous ground point.

    Only rows with a ground position take part; the previous point is the
    closest earlier row of the track that has one.
    """
    order = Window.partitionBy(*TRACK_KEY).orderBy(*FRAME_ORDER, "obj_no").rowsBetween(
        Window.unboundedPreceding, -1)
    has = F.col("world_x").isNotNull() & F.col("world_y").isNotNull()
    point = F.when(has, F.struct("event_time", "world_x", "world_y"))
    t = tracked.withColumn("_prev", F.last(point, ignorenulls=True).over(order))
    dt = TC.seconds_between(F.col("event_time"), F.col("_prev.event_time"))
    dist = F.sqrt(F.pow(F.col("world_x") - F.col("_prev.world_x"), 2)
                  + F.pow(F.col("world_y") - F.col("_prev.world_y"), 2))
    seg = has & F.col("_prev").isNotNull() & (dt > 0)
    return (t.withColumn("seg_dt_s", F.when(seg, dt))
            .withColumn("seg_dist_m", F.when(seg, dist))
            .withColumn("seg_speed_kmh", F.when(seg, 3.6 * dist / dt))
            .drop("_prev"))


def with_track_speed(segmented: DataFrame) -> DataFrame:
    """Add avg_speed: the track's mean plausible segment speed (0.0 when none)."""
    track = Window.partitionBy(*TRACK_KEY)
    v = F.col("seg_speed_kmh")
    plausible = F.when((v > 0) & (v < MAX_PLAUSIBLE_KMH), v)
    return segmented.withColumn("avg_speed", F.coalesce(F.avg(plausible).over(track), F.lit(0.0)))


def track_segments(segmented: DataFrame) -> DataFrame:
    return segmented.where(F.col("seg_dt_s").isNotNull()).select(
        *TRACK_KEY, "log_partition", "log_offset", "obj_no",
        F.col("seg_dt_s").alias("dt_s"), F.col("seg_dist_m").alias("dist_m"),
        F.col("seg_speed_kmh").alias("speed_kmh"))


def track_average_speed(with_speed: DataFrame) -> DataFrame:
    return with_speed.groupBy(*TRACK_KEY).agg(
        F.first("class_id").alias("class_id"), F.count("*").alias("points"),
        F.first("avg_speed").alias("avg_speed"))


DETECTION_COLUMNS = [
    "log_partition", "log_offset", "obj_no", "camera_id", "event_time", "class_id", "minute_bucket",
    "track_no", "world_x", "world_y", "overlap_area", "bbox_area", "avg_speed",
]
