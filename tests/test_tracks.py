"""Greedy IoU tracking by hand, and track speeds."""

from datetime import datetime, timedelta

import pandas as pd
import pytest

from roadsight.operators.tracks import assign_tracks

T0 = datetime(2024, 3, 4, 10, 0, 0)


def frame(i, boxes):
    return [dict(event_time=T0 + timedelta(seconds=i), log_time=T0 + timedelta(seconds=i), log_partition=0,
                 log_offset=i, obj_no=k, class_id=c, x1=x1, y1=y1, x2=x2, y2=y2)
            for k, (c, x1, y1, x2, y2) in enumerate(boxes)]


def test_tracks_follow_overlapping_boxes():
    rows = (frame(0, [(1, 0, 0, 10, 10), (2, 50, 50, 60, 60)])
            + frame(1, [(2, 51, 51, 61, 61), (1, 1, 0, 11, 10), (1, 100, 100, 110, 110)])
            + frame(2, [(1, 2, 0, 12, 10), (1, 1, 0, 11, 10), (3, 0, 0, 0, 10)]))
    out = assign_tracks(pd.DataFrame(rows)).sort_values(["log_offset", "obj_no"])
    # frame 2: box 1 is identical to track 1 (IoU 1.0) and wins it; box 0 starts track 4
    assert out["track_no"].tolist() == [1, 2, 2, 1, 3, 4, 1, 5]


def test_class_must_match_and_iou_threshold():
    rows = frame(0, [(1, 0, 0, 10, 10)]) + frame(1, [(2, 0, 0, 10, 10)]) + frame(2, [(2, 6, 0, 16, 10)])
    out = assign_tracks(pd.DataFrame(rows)).sort_values("log_offset")
    # frame 1 changes class: new track; frame 2 overlaps with IoU 4/16 = 0.25 < 0.3: new track
    assert out["track_no"].tolist() == [1, 2, 3]


def test_track_speed_pipeline(spark):
    from pyspark.sql import functions as F

    from roadsight.operators.tracks import track_average_speed, with_track_segments, with_track_speed
    rows = [("c", 1, 0, i, 0, 1, T0 + timedelta(seconds=i), float(i * 10), 0.0) for i in range(3)]
    rows.append(("c", 1, 0, 3, 0, 1, T0 + timedelta(seconds=3), None, None))
    rows.append(("c", 1, 0, 4, 0, 1, T0 + timedelta(seconds=4), 1000.0, 0.0))
    df = spark.createDataFrame(rows, "camera_id string, minute_bucket long, log_partition int, log_offset long, "
                                     "obj_no int, track_no int, event_time timestamp, world_x double, world_y double")
    df = df.withColumn("log_time", F.col("event_time")).withColumn("class_id", F.lit(1))
    seg = with_track_speed(with_track_segments(df))
    got = {r.log_offset: r for r in seg.collect()}
    assert got[1].seg_speed_kmh == pytest.approx(36.0) and got[2].seg_speed_kmh == pytest.approx(36.0)
    # the step across the missing position spans two seconds and is implausibly fast
    assert got[4].seg_dt_s == pytest.approx(2.0) and got[4].seg_speed_kmh > 150
    assert got[0].avg_speed == pytest.approx(36.0)
    t = track_average_speed(seg).collect()[0]
    assert t.points == 5 and t.avg_speed == pytest.approx(36.0)


def test_batch_borders_do_not_change_tracks():
    import random

    from roadsight.operators.tracks import track_sorted_batches
    rnd = random.Random(5)
    rows = []
    for cam in ("a", "b"):
        for minute in (1, 2):
            for f in range(30):
                x = rnd.uniform(0, 50)
                rows += [dict(r, camera_id=cam, minute_bucket=minute, log_partition=minute,
                              log_offset=f + (100 if cam == "b" else 0))
                         for r in frame(f, [(rnd.choice([1, 2]), x + k * 20, 0, x + k * 20 + 15, 15)
                                            for k in range(rnd.randint(0, 3))])]
    whole = assign_tracks(pd.DataFrame(rows))
    cuts = sorted(rnd.sample(range(1, len(whole)), 12))
    parts = [whole.iloc[s:e].drop(columns="track_no") for s, e in zip([0] + cuts, cuts + [len(whole)])]
    split = pd.concat(list(track_sorted_batches(iter(parts))), ignore_index=True)
    assert split["track_no"].tolist() == whole["track_no"].tolist()


def test_arrow_batches_keep_their_other_columns():
    import pyarrow as pa

    from roadsight.operators.tracks import with_track_numbers
    rows = [dict(r, camera_id="a", minute_bucket=i // 4, note=None if i % 2 else i)
            for i in range(9) for r in frame(i, [(1, i, 0, i + 10, 10), (1, i + 50, 0, i + 60, 10)])]
    whole = pa.Table.from_pylist(rows)
    batches = [b for start in range(0, 18, 5) for b in whole.slice(start, 5).to_batches()]
    tracked = pa.Table.from_batches(with_track_numbers(iter(batches)))
    assert tracked.drop_columns("track_no").equals(whole)
    assert tracked["track_no"].to_pylist() == assign_tracks(pd.DataFrame(rows))["track_no"].tolist() == [1, 2] * 9


def test_event_times_are_read_once(spark):
    from roadsight.operators.frames import box_corners
    from roadsight.sources.frame_log import frames, parse_frame_log
    log = spark.createDataFrame([], "log_partition int, log_offset long, log_time timestamp, msg_key binary, msg_value binary")
    boxes = box_corners(frames(parse_frame_log(log)).where("event_time IS NOT NULL"), keep=("event_time",))
    assert "RLIKE" not in boxes._jdf.queryExecution().analyzed().toString().split("Generate")[0]
