"""Live monitor: hand-computed speeds and statuses, and the streams that need no state."""

import os
import shutil
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from roadsight.operators import monitor as MO
from roadsight.sources.frame_log import frames, parse_frame_log
from roadsight.sources.tables import FRAME_LOG

T0 = datetime(2024, 3, 4, 10, 0, 0)


def message(cam, t, boxes, image_id="i"):
    objs = ", ".join(f'{{"class_id": {c}, "bbox": [{x}, {y}, {w}, {h}]}}' for c, x, y, w, h in boxes)
    ts = t.strftime("%Y-%m-%dT%H:%M:%S.%f")
    return f'{{"camera_id": "{cam}", "timestamp": "{ts}", "image_id": "{image_id}", "image": null, "objects": [{objs}]}}'.encode()


def log_df(spark, msgs):
    return spark.createDataFrame(
        [Row(log_partition=0, log_offset=i, log_time=T0 + timedelta(seconds=i), msg_key=b"k", msg_value=m)
         for i, m in enumerate(msgs)], FRAME_LOG)


def areas(spark, px=921600):
    return spark.createDataFrame([Row(camera_id="cam_01", road_px=px)], "camera_id string, road_px long")


def test_speeds_and_status_by_hand(spark):
    # made-up frames: one car moving 40 px right in 1 s, then a jammed frame
    msgs = [
        message("cam_01", T0, [(1, 0.5, 0.5, 0.1, 0.1)]),
        message("cam_01", T0 + timedelta(seconds=1), [(1, 0.53125, 0.5, 0.1, 0.1), (0, 0.1, 0.1, 0.01, 0.01)]),
        message("cam_01", T0 + timedelta(seconds=2), [(1, 0.5, 0.5, 1.0, 0.6)]),
        message("cam_01", T0 + timedelta(seconds=30), [(1, 0.5, 0.5, 0.1, 0.1)]),
    ]
    f = MO.monitor_frames(frames(parse_frame_log(log_df(spark, msgs))), areas(spark))
    rows = {r.log_offset: r for r in f.collect()}
    assert rows[0].speed_car == 0.0 and not rows[0].linked
    # 40 px / 20 px per metre / 1 s * 3.6 = 7.2 km/h
    assert rows[1].speed_car == pytest.approx(7.2)
    assert rows[1].speed_motorbike == 0.0 and rows[1].count_motorbike == 1
    assert rows[2].traffic_status == "JAMMED" and rows[2].alert_message == "Jammed!"
    assert rows[2].density == pytest.approx(round(1280 * 432 / 921600, 4))
    assert not rows[3].linked and rows[3].speed_car == 0.0


def test_flatten_insights(spark):
    from roadsight.operators.monitor import flatten_insights
    # a made-up stored insight record for the test
    text = ('{"counts": {"motorbike": 1, "car": 2, "bus": 0, "container": 0}, "speeds": {"motorbike": 3.5, '
            '"car": 0.0, "bus": 0.0, "container": 0.0}, "density": 0.3, "traffic_status": "CROWDED", '
            '"alert_message": "Crowded!"}')
    r = flatten_insights(spark.createDataFrame([("cam_01", text)], "camera_id string, insights string")).first()
    assert (r.count_car, r.traffic_status, r.speed_motorbike) == (2, "CROWDED", 3.5)


def test_hourly_speed_profile_matches_box_speeds(spark, small_dir):
    from roadsight.plans import monitor as PM
    prof = PM.hourly_speed_profile(spark, small_dir)
    speeds = PM.box_nearest_match_speeds(spark, small_dir).where("matched")
    assert prof.agg(F.sum("boxes")).first()[0] == speeds.count()
    assert prof.where((F.col("still_share") < 0) | (F.col("still_share") > 1)).count() == 0


def test_each_box_searches_the_previous_boxes_once(spark):
    frame = "array<struct<obj_no: int, class_id: int, cx: int, cy: int>>"
    df = spark.createDataFrame([([(0, 1, 30, 40), (1, 2, 9, 9)], [(0, 1, 0, 0), (1, 1, 30, 100)])], f"boxes {frame}, prev {frame}")
    found = df.select(MO.match_speeds(df["boxes"], df["prev"], F.lit(2.0)).alias("m"))
    assert [tuple(m) for m in found.first()["m"]] == [(0, 1, 50.0, True, 50 / 20 / 2 * 3.6), (1, 2, None, False, None)]
    assert found._jdf.queryExecution().analyzed().toString().count("array_min") == 1


def test_boxes_are_matched_once_for_each_frame(spark, small_dir):
    from roadsight.plans import monitor as PM
    for job in (PM.hourly_speed_profile, PM.box_nearest_match_speeds):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("array_min(") == 1


def test_linked_frames_without_boxes_have_no_matches(spark):
    rows = [(1, True, []), (2, True, [(0, 3.0)]), (3, False, None), (4, True, None)]
    f = spark.createDataFrame(rows, "log_offset long, linked boolean, matches array<struct<obj_no: int, speed_kmh: double>>")
    assert [(r.log_offset, r.m.speed_kmh) for r in MO.box_matches(f, "log_offset").collect()] == [(2, 3.0)]
