"""Detectors, the boxes the reports use, and the evaluation of a detector, on small invented frames."""

import base64
import sys
from datetime import datetime, timedelta

import pytest
from pyspark import cloudpickle
from roadsight.operators.evaluation import match_boxes
from roadsight.operators.reports import daily_vehicle_totals, window_class_stats

# the stand-in model below runs on Python workers, which cannot import this test file
cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = datetime(2024, 3, 4, 10)
OBJECT = "struct<class_id: int, class_present: boolean, box_state: string, bbox: array<float>>"
FRAME = ("log_partition int, log_offset long, log_time timestamp, camera_id string, image_id string, event_time timestamp, "
         f"objects array<{OBJECT}>")


def annotation(class_id=2, state="ok", bbox=(0.5, 0.5, 0.2, 0.2)):
    return class_id, class_id is not None, state, list(bbox) if state == "ok" else None


def frame(n, objects, *rest):
    return (0, n, T0 + timedelta(seconds=n), "cam_01", f"i{n}", T0 + timedelta(seconds=n), objects, *rest)


def box(x, class_id=1, score=0.9, track_id=None, size=10.0):
    return x, 0.0, None if x is None else x + size, size, class_id, score, track_id


def make_model():
    def run(raw):
        if raw.endswith(b"bad"):
            raise ValueError("made up for this test")
        return [(0.0, 0.0, 10.0, 10.0, 1, 0.9, None)] * (len(raw) % 2)
    return run


def test_boxes_without_a_track_are_no_vehicles(spark):
    rows = [(T0, "c", 1, 7, track, speed) for track, speed in ((1, 10.0), (1, 10.0), (2, 20.0), (-1, 0.0))]
    det = spark.createDataFrame(rows, "event_time timestamp, camera_id string, class_id int, minute_bucket long, track_no long, avg_speed double")
    assert [tuple(r)[2:] for r in daily_vehicle_totals(det).collect()] == [(2, 10.0)]
    assert {(r.unique_car_count, r.avg_speed_car_kmh) for r in window_class_stats(det).collect()} == {(2, 15.0)}
    assert {(r.unique_car_count, r.avg_speed_car_kmh) for r in window_class_stats(det.where("track_no < 0")).collect()} == {(0, 0.0)}


def test_each_true_box_is_taken_once():
    truth = [(0, 0, 10, 10), (1, 0, 11, 10)]
    assert match_boxes([(0, 0, 10, 10), (0, 0, 10, 10), (0, 0, 10, 10), (None, 0, 1, 1)], truth) == [True, True, False, False]
    assert match_boxes([(0, 0, 0, 10)], [(0, 0, 0, 10)]) == [False] and match_boxes([], truth) == []
