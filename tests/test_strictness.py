"""Malformed messages, changed registries and training logs with several layouts (all invented for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadsight.functions.geometry import rect_union_overlap
from roadsight.operators.frames import box_pixel_sizes
from roadsight.operators.joins import dimension_join
from roadsight.operators.reports import window_class_stats
from roadsight.sources.frame_log import parse_frame_log
from roadsight.sources.readers import read_training_logs

GOOD = '{"camera_id": "cam_01", "timestamp": "2024-03-04T08:00:00", "objects": [{"class_id": 1, "bbox": [0.5, 0.5, 0.1, 0.2]}]}'


def log_of(spark, values):
    rows = [(0, i, dt.datetime(2024, 3, 4), bytearray(b"cam_01"), bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_partition int, log_offset long, log_time timestamp, msg_key binary, msg_value binary")


@pytest.mark.parametrize("value", [
    GOOD.encode() + b" more", GOOD.encode() * 2, GOOD.replace('"', "'").encode(), GOOD.encode()[:-1],
    GOOD.replace("cam_01", "cam\udcff").encode("utf-8", "surrogateescape"), (GOOD + "," + GOOD).encode(),
])
def test_text_that_is_not_one_json_object_is_rejected(spark, value):
    found = parse_frame_log(log_of(spark, [GOOD.encode(), value])).orderBy("log_offset").collect()
    assert [r["status"] for r in found] == ["ok", "rejected"]


@pytest.mark.parametrize("box", ['["0.5", 0.5, 0.1, 0.2]', "[true, 0.5, 0.1, 0.2]", '["NaN", 0.5, 0.1, 0.2]'])
def test_text_and_booleans_are_no_box_numbers(spark, box):
    frame = parse_frame_log(log_of(spark, [GOOD.replace("[0.5, 0.5, 0.1, 0.2]", box).encode()])).first()
    assert frame["status"] == "ok" and frame["objects"][0]["box_state"] == "bad_box"


def test_a_huge_box_number_does_not_stop_the_job(spark):
    frames = parse_frame_log(log_of(spark, [GOOD.replace("0.1, 0.2", "1e12, 0.2").encode()]))
    assert box_pixel_sizes(frames).count() == 1


def test_a_dimension_that_changes_is_read_again(spark, tmp_path):
    path, fact = str(tmp_path / "areas"), spark.createDataFrame([(1,)], "k int")
    for area in (10, 20):
        spark.createDataFrame([(1, area)], "k int, area int").write.mode("overwrite").parquet(path)
        for most in (0, 1000):
            assert dimension_join(fact, spark.read.parquet(path), "k", max_bytes=most).first()["area"] == area


def test_overlap_never_exceeds_the_box(spark):
    third = spark.range(1).select(
        F.array(*[
            F.struct(*[F.lit(v).alias(k) for k, v in {"xa": i / 7, "xb": (i + 1) / 7, "lo_a": 0.0, "lo_b": 0.0, "hi_a": 9.0, "hi_b": 9.0}.items()])
            for i in range(7)
        ]).alias("s"))
    x1, y1, x2, y2 = 0.1, 0.1, 0.9, 0.7
    area = third.select(rect_union_overlap(F.col("s"), *[F.lit(v) for v in (x1, y1, x2, y2)])).first()[0]
    assert (x2 - x1) * (y2 - y1) - 1e-9 < area <= (x2 - x1) * (y2 - y1)


def test_windows_with_only_unknown_classes_keep_a_row(spark):
    at = dt.datetime(2024, 3, 4, 8)
    boxes = spark.createDataFrame([("cam_01", at, 7, at, 1, 30.0)], "camera_id string, event_time timestamp, class_id int, minute_bucket timestamp, track_no int, avg_speed double")
    rows = window_class_stats(boxes).collect()
    assert rows and all(v == 0 for r in rows for k, v in r.asDict().items() if k.startswith(("unique", "avg")))


def test_training_logs_with_two_layouts(spark, tmp_path):
    for run, content in {"a": " epoch, metrics/recall(B), train/box_loss\n1, 0.5, 1.25\n", "b": "epoch,time,train/box_loss\n1,9.0,\n2,9.5,0.75\n"}.items():
        (tmp_path / run).mkdir()
        (tmp_path / run / "results.csv").write_text(content)
    found = {(r["run_id"], r["epoch"]): (r["train_box_loss"], r["recall"]) for r in read_training_logs(spark, f"{tmp_path}/*/results.csv").collect()}
    assert found == {("a", 1): (1.25, 0.5), ("b", 1): (None, None), ("b", 2): (0.75, None)}
