"""The streaming monitor: arrival order, restarts, late frames and state that outlives a stream."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadsight.operators import monitor as MO
from roadsight.operators.geometry import road_pixel_area
from roadsight.sources.frame_log import frames, parse_frame_log
from roadsight.sources.tables import FRAME_LOG, read_table
from roadsight.streaming.arrivals import arrival_feed
from roadsight.streaming.monitor import CameraState, drain, last_frames, start_monitor

T0 = datetime(2024, 3, 4, 10)


def car(camera, second, x, arrives=None):
    """A made-up message: one car at pixel x of a frame taken at a second, and when it arrives."""
    taken = (T0 + timedelta(seconds=second)).isoformat()
    text = f'{{"camera_id": "{camera}", "timestamp": "{taken}", "image_id": "i", "image": null, "objects": [{{"class_id": 1, "bbox": [{x / 1280}, 0.5, 0.1, 0.1]}}]}}'
    return T0 + timedelta(seconds=second if arrives is None else arrives), text


def log_of(spark, messages):
    return spark.createDataFrame([(0, i, at, b"k", text.encode()) for i, (at, text) in enumerate(messages)], FRAME_LOG)


@pytest.fixture
def no_areas(spark):
    return spark.createDataFrame([], "camera_id string, road_px long")


def run(log, areas, folder, name="a", feed=None, **options):
    """One stream over the log until its end; returns the speed of the car in each frame by offset."""
    feed = feed or arrival_feed(log.sparkSession, log, options.pop("max_rows", 10**6))
    drain(start_monitor(feed, areas, f"{folder}/rows-{name}", f"{folder}/state", f"{folder}/checkpoint-{name}", trigger="0 seconds", **options))
    rows = log.sparkSession.read.parquet(f"{folder}/rows-{name}").collect()
    assert len(rows) == len({(r.log_partition, r.log_offset) for r in rows})
    return {r.log_offset: round(r.speed_car, 1) for r in rows}


def test_a_late_frame_has_no_speed_and_is_compared_next(spark, no_areas, tmp_path):
    # The third message was taken before the second, and the car had moved 20 pixels less.
    log = log_of(spark, [car("a", 0, 100), car("a", 2, 140), car("a", 1, 120, arrives=3), car("a", 4, 180), car("b", 5, 0)])
    found = run(log, no_areas, tmp_path)
    # 40 px are 2 m in 2 s, 3.6 km/h; then 60 px or 3 m in the 3 s since the late frame
    assert found == {0: 0.0, 1: 3.6, 2: 0.0, 3: 3.6, 4: 0.0}


def test_speeds_equal_the_batch_monitor_where_arrivals_follow_event_time(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "frame_log")
    times = parse_frame_log(log).select("log_partition", "log_offset", "event_time")
    ordered = log.join(times, ["log_partition", "log_offset"]).withColumn("log_time", F.coalesce("event_time", "log_time")).drop("event_time")
    ordered.write.parquet(str(tmp_path / "log"))
    ordered = spark.read.parquet(str(tmp_path / "log"))
    live = road_pixel_area(read_table(spark, small_dir, "cameras"), read_table(spark, small_dir, "road_geometry"))
    batch = MO.monitor_rows(MO.monitor_frames(frames(parse_frame_log(ordered)), live))
    drain(start_monitor(arrival_feed(spark, ordered, 400), live, str(tmp_path / "rows"), str(tmp_path / "state"), str(tmp_path / "checkpoint"), trigger="0 seconds"))
    assert set(spark.read.parquet(str(tmp_path / "rows")).select(batch.columns).collect()) == set(batch.collect())


def test_a_restart_goes_on_and_repeats_nothing(spark, no_areas, tmp_path):
    messages = [car("a", 60 * i, 100) for i in range(3)] + [car("a", 121, 140)]
    log_of(spark, messages[:2]).write.parquet(str(tmp_path / "log"))
    log = spark.read.schema(FRAME_LOG).parquet(str(tmp_path / "log"))
    assert run(log, no_areas, tmp_path, max_rows=1) == {0: 0.0, 1: 0.0}
    log_of(spark, messages).where("log_offset > 1").write.mode("append").parquet(str(tmp_path / "log"))
    log = spark.read.schema(FRAME_LOG).parquet(str(tmp_path / "log"))
    assert run(log, no_areas, tmp_path, max_rows=1) == {0: 0.0, 1: 0.0, 2: 0.0, 3: 7.2}


def test_a_new_stream_goes_on_from_stored_state(spark, no_areas, tmp_path):
    first, then = [car("a", 0, 100), car("b", 0, 100)], [car("a", 2, 140), car("b", 12, 140)]
    run(log_of(spark, first), no_areas, tmp_path, "old")
    assert run(log_of(spark, then), no_areas, tmp_path, "new") == {0: 3.6, 1: 0.6}


def test_state_expires_only_if_asked_to(spark, no_areas, tmp_path):
    log = log_of(spark, [car("a", 0, 100), car("b", 5, 100), car("b", 11, 100)])
    none = CameraState(spark, str(tmp_path / "state")).before("any", 0)
    f = MO.frame_status(frames(parse_frame_log(log)), no_areas)
    assert {r.camera_id for r in last_frames(f, none).collect()} == {"a", "b"}
    assert {r.camera_id for r in last_frames(f, none, expire_s=10).collect()} == {"b"}
    late = log_of(spark, [car("a", 0, 100), car("a", 5, 140), car("a", 6, 160, arrives=15)])
    assert run(late, no_areas, tmp_path, "kept") == {0: 0.0, 1: 1.4, 2: 3.6}
    assert run(late, no_areas, tmp_path / "other", "gone", expire_s=10) == {0: 0.0, 1: 1.4, 2: 0.0}


def test_a_failed_batch_leaves_usable_state(spark, no_areas, tmp_path):
    log = log_of(spark, [car("a", 0, 100), car("a", 61, 140), car("a", 63, 180)])

    def fail(rows, batch):
        if batch:
            raise OSError("made up for this test")
        rows.write.parquet(f"{tmp_path}/rows-a/batch=0")

    with pytest.raises(Exception, match="made up"):
        run(log, no_areas, tmp_path, max_rows=1, write=fail)
    kept = CameraState(spark, f"{tmp_path}/state").before("another", 0).collect()
    assert [r.frame.log_offset for r in kept] == [0]
