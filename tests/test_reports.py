"""The batch reports against plain Python, over an invented detections table."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest

from roadsight.functions.boxes import BATCH_CLASSES
from roadsight.operators import reports as R

DETECTIONS = ("log_partition int, log_offset long, obj_no int, camera_id string, event_time timestamp, class_id int, minute_bucket long, "
              "track_no int, world_x double, world_y double, overlap_area double, bbox_area double, avg_speed double")
EPOCH = datetime(1970, 1, 1)
AREAS = {"a": 400.0, "b": 1000.0, "closed": 0.0}


@pytest.fixture(scope="module")
def rows():
    """Made-up boxes: two days, hours with and without congestion, short and long tracks, and boxes that no track holds."""
    draw, found = random.Random(8), []
    for n in range(260):
        camera = draw.choice(["a", "a", "b", "closed", "unknown"])
        time = datetime(2024, 3, 4, 22) + timedelta(hours=draw.choice([0, 1, 2, 3]), seconds=draw.randrange(150), milliseconds=draw.choice([0, 500]))
        minute = int((time - EPOCH).total_seconds() // 60)
        for obj in range(draw.randrange(1, 4)):
            track = draw.choice([-1, 1, 2, 3])
            speed = 0.0 if track < 0 else 10.0 * track + minute % 7
            x, y = (None, None) if draw.random() < 0.1 else (draw.uniform(-5, 30), draw.uniform(0, 90))
            found.append((0, n, obj, camera, time, track % 6 if track > 0 else draw.randrange(6), minute, track, x, y, draw.uniform(0, 250), 300.0, speed))
    return found


@pytest.fixture(scope="module")
def det(spark, rows):
    return spark.createDataFrame(rows, DETECTIONS).persist()


@pytest.fixture(scope="module")
def density(spark, det):
    return R.frame_road_density(det, spark.createDataFrame(list(AREAS.items()), "camera_id string, batch_area double")).persist()


@pytest.fixture(scope="module")
def frames(rows):
    """Percent of the road covered, by camera and time."""
    covered = defaultdict(float)
    for r in rows:
        covered[r[3], r[4]] += r[10]
    return {k: 100 * s / AREAS.get(k[0], 1.0) if AREAS.get(k[0], 1.0) else None for k, s in covered.items()}


def windows(time):
    """Starts of the two one-minute windows that hold a time."""
    start = EPOCH + timedelta(seconds=(time - EPOCH).total_seconds() // 30 * 30)
    return start, start - timedelta(seconds=30)


def same(found, expected):
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


def test_density_of_frames_and_windows(density, frames):
    same({(r.camera_id, r.event_time): r.density_pct for r in density.collect()}, frames)
    inside = defaultdict(list)
    for (camera, time), value in frames.items():
        for start in windows(time):
            inside[start, camera].append(value)
    expected = {k: (len(v), mean([x for x in v if x is not None]) if any(x is not None for x in v) else None) for k, v in inside.items()}
    found = R.window_road_density(density).collect()
    assert all(r.window_end - r.window_start == timedelta(minutes=1) for r in found)
    same({(r.window_start, r.camera_id): (r.frames, r.avg_density_pct) for r in found if r.avg_density_pct is not None}, {k: v for k, v in expected.items() if v[1] is not None})
    assert {(r.window_start, r.camera_id) for r in found if r.avg_density_pct is None} == {k for k, v in expected.items() if v[1] is None}


def test_vehicles_and_speeds_of_windows(det, density, rows):
    tracks = defaultdict(lambda: [{} for _ in BATCH_CLASSES])
    for r in rows:
        for start in windows(r[4]):
            classes = tracks[start, r[3]]
            if r[5] < 4 and r[7] != -1:
                classes[r[5]][r[6], r[7]] = r[12]
    expected = {k: [len(c) for c in v] + [mean(c.values()) if c else 0.0 for c in v] for k, v in tracks.items()}
    columns = [f"unique_{c}_count" for c in BATCH_CLASSES] + [f"avg_speed_{c}_kmh" for c in BATCH_CLASSES]
    stats = R.window_class_stats(det)
    same({(r.window_start, r.camera_id): [r[c] for c in columns] for r in stats.collect()}, expected)
    report = R.traffic_stats_1min(stats, R.window_road_density(density)).collect()
    same({(r.window_start, r.camera_id): [r[c] for c in columns] for r in report}, expected)
    assert {"avg_density_pct"} <= set(report[0].asDict())


def test_congestion_and_daily_summary(det, density, frames, rows):
    hot = defaultdict(list)
    for (camera, time), value in frames.items():
        if value is not None and value > 50:
            hot[camera, time.date()].append(time)
    slots = {(c, d, h): sum(t.hour == h for t in times) for (c, d), times in hot.items() for h in {t.hour for t in times}}
    same({(r.camera_id, r.event_date, r.hour_of_day): r.congested_frames for r in R.congested_hour_slots(density).collect()}, slots)
    peaks = {k: min((-slots[*k, t.hour], t.hour) for t in times)[1] for k, times in hot.items()}
    last = {k: max(t.hour + t.minute / 60 + (t.second + t.microsecond / 1e6) / 3600 for t in times) for k, times in hot.items()}
    found = {(r.camera_id, r.event_date): (r.peak_hour, r.last_congested_hour) for r in R.peak_congestion_hour(density).collect()}
    assert {k: v[0] for k, v in found.items()} == peaks
    assert all(abs(found[k][1] - hour) < 1 / 3600 for k, hour in last.items())
    hours = {k: len(times) / 3600 / 2 for k, times in hot.items()}
    same({(r.camera_id, r.event_date): r.congestion_hours for r in R.congestion_hours(density, fps=2).collect()}, hours)
    days = defaultdict(list)
    for r in rows:
        days[r[3], r[4].date()].append(r)
    totals = {k: (len({(r[6], r[7]) for r in v if r[7] != -1}), mean(r[12] for r in v)) for k, v in days.items()}
    same({(r.camera_id, r.event_date): (r.total_vehicles_all_types, r.avg_speed_day) for r in R.daily_vehicle_totals(det).collect()}, totals)
    summary = {(r.camera_id, r.event_date): r for r in R.traffic_daily_summary(det, density, fps=2).collect()}
    assert set(summary) == set(totals) > set(peaks)  # days without congestion stay, with nulls
    assert {k: (r.total_vehicles_all_types, r.peak_hour) for k, r in summary.items()} == {k: (v[0], peaks.get(k)) for k, v in totals.items()}
    assert {k: r.congestion_hours for k, r in summary.items() if r.congestion_hours is not None} == pytest.approx(hours)


def test_heatmaps(det, rows):
    points = defaultdict(list)
    for r in rows:
        if r[8] is not None:
            points[r[3], r[4].date()].append(r)
    cells = defaultdict(int)
    for key, inside in points.items():
        ranges = [(min(r[i] for r in inside), max(r[i] for r in inside)) for i in (8, 9)]
        for r in inside:
            cells[*key, *(min(int(50 * (r[8 + i] - low) / (high - low)), 49) for i, (low, high) in enumerate(ranges))] += 1
    grid = R.position_heatmap(det)
    assert {(r.camera_id, r.event_date, r.bin_x, r.bin_y): r.n for r in grid.collect()} == cells
    catalog = {(r.camera_id, r.date): (r.heatmap_url, r.points) for r in R.heatmap_catalog(grid).collect()}
    assert catalog == {(c, str(d)): (f"reports/heatmaps/{c}_{d:%Y%m%d}", len(v)) for (c, d), v in points.items()}
    kept = {r[:3] for v in points.values() for r in (sorted(v, key=lambda r: (r[4], *r[:3]))[::2] if len(v) > 60 else v)}
    assert min(map(len, points.values())) <= 60 < max(map(len, points.values()))
    thinned = [r[:3] for r in R.thinned_heatmap_positions(det, limit=60).collect()]
    assert set(thinned) == kept and len(thinned) == len(kept)


def test_one_position_lies_in_the_middle_of_its_grid(spark, rows):
    one = spark.createDataFrame([next(r for r in rows if r[8] is not None)], DETECTIONS)
    assert [(r.bin_x, r.bin_y, r.n) for r in R.position_heatmap(one).collect()] == [(25, 25, 1)]
