"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from roadsight.plans import monitor, reports, telemetry


def test_distinct_vehicle_estimates(spark, small_dir):
    approx = {(r.event_date, r.camera_id): r for r in reports.approx_daily_distinct_vehicles(spark, small_dir).collect()}
    exact = {(r.event_date, r.camera_id): r.total_vehicles_all_types
             for r in reports.daily_vehicle_totals(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    errors = []
    for k, n in exact.items():
        est = approx[k].approx_vehicles
        if n <= 100:
            assert est == n
        errors.append(abs(est - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def rank_ok(values, v, target, tol):
    s = sorted(values)
    lo = sum(x < v for x in s) + 1
    hi = sum(x <= v for x in s)
    return v in s and lo - tol <= target <= hi + tol


def test_speed_percentile_ranks(spark, small_dir):
    f = monitor.monitored_frames(spark, small_dir)
    speeds = (f.where("linked").select("camera_id", "event_time", F.explode("matches").alias("m"))
              .where("m.matched").select("camera_id", F.to_date("event_time").alias("d"), "m.speed_kmh").collect())
    groups = {}
    for r in speeds:
        groups.setdefault((r.camera_id, r.d), []).append(r.speed_kmh)
    for r in reports.approx_speed_percentiles(spark, small_dir).collect():
        vals = groups[(r.camera_id, r.event_date)]
        n = len(vals)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        assert rank_ok(vals, r.p50_kmh, math.ceil(0.5 * n), tol)
        assert rank_ok(vals, r.p90_kmh, math.ceil(0.9 * n), tol)


def test_send_time_percentile_positions(spark, small_dir):
    exact = {r.camera_id: r for r in spark.read.parquet(f"{small_dir}/send_log.parquet")
             .where("send_s is not null").groupBy("camera_id").agg(F.sort_array(F.collect_list("send_s")).alias("v"))
             .collect()}
    for r in telemetry.approx_send_latency_percentiles(spark, small_dir).collect():
        v = exact[r.camera_id].v
        n = len(v)
        tol = max(1, math.floor(0.005 * n))
        for p, got in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            want = math.floor(n * p)
            positions = [i for i, x in enumerate(v) if x == got]
            assert positions and min(abs(i - want) for i in positions) <= tol
