"""Plan shape: no row-at-a-time Python, no cartesian products, pruned scans."""

import pytest
from roadsight.plans import monitor, quality, reports, telemetry


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [monitor.realtime_monitor_batch, reports.traffic_stats_1min,
                                 quality.camera_health_daily, telemetry.send_latency_percentiles,
                                 reports.thinned_heatmap_positions])
def test_no_row_python_or_cartesian(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_send_log_scan_is_pruned_and_filtered(spark, small_dir):
    plan = physical(telemetry.camera_send_stats(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "IsNotNull(send_s)" in scan
    assert "run_id" not in scan.split("ReadSchema")[1]
