"""Telemetry and training-log summaries against plain Python."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row

from roadsight.operators import telemetry as T
from roadsight.operators import training as TR


def test_send_percentiles_use_floor_position(spark):
    t0 = datetime(2024, 3, 4)
    rows = [Row(run_id="r", camera_id="c", image_id=str(i), sent_at=t0 + timedelta(seconds=i), send_s=float(v))
            for i, v in enumerate([1, 2, 3, 4])]
    rows.append(Row(run_id="r", camera_id="c", image_id="x", sent_at=t0, send_s=None))
    df = spark.createDataFrame(rows)
    p = T.send_latency_percentiles(df).collect()[0]
    assert (p.n, p.p50_s, p.p95_s, p.p99_s) == (4, 3.0, 4.0, 4.0)
    s = T.ingest_summary(df).collect()[0]
    assert s.frames == 4 and s.elapsed_s == 3.0 and s.frames_per_s == pytest.approx(4 / 3)


def test_progress_flattening(spark):
    # made-up progress records for the test
    recs = [
        {"timestamp": "2024-03-04T07:31:05.434Z", "batchId": 0, "numInputRows": 10, "inputRowsPerSecond": 5.0,
         "processedRowsPerSecond": 2.0, "durationMs": {"addBatch": 100, "getBatch": 1, "triggerExecution": 200},
         "sources": [{"description": "s"}]},
        {"timestamp": "2024-03-04T07:31:20.434Z", "batchId": 1, "numInputRows": 0,
         "durationMs": {"latestOffset": 2, "triggerExecution": 3}, "sources": []},
    ]
    df = spark.createDataFrame([Row(query_id="q", run_id="r", batch_id=i, progress=json.dumps(r))
                                for i, r in enumerate(recs)])
    bp = {r.batch_id: r for r in T.batch_progress(df).collect()}
    assert bp[0].total_duration_ms == 301 and bp[0].n_sources == 1 and bp[0].add_batch_ms == 100
    assert bp[1].input_rate == 0.0 and bp[1].add_batch_ms == 0 and bp[1].total_duration_ms == 5
    lag = T.lagging_batches(T.batch_progress(df)).collect()
    assert [r.batch_id for r in lag] == [0]


def test_final_epoch_metrics(spark):
    rows = [Row(run_id="a", epoch=1, map50_95=0.5, precision=0.1),
            Row(run_id="a", epoch=2, map50_95=None, precision=0.2),
            Row(run_id="a", epoch=2, map50_95=None, precision=0.3)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, map50_95 double, precision double")
    for m in TR.METRICS:
        if m not in df.columns:
            df = df.withColumn(m, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("double"))
    r = TR.training_run_metrics(df).collect()[0]
    assert (r.final_epoch, r.epochs_logged, r.precision, r.map50_95) == (2, 3, 0.3, 0.0)
    c = TR.training_convergence(df).collect()[0]
    assert (c.best_epoch, c.final_epoch, c.ended_at_best, c.resumed) == (1, 1, True, True)
