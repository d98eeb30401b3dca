"""End-to-end jobs and raw-input readers on small inputs the tests build."""

import json
import os
import tempfile

import pytest
from roadsight.sources.readers import read_road_shape_files, read_training_logs


def test_raw_readers(spark):
    root = tempfile.mkdtemp(prefix="roadsight-raw-")
    os.makedirs(f"{root}/roads")
    with open(f"{root}/roads/g01.json", "w") as fh:
        json.dump({"shapes": [{"label": "road", "points": [[0, 0], [10, 0], [10, 10]]}]}, fh)
    g = read_road_shape_files(spark, f"{root}/roads").collect()
    assert g[0].geometry_id == "g01" and g[0].shapes[0].points[1] == [10.0, 0.0]
    os.makedirs(f"{root}/runs/run_a")
    with open(f"{root}/runs/run_a/results.csv", "w") as fh:
        fh.write("   epoch,  train/box_loss,  metrics/mAP50-95(B),  val/box_loss\n")
        fh.write("1, 1.5, 0.2, 1.7\n2, 1.2, , 1.4\n")
    logs = {r.epoch: r for r in read_training_logs(spark, f"{root}/runs/*/results.csv").collect()}
    assert logs[1].run_id == "run_a" and logs[1].map50_95 == 0.2 and logs[2].map50_95 is None
    assert logs[2].val_box_loss == 1.4 and logs[1].recall is None


def test_parsed_frames_and_quarantine_are_written(spark, odd_dir):
    from roadsight.sources.frame_log import parse_frame_log, write_parsed
    from roadsight.sources.tables import read_table
    out = tempfile.mkdtemp(prefix="roadsight-parsed-")
    parsed = parse_frame_log(read_table(spark, odd_dir, "frame_log"))
    write_parsed(parsed, f"{out}/frames", f"{out}/quarantine")
    write_parsed(parsed, f"{out}/frames", f"{out}/quarantine")
    ok = spark.read.parquet(f"{out}/frames")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert ok.count() + bad.count() == parsed.count()
    assert "event_date" in ok.columns and bad.columns == ["log_partition", "log_offset", "log_time", "msg_key"]
