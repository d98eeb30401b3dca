"""Message decoding checked against a plain-Python reading of every log row."""

import json
import re

import pyarrow.parquet as pq
from pyspark.sql import Row

from roadsight.sources.frame_log import parse_frame_log
from roadsight.sources.tables import FRAME_LOG, read_table, table_path

TIME = re.compile(r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?")


def expected_row(value):
    try:
        d = json.loads(value.decode("utf-8")) if value is not None else None
    except (ValueError, UnicodeDecodeError):
        d = None
    if not isinstance(d, dict) or not isinstance(d.get("camera_id"), str):
        return None
    objs = d.get("objects")
    states = None
    if isinstance(objs, list):
        states = []
        for e in objs:
            if e is None:
                states.append("null_object")
                continue
            b = e.get("bbox")
            if b is None or b == []:
                states.append("no_box")
            elif isinstance(b, list) and len(b) == 4 and all(isinstance(x, (int, float)) for x in b):
                states.append("ok")
            else:
                states.append("bad_box")
    ts = d.get("timestamp")
    return {
        "camera_id": d["camera_id"],
        "raw_time": ts if isinstance(ts, str) else None,
        "timed": isinstance(ts, str) and TIME.fullmatch(ts) is not None,
        "has_image": isinstance(d.get("image"), str),
        "states": states,
    }


def test_parse_matches_python_reading(spark, odd_dir):
    got = {(r.log_partition, r.log_offset): r for r in parse_frame_log(read_table(spark, odd_dir, "frame_log"))
           .select("log_partition", "log_offset", "status", "camera_id", "raw_time", "event_time", "has_image",
                   "n_objects", "objects").collect()}
    rows = pq.read_table(table_path(odd_dir, "frame_log")).to_pylist()
    assert len(got) == len(rows)
    for r in rows:
        g = got[(r["log_partition"], r["log_offset"])]
        exp = expected_row(r["msg_value"])
        if exp is None:
            assert g.status == "rejected" and g.camera_id is None and g.n_objects is None
            continue
        assert g.status == "ok"
        assert g.camera_id == exp["camera_id"]
        assert g.raw_time == exp["raw_time"]
        assert (g.event_time is not None) == exp["timed"]
        assert g.has_image == exp["has_image"]
        if exp["states"] is None:
            assert g.objects is None and g.n_objects is None
        else:
            assert [o.box_state for o in g.objects] == exp["states"]
            assert g.n_objects == len(exp["states"])


def test_parse_edge_messages(spark):
    # made-up messages for the test, one per kind of damage
    values = [
        b'{"camera_id": "cam_01", "timestamp": "2024-03-04T10:00:00Z", "image_id": "a", "image": null,'
        b' "objects": [{"class_id": 1, "bbox": [0.5, 0.5, 0.1, 0.1]}]}',
        b'{"camera_id": 5, "objects": []}',
        b'[1, 2]',
        b'',
        b'{"camera_id": "cam_01", "objects": [{"class_id": 1, "bbox": "x"}, null, {"bbox": null}]}',
        b'{"camera_id": "cam_01", "objects": "n/a", "timestamp": " 2024-03-04T10:00:00"}',
        b'{"camera_id": "cam_01", "objects": [{"class_id": 2, "bbox": [0.1, 0.2',
        None,
    ]
    log = spark.createDataFrame([Row(log_partition=0, log_offset=i, log_time=None, msg_key=b"k", msg_value=v)
                                 for i, v in enumerate(values)],
                                "log_partition int, log_offset long, log_time timestamp, msg_key binary, msg_value binary")
    out = {r.log_offset: r for r in parse_frame_log(log).collect()}
    assert out[0].status == "ok" and out[0].event_time is not None and out[0].objects[0].box_state == "ok"
    assert [out[i].status for i in (1, 2, 3, 6, 7)] == ["rejected"] * 5
    assert [o.box_state for o in out[4].objects] == ["bad_box", "null_object", "no_box"]
    assert out[5].objects is None and out[5].n_objects is None and out[5].event_time is None


def test_text_after_the_message_rejects_it(spark):
    # made-up messages: one good one, with braces in a string, and things written after or around it
    good = '{"camera_id": "cam_01", "image_id": "a}b{", "objects": [{"class_id": 1, "bbox": [0.1, 0.2, 0.3, 0.4]}, null]}'
    plain = '{"camera_id": "cam_01", "objects": []}'
    fine = [good, f" {good} \n", plain, '{"camera_id": "c", "extra": {"a": {}}}']
    junk = ["] junk", "],[1", "}", "{}", ",0] {}", ', "x": {}', " x", f",{plain}", plain, "],0]"]
    texts = fine + [text + rest for text in (good, plain) for rest in junk]
    log = spark.createDataFrame([(0, i, None, b"k", t.encode()) for i, t in enumerate(texts)], FRAME_LOG)
    found = [r.status for r in parse_frame_log(log).orderBy("log_offset").collect()]
    assert found == ["ok"] * len(fine) + ["rejected"] * (len(texts) - len(fine))
