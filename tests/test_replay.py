"""Publishing frames as a log, reading it back, and the requests of the retraining schedule."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from roadsight.operators import retraining
from roadsight.sources.frame_log import parse_frame_log
from roadsight.sources.tables import FRAME_LOG


def test_messages_carry_over_until_a_request(spark, tmp_path):
    start = datetime(2024, 3, 1, 23, tzinfo=timezone.utc)
    hours = [0, 1, 2, 80, 81]  # one message on the first day, two on the second, none for two days, then two
    rows = [(i % 2, i, start + timedelta(hours=h), b"", b"") for i, h in enumerate(hours)]
    schedule = retraining.retraining_schedule(spark.createDataFrame(rows, FRAME_LOG), threshold=3)
    found = [(r.check_time.day, r.new_messages, r.requested, r.offsets and [tuple(o) for o in r.offsets])
             for r in schedule.orderBy("check_time").collect()]
    assert found == [(2, 1, False, None), (3, 3, True, [(0, 2), (1, 1)]), (4, 0, False, None), (5, 0, False, None), (6, 2, False, None)]
    for _ in range(2):  # a rerun replaces its requests
        retraining.publish_requests(schedule, str(tmp_path))
    assert [r.new_messages for r in spark.read.json(str(tmp_path)).collect()] == [3]
    assert retraining.retraining_schedule(spark.createDataFrame([], FRAME_LOG)).count() == 0


def test_a_request_counts_only_what_came_after_the_last(spark, tmp_path):
    start, path = datetime(2024, 3, 1, tzinfo=timezone.utc), str(tmp_path / "requests")
    log = spark.createDataFrame([(i % 2, i, start, b"", b"") for i in range(10)], FRAME_LOG)
    found = [retraining.request_training(log.where(F.col("log_offset") < n), path, threshold=3).first() for n in (2, 4, 4, 6, 10)]
    assert [(r.new_messages, r.should_train) for r in found] == [(2, False), (4, True), (0, False), (2, False), (6, True)]
    published = sorted((r.new_messages, [tuple(o) for o in r.offsets]) for r in spark.read.json(path).select(
        "new_messages", F.expr("transform(offsets, o -> struct(o.log_partition, o.log_offset))").alias("offsets")).collect())
    assert published == [(4, [(0, 2), (1, 3)]), (6, [(0, 8), (1, 9)])]
