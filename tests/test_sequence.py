"""Bucketed ordered scans equal a plain per-key sort, also across bucket borders."""

import random

from pyspark.sql import functions as F

from roadsight.operators.sequence import ordered_rank, previous_row, running_max_before, time_bucket
from roadsight.operators.quantiles import exact_quantiles


def rows(n=600, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        out.append((key, rnd.randint(0, 5000), i, rnd.choice([None, rnd.randint(0, 100)]), rnd.random() < 0.7))
    return out


def test_previous_row_and_running_max(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, t long, id long, v long, el boolean").withColumn(
        "ts", F.timestamp_seconds("t"))
    bucket = time_bucket(F.col("ts"), 60)
    prev = {r.id: (r.p.id if r.p else None) for r in previous_row(
        df, ["k"], ["ts", "id"], ["v"], bucket, out="p", eligible=F.col("el")).collect()}
    mx = {r.id: r.m for r in running_max_before(df, ["k"], ["ts", "id"], "v", bucket, "m").collect()}
    rk = {r.id: r.rank for r in ordered_rank(df, ["k"], ["ts", "id"], bucket).collect()}
    by_key = {}
    for k, t, i, v, el in sorted(data, key=lambda r: (r[1], r[2])):
        by_key.setdefault(k, []).append((i, v, el))
    for k, seq in by_key.items():
        last_el, best = None, None
        for pos, (i, v, el) in enumerate(seq, start=1):
            assert prev[i] == (last_el if el else None)
            assert mx[i] == best
            assert rk[i] == pos
            if el:
                last_el = i
            if v is not None:
                best = v if best is None else max(best, v)


def test_exact_quantiles_match_sorted_positions(spark):
    rnd = random.Random(3)
    data = [("g1", float(rnd.choice([1, 2, 3, 4]))) for _ in range(50)] + [("g1", 1e-7), ("g1", 0.0)]
    data += [("g2", rnd.expovariate(50.0)) for _ in range(700)] + [("g2", None), ("g3", 5.0)]
    data += [("g4", float(v)) for v in (1, 2, 3, 4)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]).collect()}
    for g in ("g1", "g2", "g3", "g4"):
        vals = sorted(v for k, v in data if k == g and v is not None)
        n = len(vals)
        assert got[g].n == n
        for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert getattr(got[g], name) == vals[int(n * p)]
    assert got["g4"].p50 == 3.0
