"""Mixing, vector search, quotation linking and components on small invented tables."""

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from roadsight.llm import nearest
from roadsight.llm.components import connected_components
from roadsight.llm.mixing import mix, source_targets
from roadsight.llm.nearest import top_inner_products
from roadsight.llm.quotes import quotation_links, reply_order


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 400), (None, 500)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3 share 3000 words; a stops at 200, c at 800 and null at 1000, and b takes the rest.
    assert found == {"a": 200.0, "b": 1000.0, "c": 800.0, None: 1000.0}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (5 + i * 37 % 90), f"s{i % 3}" if i % 7 else None) for i in range(600)] + [(600, None, "s0"), (601, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mix(table).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, mix(table.repartition(5)).collect()), key=str)
    assert len(first) == len(rows) and all(0 <= r["copies"] <= 2 for r in first)
    for source in {r["source"] for r in first}:
        own = [r for r in first if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 5
    assert mix(table.limit(0)).count() == 0


def test_scores_below_the_best_of_a_block_are_left_out():
    scores = np.random.default_rng(5).integers(-50, 50, (20, 999)).astype("f4")
    least = nearest._at_least(scores, 5)
    assert ((scores >= least[:, None]).sum(axis=1) >= 5).all() and (scores >= least[:, None]).mean() < 0.1


def test_top_inner_products_of_large_blocks_match_brute_force(spark):
    vectors = np.random.default_rng(4).integers(-3, 4, (1500, 6))  # small numbers, so many scores are equal
    table = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_inner_products(table, F.col("vec_id") % 50 == 0, block=700).collect()
    scores = vectors @ vectors.T
    expected = {(q, rank + 1, i, scores[q, i]) for q in range(0, 1500, 50)
                for rank, i in enumerate(sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[q, i], i))[:5])}
    assert {tuple(r) for r in found} == expected


def test_top_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)]  # ties
    odd = [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (950, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_inner_products(table, F.col("vec_id") % 50 == 0, block=64).collect()}
    whole = np.floor(256 * np.array([v for _, v in vectors], dtype=np.float32).astype(float))
    expected = {}
    for q in range(0, 340, 50):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(340), -scores)) if j != q][:5]
        expected |= {(q, r + 1): (j, int(scores[j])) for r, j in enumerate(best)}
    assert found == expected
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_quotes_rebuild_the_conversation(spark):
    # Invented messages: b and c answer a, d answers b and quotes a through it, e quotes nobody known.
    rows = [
        ("t", "a", 1, "Where is the report?"),
        ("t", "b", 2, "On the shelf.\n> Where is  the Report?"),
        ("t", "c", 3, "> Where is the report?\nNo idea."),
        ("t", "d", 4, "Found it.\n> On the shelf.\n>> Where is the report?"),
        ("t", "e", 5, "> Never written.\nHello"),
        ("u", "f", 6, "> Where is the report?"),
        (None, "g", 7, None),
    ]
    messages = spark.createDataFrame(rows, "thread string, message_id string, sent int, text string")
    links = quotation_links(messages)
    assert {(r["message_id"], r["level"], r["original_id"]) for r in links.collect()} == {("b", 1, "a"), ("c", 1, "a"), ("d", 1, "b"), ("d", 2, "a")}
    placed = reply_order(messages, links)
    found = {r["message_id"]: (r["answers"], r["depth"], r["conversation_id"], r["text"]) for r in placed.collect()}
    assert found["d"] == ("b", 2, "a", "Found it.") and found["c"] == ("a", 1, "a", "No idea.")
    assert found["e"] == (None, 0, "e", "Hello") and found["g"] == (None, 0, "g", "")
    assert [r["message_id"] for r in placed.where("conversation_id = 'a'").orderBy("reply_path").collect()] == ["a", "b", "d", "c"]
    assert not re.search("Python|Pandas|Arrow", links._jdf.queryExecution().executedPlan().toString())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 110), 100)


def test_corpus_stages_keep_repeated_rows_once_and_null_ids(spark, tmp_path):
    # Invented texts; the last two end with the same passage.
    passage = " ".join(f"p{i}" for i in range(150))
    texts = [" ".join(f"{c}{i}" for i in range(120)) + (passage if c in "cd" else "") for c in "abcd"]
    rows = [(7, texts[0])] * 3 + [(None, texts[1]), (None, texts[2]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(2).write.parquet(str(tmp_path / "docs"))
    for table in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        once = corpus_pipeline.near_duplicates(spark, table, "")
        assert sorted(r["text"] for r in once.collect()) == texts
        once.write.mode("overwrite").parquet(str(tmp_path / "once"))
        once = spark.read.parquet(str(tmp_path / "once"))
        whole = corpus_pipeline.repeated_strings(spark, once, "")
        assert sorted(r["text"][:9] for r in whole.collect()) == [t[:9] for t in texts]
        assert None in {r["doc_id"] for r in corpus_pipeline.source_mix(spark, once, "").collect()}
    assert sorted(str(r["doc_id"]) for r in mix(docs).collect()) == ["3", "7", "7", "7", "None", "None"]
