"""The tree of shared beginnings, structure repair and token files, against plain Python on small invented tables."""

import heapq
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsight.llm.conversations import gather_turns
from roadsight.llm.prefix_tree import conversation_paths, node_slots, prefix_tree, tree_report
from roadsight.llm.queries import token_file_contents
from roadsight.llm.repair import FOLLOWERS, apply_edits, cheapest_edits, faults, repair_conversations
from roadsight.llm.token_files import read_token_files, write_token_files

CONVERSATION = "conv_id long, turns array<struct<turn: long, role: string, text: string>>"


@pytest.fixture(scope="module")
def chats():
    """Chat turns made up for these tests: many equal beginnings, copies, empty and null values, one long conversation."""
    draw = random.Random(5)
    rows = {c: [("ua"[i % 2], draw.choice(["yes", "no", "é", None])) for i in range(draw.randrange(6))] for c in range(300)}
    rows |= {c: [("u", "hello"), ("a", "hello")] for c in range(300, 400)}
    return rows | {400: [("u", "hello"), ("a", "hello")] * 200, 401: None}


def frame(spark, chats):
    return spark.createDataFrame([(c, t and [(i, *turn) for i, turn in enumerate(t)]) for c, t in chats.items()], CONVERSATION)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "u", "c"), (1, None, "u", "z"), (1, 2, "a", "b"), (1, 2, "a", "b"), (None, 1, None, None)]
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {1: [(None, "u", "z"), (2, "a", "b"), (2, "a", "b"), (2, "u", "c")], None: [(1, None, None)]}


def test_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 9, (5000, 2)).astype(np.uint64)
    slots, n = node_slots(keys)
    pairs = {(slot, *key) for slot, key in zip(slots.tolist(), keys.tolist())}
    assert n == len(pairs) == 81 and {p[0] for p in pairs} == set(range(81))
    assert node_slots(keys[:0])[1] == 0


def test_tree_matches_brute_force_however_it_is_cut(spark, chats):
    turns = {c: [(role or "", text or "") for role, text in t or []] for c, t in chats.items()}
    members, children = {}, {}
    for c, t in turns.items():
        for depth in range(len(t) + 1):
            members.setdefault(tuple(t[:depth]), []).append(c)
    for node in members:
        children.setdefault(node[:-1], set()).update({node} if node else set())
    saved, leaves = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children.get(node)
    expected = set()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(turns[c]) == len(node))
        expected.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children.get(node, ())), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    conversations = frame(spark, chats)
    found = [tuple(r) for r in tree_report(conversations).collect()]
    assert len(found) == len(expected) and set(found) == expected
    paths = conversation_paths(conversations)
    cut, whole = ({tuple(map(str, r)) for r in prefix_tree(paths, size).collect()} for size in (60, 10**6))
    assert cut == whole
    assert tree_report(conversations.limit(0)).count() == 0


def cheapest_by_dijkstra(roles, flaws):
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(waiting)
        if at == len(roles) and state in ("", "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        other = FOLLOWERS[state][-1]
        heapq.heappush(waiting, (cost + 5, audit + "I", at, other))
        if at < len(roles):
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, state))
            if flaws[at] in ".t":
                stays = cost + 5 * (flaws[at] == "t")
                heapq.heappush(waiting, (stays + 1, audit + "R", at + 1, other))
                if roles[at] in FOLLOWERS[state]:
                    heapq.heappush(waiting, (stays, audit + "K", at + 1, roles[at]))


def test_cheapest_edits_match_dijkstra():
    draw = random.Random(2)
    for _ in range(1500):
        n = draw.randrange(40)
        roles, flaws = "".join(draw.choices("suuaax ", k=n)), "".join(draw.choices("....tbd", k=n))
        cost, audit = cheapest_edits(roles, flaws)
        assert (cost, audit) == cheapest_by_dijkstra(roles, flaws)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_edits([(r, "") for r in roles], audit)))
    assert cheapest_edits("u" * 20_000, "." * 20_000)[0] == 10_000


def test_faults_are_the_first_of_each_row():
    turns = [("user", " \n"), ("user", "Hi."), ("user", "Hi."), ("user", "Hi. \t"), ("user", "Hi"), ("user", "")]
    assert faults(turns) == "b.d.tb"


def test_repair_reports_rows_and_text(spark):
    # Chat turns made up for this test.
    rows = [(1, [(None, "system", "Be kind."), (1, "user", "Why?"), (4, "user", "So."), (4, "user", "So.")]), (2, []), (3, None), (4, [(1, None, None)])]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, CONVERSATION)).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 0, 1, 0, 2, 3, "KKRD")
    assert [tuple(t) for t in one["repaired"]] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]
    assert all(found[c]["audit"] == "" and found[c]["repaired"] == [] for c in (2, 3))
    assert (found[4]["blank"], found[4]["audit"]) == (1, "D")


def test_token_files_keep_every_id(spark, tmp_path):
    from tokenizers import Tokenizer
    import os

    texts = {7: "one two", 3: None, 5: "", 9: "a <|endoftext|> b", 1: "naïve 漢字 " * 400, None: "no id", 12: "x" * 5000}
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in texts.items()], "doc_id long, text string, ids string, part int").repartition(3)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path)
    found = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    full, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for doc in sorted(texts, key=lambda d: (d is not None, d)):
        ids = [*full.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert found[doc]["ids"] == ids and found[doc]["start"] == start
        start += len(ids)
    plan = read_token_files(spark, path).where(F.col("doc_id") == 7)
    assert plan.count() == 1 and "EqualTo(doc_id,7)" in plan._jdf.queryExecution().toString()
    write_token_files(docs.limit(0), path + "-none")
    assert read_token_files(spark, path + "-none").count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_file_contents(spark, str(tmp_path)).collect()}
    assert sums[3] == sums[5] == zlib.crc32(bytes(4))
