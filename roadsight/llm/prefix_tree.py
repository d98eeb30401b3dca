"""The tree of shared conversation beginnings: one node per distinct sequence of first turns.

A conversation becomes its path, the digests of its beginnings from the empty
one to the whole. Equal conversations are counted together before anything is
sorted, so a conversation that many users share is one path. The paths are
dealt in order, each task getting a stretch of the tree, also where a third of
all conversations begin alike; two tasks share no more nodes than lie on one path.

A task numbers the nodes of its stretch without gaps: digests claim places in a
table, whole digests are compared, and those that lost a place to another one
claim again in the next, smaller table. Counts are then added into flat arrays
and passed on from child to parent, the deepest nodes first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.llm.rolling import mix
from roadsight.operators.joins import dimension_join
from roadsight.session import cut_lineage

DIGEST = 16
ROOT = bytes(DIGEST)
#: Beginnings, repeated ones included, that one task puts into its table; about 100 bytes each.
SHARD_TURNS = 1_000_000
SUMS = ["n_convs", "n_children", "n_leaves", "saved"]
NODE = f"node binary, parent binary, depth long, conv_id long, parent_conv_id long, {' long, '.join(SUMS)} long, shared boolean, shared_parent boolean"


def conversation_paths(conversations: DataFrame, id_col: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Per conversation its ``path``, the 16-byte digests of its beginnings in a row, and the bytes of each turn's text.

    ``turns`` is an array of structs with role and text in order; null roles
    and texts count as empty, a null array as no turns. Conversations without
    an id are left out.
    """
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    content = F.transform(turns, lambda t: F.sha2(F.concat(F.octet_length(role(t)), F.lit(" "), role(t), text(t)), 256))
    sizes = F.transform(turns, lambda t: F.octet_length(text(t)).cast("long"))
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), content.alias("content"), sizes.alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, lengths = [], []
            for content, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                path = [ROOT]
                for digest in content or []:
                    path.append(blake2b(path[-1] + digest.encode(), digest_size=DIGEST).digest())
                paths.append(b"".join(path))
                lengths.append(np.array([0, *(sizes or [])], dtype="<i8").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), pa.array(lengths, pa.binary())], ["conv_id", "path", "sizes"])

    return rows.mapInArrow(chain, "conv_id long, path binary, sizes binary")


def node_slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """A number from 0 on for each row of two 64-bit halves, without gaps; equal rows, and only they, share one.

    Also returns how many numbers there are.
    """
    slots, left, taken, level = np.zeros(len(digests), dtype=np.int64), np.arange(len(digests)), 0, 0
    while len(left):
        places = (mix(digests[left, level % 2] + np.uint64(level)) % np.uint64(len(left))).astype(np.int64)
        table = np.zeros(len(left), dtype=np.int64)
        table[places] = left
        mine = (digests[table[places]] == digests[left]).all(axis=1)
        used = np.zeros(len(left), dtype=bool)
        used[places[mine]] = True
        slots[left[mine]] = taken + np.cumsum(used)[places[mine]] - 1
        taken, left, level = taken + int(used.sum()), left[~mine], level + 1
    return slots, taken


def _shared(one: bytes | None, other: bytes | None) -> int:
    """How many beginnings two paths have in common."""
    return len(os.path.commonprefix([one or b"", other or b""])) // DIGEST


def tree_nodes(paths: pd.DataFrame, before: int, after: int) -> pd.DataFrame:
    """The nodes of one stretch of the tree.

    ``paths`` has path, sizes, copies and conv_id. The first ``before`` nodes
    of the first path belong to an earlier stretch too, the first ``after`` of
    the last path to a later one. Those nodes come out as shared, with sums that
    are right once those of all stretches are added up.
    """
    keys = np.frombuffer(b"".join(paths["path"]), dtype="<u8").reshape(-1, 2)
    lengths = paths["path"].map(len).to_numpy() // DIGEST
    starts = np.cumsum(lengths) - lengths
    conversation = np.repeat(np.arange(len(paths)), lengths)
    place = np.arange(len(keys)) - starts[conversation]
    slots, n = node_slots(keys)
    sizes, depth, parent, where = (np.zeros(n, dtype=np.int64) for _ in range(4))
    sizes[slots] = np.frombuffer(b"".join(paths["sizes"]), dtype="<i8")
    depth[slots], where[slots] = place, np.arange(len(keys))
    parent[slots[place > 0]] = slots[np.flatnonzero(place > 0) - 1]
    n_convs, n_children, first = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.full(n, np.iinfo(np.int64).max)
    np.add.at(n_convs, slots, paths["copies"].to_numpy()[conversation])
    np.minimum.at(first, slots, paths["conv_id"].to_numpy()[conversation])

    ordered = paths["path"].tolist()
    lowest, highest = ordered.index(min(ordered)), ordered.index(max(ordered))
    seen, shared = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    seen[slots[starts[lowest] : starts[lowest] + before]] = True
    shared[slots[starts[highest] : starts[highest] + after]] = True
    shared |= seen
    inner = np.zeros(n, dtype=bool)
    inner[parent[depth > 0]] = True
    if after == lengths[highest]:  # its children lie in the next stretch
        inner[slots[starts[highest] + after - 1]] = True
    np.add.at(n_children, parent[(depth > 0) & ~seen], 1)
    n_leaves, saved = (~inner).astype(np.int64), (n_convs - ~seen) * sizes
    order = np.argsort(depth, kind="stable")
    ends = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    for level in range(depth.max(), 0, -1):
        nodes = order[ends[level] : ends[level + 1]]
        np.add.at(n_leaves, parent[nodes], n_leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])
    joined = keys[where].tobytes()
    digests = [joined[i : i + DIGEST] for i in range(0, len(joined), DIGEST)]
    return pd.DataFrame({
        "node": digests, "parent": [digests[p] if d else None for p, d in zip(parent.tolist(), depth.tolist())],
        "depth": depth, "conv_id": first, "parent_conv_id": pd.array(first[parent], dtype="Int64").copy(),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": n_leaves, "saved": saved,
        "shared": shared, "shared_parent": shared[parent] & (depth > 0)})


def prefix_tree(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the tree over ``conversation_paths``, one row each.

    ``node`` and ``parent`` are digests, ``conv_id`` and ``parent_conv_id`` the
    smallest conversations that begin like the node and its parent, ``n_convs``
    the number of those conversations, ``n_children`` of nodes one turn longer
    and ``n_leaves`` of nodes in the subtree that nothing continues. ``saved``
    adds up over the subtree what storing each turn once saves, in bytes of text.
    The root has depth 0 and no parent. Without conversations there are no nodes.
    """
    distinct = cut_lineage(paths.groupBy("path").agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("copies"), F.min("conv_id").alias("conv_id")))
    turns = distinct.agg(F.sum(F.octet_length("path") / DIGEST)).first()[0] or 0
    dealt = distinct.repartitionByRange(int(turns // shard_turns) + 1, "path")
    dealt = cut_lineage(dealt.withColumn("shard", F.spark_partition_id()))
    # two paths per task are all that the driver sees
    edges = dealt.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()
    common = [_shared(a[2], b[1]) for a, b in zip(edges, edges[1:])]
    borders = {row["shard"]: pair for row, pair in zip(edges, zip([0, *common], [*common, 0]))}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            stretch = pd.concat(rows, ignore_index=True)
            nodes = tree_nodes(stretch, *borders[int(stretch["shard"][0])])
            nodes.loc[nodes["depth"] == 0, "parent_conv_id"] = pd.NA
            for start in range(0, len(nodes), 50_000):
                yield nodes[start : start + 50_000]

    nodes = cut_lineage(dealt.mapInPandas(build, NODE))
    columns = [c for c in nodes.columns if not c.startswith("shared")]
    shared = nodes.where("shared").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in SUMS],
        (F.first("depth") > 0).alias("shared_parent"))
    joined = dimension_join(
        nodes.where("NOT shared").select(*columns, "shared_parent").unionByName(shared),
        shared.select(F.col("node").alias("upper"), F.col("conv_id").alias("upper_conv_id")),
        F.expr("shared_parent AND parent = upper"))
    return joined.select(*[F.coalesce("upper_conv_id", c).alias(c) if c == "parent_conv_id" else c for c in columns])


def checksum_of_ends(paths: DataFrame, block: int = 4096) -> DataFrame:
    """Per node at which a conversation ends, the SHA-256 of those conversations' ids, ascending and joined by commas.

    Ids are joined within blocks of numbers first; each node's blocks then pass
    through one hash in order, so that no task holds them all.
    """
    ends = paths.select(F.substring("path", -DIGEST, DIGEST).alias("node"), "conv_id")
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / block).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, total = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"], batch["ids"]):
                if key == node:
                    total.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, total.hexdigest()))
                node, total = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, total.hexdigest())], columns=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInPandas(digest, "node binary, ends_sha256 string")


def tree_report(conversations: DataFrame) -> DataFrame:
    """Every node of the tree of conversations (see ``gather_turns``), with a checksum of the ids that end there."""
    paths = cut_lineage(conversation_paths(conversations))
    none = F.lit(sha256(b"").hexdigest())
    nodes = prefix_tree(paths).join(checksum_of_ends(paths), "node", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"))
