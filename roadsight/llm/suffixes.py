"""Removing every long byte string that occurs more than once, with sorted suffixes.

Two equal windows share an anchor, a short run of bytes inside them. So it is
enough to sort the suffixes that start at repeated anchors, each with the text
around it. Deep-shallow sorting puts them in order: multikey quicksort, eight
bytes at a time, as far as an anchor reaches, and blind tries for the groups
that still share a prefix there. The common prefixes of neighbours say how far
equal text reaches to the right of an anchor; merging the neighbours from the
longest prefix down finds, for every one of those lengths, how far it reaches
to the left.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.llm.repeats import repeated_anchors
from roadsight.llm.rolling import mix, sliding, window_hashes

GRAM = 64
PLACE_BITS = 24


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    unlike = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (unlike.bit_length() + 7) // 8


def shallow_groups(starts: np.ndarray) -> Iterator[np.ndarray]:
    """Multikey quicksort of rows of eight-byte characters; yields the rows that are equal throughout, in order."""
    todo = [(np.arange(len(starts)), 0)]
    while todo:
        rows, depth = todo.pop()
        if depth == starts.shape[1] or len(rows) == 1:
            yield rows
            continue
        characters = starts[rows, depth]
        pivot = characters[len(rows) // 2]
        less, more = characters < pivot, characters > pivot
        todo += [(rows[more], depth)] if more.any() else []
        todo.append((rows[~(less | more)], depth + 1))
        todo += [(rows[less], depth)] if less.any() else []


def trie_order(suffixes: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorts suffixes with a blind trie; also returns each one's common prefix with the one before.

    An inner node is [position, {byte there: child}]; a leaf lists equal
    suffixes. A new suffix goes down by the bytes at the nodes' positions
    alone, compares itself with the leaf it meets, and so learns where it
    branches off. A suffix that ends has the byte -1.
    """

    def byte(s: bytes, at: int) -> int:
        return s[at] if at < len(s) else -1

    root: list | tuple = ([0],)
    for i in range(1, len(suffixes)):
        s, node = suffixes[i], root
        while isinstance(node, list):
            node = node[1].get(byte(s, node[0])) or next(iter(node[1].values()))
        met = suffixes[node[0][0]]
        shared = common_prefix(s, met)
        if shared == len(s) == len(met):
            node[0].append(i)
            continue
        parent, node = None, root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][byte(s, node[0])]
        if isinstance(node, list) and node[0] == shared:
            node[1][byte(s, shared)] = ([i],)
            continue
        branch = [shared, {byte(s, shared): ([i],), byte(met, shared): node}]
        if parent is None:
            root = branch
        else:
            parent[1][byte(s, parent[0])] = branch
    order, prefixes, todo = [], [], [(root, 0)]
    while todo:
        node, shared = todo.pop()
        if isinstance(node, list):
            first, *others = sorted(node[1])
            todo += [(node[1][b], node[0]) for b in reversed(others)] + [(node[1][first], shared)]
        else:
            order += node[0]
            prefixes += [shared] + [len(suffixes[node[0][0]])] * (len(node[0]) - 1)
    return order, prefixes


def repeated_reach(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far text of ``length`` or more that others share reaches around each anchor: bytes before and after.

    ``before`` holds the text before the anchors, backwards, and ``after`` the
    text from them on. Going down the lengths of common text after the anchor,
    groups that share that much merge, the smaller into the larger. In a group
    sorted by the text before, the neighbours of a new member share the most
    of it, so every best pair of lengths turns up.
    """
    order, prefixes = trie_order(after)
    by_before = sorted(range(len(before)), key=before.__getitem__)
    rank = [0] * len(before)
    for r, i in enumerate(by_before):
        rank[i] = r
    reach = [(0, 0)] * len(before)
    groups = [[rank[i]] for i in order]
    left_of = list(range(len(order)))  # the first place of the group that ends at a place, and the other way round
    right_of = list(range(len(order)))
    for place in sorted(range(1, len(order)), key=lambda p: -prefixes[p]):
        shared = prefixes[place]
        first, last = left_of[place - 1], right_of[place]
        small, large = sorted((groups[first], groups[place]), key=len)
        for r in small:
            at, i = bisect_left(large, r), by_before[r]
            for near in large[max(at - 1, 0) : at + 1]:
                j = by_before[near]
                back = common_prefix(before[i], before[j])
                if back + shared >= length:
                    for x in (i, j):
                        reach[x] = max(reach[x][0], back), max(reach[x][1], shared)
            large.insert(at, r)
        groups[first] = large
        groups[place] = large if place == first else []
        left_of[last], right_of[first] = first, last
    return reach


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all runs of GRAM bytes without their low bits, and every window's anchor: hash and place."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    runs = window_hashes(mix(data.astype(np.uint64) + np.uint64(1)), GRAM) & ~low
    if len(data) < length:
        return runs, runs[:0], np.zeros(0, dtype=np.int64)
    starts = np.arange(len(data) - length + 1)
    best = sliding(runs | np.arange(len(runs), dtype=np.uint64) & low, length - GRAM + 1)
    return runs, best & ~low, starts + ((best - starts.astype(np.uint64)) & low).astype(np.int64)


def _bytes(text: str | None) -> tuple[bytes, np.ndarray]:
    raw = (text or "").encode("utf-8", "replace")
    return raw, np.frombuffer(raw, dtype=np.uint8)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Bytes of (id, text) that lie in a string of ``length`` bytes found elsewhere too: (of_id, spans of (start, end))."""
    id_type = texts.schema["id"].dataType.simpleString()

    def places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        runs, anchors, _ = _anchors(_bytes(text)[1], length)
        return np.unique(runs[np.isin(runs, np.unique(anchors))], return_counts=True)

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen: dict[bytes, int] = {}
            rows: list[list] = []
            for doc, text, repeated in zip(b["id"], b["text"], b["anchors"], strict=True):
                if repeated is None:
                    continue
                raw, data = _bytes(text)
                _, anchors, at = _anchors(data, length)
                starts = np.flatnonzero(np.isin(anchors, np.asarray(repeated).astype(np.uint64)))
                opens = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(at[starts], prepend=-1) != 0))
                ends = starts[np.append(opens[1:], len(starts)) - 1] + length if len(starts) else starts
                for start, end in zip(starts[opens].tolist(), ends.tolist(), strict=True):
                    around, anchor = raw[start:end], int(at[start])
                    first = seen.setdefault(around, len(rows))
                    if first == len(rows):
                        rows.append([int(anchors[start].astype(np.int64)), doc, start, end, anchor - start, around])
                    else:  # the whole stretch repeats here and at its first place
                        _, of, s, e, _, _ = rows[first]
                        rows += [[len(rows), doc, start, end, -1, None], [len(rows), of, s, e, -1, None]]
            yield pd.DataFrame(rows, columns=["anchor", "of_id", "start", "end", "lead", "around"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        known = rows["lead"] < 0
        yield rows.loc[known, ["of_id", "start", "end"]]
        rows = rows[~known]
        if rows.empty:
            return
        around, lead, start = rows["around"].tolist(), rows["lead"].tolist(), rows["start"].tolist()
        heads = b"".join([a[n : n + GRAM] for a, n in zip(around, lead, strict=True)])
        spans = []
        for group in shallow_groups(np.frombuffer(heads, dtype=">u8").reshape(len(rows), -1)):
            if len(group) > 1:
                members = group.tolist()
                before = [around[i][: lead[i]][::-1] for i in members]
                reach = repeated_reach(before, [around[i][lead[i] :] for i in members], length)
                spans += [
                    (i, start[i] + lead[i] - back, start[i] + lead[i] + on)
                    for i, (back, on) in zip(members, reach, strict=True)
                    if on
                ]
        if spans:
            at, starts, ends = zip(*spans, strict=True)
            yield pd.DataFrame({"of_id": rows["of_id"].to_numpy()[list(at)], "start": starts, "end": ends})

    shared = repeated_anchors(texts, places)
    found = (
        texts.join(shared, F.col("id") == F.col("of_id"), "left")
        .select("id", "text", "anchors")
        .mapInPandas(surroundings, f"anchor long, of_id {id_type}, start long, end long, lead int, around binary")
    )
    return (
        found.repartition("anchor")
        .mapInPandas(compare, f"of_id {id_type}, start long, end long")
        .groupBy("of_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere else.

    One row per document: its id, n_bytes, n_removed, the maximal removed runs
    (start and end, as ``removed``) and the remaining bytes as ``kept``. Both
    copies of a repeated string go, even within one document; strings are
    judged on the input. Null texts are empty. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, content, spans in zip(b["id"], b["text"], b["spans"], strict=True):
                raw, runs, kept, at = _bytes(content)[0], [], [], 0
                for span in sorted(spans, key=lambda s: s["start"]) if spans is not None else ():
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append({"start": span["start"], "end": span["end"]})
                for run in runs:
                    kept.append(raw[at : run["start"]])
                    at = run["end"]
                rest = b"".join([*kept, raw[at:]])
                rows.append((doc, len(raw), len(raw) - len(rest), runs, rest))
            yield pd.DataFrame(rows, columns=[id_col, "n_bytes", "n_removed", "removed", "kept"])

    return (
        texts.join(repeated_spans(texts, length), F.col("id") == F.col("of_id"), "left")
        .select("id", "text", "spans")
        .mapInPandas(
            remove,
            f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, "
            "removed array<struct<start: long, end: long>>, kept binary",
        )
    )
