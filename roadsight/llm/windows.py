"""Removing word windows that occurred before.

Rabin-Karp hashes stand for every window of a fixed number of words. The
windows are counted in Spark by hash; all but the first occurrence of each
are marked, and marked windows merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.llm.repeats import repeated_anchors
from roadsight.llm.rolling import anchor_places, window_anchors, window_hashes, word_hashes, word_spans

GRAM = 5


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows that also start earlier, by text: (of_id, runs of (start, n)) for (id, text).

    Earlier means in a text with a smaller id, or before in the same text.
    Within a batch of texts, windows that follow an equal one are marked at
    once and only the first is compared with other batches, so a window that
    every text holds is compared as often as there are batches.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    shared = repeated_anchors(texts, lambda text: anchor_places(word_hashes(text), length, GRAM))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[b["anchors"].notna()].sort_values("id", kind="stable")
            ids, starts, hashes = [], [], []
            for doc, text, anchors in zip(b["id"], b["text"], b["anchors"], strict=True):
                words = word_hashes(text)
                at = np.flatnonzero(np.isin(window_anchors(words, length, GRAM), np.asarray(anchors).astype(np.uint64)))
                ids.append(np.full(len(at), doc))
                starts.append(at)
                hashes.append(window_hashes(words, length)[at])
            if ids:
                ids, starts, hashes = map(np.concatenate, (ids, starts, hashes))
                _, first = np.unique(hashes, return_index=True)
                marked = np.ones(len(hashes), dtype=bool)
                marked[first] = False
                yield pd.DataFrame({"hash": hashes[first].astype(np.int64), "of_id": ids[first], "start": starts[first], "n": 0})
                ids, starts = ids[marked], starts[marked]
                opens = np.flatnonzero((np.diff(ids, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
                runs = np.diff(opens, append=len(ids))
                yield pd.DataFrame({"hash": opens, "of_id": ids[opens], "start": starts[opens], "n": runs})

    candidates = texts.join(shared, F.col("id") == F.col("of_id"), "left").select("id", "text", "anchors")
    found = candidates.mapInPandas(windows, f"hash long, of_id {id_type}, start int, n int")
    # Runs that are marked already (n > 0) need no comparison; they travel by their own place.
    marked, place = F.col("n") > 0, F.struct("of_id", "start")
    spread = F.when(marked, F.xxhash64("of_id", "start")).otherwise(F.col("hash"))
    first = F.min(F.when(~marked, place)).over(Window.partitionBy("spread"))
    later = found.withColumn("spread", spread).withColumn("first", first).where(marked | (F.col("first") != place))
    return later.groupBy("of_id").agg(F.collect_list(F.struct("start", F.greatest("n", F.lit(1)).alias("n"))).alias("runs"))


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Removes every word that lies in a window of ``length`` words which also starts earlier.

    One row per document: its id, n_words, the removed intervals of words
    (start and end, as ``removed``), n_removed and ``kept``, the other words
    joined by single spaces. Windows are judged on the input. Null, empty and
    short texts lose nothing. Ids are whole numbers and must be unique.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    marked = repeated_windows(texts, length)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, content, runs in zip(b["id"], b["text"], b["runs"], strict=True):
                raw = (content or "").encode("utf-8", "replace")
                word_starts, word_ends = word_spans(np.frombuffer(raw, dtype=np.uint8))
                edges = np.zeros(len(word_starts) + 1, dtype=np.int64)
                for run in runs if runs is not None else ():
                    edges[run["start"]] += 1
                    edges[run["start"] + run["n"] - 1 + length] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
                kept = b" ".join([raw[i:j] for i, j in zip(word_starts[~gone].tolist(), word_ends[~gone].tolist(), strict=True)])
                spans = [{"start": i, "end": j} for i, j in zip(turns[::2], turns[1::2], strict=True)]
                rows.append((doc, len(gone), int(gone.sum()), spans, kept.decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=[id_col, "n_words", "n_removed", "removed", "kept"])

    return (
        texts.join(marked, F.col("id") == F.col("of_id"), "left")
        .select("id", "text", "runs")
        .mapInPandas(
            remove,
            f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, "
            "removed array<struct<start: long, end: long>>, kept string",
        )
    )
