"""Joining texts whose word n-grams overlap, with Bayesian candidate pruning.

Texts with the same n-grams count as one. The others meet in bands of their
MinHash signatures. In each band every text is first compared with the text
that meets most others, as an original does among its edited copies, so a
group of copies takes comparisons in proportion to its size. Where a band
still holds texts of different groups, those that share one of their rarest
n-grams are compared: similar texts always do, while edits that set a text
apart fill its rarest n-grams with ones that no other text has.
Two signatures are compared step by step: as soon as the matches so far make
it improbable that the similarity reaches the threshold, the pair is dropped.
The pairs that remain are verified on the n-grams themselves. Similar texts
thus end in one group, where at last all texts are compared on their n-grams,
many at a time, to count every link.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.llm.components import connected_components
from roadsight.llm.rolling import mix, span_hashes, window_hashes, word_hashes
from roadsight.session import cut_lineage

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
STEP = 16
#: About how many texts, and how many bytes of n-grams, of one group are compared with as many others at once.
TILE_TEXTS, TILE_BYTES = 1024, 32 << 20
GRAMS_AT_ONCE = 4096


def ngrams(text: str | None, n: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``n`` words; a shorter text is one run, an empty text none."""
    words = word_hashes(text)
    if 0 < len(words) < n:
        return span_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(window_hashes(words, n))


@functools.lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(1)
    return draw.integers(1, 1 << 63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(
        0, 1 << 63, (HASHES, 1), dtype=np.uint64
    )


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value that each of the hash functions gives any of the n-grams."""
    factor, shift = _functions()
    least = np.full(HASHES, (1 << 32) - 1, dtype=np.uint64)
    for at in range(0, len(grams), 1024):
        least = np.minimum(least, ((grams[at : at + 1024] * factor + shift) >> np.uint64(32)).min(axis=1))
    return least.astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal values in the whole band."""
    rows = signature.astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x100000001B3) + rows[:, i])
    return key.astype(np.int64)


@functools.lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each step, the fewest matches with which the similarity may still reach the threshold.

    Before any comparison every similarity is equally likely. With fewer
    matches the posterior probability of ``threshold`` or more is below
    ``tolerance``.
    """
    s = (np.arange(4000) + 0.5) / 4000
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log(1 - s)
            weight = np.exp(log - log.max())
            if weight[s >= threshold].sum() >= tolerance * weight.sum():
                least.append(m)
                break
    return tuple(least)


def may_be_similar(a: bytes, b: bytes, least: tuple[int, ...]) -> bool:
    """Compares two signatures step by step and stops once too few values match."""
    x, y, matches = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), 0
    for i, fewest in enumerate(least):
        matches += int((x[i * STEP : (i + 1) * STEP] == y[i * STEP : (i + 1) * STEP]).sum())
        if matches < fewest:
            return False
    return True


def _matching(rows: DataFrame, ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """The rows whose id is in ``ids`` (one stored column of distinct ids), which is broadcast up to ``most`` rows."""
    return rows.join(F.broadcast(ids) if ids.count() <= most else ids, "id", "left_semi")


def _crowded_bands(signatures: DataFrame) -> DataFrame:
    """(band, id, size) of every band in which at least two of the texts in (id, signature) meet."""

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                keys = [band_keys(np.frombuffer(s, "<u4")) for s in b["signature"]]
                yield pd.DataFrame({"band": np.concatenate(keys), "id": np.repeat(b["id"].to_numpy(), BANDS)})

    rows = signatures.mapInPandas(bands, "band long, id long")
    return cut_lineage(rows.join(rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))


def _with_leaders(met: DataFrame) -> DataFrame:
    """(band, id, leader) of all texts but the leader of their band, the one that meets most texts over all bands."""
    popular = met.groupBy("id").agg(F.sum("size").alias("meets"))
    leaders = met.join(popular, "id").groupBy("band").agg(F.max_by("id", F.struct("meets", "id")).alias("leader"))
    return cut_lineage(met.join(leaders, "band").where("id != leader").select("band", "id", "leader"))


def _unsettled(led: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, class) of the texts that meet one of another class which is not their leader."""
    standing = led.join(classes, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("component", "id").alias("class"))
    mixed = standing.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return standing.join(mixed, "band", "left_semi").select("id", "class").distinct()


def _pairs_by_rarest(sets: DataFrame, unsettled: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of unsettled texts in different classes whose similarity may reach the threshold.

    Sorted from rare to frequent, the n-grams of a text leave only so many
    places for the first one that it shares with a similar text: from there on
    both must hold as many n-grams as the two have to share.
    """

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc, group, held in zip(b["id"], b["class"], b["set"], strict=True):
                held = np.frombuffer(held, "<i8")
                yield pd.DataFrame({"id": doc, "class": group, "n": len(held), "gram": held})

    rows = sets.join(unsettled, "id").select("id", "class", "set").mapInPandas(grams, "id long, class long, n long, gram long")
    known = rows.groupBy("gram").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"))
    rarest_first = Window.partitionBy("id").orderBy("texts", "gram")
    # ``rest`` counts the n-grams from this one on.
    ranked = rows.join(known, "gram").withColumn("rest", F.col("n") + 1 - F.row_number().over(rarest_first))
    first = cut_lineage(ranked.where((F.col("rest") >= threshold * F.col("n") - 1e-6) & (F.col("low") != F.col("high"))).select("gram", "id", "class", "n", "rest", "low"))
    # One of two classes is not the lowest, so a large class need not meet itself.
    other = first.where("class != low").select("gram", *(F.col(c).alias(f"other_{c}") for c in ("id", "class", "n", "rest")))
    enough = (1 + threshold) * F.least("rest", "other_rest") >= threshold * (F.col("n") + F.col("other_n")) - 1e-6
    pairs = first.join(other, (first["gram"] == other["gram"]) & (F.col("class") != F.col("other_class")) & enough)
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _count_links(tiles: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """(id, n_links) over all pairs of a text in the tile ``low`` and one in the tile ``high``, which may be the same."""
    held = [np.frombuffer(s, "<u8") for s in tiles["set"]]
    ids, sizes, tile = tiles["id"].to_numpy(), np.array([len(h) for h in held]), tiles["tile"].to_numpy()
    grams, number, texts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    shared = np.cumsum(texts > 1) - 1
    holder, keep = np.repeat(np.arange(len(held)), sizes), texts[number] > 1
    holder, number = holder[keep], shared[number[keep]]
    order = np.argsort(number, kind="stable")
    holder, number = holder[order], number[order]
    a, b = np.flatnonzero(tile == tiles["low"].iloc[0]), np.flatnonzero(tile == tiles["high"].iloc[0])
    both = np.zeros((len(a), len(b)), dtype=np.float32)
    for at in range(0, int(shared[-1]) + 1, GRAMS_AT_ONCE):
        first, last = np.searchsorted(number, [at, at + GRAMS_AT_ONCE])
        holds = np.zeros((len(held), GRAMS_AT_ONCE), dtype=np.float32)
        holds[holder[first:last], number[first:last] - at] = 1
        both += holds[a] @ holds[b].T
    both = both.astype(np.float64)
    linked = (both >= threshold * (sizes[a][:, None] + sizes[b] - both)) & (ids[a][:, None] != ids[b])
    links = np.zeros(len(held), dtype=np.int64)
    links[a] = linked.sum(axis=1)
    if tiles["low"].iloc[0] != tiles["high"].iloc[0]:
        links[b] = linked.sum(axis=0)
    return pd.DataFrame({"id": ids, "n_links": links})


def _links_within(sets: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """(of_id, n_links): how many texts of its class each text is similar to, for classes of more than two texts.

    Large classes are dealt over tiles and every two tiles meet in a group of
    their own, so no task holds a whole class.
    """
    members = sets.join(classes, F.col("id") == F.col("node")).select("id", "set", F.col("component").alias("class"))
    size = F.greatest(F.count("*") / TILE_TEXTS, F.sum(F.octet_length("set")) / TILE_BYTES)
    tiles = members.groupBy("class").agg(F.ceil(size).cast("int").alias("tiles"), F.count("*").alias("texts")).where("texts > 2")
    dealt = members.join(tiles, "class").withColumn("tile", F.expr("cast(pmod(xxhash64(id), tiles) as int)"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        "class", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "set")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        return _count_links(group, threshold)

    counted = met.groupBy("class", "low", "high").applyInPandas(count, "id long, n_links long")
    return counted.groupBy(F.col("id").alias("of_id")).agg(F.sum("n_links").alias("n_links"))


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8, tolerance: float = 1e-9
) -> DataFrame:
    """Groups texts that are linked by a Jaccard similarity of ``threshold`` or more on ``n`` words in a row.

    One row per document: its id, ``class_id`` (the smallest id in its group),
    ``text_id`` (the smallest id with the same n-grams) and ``n_links``, the
    number of other texts that its text is similar to; copies of a text count
    once. Two texts at the threshold miss every band with a probability of
    5e-8. Null and empty texts stay alone. Ids are whole numbers and must be
    unique; the texts of a repeated id count as linked, and each of its rows
    is returned once.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for content in b["text"]:
                grams = ngrams(content, n)
                rows.append((hashlib.md5(grams.tobytes()).digest(), minhashes(grams).astype("<u4").tobytes()) if len(grams) else (None, None))
            yield pd.DataFrame({"id": b["id"], "grams": [r[0] for r in rows], "signature": [r[1] for r in rows]})

    def gram_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "set": [ngrams(t, n).astype("<u8").tobytes() for t in b["text"]]})

    sketches = cut_lineage(texts.mapInPandas(sketch, "id long, grams binary, signature binary"))
    distinct = cut_lineage(sketches.where("grams IS NOT NULL").groupBy("grams").agg(F.min("id").alias("id"), F.min("signature").alias("signature")))
    met = _crowded_bands(distinct.where("id IS NOT NULL").select("id", "signature"))
    meeting = cut_lineage(met.select("id").distinct())
    signatures = cut_lineage(_matching(distinct.select("id", "signature"), meeting))
    sets = cut_lineage(_matching(texts, meeting).mapInPandas(gram_sets, "id long, set binary"))
    least = fewest_matches(threshold, tolerance)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.loc[[may_be_similar(x, y, least) for x, y in zip(b["of_a"], b["of_b"], strict=True)], ["a", "b"]]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            similar = []
            for x, y in zip(b["of_a"], b["of_b"], strict=True):
                x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(both >= threshold * (len(x) + len(y) - both))
            yield b.loc[similar, ["a", "b"]]

    def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
        return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")

    def similar(pairs: DataFrame) -> DataFrame:
        likely = cut_lineage(with_both(pairs, signatures).mapInPandas(prune, "a long, b long"))
        return cut_lineage(with_both(likely, sets).mapInPandas(verify, "a long, b long").distinct())

    led = _with_leaders(met)
    links = similar(led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())
    unsettled = cut_lineage(_unsettled(led, connected_components(links)))
    links = links.unionAll(similar(_pairs_by_rarest(sets, unsettled, threshold)))
    classes = cut_lineage(connected_components(links))
    # Copies of a text, however many, meet its class in one join that Spark can split.
    classed = distinct.select("grams", F.col("id").alias("text_id")).join(classes, F.col("text_id") == F.col("node"), "left")
    found = sketches.select("id", "grams").join(classed, "grams", "left")
    # Joined last, so that Spark leaves the count out where only the groups are read.
    return found.join(_links_within(sets, classes, threshold), F.col("text_id") == F.col("of_id"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "text_id", "id").alias("class_id"),
        F.coalesce("text_id", "id").alias("text_id"),
        F.coalesce("n_links", F.col("component").isNotNull().cast("long")).alias("n_links"),
    )
