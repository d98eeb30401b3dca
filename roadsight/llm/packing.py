"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence fill whole sequences of their own; what is
left of each joins a pool. Minimum bin slack fills one sequence after another
from the pool: the longest piece goes in first, then a subset-sum search over
a bitset finds the multiset of remaining lengths that comes closest to the
room left. Where that still leaves room, the next piece is cut to fit, so only
the last sequence of a partition can be short.

Each partition packs its own documents, so token ids never move between
machines, and a partition that runs again after a lost executor produces whole
sequences by itself.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters on which both tokenizer libraries split alike: Latin letters and common punctuation.
OTHER_SCRIPTS = re.compile("[^\n -~¡-ɏ‐-‧]")


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str, ranks: bytes) -> Callable[[str], bytes]:
    """A function that turns a text into ids, written as little-endian 32-bit numbers.

    ``tiktoken`` reads the same vocabulary several times as fast as
    ``tokenizers``, which stays in charge of texts in other scripts and of
    those that hold a special token, which becomes its own id.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    full = Tokenizer.from_str(vocabulary)
    special = re.compile("|".join([re.escape(t.content) for t in full.get_added_tokens_decoder().values()]) or "(?!)")
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def encode(text: str) -> bytes:
        other = OTHER_SCRIPTS.search(text) or special.search(text)
        ids = full.encode(text, add_special_tokens=False).ids if other else fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    return encode


def read_vocabulary(folder: str | None = None) -> tuple[str, bytes]:
    """The vocabulary for ``encoder`` from byte_bpe_50k.json and .tiktoken in a folder, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        return vocabulary, f.read()


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """The multiset of lengths whose sum comes closest to ``room`` without passing it.

    ``counts`` says how many pieces there are of each length in the ascending
    list ``lengths``. Bit s of ``reach`` is set once some choice sums to s;
    the reach before each added piece shows afterwards which pieces were used.
    """
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for n in reversed(lengths[: bisect_left(lengths, room + 1)]):
        for _ in range(min(counts[n], room // n)):
            wider = reach | (reach << n & mask)
            if wider == reach:
                break
            steps.append((n, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for n, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(n)
            total -= n
    return chosen


class Pool:
    """Pieces that wait for a sequence, by length. A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, window: int):
        self.window, self.size = window, 0
        self.lengths: list[int] = []
        self.pieces: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}

    def add(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        if not self.counts.get(n):
            insort(self.lengths, n)
        self.pieces.setdefault(n, []).append(piece)
        self.counts[n] = self.counts.get(n, 0) + 1
        self.size += 1

    def take(self, n: int) -> tuple:
        self.counts[n] -= 1
        self.size -= 1
        if not self.counts[n]:
            self.lengths.remove(n)
        return self.pieces[n].pop()

    def sequence(self) -> list[tuple]:
        """The pieces of the next sequence, which is full unless the pool ends with it."""
        pieces = [self.take(self.lengths[-1])]
        room = self.window - len(pieces[0][2]) // 4
        for n in closest_fill(self.counts, self.lengths, room):
            pieces.append(self.take(n))
            room -= n
        if room and self.size:
            doc, start, ids, tokens = self.take(self.lengths[-1])
            pieces.append((doc, start, ids[: 4 * room], tokens))
            self.add((doc, start + room, ids[4 * room :], tokens))
        return pieces


def pack_sequences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    window: int = 1024,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
    waiting: int = 2000,
) -> DataFrame:
    """Packs all documents into sequences of at most ``window`` tokens.

    One row per piece: the document, where the piece starts in it, its length
    and ids (little-endian 32-bit numbers), the document's token count, and the
    piece's sequence and offset there. Every document ends with ``end_id``;
    null and empty texts consist of it alone. Repeated rows are packed as often
    as they occur. ``tokenizer_dir``, by default the environment's
    TOKENIZER_DIR, holds the vocabulary as byte_bpe_50k.json and .tiktoken; the
    driver reads it and sends it along. ``waiting`` pieces stay in the pool
    while more documents come, which bounds a task's memory.
    """
    vocabulary, ranks = read_vocabulary(tokenizer_dir)
    end = end_id.to_bytes(4, "little")
    names = [id_col, *(field.split()[0] for field in PIECE.split(", "))]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pool = encoder(vocabulary, ranks), Pool(window)
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence_id
            offset = 0
            for doc, start, ids, tokens in pieces:
                rows.append((doc, start, len(ids) // 4, ids, tokens, sequence_id, offset))
                offset += len(ids) // 4
            sequence_id += 1

        for batch in batches:
            for doc, content in zip(batch[id_col], batch[text], strict=True):
                ids = encode(content or "") + end
                tokens = len(ids) // 4
                whole = tokens - tokens % window
                for start in range(0, whole, window):
                    close([(doc, start, ids[4 * start : 4 * (start + window)], tokens)])
                if whole < tokens:
                    pool.add((doc, whole, ids[4 * whole :], tokens))
                while pool.size > 2 * waiting or pool.size > waiting and len(rows) > 2000:
                    close(pool.sequence())
                if len(rows) > 4000:
                    yield pd.DataFrame(rows, columns=names)
                    rows.clear()
        while pool.size:
            close(pool.sequence())
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return docs.select(id_col, text).mapInPandas(pack, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PIECE}")
