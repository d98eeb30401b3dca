"""Token ids of documents in ORC files, in the order of the documents.

ORC keeps runs of integers short, and each stripe carries the range of the
document ids in it and a Bloom filter, so a reader skips the stripes that hold
none of the documents it asks for, and different tasks read different stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadsight.llm.packing import encoder, read_vocabulary
from roadsight.operators.joins import dimension_join

STRIPE_BYTES = 64 << 20


def write_token_files(
    docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text", end_id: int = 0, tokenizer_dir: str | None = None
) -> None:
    """Writes the ids of all documents to the new folder ``path``.

    Files and the rows in them follow the document ids, null first; rows with
    equal ids are ordered by a checksum of their text. Every document ends with
    ``end_id``; null and empty texts consist of it alone. A file's rows have the
    id, ``part`` (the file's place among all), ``first`` (the ids before the
    row in its part) and ``ids``. ``tokenizer_dir`` is as in ``pack_sequences``.
    """
    vocabulary, ranks = read_vocabulary(tokenizer_dir)
    end = end_id.to_bytes(4, "little")
    ties = F.xxhash64(text)
    ordered = docs.select(id_col, text).repartitionByRange(F.col(id_col), ties).sortWithinPartitions(F.col(id_col), ties, text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, part, before = encoder(vocabulary, ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [encoded(content or "") + end for content in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(before + ends[:-1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], [id_col, "part", "first", "ids"])
                before += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    written = ordered.mapInArrow(encode, f"`{id_col}` {kind}, part int, first long, ids array<int>")
    options = {"orc.bloom.filter.columns": id_col, "orc.bloom.filter.fpp": "0.01", "orc.stripe.size": str(STRIPE_BYTES)}
    written.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: id, ``start`` (the ids of all documents before it) and ``ids``.

    Filters on the document id reach the files, where they skip stripes.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("first") + F.size("ids")).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    id_col = rows.columns[0]
    return dimension_join(rows, starts, "part").select(id_col, (F.col("before") + F.col("first")).alias("start"), "ids")


@F.pandas_udf(LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """The CRC-32 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda values: zlib.crc32(np.asarray(values, dtype="<u4").tobytes()))
