"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a table. All
but the last return the columns of documents; what a stage drops is gone for
the stages after it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.llm.jaccard import similar_texts
from roadsight.llm.mixing import mix
from roadsight.llm.packing import pack_sequences
from roadsight.llm.quality import good_documents
from roadsight.llm.suffixes import remove_repeated_strings
from roadsight.llm.text import free_name
from roadsight.session import cut_lineage, work_path


#: The shortest string that counts as a repeated passage; fifty words seldom take less.
PASSAGE_BYTES = 240


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a column that numbers each uniquely, whatever their ids; also returns that column's name.

    The number comes from the row's file and its place there, so every reading
    finds the same one. Rows that come from no Parquet file are stored with theirs.
    """
    key, file, number = (free_name(docs, name) for name in ("row_key", "row_file", "file_number"))
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(key))
        placed.schema
    except AnalysisException:
        return cut_lineage(docs.withColumn(key, F.monotonically_increasing_id())), key
    files = placed.select(file).distinct().withColumn(number, F.row_number().over(Window.orderBy(file)).cast("long"))
    numbered = placed.join(F.broadcast(cut_lineage(files)), file)
    return numbered.select(*docs.columns, (F.col(number) * (1 << 40) + F.col(key)).alias(key)), key


def _attach(docs: DataFrame, key: str, values: DataFrame) -> tuple[DataFrame, Column]:
    """Joins (key, value) to the documents; also returns the value's column, whose name clashes with no other."""
    at, value = free_name(docs, "value_of"), free_name(docs, "value")
    joined = docs.join(values.toDF(at, value), docs[key] == F.col(at))
    return joined, F.col(value)


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the documents that are probably good."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of similar texts; a repeated row stays once."""
    rows, key = _numbered(docs)
    groups, group = _attach(rows.select(key, "doc_id"), key, similar_texts(rows, key).select(key, "class_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("key")))["key"]
    joined, _ = _attach(rows, key, groups.groupBy(group).agg(first.alias("first")).select("first", F.lit(True)))
    return joined.select(docs.columns)


def repeated_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Removes long strings that occur more than once; documents of which no word is left go.

    A cut inside a character leaves a replacement character.
    """
    rows, key = _numbered(docs)
    joined, kept = _attach(rows, key, remove_repeated_strings(rows, key, length=PASSAGE_BYTES).select(key, F.make_valid_utf8(F.col("kept").cast("string"))))
    changed = {"text": kept, "n_chars": F.length(kept)}
    columns = [changed[c].cast(kind).alias(c) if c in changed else F.col(c) for c, kind in docs.dtypes]
    return joined.where(kept.rlike(r"[^\x20\x09-\x0D]")).select(columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or leaves out documents so that every source gets near its share of the words."""
    rows, key = _numbered(docs)
    joined, copies = _attach(rows, key, mix(rows, key, order_by="doc_id").where("copies > 0").select(key, "copies"))
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(free_name(docs, "copy"))).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenises the mix and packs it into training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the table of documents, writing each result to the shared folder before the next stage."""
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = os.path.join(folder, str(number))
        stage(spark, docs, tables).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
