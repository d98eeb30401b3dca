"""Runnable jobs of this package: each takes (spark, folder of tables) and returns a DataFrame.

The operations return texts, ids or vectors; these jobs apply them with their
usual parameters to whole tables and reduce long results to counts and
checksums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm import jaccard, language, mixing, nearest, packing, quality, suffixes, token_files, toxicity, windows
from roadsight.llm.text import held_out
from roadsight.session import work_path


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality signals, votes and verdict of every document."""
    return quality.quality_verdicts(read(spark, tables, "documents"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes of every document, repeats counted."""
    mixed = mixing.mix(read(spark, tables, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every packed document with its place in a training sequence and a checksum of its ids."""
    packed = packing.pack_sequences(read(spark, tables, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, tables, "documents")
    trees = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, trees)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the documents is held out from learning."""
    docs, is_held_out = read(spark, tables, "documents"), held_out(F.col("doc_id"))
    model = toxicity.learn_toxicity(docs, read(spark, tables, "labels"), ~is_held_out, "doc_id", "text")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return nearest.top_inner_products(read(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def unrepeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 20-word windows that occurred before, as counts and a checksum."""
    found = windows.remove_repeated_windows(read(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur elsewhere, as counts and a checksum."""
    found = suffixes.remove_repeated_strings(read(spark, tables, "documents"))
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", "n_removed", n_spans, F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard.similar_texts(read(spark, tables, "documents"))


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all documents to files and returns what the files hold of each, as counts and a checksum."""
    path = work_path(spark, f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(read(spark, tables, "documents"), path)
    written = token_files.read_token_files(spark, path)
    return written.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_checksum("ids").alias("ids_crc32"))
