"""Prepare a text corpus for training: filter, deduplicate, mix, tokenize.

Each stage reads what the one before it kept, as a table with the columns of
``documents``; the last one returns token ids.  Stages are written as Parquet to
shared storage, so a lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import bpe, mixing, near_dups, quality, suffix_dedup
from logmill.llm.jobs import ranks_path
from logmill.llm.storage import stored
from logmill.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SHINGLE_WORDS = 5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; each row is judged by itself, also without an id of its own."""
    verdicts = quality.judged(docs, read_table(spark, sf_dir, "labels"), keep_columns=COLUMNS[1:])
    return verdicts.where("kept").select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Rows with one id are one document, of which one row stays; rows without an id go.
    """
    kept = near_dups.grouped(docs, SHINGLE_WORDS).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; emptied ones go."""
    left = suffix_dedup.without_repeats(docs, keep_columns=("lang", "source"), as_text=True)
    return left.withColumnRenamed("kept", "text").where(F.trim("text") != "") \
        .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; ids are unique after the stages before."""
    copies = mixing.mixed(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, checked to decode to its text."""
    return bpe.tokenized(docs, ranks_path()) \
        .withColumn("round_trip", F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")) \
        .select("doc_id", "source", "n_tokens", "tokens", "round_trip")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source weights", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
