"""The operators applied to the tables of a folder.

Each job takes a SparkSession and the folder with ``documents``, ``pages``,
``embeddings`` and ``labels``, works on all of their rows and whole texts, and
returns one row per document, page or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import bpe, languages, licenses, mixing, near_dups, quality, suffix_dedup, topk, toxicity, url_filter, warc
from logmill.session import run_dir
from logmill.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NEIGHBOURS = 10


def ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-scoring vectors for every hundredth vector, against all others."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), NEIGHBOURS)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.tokenized(docs, ranks_path()).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    return mixing.mixed(read_table(spark, folder, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judged(read_table(spark, folder, "pages"), model)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in each document."""
    return licenses.scanned(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Junk counts of each document and whether the quality rules keep it."""
    return quality.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def _part(n: int):
    """Which of ``n`` parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_part(3) == 1, F.lit(False))
    model = languages.train(docs.where(~held_out))
    return languages.identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, with weights learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(docs.join(labels, "doc_id"))
    return toxicity.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among the documents, on shingles of four words."""
    return near_dups.grouped(read_table(spark, folder, "documents"), 4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    return suffix_dedup.without_repeats(read_table(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written to WARC archives, normalised, and read back record by record."""
    work = run_dir(spark, "page_archives")
    archives = warc.written(read_table(spark, folder, "pages"), f"{work}/streams")
    read = warc.records(warc.normalised(archives, f"{work}/archives"), with_payload=False)
    return read.select(warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       warc.page_number("refers_to").alias("refers_to"))
