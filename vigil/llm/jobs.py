"""Jobs over stored tables: each takes (spark, folder) and returns its full result.

``folder`` holds one Parquet dataset per table: documents, labels, embeddings,
pages and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (language_id, lexical_search, line_rules, mixing, packing, quality_model, secret_scan, simhash, token_files,
                       url_filter, vector_search)
from vigil.llm.folds import held_out
from vigil.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 3, 1 and 2 and share 150% of all words."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.packing_digests(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id among its near-duplicates, itself included."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether it passes them and loses little as its source's boilerplate."""
    return line_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id", *line_rules.COUNTS, "base_failed", "kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, from a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return language_id.identify(docs, language_id.train(docs.where(~held_out(F.col("doc_id")))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be marked as good, from labels of documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    return quality_model.score(docs, model).select("row.doc_id", "held_out", "score", "predicted")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents as compressed files and returns what each document holds there."""
    return token_files.written_and_read(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by the given rules and else by its path template."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    return vector_search.exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a corpus gives away of it."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and the like, encoded ones included."""
    return secret_scan.secret_digests(secret_scan.find_secrets(read_table(spark, folder, "documents")))
