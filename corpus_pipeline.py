"""From raw documents to packed training sequences, stage by stage.

    python -m corpus_pipeline /data/corpus /data/out/packed

Every stage gets the documents that the one before it kept, as a stored table, and
returns what it keeps of them. The last stage returns packed token sequences, one row
per piece of a document.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import line_rules, mixing, packing, quality_model, simhash
from vigil.llm.storage import stored
from vigil.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted to the labels table, takes for good ones."""
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.score(docs, model).where(F.col("predicted") == 1).select("row.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough text of their own, without the lines that their source repeats everywhere."""
    return line_rules.cleaned_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source in its share: documents repeat, or are left out, as the mix takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences of 4096."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; each stage's result is stored and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), folder).write.parquet(output)
