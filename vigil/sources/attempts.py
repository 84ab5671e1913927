"""Keyed outputs of jobs that may be retried: each write of a key replaces the one before.

A job that may run again (an incremental run, a streaming micro-batch) writes
``<base>/<key>=<value>/attempt=<id>`` and commits it (:mod:`vigil.sources.commits`). Readers take
the attempt committed last for every key value, so a retry that writes the same rows again
changes nothing, and an attempt that stopped half-way is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.commits import commit, commits, new_attempt_id


def finished_keys(spark: SparkSession, base: str) -> dict[str, str]:
    """The folder that counts for each key value stored under ``base``."""
    return {entry.label: entry.added[0] for entry in commits(spark, base)}


def write_keyed(df: DataFrame, base: str, key: str, value) -> None:
    spark, folder = df.sparkSession, f"{key}={value}/attempt={new_attempt_id()}"
    df.write.mode("errorifexists").parquet(f"{base}/{folder}")
    while not commit(spark, base, commits(spark, base), [folder], label=str(value)):
        pass  # another key was committed meanwhile


def read_keyed(spark: SparkSession, base: str, key: str) -> DataFrame | None:
    """Rows of the newest attempt of every key value under ``base`` (with the key column), or None."""
    folders = finished_keys(spark, base).values()
    if not folders:
        return None
    return spark.read.option("basePath", base).parquet(*(f"{base}/{folder}" for folder in folders)).drop("attempt")
