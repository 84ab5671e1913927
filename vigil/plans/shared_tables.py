"""Tables that jobs share: built once from an input, then read by every later run.

A shared table lies at ``vigil/tables/<name>/<version>`` under the session's shared
folder. The version names the input's files, their sizes and times, so new or changed
input leads to a new table and the same input never to a second one. A build writes
an attempt of its own and then names it in ``finished``; an attempt that failed is
named nowhere and never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import shared_root
from vigil.sources.commits import new_attempt_id


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short name for the present content of ``paths``, from their file listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    seen = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    total, count = seen.agg(F.sum("h"), F.count("*")).first()
    return f"{count}-{abs(int(total or 0)):x}"


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The first finished attempt under ``base``; readers agree on it even if two builds met."""
    try:
        return spark.read.schema("attempt string").parquet(f"{base}/finished").agg(F.min("attempt")).first()[0]
    except AnalysisException:
        return None


def shared_folder(spark: SparkSession, name: str, version: str, fill: Callable[[str], object]) -> str:
    """The folder of table ``name`` of ``version``, filled by ``fill`` if no run has finished it yet."""
    base = f"{shared_root(spark)}/vigil/tables/{name}/{version}"
    attempt = finished_attempt(spark, base)
    if attempt is None:
        attempt = new_attempt_id()
        fill(f"{base}/{attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{base}/finished")
        attempt = finished_attempt(spark, base)
    return f"{base}/{attempt}"


def shared_table(spark: SparkSession, name: str, version: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of ``version``, built by ``build`` if no run has finished it yet."""
    return spark.read.parquet(shared_folder(spark, name, version, lambda path: build().write.parquet(path)))
