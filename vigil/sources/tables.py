"""Readers for the stored tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.schema import ACCESS_LOG_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The raw access log, with the declared 17-column schema."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(folder, "access_logs"))


def read_log_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_feed")


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def read_resource_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resource_catalog")


def read_dept_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dept_calendar")


def read_access_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load access-log CSV files (header line, columns in table order) with the declared types.

    Any line that does not fit the schema fails the load, so a bad export is
    never half-imported; the feed parser in :mod:`vigil.sources.feed` is the
    tolerant path that quarantines bad lines instead. Empty fields, quoted or
    not, load as null (text columns cannot carry an empty string through CSV).
    """
    return (spark.read.schema(ACCESS_LOG_SCHEMA).option("header", True).option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option("dateFormat", "yyyy-MM-dd")
            .csv(path))
