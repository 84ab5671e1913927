"""The scored CSV export read by dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.schema import EXPORT_COLUMNS, EXPORT_DDL

# What an empty text reads as before it is told from a null: nulls are empty fields, empty texts are "".
EMPTY_TEXT = "\x01"
# Quotes are doubled, and line breaks stay inside quoted fields.
CSV = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "lineSep": "\n",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_frame(scores: DataFrame) -> DataFrame:
    """The 27 export columns ordered by score descending, then user, then date (nulls last)."""
    return scores.select(*EXPORT_COLUMNS).orderBy(
        F.col("threat_score").desc(), F.col("user_id").asc_nulls_last(), F.col("date").asc_nulls_last())


def write_export_csv(export: DataFrame, path: str) -> None:
    """Write the export as CSV files with a header line into ``path``, which must not exist yet."""
    export.write.mode("errorifexists").options(**CSV).option("emptyValue", '""').csv(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its declared column types."""
    rows = spark.read.schema(EXPORT_DDL).options(**CSV).option("emptyValue", EMPTY_TEXT).option("multiLine", True).csv(path)
    return rows.select(*[F.when(F.col(name) == EMPTY_TEXT, "").otherwise(F.col(name)).alias(name) if kind == "string"
                         else F.col(name) for name, kind in rows.dtypes])
