"""Tables that a job writes once and reads several times.

They go to the folder the cluster names in ``spark.checkpoint.dir``, which every
executor shares, so a lost executor costs a retried task and no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.session import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
