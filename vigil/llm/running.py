"""Running totals inside groups that may be far too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, group: str, bucket: str, order: list[Column], value: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``value`` over the rows of the group that come earlier.

    Rows of a group are ordered by ``bucket`` first and by ``order`` within it.
    Only one bucket of a group meets in a task; the totals of whole buckets, one
    row each, are summed apart. ``group`` and ``bucket`` hold no nulls, and
    ``rows`` is read twice, so it should be a stored table.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, bucket).agg(F.sum(value).alias("_bucket_total"))
              .select(group, bucket, F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, bucket])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_start"))
