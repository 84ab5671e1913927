"""Analyses that use the resource register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.activity import distinct_events

SENSITIVE_LEVELS = ("confidential", "restricted")


def sensitive_category_breadth(events: DataFrame, catalog: DataFrame, levels=SENSITIVE_LEVELS,
                               dedupe: bool = True) -> DataFrame:
    """Per user: distinct sensitive resource categories accessed and the number of sensitive events.

    Events are reduced to (user, resource) counts before the register is joined,
    so the join sees one row per pair, not per event. Paths match exactly.
    """
    e = events.select("log_id", "user_id", "resource_accessed", "is_insider_threat")
    if dedupe:
        e = distinct_events(e)
    per_resource = e.groupBy("user_id", "resource_accessed").agg(
        F.count(F.lit(1)).alias("_c"), F.max("is_insider_threat").alias("is_insider_threat"))
    # a path may be entered under several categories; one row per path keeps the counts right
    sensitive = catalog.where(F.col("sensitivity").isin(*levels) & F.col("category").isNotNull()) \
        .groupBy(F.col("resource_path").alias("resource_accessed")).agg(F.collect_set("category").alias("_categories"))
    return per_resource.join(sensitive, "resource_accessed", "left").groupBy("user_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("_categories")))).cast("bigint").alias("sensitive_categories"),
        F.coalesce(F.sum(F.when(F.col("_categories").isNotNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("sensitive_events"),
        F.max("is_insider_threat").alias("is_insider_threat"))
