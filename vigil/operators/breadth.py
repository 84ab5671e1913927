"""How many different resources users touch over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_resource_breadth(events: DataFrame, days: int = 14) -> DataFrame:
    """Per user and active day: resources of the day, of the last ``days`` calendar days, and those never used before.

    Each use of a resource makes it count from its day on, until ``days`` later or its next
    use. So a running sum over a user's days gives the distinct count of every span, and
    no day's resources are compared with another day's. Events without a date or a
    resource are left out; resources are compared as exact text.
    """
    uses = events.where(F.col("date").isNotNull() & F.col("resource_accessed").isNotNull()) \
        .select("user_id", "resource_accessed", "date").distinct()
    history = Window.partitionBy("user_id", "resource_accessed").orderBy("date")
    expiry = F.least(F.date_add("date", days), F.lead("date").over(history))
    uses = uses.select("user_id", "date", expiry.alias("_expiry"), F.lag("date").over(history).isNull().cast("int").alias("_new"))
    changes = uses.select("user_id", F.inline(F.array(
        F.struct("date", F.lit(1).alias("_used"), "_new", F.lit(1).alias("_change")),
        F.struct(F.col("_expiry").alias("date"), F.lit(0).alias("_used"), F.lit(0).alias("_new"), F.lit(-1).alias("_change")))))
    per_day = changes.groupBy("user_id", "date").agg(*[F.sum(c).alias(c) for c in ("_used", "_new", "_change")])
    so_far = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("user_id", "date", F.col("_used").alias("resources_today"), F.sum("_change").over(so_far).alias(f"resources_{days}d"),
                          F.col("_new").alias("first_time_resources")).where(F.col("resources_today") > 0)
