"""Views for people who follow up on a risk: when it began, what to review, what to preserve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.activity import distinct_events
from vigil.operators.catalog import SENSITIVE_LEVELS
from vigil.sources.schema import ACCESS_LOG_FIELDS

HIGH_SCORE = 40


def drift_onset(scores: DataFrame) -> DataFrame:
    """Per user, the date from which scores are higher, found as the best split into two levels.

    Of all dates that part a user's scored days so that the later ones have the higher
    mean, the onset leaves the smallest squared distance to the two means. Scores are
    whole tenths, and the sums behind the choice are compared exactly: with ``n`` days
    and total ``s`` of which ``a`` and ``t`` lie before, the best split has the largest
    ``(n * t - a * s)^2 / (a * (n - a))``.
    """
    tenths = (F.col("threat_score") * 10).cast("bigint")
    days = scores.where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.sum(tenths).alias("_sum"), F.count("*").alias("_rows"), F.max("is_insider_threat").alias("_label"),
        F.max(F.when(F.col("threat_score") >= HIGH_SCORE, F.col("date"))).alias("_high"))
    user = Window.partitionBy("user_id").orderBy("date")
    before, onward = user.rowsBetween(Window.unboundedPreceding, -1), user.rowsBetween(0, Window.unboundedFollowing)
    splits = days.select(
        "user_id", "date", "_label",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("rows_before"), F.sum("_rows").over(onward).alias("rows_after"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(onward).alias("_after"),
        F.min("_high").over(onward).alias("first_high_date"))
    a, b, t, u = (F.col(c).cast("decimal(11,0)") for c in ("rows_before", "rows_after", "_before", "_after"))
    gap = (a * u - b * t).cast("decimal(11,0)")
    gain = ((gap * gap).cast("decimal(22,0)") / (a * b).cast("decimal(13,0)"))
    rises = (F.col("rows_before") > 0) & (gap > 0)
    best = F.max_by(F.struct("date", "rows_before", "rows_after", "_before", "_after", "first_high_date"),
                    F.when(rises, F.struct(gain, -F.unix_date("date"))))
    return (splits.groupBy("user_id").agg(best.alias("s"), F.max(rises).alias("_rises"), F.max("_label").alias("is_insider_threat"))
            .where("_rises").select(
                "user_id", F.col("s.date").alias("onset_date"),
                (F.col("s._before") / (F.col("s.rows_before") * 10.0)).alias("mean_before"),
                (F.col("s._after") / (F.col("s.rows_after") * 10.0)).alias("mean_after"),
                "s.rows_before", "s.rows_after", "s.first_high_date",
                F.date_diff("s.first_high_date", "s.date").alias("lead_days"), "is_insider_threat"))


def quarterly_access_review(events: DataFrame, catalog: DataFrame, levels=SENSITIVE_LEVELS) -> DataFrame:
    """Per quarter, user and sensitive category: accesses, and how many users of the same role have them too.

    A user's role is that of the last event of the quarter that has one. An event whose
    path is registered under several sensitive categories counts in each.
    """
    e = distinct_events(events.select("log_id", "user_id", "date", "role", "resource_accessed").where(F.col("date").isNotNull()))
    e = e.withColumn("quarter_start", F.trunc("date", "quarter"))
    roles = e.groupBy("quarter_start", "user_id").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("date", "log_id"))).alias("role"))
    sensitive = (catalog.where(F.col("sensitivity").isin(*levels) & F.col("category").isNotNull())
                 .select(F.col("resource_path").alias("resource_accessed"), "category").distinct())
    # paths are counted per user before the register is joined
    access = (e.groupBy("quarter_start", "user_id", "resource_accessed").agg(F.count("*").alias("_n"), F.max("date").alias("_last"))
              .join(sensitive, "resource_accessed").groupBy("quarter_start", "user_id", "category")
              .agg(F.sum("_n").alias("sensitive_events"), F.max("_last").alias("last_access"))
              .join(roles, ["quarter_start", "user_id"]))

    def counted(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.groupBy("quarter_start", *keys, "role").agg(F.count("*").alias(name)).withColumnRenamed("role", f"_{name}")

    users, holders = counted(roles, "role_users"), counted(access, "role_users_with_category", "category")
    with_users = access.join(users, (access["quarter_start"] == users["quarter_start"])
                             & access["role"].eqNullSafe(users["_role_users"])).drop(users["quarter_start"])
    return with_users.join(holders, (with_users["quarter_start"] == holders["quarter_start"])
                           & (with_users["category"] == holders["category"])
                           & with_users["role"].eqNullSafe(holders["_role_users_with_category"])).select(
        with_users["quarter_start"], "user_id", with_users["category"], "role", "sensitive_events", "last_access",
        "role_users", "role_users_with_category")


def event_digest() -> Column:
    """SHA-256 of an event's 17 values as a CSV line: times with six digits, quotes only where needed, null as nothing."""
    def text(name: str, kind: str) -> Column:
        if kind == "timestamp_ntz":
            # from the value's own text, which no session time zone changes; it ends without trailing zeros
            whole, fraction = F.substring(F.col(name).cast("string"), 1, 19), F.substring(F.col(name).cast("string"), 21, 6)
            return F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0"))
        value = F.col(name).cast("string")
        if kind != "string":
            return value
        return F.when(value.rlike('[,"]'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)

    fields = [F.coalesce(text(name, kind.simpleString()), F.lit("")) for name, kind in ACCESS_LOG_FIELDS]
    return F.sha2(F.concat_ws(",", *fields).cast("binary"), 256)


def critical_evidence(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Every event of the users who reached CRITICAL, with its digest."""
    users = scores.where(F.col("threat_tier") == "CRITICAL").select("user_id").distinct()
    return events.join(users, "user_id", "left_semi").withColumn("digest", event_digest())
