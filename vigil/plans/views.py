"""Named SQL views over the event table, for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.config import DEFAULT_CONFIG, ScoringConfig
from vigil.operators.activity import user_daily_activity
from vigil.operators.scoring import SCORE_COLUMNS, threat_scores


def register_views(spark: SparkSession, events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> None:
    """Register (or replace) the temporary views ``user_daily_activity`` and ``threat_scores``.

    The views are lazy: each query over them recomputes from ``events``, and
    registering again swaps the definitions without touching anything else.
    """
    user_daily_activity(events).createOrReplaceTempView("user_daily_activity")
    threat_scores(spark.table("user_daily_activity"), config).createOrReplaceTempView("threat_scores")


def scores_from_view(spark: SparkSession) -> DataFrame:
    """All columns of the threat_scores view, selected by name in SQL."""
    return spark.sql("SELECT " + ", ".join(SCORE_COLUMNS) + " FROM threat_scores")
