"""Trailing per-user baselines over earlier daily rows.

The baseline of a daily row is the user's up to ``lookback`` rows immediately
before it, ordered by date (nulls last) and then by name, department and week so
that a day split across identities has a fixed order. Idle days have no row, so
the frame counts active rows, not calendar days.

All six baselines come from windowed integer sums (count, sum, sum of squares)
over one window specification, which Catalyst evaluates in a single ``Window``
operator after one shuffle on ``user_id``. The sums also feed the exact scoring
in :mod:`vigil.operators.scoring`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vigil.functions.exact import big
from vigil.operators.activity import DAILY_COLUMNS

BASELINE_COLUMNS = (
    "baseline_avg_events", "baseline_off_hours", "baseline_exfil",
    "stddev_events", "baseline_avg_hour", "stddev_hour",
)

# Internal integer statistics of a frame, kept as columns named _w_*.
STAT_COLUMNS = (
    "_w_n", "_w_se", "_w_qe", "_w_no", "_w_so", "_w_sx", "_w_nh", "_w_sh", "_w_qh", "_w_prior",
)


def user_order() -> list[Column]:
    """The per-user order of daily rows: date, name, department, week; nulls last."""
    return [
        F.col("date").asc_nulls_last(),
        F.col("employee_name").asc_nulls_last(),
        F.col("department").asc_nulls_last(),
        F.col("week_number").asc_nulls_last(),
    ]


def row_frame(lookback: int) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(*user_order()).rowsBetween(-lookback, -1)


def calendar_frame(days: int) -> WindowSpec:
    """Rows of the same user dated from ``days`` days before to the day before."""
    return Window.partitionBy("user_id").orderBy(F.unix_date(F.col("date"))).rangeBetween(-days, -1)


def _hour_hundredths() -> Column:
    return (F.col("avg_login_hour") * 100).cast("bigint")


def with_frame_stats(daily: DataFrame, frame: WindowSpec, prior: WindowSpec | None = None) -> DataFrame:
    """Append the integer statistics of each row's frame.

    ``_w_prior`` counts all earlier rows of the user (for minimum-history rules);
    it is null when ``prior`` is not given.
    """
    events = F.col("daily_events")
    exfil = F.col("downloads") + F.col("exports")
    hour = _hour_hundredths()
    cols = {
        "_w_n": F.count(events).over(frame),
        "_w_se": F.sum(events).over(frame),
        "_w_qe": F.sum(big(events) * big(events)).over(frame),
        "_w_no": F.count("off_hours_events").over(frame),
        "_w_so": F.sum("off_hours_events").over(frame),
        "_w_sx": F.sum(exfil).over(frame),
        "_w_nh": F.count(hour).over(frame),
        "_w_sh": F.sum(hour).over(frame),
        "_w_qh": F.sum(hour * hour).over(frame),
        "_w_prior": F.count(F.lit(1)).over(prior) if prior is not None else F.lit(None).cast("bigint"),
    }
    return daily.withColumns(cols)


def _mean(s: str, n: str, scale: int = 1) -> Column:
    return F.when(F.col(n) > 0, F.col(s).cast("double") / (F.col(n).cast("double") * scale))


def _stddev(s: str, q: str, n: str, scale: int = 1) -> Column:
    nn = big(F.col(n))
    dev = nn * big(F.col(q)) - big(F.col(s)) * big(F.col(s))
    var = dev.cast("double") / (F.col(n).cast("double") * (F.col(n) - 1).cast("double"))
    return F.when(F.col(n) >= 2, F.sqrt(var) / scale)


def baseline_columns() -> dict[str, Column]:
    """The six output baselines from the frame statistics, as doubles."""
    return {
        "baseline_avg_events": _mean("_w_se", "_w_n"),
        "baseline_off_hours": _mean("_w_so", "_w_no"),
        "baseline_exfil": _mean("_w_sx", "_w_n"),
        "stddev_events": _stddev("_w_se", "_w_qe", "_w_n"),
        "baseline_avg_hour": _mean("_w_sh", "_w_nh", 100),
        "stddev_hour": _stddev("_w_sh", "_w_qh", "_w_nh", 100),
    }


def with_baselines(daily: DataFrame, lookback: int = 14, with_prior: bool = False) -> DataFrame:
    """Daily rows with frame statistics and the six baselines (internal columns kept)."""
    prior = (
        Window.partitionBy("user_id").orderBy(*user_order()).rowsBetween(Window.unboundedPreceding, -1)
        if with_prior else None
    )
    return with_frame_stats(daily, row_frame(lookback), prior).withColumns(baseline_columns())


def rolling_baseline(daily: DataFrame, lookback: int = 14) -> DataFrame:
    """Every daily row with its six baselines; a user's first row has all six null."""
    return with_baselines(daily, lookback).select(*DAILY_COLUMNS, *BASELINE_COLUMNS)
