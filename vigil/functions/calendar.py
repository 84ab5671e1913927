"""Calendar features of an event timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working time runs from 07:00 to 19:59; the off-hours flag is 1 outside it.
WORK_START_HOUR = 7
WORK_END_HOUR = 19

TIME_FEATURE_COLUMNS = ("date", "hour_of_day", "day_of_week", "week_number", "is_off_hours", "is_weekend")


def event_date(ts: Column) -> Column:
    return F.to_date(ts)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def day_name(ts: Column) -> Column:
    """Full English weekday name, 'Monday' ... 'Sunday'."""
    return F.date_format(ts, "EEEE")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (1-53) of a date or timestamp."""
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def off_hours_flag(hour: Column) -> Column:
    """1 before 07:00 or from 20:00 on, else 0; null for a null hour."""
    return F.when(hour.isNull(), F.lit(None).cast("int")).otherwise(
        (~hour.between(WORK_START_HOUR, WORK_END_HOUR)).cast("int")
    )


def weekend_flag(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0; null for a null date."""
    return F.when(d.isNull(), F.lit(None).cast("int")).otherwise(F.dayofweek(d).isin(1, 7).cast("int"))


def time_feature_columns(ts: Column) -> dict[str, Column]:
    """The six calendar columns derived from a timestamp alone."""
    hour = hour_of_day(ts)
    return {
        "date": event_date(ts),
        "hour_of_day": hour,
        "day_of_week": day_name(ts),
        "week_number": iso_week(ts),
        "is_off_hours": off_hours_flag(hour),
        "is_weekend": weekend_flag(ts),
    }


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, exactly and without a time zone."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
