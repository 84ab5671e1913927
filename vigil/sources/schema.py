"""Declared schemas of the event table and of derived outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The access-log event table: column names and types in table order.
ACCESS_LOG_FIELDS = (
    ("log_id", T.LongType()),
    ("user_id", T.StringType()),
    ("employee_name", T.StringType()),
    ("department", T.StringType()),
    ("role", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("date", T.DateType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("week_number", T.IntegerType()),
    ("resource_accessed", T.StringType()),
    ("action_type", T.StringType()),
    ("location", T.StringType()),
    ("session_duration_min", T.IntegerType()),
    ("is_off_hours", T.IntegerType()),
    ("is_weekend", T.IntegerType()),
    ("is_insider_threat", T.IntegerType()),
)

ACCESS_LOG_COLUMNS = tuple(name for name, _ in ACCESS_LOG_FIELDS)

ACCESS_LOG_SCHEMA = T.StructType([T.StructField(n, t, n not in ("log_id", "user_id")) for n, t in ACCESS_LOG_FIELDS])

# Column order and types of the scored CSV export.
EXPORT_FIELDS = (
    ("user_id", "string"), ("employee_name", "string"), ("department", "string"), ("date", "date"),
    ("week_number", "int"), ("daily_events", "bigint"), ("off_hours_events", "bigint"),
    ("avg_login_hour", "decimal(4,2)"), ("downloads", "bigint"), ("exports", "bigint"),
    ("deletes", "bigint"), ("failed_logins", "bigint"), ("unique_resources", "bigint"),
    ("unique_locations", "bigint"), ("max_session_min", "int"), ("baseline_avg_events", "double"),
    ("baseline_off_hours", "double"), ("baseline_exfil", "double"),
    ("access_spike_score", "decimal(3,2)"), ("off_hours_score", "decimal(3,2)"),
    ("exfil_score", "decimal(3,2)"), ("time_shift_score", "decimal(3,2)"),
    ("multi_location_score", "decimal(3,2)"), ("failed_login_score", "decimal(3,2)"),
    ("threat_score", "decimal(4,1)"), ("threat_tier", "string"), ("is_insider_threat", "int"),
)

EXPORT_COLUMNS = tuple(n for n, _ in EXPORT_FIELDS)

EXPORT_DDL = ", ".join(f"{n} {t}" for n, t in EXPORT_FIELDS)
