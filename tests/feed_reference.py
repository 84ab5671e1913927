"""Plain-Python reading of the feed rules, used as the expected answer in tests.

It parses lines with the standard ``csv`` module and walks all lines in arrival
order on one machine, which is only suitable for small test tables.
"""

from __future__ import annotations

import csv
import re
from datetime import date, datetime, timedelta

import duckdb
import pandas as pd

from vigil.operators.reference_sql import THREAT_SCORES_SQL, USER_DAILY_ACTIVITY_SQL

COLUMNS = ["log_id", "user_id", "employee_name", "department", "role", "timestamp", "date", "hour_of_day",
           "day_of_week", "week_number", "resource_accessed", "action_type", "location", "session_duration_min",
           "is_off_hours", "is_weekend", "is_insider_threat"]
INT_COLS = {"hour_of_day", "week_number", "session_duration_min", "is_off_hours", "is_weekend", "is_insider_threat"}
HEADER = ",".join(COLUMNS)
_INT = re.compile(r"[+-]?[0-9]+\Z")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\Z")


def split_line(line: str):
    """Fields of one CSV line, or None when the quoting is broken."""
    if line == "":
        return []
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    return rows[0] if rows else []


def parse_line(line: str):
    """(reason, record): reason None for a valid line, with the typed record."""
    if line == HEADER:
        return "header", None
    fields = split_line(line)
    if fields is None or len(fields) != 17:
        return "field_count", None
    rec = {}
    for name, raw in zip(COLUMNS, fields):
        if name == "log_id":
            if not _INT.match(raw) or not (-2**63 <= int(raw) < 2**63):
                return "bad_value", None
            rec[name] = int(raw)
        elif name == "user_id":
            if raw == "":
                return "bad_value", None
            rec[name] = raw
        elif raw == "":
            rec[name] = None
        elif name in INT_COLS:
            if not _INT.match(raw) or not (-2**31 <= int(raw) < 2**31):
                return "bad_value", None
            rec[name] = int(raw)
        elif name == "date":
            try:
                if not _DATE.match(raw):
                    raise ValueError
                rec[name] = date.fromisoformat(raw)
            except ValueError:
                return "bad_value", None
        elif name == "timestamp":
            try:
                if not _TS.match(raw):
                    raise ValueError
                rec[name] = datetime.strptime(raw, "%Y-%m-%d %H:%M:%S.%f" if "." in raw else "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return "bad_value", None
        else:
            rec[name] = raw
    return None, rec


def classify_stream(lines, stored_ids, delay=timedelta(hours=2)):
    """Walk (feed_id, received_at, line) in arrival order.

    Returns (accepted records, left-out rows (feed_id, log_id, user_id, date, received_at, reason), last closed date).
    """
    accepted, left_out, seen = [], [], set()
    high = None
    for feed_id, received_at, line in sorted(lines, key=lambda r: (r[1], r[0])):
        reason, rec = parse_line(line)
        if reason is not None:
            continue
        wm = None if high is None else high - delay
        ts, d = rec["timestamp"], rec["date"]
        if ts is not None and d is not None:
            if rec["log_id"] in stored_ids:
                why = "stored"
            elif rec["log_id"] in seen:
                why = "repeat"
            elif wm is not None and datetime.combine(d + timedelta(days=1), datetime.min.time()) <= wm:
                why = "late"
            else:
                why = None
            if why is None:
                seen.add(rec["log_id"])
                accepted.append(rec)
            else:
                left_out.append((feed_id, rec["log_id"], rec["user_id"], d, received_at, why))
        if ts is not None:
            high = ts if high is None else max(high, ts)
    last_closed = None if high is None else (high - delay - timedelta(days=1)).date()
    return accepted, left_out, last_closed


def fed_events(folder: str) -> list[tuple[date, dict]]:
    """(arrival date, event) of every event with a date that the feed adds to the access log: its first valid line."""
    feed = duckdb.sql(f"SELECT feed_id, received_at, line FROM '{folder}/log_feed.parquet'").fetchall()
    seen = {r[0] for r in duckdb.sql(f"SELECT log_id FROM '{folder}/access_logs.parquet'").fetchall()}
    events = []
    for _, received_at, line in sorted(feed, key=lambda r: (r[1], r[0])):
        reason, event = parse_line(line)
        if reason is None and event["log_id"] not in seen:
            seen.add(event["log_id"])
            if event["date"] is not None:
                events.append((received_at.date(), event))
    return events


def full_scores(folder: str, events: list[dict]) -> list[tuple]:
    """Threat scores over the access log and ``events``, by SQL on one machine."""
    con = duckdb.connect()
    whole = {c: "Int64" for c in INT_COLS}
    con.register("fed", pd.DataFrame(events, columns=COLUMNS).astype(whole))
    con.sql(f"CREATE VIEW access_logs AS SELECT * FROM '{folder}/access_logs.parquet' UNION ALL SELECT * FROM fed")
    con.sql(f"CREATE VIEW user_daily_activity AS {USER_DAILY_ACTIVITY_SQL}")
    return con.sql(THREAT_SCORES_SQL).fetchall()
