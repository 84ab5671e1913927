"""Small access logs built inside tests. All names and values are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA


class LogBuilder:
    def __init__(self):
        self.rows = []
        self.next_id = 1

    def add(self, user: str, day: str, hour: int, action: str = "VIEW", location: str = "HQ", n: int = 1,
            label: int | None = 0, name: str = "Test Person", dept: str = "Sales", minute: int = 0,
            off_hours="derive", resource: str = "/shared/doc.txt", session: int = 10):
        d = date.fromisoformat(day)
        for _ in range(n):
            ts = datetime(d.year, d.month, d.day, hour, minute)
            off = (1 if hour < 7 or hour > 19 else 0) if off_hours == "derive" else off_hours
            self.rows.append((self.next_id, user, name, dept, "Analyst", ts, d, hour, ts.strftime("%A"),
                              d.isocalendar()[1], resource, action, location, session, off,
                              1 if d.weekday() >= 5 else 0, label))
            self.next_id += 1
        return self

    def daily_series(self, user: str, start: str, counts, **kw):
        d0 = date.fromisoformat(start)
        for i, c in enumerate(counts):
            if c:
                self.add(user, (d0 + timedelta(days=i)).isoformat(), kw.get("hour", 10), n=c,
                         **{k: v for k, v in kw.items() if k != "hour"})
        return self

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, ACCESS_LOG_SCHEMA).select(*ACCESS_LOG_COLUMNS)


def golden(builder: LogBuilder | None = None) -> LogBuilder:
    """One user over five active days in October 2024, with idle days before 10-07."""
    b = builder or LogBuilder()
    u = dict(user="U001", label=1)
    b.add(day="2024-10-01", hour=10, n=2, **u)
    b.add(day="2024-10-02", hour=11, n=3, **u)
    b.add(day="2024-10-02", hour=11, action="DOWNLOAD", **u)
    b.add(day="2024-10-03", hour=6, action="FAILED_LOGIN", **u)
    b.add(day="2024-10-03", hour=15, action="EXPORT", **u)
    b.add(day="2024-10-03", hour=15, **u)
    b.add(day="2024-10-07", hour=22, action="FAILED_LOGIN", n=5, **u)
    b.add(day="2024-10-07", hour=22, action="DOWNLOAD", location="REMOTE", n=3, **u)
    b.add(day="2024-10-07", hour=22, action="EXPORT", location="REMOTE", n=2, **u)
    b.add(day="2024-10-08", hour=9, action="DELETE", **u)
    return b
