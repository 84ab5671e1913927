"""Lasting tables of daily rows, bucketed by user and kept current row by row.

Each run adds the rows that it changed, under the run's number; the newest row of a key
counts. The table is declared to Spark with its buckets, so whatever is grouped, ranked or
windowed per user is worked out where the rows lie, without a shuffle.

A run's files count once the run is committed (:mod:`vigil.sources.commits`), so a run that
stopped half-way can be run again.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.commits import commit, commits, new_attempt_id


class UserTable:
    """A table at ``path`` with ``columns`` (DDL), of which ``keys`` identify a row; ``user_id`` is one of them."""

    def __init__(self, spark: SparkSession, path: str, columns: str, keys: tuple[str, ...]):
        self.spark, self.path, self.columns, self.keys = spark, path, columns, keys
        self.name = f"user_table_{sha256(path.encode()).hexdigest()[:16]}"
        self.history = commits(spark, path)

    def runs(self) -> dict[int, str]:
        """The attempt that counts for each run finished when the table was opened, or by it."""
        return {int(entry.label): entry.added[0] for entry in self.history}

    def buckets(self) -> int:
        """The number of buckets, 0 as long as no run is finished."""
        return next((int(attempt.split("/")[0]) for attempt in self.runs().values()), 0)

    def _declare(self, buckets: int) -> DataFrame:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}, run int, attempt string) USING parquet "
                       f"CLUSTERED BY (user_id) INTO {buckets} BUCKETS LOCATION '{self.path}/rows'")
        self.spark.catalog.refreshTable(self.name)  # other sessions may have added files
        return self.spark.table(self.name)

    def rows(self, up_to: int | None = None) -> DataFrame:
        """All rows of finished runs, older versions included, with their ``run``; those after run ``up_to`` are left out."""
        attempts = [attempt for run, attempt in self.runs().items() if up_to is None or run <= up_to]
        if not attempts:
            return self.spark.createDataFrame([], f"{self.columns}, run int")
        return self._declare(self.buckets()).where(F.col("attempt").isin(attempts)).drop("attempt")

    def current(self, up_to: int | None = None) -> DataFrame:
        """The newest row of every key, with the ``run`` that stored it."""
        rows = self.rows(up_to)
        values = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "run").alias("_newest"))
        return newest.select(*[F.col(c) if c in self.keys else F.col(f"_newest.{c}").alias(c) for c in rows.columns])

    def add(self, rows: DataFrame, run: int, buckets: int) -> None:
        """Store the rows that ``run`` changed. ``buckets`` stays the same for all runs."""
        attempt = f"{buckets}/{new_attempt_id()}"
        table = self._declare(buckets)
        (rows.withColumns({"run": F.lit(run), "attempt": F.lit(attempt)}).select(*table.columns).repartition(buckets, "user_id")
         .write.mode("append").insertInto(self.name))
        while run not in self.runs():
            commit(self.spark, self.path, self.history, [attempt], label=str(run))
            self.history = commits(self.spark, self.path)
