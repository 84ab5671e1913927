"""Events, daily rows and scores of a log in tables that outlive a run.

The tables lie at a fixed place for each log folder and follow it: a run takes the files
that came since the last one, inserts their new events into the event table, works out the
daily rows that these events change, and rescores only what can depend on those. Without new
files it does nothing. Each step goes by what the step before it has committed, so a run
that stopped half-way is taken up by the next one.

A log whose old files were changed or removed is another log, and gets tables of its own.
"""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, SIGNALS, ScoringConfig
from vigil.functions.preselection import possible_matches
from vigil.operators.activity import DAILY_COLUMNS, DAILY_KEYS, user_daily_activity
from vigil.operators.scoring import SCORE_COLUMNS, scored_with_internals, threat_scores
from vigil.session import shared_root
from vigil.sources import event_table, feed as feedlib, tables
from vigil.sources.commits import commits, live, new_attempt_id, read_if_present
from vigil.sources.schema import ACCESS_LOG_COLUMNS
from vigil.sources.user_table import UserTable

SOURCES = ("access_logs", "log_feed")
HISTORY = "history"
LAYOUT = 1  # tables that an older version of this module left in another layout are not read
EVENTS_PER_BUCKET = 10_000_000
JUDGED_COLUMNS = (*SIGNALS, "threat_score", "threat_tier")


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the log's tables: source, path, and a ``mark`` that changes with a file."""
    listed = []
    for source in SOURCES:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables.table_path(folder, source))
        listed.append(files.select(F.lit(source).alias("source"), "path", F.xxhash64("path", "length", "modificationTime").alias("mark")))
    return listed[0].union(listed[1])


def ddl(frame: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema.fields)


def same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Equal keys, nulls included."""
    match = left[keys[0]] == right[keys[0]]
    for key in keys[1:]:
        match &= left[key].eqNullSafe(right[key])
    return match


def of_keys(events: DataFrame, keys: DataFrame) -> DataFrame:
    """The events of some daily ``keys``. Most others are dropped where they lie, before the exact join moves what is left."""
    events = possible_matches(events, keys, *DAILY_KEYS)
    return events.join(keys, same(events, keys, DAILY_KEYS), "left_semi")


class LogStores:
    """The lasting tables of the log in ``folder``: ``events`` (a path), ``daily`` and ``scores``.

    ``daily`` has a row for each daily key. For keys without a date it has a second one,
    marked ``logged_only``, without the events that came by the feed: scores leave those out,
    since nobody knows when they happened.

    ``scores`` has a new version of a row whenever one of its values changed, with the
    arrival date of the events that changed it, null for events of the access log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.base = f"{shared_root(spark)}/vigil/logs-{LAYOUT}/{sha256(self.folder.encode()).hexdigest()[:16]}"
        self.root = f"{self.base}/{self._generation()}"
        self.events = f"{self.root}/events"
        rows = user_daily_activity(spark.createDataFrame([], event_table.STORED_SCHEMA))
        self.daily = UserTable(spark, f"{self.root}/daily", f"{ddl(rows)}, logged_only boolean", (*DAILY_KEYS, "logged_only"))
        self.scores = UserTable(spark, f"{self.root}/scores", f"{ddl(threat_scores(rows))}, valid_from date", DAILY_KEYS)

    def _known_files(self) -> DataFrame | None:
        """The files that each generation of tables began with or has taken."""
        return read_if_present(self.spark, f"{self.base}/files", "generation string, mark long, taken boolean")

    def _generation(self) -> str:
        """The newest set of tables all of whose source files are still there, or a new one."""
        known = self._known_files()
        present = source_files(self.spark, self.folder)
        if known is not None:
            found = known.join(present.select("mark", F.lit(1).alias("present")), "mark", "left")
            whole = found.groupBy("generation").agg((F.count("*") == F.count("present")).alias("whole"))
            newest = whole.where("whole").agg(F.max("generation")).first()[0]
            if newest:
                return newest
        new = new_attempt_id()
        self._note_files(present, new, taken=False)
        return new

    def _note_files(self, files: DataFrame, generation: str, taken: bool) -> None:
        marks = files.select(F.lit(generation).alias("generation"), "mark", F.lit(taken).alias("taken"))
        marks.coalesce(1).write.mode("append").parquet(f"{self.base}/files")

    def _new_files(self) -> DataFrame:
        taken = self._known_files().where(F.col("taken") & (F.col("generation") == self.root.rsplit("/", 1)[1]))
        return source_files(self.spark, self.folder).join(taken, "mark", "left_anti")

    # --- events ---------------------------------------------------------------------------

    def take_files(self) -> None:
        """Insert the events of new source files, first those of the access log, then the feed's by arrival date."""
        new = self._new_files().select("source", "path", "mark").collect()  # files of one delivery
        if not new:
            return
        logs, feed = ([row["path"] for row in new if row["source"] == source] for source in SOURCES)
        if logs:
            rows = self.spark.read.schema(tables.ACCESS_LOG_SCHEMA).parquet(*logs)
            first = not commits(self.spark, self.events)
            event_table.insert_new_events(self.spark, rows, self.events, HISTORY if first else date.today().isoformat())
        if feed:
            lines = self._parsed(feed)
            arrived = F.to_date("received_at")
            for (day,) in lines.select(arrived).distinct().sort(arrived).collect():  # calendar dates
                events = feedlib.first_copies(lines.where(arrived == day))
                event_table.insert_new_events(self.spark, events, self.events, day.isoformat(), unique=True)
        self._note_files(self.spark.createDataFrame([(row["mark"],) for row in new], "mark long"), self.root.rsplit("/", 1)[1], taken=True)

    def _parsed(self, files: list[str]) -> DataFrame:
        """The feed lines of ``files``, parsed and stored; invalid ones go to the quarantine table."""
        attempt = new_attempt_id()
        feedlib.parse_feed(self.spark.read.parquet(*files)).write.parquet(f"{self.root}/parsed/{attempt}")
        parsed = self.spark.read.parquet(f"{self.root}/parsed/{attempt}")
        feedlib.ingest_quarantine(parsed).write.parquet(f"{self.root}/quarantine/{attempt}")
        return feedlib.valid_lines(parsed)

    def all_events(self) -> DataFrame:
        """All stored events with their origin."""
        return event_table.read_folders(self.spark, self.events, live(commits(self.spark, self.events)))

    def fed_events(self) -> DataFrame:
        """The events that came by the feed and have a date."""
        return self.all_events().where("feed_id is not null and date is not null").select(*ACCESS_LOG_COLUMNS)

    # --- daily rows -----------------------------------------------------------------------

    def follow_events(self) -> None:
        """Replace the daily rows that new events change, insertion by insertion."""
        history = commits(self.spark, self.events)
        done = self.daily.runs()
        for entry in event_table.insertions(history):
            if entry.version in done:
                continue
            stored = live(history[:entry.version])
            dates = {f.rsplit("/", 1)[1] for f in entry.added}
            events = event_table.read_folders(self.spark, self.events, [f for f in stored if f.rsplit("/", 1)[1] in dates])
            if len(stored) > len(entry.added):  # only keys with new events
                keys = event_table.read_folders(self.spark, self.events, entry.added).select(*DAILY_KEYS).distinct()
                events = of_keys(events, keys)
            logged = events.where("date is null and feed_id is null")
            rows = (user_daily_activity(events, dedupe=False).withColumn("logged_only", F.lit(False))
                    .union(user_daily_activity(logged, dedupe=False).withColumn("logged_only", F.lit(True))))
            self.daily.add(rows, entry.version, self.daily.buckets() or 8 + events.count() // EVENTS_PER_BUCKET)
            done[entry.version] = ""

    def daily_rows(self) -> DataFrame:
        """The current daily rows of all events."""
        return self.daily.current().where("not logged_only").select(*DAILY_COLUMNS)

    # --- scores ---------------------------------------------------------------------------

    def follow_daily_rows(self) -> None:
        """Add a version of every score that changed, run by run."""
        labels = {entry.version: entry.label for entry in commits(self.spark, self.events)}
        done = set(self.scores.runs())
        for run in sorted(set(self.daily.runs()) - done):
            scored = F.col("logged_only") == F.col("date").isNull()
            rows = self.daily.current(run).where(scored)
            if done:
                changed = self.daily.rows(run).where(scored & (F.col("run") == run))
                changes = changed.groupBy("user_id").agg(F.min("date").alias("first_changed"))
                new = rescored(rows, changes).subtract(since(self.scores.current(), changes).where("later").select(*SCORE_COLUMNS))
            else:
                new = threat_scores(rows)
            arrived = F.lit(None if labels[run] == HISTORY else labels[run]).cast("date")
            self.scores.add(new.withColumn("valid_from", arrived), run, self.daily.buckets())
            done.add(run)

    def current_scores(self) -> DataFrame:
        return self.scores.current().select(*SCORE_COLUMNS)

    def follow(self) -> LogStores:
        """Bring all tables up to date with the log's files."""
        self.take_files()
        self.follow_events()
        self.follow_daily_rows()
        return self


def since(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``rows`` of users with changes; ``later`` tells those from the first changed date on, rows without a date included."""
    later = F.col("date").isNull() | F.coalesce(F.col("date") >= F.col("first_changed"), F.lit(False))
    return rows.join(changes, "user_id").withColumn("later", later)


def rescored(daily: DataFrame, changes: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores of all rows from each user's ``first_changed`` date on, worked out from those rows and the baseline before them."""
    newest_first = [F.desc_nulls_first(c) for c in ("date", "employee_name", "department", "week_number")]
    back = F.row_number().over(Window.partitionBy("user_id", "later").orderBy(*newest_first))
    rows = since(daily, changes).withColumn("back", back).where(F.col("later") | (F.col("back") <= config.lookback))
    scored = scored_with_internals(rows.select(*DAILY_COLUMNS, "later"), config)
    return scored.where("later and baseline_avg_events is not null").select(*SCORE_COLUMNS)


def score_versions(scores: DataFrame) -> DataFrame:
    """Every version of each score with the dates from and to which it held, from all stored versions and their ``run``.

    Versions that differ only in other values than the signals, the score and its tier are one.
    """
    versions = Window.partitionBy(*DAILY_KEYS).orderBy("run")
    judged = F.struct(*JUDGED_COLUMNS)
    changed = scores.withColumn("_before", F.lag(judged).over(versions)).where(~F.col("_before").eqNullSafe(judged))
    dated = changed.withColumn("valid_to", F.lead("valid_from").over(versions))
    # a version that was replaced on the day it came was never known at the end of a day
    lasting = F.coalesce(F.col("valid_from") != F.col("valid_to"), F.lit(True))
    return dated.where(lasting).select(*DAILY_KEYS, *JUDGED_COLUMNS, "valid_from", "valid_to")
