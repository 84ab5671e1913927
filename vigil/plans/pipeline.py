"""Jobs that ingest the collector feed, maintain stored tables and score incrementally.

What a log's events, daily rows, scores and evidence have become lies in lasting tables
(:mod:`vigil.plans.stores`), which each job first brings up to date and then reads. What
belongs to one run goes into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import investigations, quality, release, reports, resends
from vigil.operators.scoring import SCORE_COLUMNS, threat_scores
from vigil.plans import batch, incremental, views
from vigil.plans.shared_tables import input_version, shared_table
from vigil.plans.stores import LogStores, score_versions
from vigil.session import new_run_folder
from vigil.sources import event_table, export, feed as feedlib, tables
from vigil.sources.attempts import finished_keys
from vigil.sources.commits import append_missing
from vigil.sources.schema import ACCESS_LOG_COLUMNS


def feed_start_date(feed: DataFrame) -> Column:
    """The first arrival day of the feed, as a scalar subquery: events dated before it are late history."""
    return feed.agg(F.min(F.to_date("received_at"))).scalar()


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The collector feed with every line's parse, stored on first use."""
    return shared_table(spark, "parsed_feed", input_version(spark, tables.table_path(folder, "log_feed")),
                        lambda: feedlib.parse_feed(tables.read_log_feed(spark, folder)))


def feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events with a date whose log_id is not in access_logs, arrival time dropped; stored on first use."""
    def build() -> DataFrame:
        dated = feedlib.csv_ingest(parsed_feed(spark, folder)).where(F.col("date").isNotNull())
        return event_table.unstored(dated, tables.read_access_logs(spark, folder)).select(*ACCESS_LOG_COLUMNS)

    paths = [tables.table_path(folder, name) for name in ("access_logs", "log_feed")]
    return shared_table(spark, "feed_events", input_version(spark, *paths), build)


# --- ingest ------------------------------------------------------------------------------

def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from the feed, one per log_id; invalid lines go to a quarantine table beside them."""
    run = new_run_folder(spark, "csv_ingest")
    feed = parsed_feed(spark, folder)
    feedlib.ingest_quarantine(feed).write.parquet(f"{run}/quarantine")
    feedlib.csv_ingest(feed).write.parquet(f"{run}/events")
    return spark.read.parquet(f"{run}/events")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines, written to a quarantine table and read back."""
    run = new_run_folder(spark, "ingest_quarantine")
    feedlib.ingest_quarantine(parsed_feed(spark, folder)).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feedlib.feed_quality_summary(parsed_feed(spark, folder))


def feed_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return feedlib.feed_lag_quantiles(parsed_feed(spark, folder))


def resent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that send an event again, and the values they would change: merges keep the first copy."""
    return resends.resent_events(parsed_feed(spark, folder), tables.read_access_logs(spark, folder))


def access_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load access_logs into a date-partitioned event table and store its key-rule report beside it."""
    run = new_run_folder(spark, "access_log_load")
    logs = tables.read_access_logs(spark, folder)
    quality.key_violations(logs).write.parquet(f"{run}/key_violations")
    return event_table.load_event_table(spark, logs, f"{run}/events")


def log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The event table with the feed's new events inserted; invalid lines go to its quarantine table."""
    stores = LogStores(spark, folder)
    stores.take_files()
    return event_table.read_event_table(spark, stores.events)


def event_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The event table after joining the small files that one merge per arrival date left in old date partitions."""
    stores = LogStores(spark, folder)
    stores.take_files()
    event_table.compact_event_table(spark, stores.events)
    return event_table.read_event_table(spark, stores.events)


def shareable_log(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of the access log with pseudonyms, to give to others; the list of who is who goes to a folder apart.

    Without ``key`` one is drawn on first use and kept under the shared folder, so that
    later releases have the same pseudonyms. The key is read from a table, never written into a plan.
    """
    if key is None:
        keys = shared_table(spark, "pseudonym_key", "1", lambda: spark.createDataFrame([(secrets.token_bytes(32),)], "key binary"))
    else:
        keys = spark.createDataFrame([(key,)], "key binary")
    logs, secret = tables.read_access_logs(spark, folder), keys.select("key").scalar()
    path = f"{new_run_folder(spark, 'shareable_log')}/events"
    release.user_pseudonyms(logs, secret).write.parquet(f"{new_run_folder(spark, 'shareable_log_users')}/users")
    release.shareable_log(logs, secret).write.parquet(path)
    return spark.read.parquet(path)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    views.register_views(spark, tables.read_access_logs(spark, folder))
    return views.scores_from_view(spark)


# --- incremental scoring -----------------------------------------------------------------

def _score_feed_days(spark: SparkSession, folder: str, job: str, run_per_day: bool) -> DataFrame:
    """Score the feed's days that ``job`` has not scored yet, from the tails that its runs left; a run is named by its last day."""
    state = f"{LogStores(spark, folder).root}/{job}"
    new = feed_events(spark, folder).where(F.col("date") >= feed_start_date(tables.read_log_feed(spark, folder)))
    done = finished_keys(spark, f"{state}/tail")  # a run stores its tail last
    if not done:
        incremental.bootstrap_state(spark, batch.daily(spark, folder), state)
    last = max(map(int, done), default=incremental.BOOTSTRAP_RUN)
    # calendar dates, not events, reach the driver
    days = [day for day, in new.select("date").distinct().orderBy("date").collect() if int(f"{day:%Y%m%d}") > last]
    for first, final in zip(days, days) if run_per_day else [(days[0], days[-1])] if days else []:
        incremental.run_incremental(spark, new.where(F.col("date").between(first, final)), state, int(f"{final:%Y%m%d}"))
    return incremental.stored_scores(spark, state)


def incremental_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feed's new days from the stored tail of access_logs history, in one run."""
    return _score_feed_days(spark, folder, "incremental_scores", run_per_day=False)


def daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental run per feed day in date order, each building on the tail the previous run stored."""
    return _score_feed_days(spark, folder, "daily_replay", run_per_day=True)


# --- lasting stores ----------------------------------------------------------------------

def late_event_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """The stored scores of the users whose history received late feed events, all repaired."""
    stores = LogStores(spark, folder).follow()
    late = stores.fed_events().where(F.col("date") < feed_start_date(tables.read_log_feed(spark, folder)))
    return stores.current_scores().join(late.select("user_id").distinct(), "user_id", "left_semi").select(*SCORE_COLUMNS)


def score_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The score table, with the rows replaced or added that new and late events change.

    Events are only ever added, so a row that was scored once always keeps a score.
    """
    return LogStores(spark, folder).follow().current_scores()


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each score and when it held, to show what was known when; by user and date."""
    stores = LogStores(spark, folder).follow()
    return score_versions(stores.scores.rows()).orderBy("user_id", F.asc_nulls_last("date"))


def user_history_bucketing(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rows of all events from their table, in which a user's rows lie together."""
    stores = LogStores(spark, folder)
    stores.take_files()
    stores.follow_events()
    return stores.daily_rows()


def nightly_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the event table and the daily rows up to date, score, export and refresh three reports.

    The lasting tables only take up what is new. The other steps write into a fresh run folder,
    so a rerun after a failure produces the same outputs there and deletes nothing.
    """
    run = new_run_folder(spark, "nightly_batch")
    threat_scores(user_history_bucketing(spark, folder)).write.parquet(f"{run}/scores")
    scored = spark.read.parquet(f"{run}/scores")
    export.write_export_csv(export.export_frame(scored), f"{run}/export")
    for name, report in (("top_users", reports.top_users), ("population_separation", reports.population_separation),
                         ("weekly_escalation", reports.weekly_escalation)):
        report(scored).write.parquet(f"{run}/reports/{name}")
    return export.export_frame(spark.read.parquet(f"{run}/scores"))


def evidence_package(spark: SparkSession, folder: str) -> DataFrame:
    """Preserve every event of users who reached CRITICAL, with its feed line and digest, in a lasting table.

    Runs add events that are not in it and never change or remove one, so a rerun adds nothing.
    If old files of the log are changed, a new table begins, and the one before stays as it is.
    """
    scored = threat_scores(user_history_bucketing(spark, folder))
    stores = LogStores(spark, folder)
    found = investigations.critical_evidence(stores.all_events(), scored).select(*ACCESS_LOG_COLUMNS, "feed_id", "digest")
    return append_missing(spark, f"{stores.root}/evidence", found, "log_id")
