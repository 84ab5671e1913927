"""Feed lines that send an event again, and what they change in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.preselection import possible_matches
from vigil.operators.activity import distinct_events
from vigil.sources.event_table import stored_ids_among
from vigil.sources.feed import first_copies, valid_lines
from vigil.sources.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_FIELDS

_VALUES = ACCESS_LOG_COLUMNS[1:]
_TEXTS = {name for name, kind in ACCESS_LOG_FIELDS if kind.simpleString() == "string"}


def _differs(name: str, left: Column, right: Column) -> Column:
    """A line can't tell a null text from an empty one, so these are equal."""
    if name in _TEXTS:
        return F.coalesce(left, F.lit("")) != F.coalesce(right, F.lit(""))
    return ~left.eqNullSafe(right)


def resent_events(feed: DataFrame, logs: DataFrame) -> DataFrame:
    """Valid lines whose event is in ``logs`` or on an earlier valid line, with the columns that differ from the kept event.

    The kept event is the stored one or else that of the first valid line, as merges keep it.
    The log is first reduced to events that the feed mentions, so that only those are
    compared. These are found by their ids alone, before whole events are moved.
    """
    lines = valid_lines(feed)
    first = first_copies(lines).select("log_id", F.col("feed_id").alias("_first"), F.struct(*_VALUES).alias("_sent"))
    sent = stored_ids_among(logs, lines)
    mentioned = possible_matches(logs.select(*ACCESS_LOG_COLUMNS), sent, "log_id").join(sent, "log_id", "left_semi")
    stored = distinct_events(mentioned).select("log_id", F.struct(*_VALUES).alias("_stored"))
    kept = first.join(stored, "log_id", "left").select("log_id", "_first", F.col("_stored").isNotNull().alias("already_stored"),
                                                       F.coalesce("_stored", "_sent").alias("_kept"))
    again = lines.join(kept, "log_id").where(F.col("already_stored") | (F.col("feed_id") != F.col("_first")))
    changed = F.concat_ws(",", *[F.when(_differs(c, F.col(c), F.col(f"_kept.{c}")), F.lit(c)) for c in _VALUES])
    return again.select("feed_id", "collector", "received_at", "log_id", "already_stored", changed.alias("changed_columns"))
