"""The live collector feed: CSV lines in access-log column order.

Lines are parsed and validated with Spark SQL expressions only (a regular
expression for the CSV shape, ``try_cast`` for the typed fields), so parsing runs
in the JVM inside whole-stage code generation and scales with the feed.

A line is valid if it reads as exactly 17 CSV fields (comma separated; a field
may be wrapped in double quotes with inner quotes doubled), log_id is a 64-bit
integer, user_id is not empty, and every other non-empty field parses as its
type: timestamps ``YYYY-MM-DD HH:MM:SS`` with up to six fraction digits, real
calendar dates ``YYYY-MM-DD``, integers as optionally signed digits. Empty fields
are nulls; text keeps its exact characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import epoch_micros
from vigil.sources.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_FIELDS

HEADER_LINE = ",".join(ACCESS_LOG_COLUMNS)

# Possessive: a long quoted field is read without going back, and so without a deep stack.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A whole line of exactly 17 fields.
_LINE_17 = "^" + _FIELD + ("," + _FIELD) * (len(ACCESS_LOG_COLUMNS) - 1) + r"\z"
# One field, preceded by the start of the line or a comma.
_EACH_FIELD = r'(?:^|,)("(?:[^"]|"")*+"|[^,"]*+)'

_INT = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

REASONS = ("header", "field_count", "bad_value")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(F.startswith(field, F.lit('"')), inner).otherwise(field)


_PATTERNS = {"bigint": _INT, "int": _INT, "date": _DATE, "timestamp_ntz": _TS}


def _field_kind(name: str, dtype) -> str:
    if name in ("log_id", "user_id"):
        return name
    return dtype.simpleString() if dtype.simpleString() in _PATTERNS else "text"


_KINDS = [_field_kind(n, t) for n, t in ACCESS_LOG_FIELDS]


def _field_ok(t: Column, kind: Column) -> Column:
    """Whether one unquoted field satisfies the rule of its kind."""
    def typed(pattern: str, dtype: str) -> Column:
        return t.rlike(pattern) & t.try_cast(dtype).isNotNull()
    return (F.when(kind == "text", F.lit(True))
            .when(kind == "user_id", t != "")
            .when(kind == "log_id", typed(_INT, "bigint"))
            .otherwise((t == "") | F.when(kind == "bigint", typed(_INT, "bigint"))
                       .when(kind == "int", typed(_INT, "int"))
                       .when(kind == "date", typed(_DATE, "date"))
                       .otherwise(typed(_TS, "timestamp_ntz"))))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with its parse: the 17 typed fields and ``reason`` (null when valid).

    Keeps feed_id, received_at, collector and line. ``reason`` is the first rule a
    line breaks: ``header``, ``field_count`` or ``bad_value``. Field checks run as
    one higher-order expression over the array of fields, so the validity test
    stays small wherever the optimizer moves it. A feed that was parsed and stored
    before is returned as it is.
    """
    if "reason" in feed.columns:
        return feed
    keep = ["feed_id", "received_at", "collector", "line"]
    line = F.col("line")
    shaped = line.rlike(_LINE_17)
    texts = F.transform(F.regexp_extract_all(line, F.lit(_EACH_FIELD), 1), _unquote)
    split = feed.select(*keep, shaped.alias("_shaped"), F.when(shaped, texts).alias("_texts"))
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    ok = F.forall(F.zip_with(F.col("_texts"), kinds, _field_ok), lambda b: b)
    reason = (F.when(line == HEADER_LINE, F.lit("header"))
              .when(~F.col("_shaped"), F.lit("field_count"))
              .when(~ok, F.lit("bad_value")))
    checked = split.select(*keep, "_texts", reason.alias("reason"))
    values = []
    for i, (name, dtype) in enumerate(ACCESS_LOG_FIELDS):
        t = F.get(F.col("_texts"), i)
        pattern = _PATTERNS.get(dtype.simpleString())
        value = F.when(t != "", t) if pattern is None else F.when(t.rlike(pattern), t.try_cast(dtype))
        values.append(F.when(F.col("reason").isNull(), value).alias(name))
    return checked.select(*keep, *values, "reason")


def valid_lines(feed: DataFrame) -> DataFrame:
    """Accepted lines, repeats included, with the 17 fields, feed_id, received_at and collector."""
    return parse_feed(feed).where(F.col("reason").isNull()).drop("reason", "line")


def ingest_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with the first rule each breaks."""
    return parse_feed(feed).where(F.col("reason").isNotNull()) \
        .select("feed_id", "received_at", "collector", "line", "reason")


def first_copies(lines: DataFrame) -> DataFrame:
    """One line per log_id: the earliest received_at, then the lowest feed_id.

    A grouped ``min`` over a struct whose leading fields are the arrival order,
    which aggregates partially on each map task before the shuffle on log_id.
    """
    payload = [c for c in ACCESS_LOG_COLUMNS if c != "log_id"]
    first = F.min(F.struct("received_at", "feed_id", *payload)).alias("_f")
    return lines.groupBy("log_id").agg(first).select(
        "log_id", *[F.col(f"_f.{c}").alias(c) for c in payload], F.col("_f.received_at").alias("received_at"),
        F.col("_f.feed_id").alias("feed_id"))


def csv_ingest(feed: DataFrame) -> DataFrame:
    """Typed access-log events from the feed: one row per log_id with its first arrival time."""
    return first_copies(valid_lines(feed)).select(*ACCESS_LOG_COLUMNS, "received_at")


def feed_quality_summary(feed: DataFrame) -> DataFrame:
    """Per collector and arrival day: lines received, accepted, rejected by reason, and repeats.

    A valid line is a repeat when an earlier valid line (by received_at, then
    feed_id, from any collector) carries the same log_id. So all valid lines but the
    earliest of each log_id are repeats; both are counted by collector and day and
    only the counts are brought together.
    """
    parsed = parse_feed(feed).select("feed_id", "received_at", "collector", "log_id", "reason")
    firsts = parsed.where(F.col("reason").isNull()).groupBy("log_id") \
        .agg(F.min(F.struct("received_at", "feed_id", "collector")).alias("_m")).select("_m.received_at", "_m.collector")
    counts = parsed.select("received_at", "collector", "reason", F.lit(0).alias("_first")).unionByName(
        firsts.withColumns({"reason": F.lit(None).cast("string"), "_first": F.lit(1)}))
    line = F.col("_first") == 0
    return counts.groupBy("collector", F.to_date("received_at").alias("received_date")).agg(
        F.count_if(line).alias("lines"),
        F.count_if(line & F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        (F.count_if(line & F.col("reason").isNull()) - F.sum("_first")).alias("repeated"),
    )


def feed_lag_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per collector: approximate 50/95/99th percentile and exact maximum of the arrival delay.

    Every valid line with a timestamp counts, repeats included. The delay is in
    seconds, as a double.
    """
    v = valid_lines(feed).where(F.col("timestamp").isNotNull())
    lag = (epoch_micros(F.col("received_at")) - epoch_micros(F.col("timestamp"))).cast("double") / 1e6
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = v.groupBy("collector").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"), F.max(lag).alias("max_lag_s"))
    return agg.select("collector", "lines", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"),
                      F.col("_q")[2].alias("p99_lag_s"), "max_lag_s")
