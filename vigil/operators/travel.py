"""Location changes between consecutive events of a user.

Consecutive events of a user are found without putting all of a user's events
into one task: events are split into (user, time bucket) partitions, neighbours
inside a bucket come from ``lag``, and the first event of each bucket is paired
with the last event of the user's previous non-empty bucket among the buckets'
edges. The result equals a ``lag`` over each user's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import epoch_micros
from vigil.operators.activity import distinct_events

EARTH_RADIUS_KM = 6371.0


def consecutive_pairs(events: DataFrame, payload: tuple[str, ...], bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of neighbouring events of each user in (timestamp, log_id) order.

    ``events`` needs user_id, log_id, timestamp (not null) and the ``payload``
    columns. The output has user_id, log_id, timestamp, the payload, and the same
    columns of the previous event prefixed with ``prev_``.
    """
    cols = ("log_id", "timestamp", *payload)
    e = events.select("user_id", *cols).withColumn(
        "_bucket", F.floor(epoch_micros(F.col("timestamp")) / (bucket_seconds * 1_000_000)).cast("bigint"))
    order = [F.col("timestamp"), F.col("log_id")]
    w = Window.partitionBy("user_id", "_bucket").orderBy(*order)
    event = F.struct(*cols)
    placed = e.select("user_id", *cols, F.lag(event).over(w).alias("_prev"), F.lead("log_id").over(w).isNull().alias("_last"))
    inner = placed.where(F.col("_prev").isNotNull()).select("user_id", *cols, "_prev")
    # The first and last events of the buckets, at most two rows each, meet per user.
    edges = placed.where(F.col("_prev").isNull() | F.col("_last")).select(
        "user_id", *cols, F.col("_prev").isNull().alias("_first"),
        F.lag(event).over(Window.partitionBy("user_id").orderBy(*order)).alias("_prev"))
    cross = edges.where(F.col("_first") & F.col("_prev").isNotNull()).select("user_id", *cols, "_prev")
    return inner.unionByName(cross).select("user_id", *cols, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in cols])


def rapid_location_change(events: DataFrame, max_minutes: int = 60, dedupe: bool = True,
                          bucket_seconds: int = 3600) -> DataFrame:
    """Neighbouring events of one user at different locations at most ``max_minutes`` apart."""
    e = events.select("log_id", "user_id", "timestamp", "location")
    if dedupe:
        e = distinct_events(e)
    e = e.where(F.col("timestamp").isNotNull() & F.col("location").isNotNull())
    pairs = consecutive_pairs(e, ("location",), bucket_seconds)
    micros = epoch_micros(F.col("timestamp")) - epoch_micros(F.col("prev_timestamp"))
    return pairs.where((F.col("location") != F.col("prev_location")) & (micros <= max_minutes * 60_000_000)) \
        .select("user_id", "prev_log_id", "log_id", "prev_location", "location",
                F.floor(micros / 1_000_000).cast("bigint").alias("seconds_apart"))


def great_circle_km(lat1, lon1, lat2, lon2):
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def impossible_travel(events: DataFrame, sites: DataFrame, min_km: float = 500.0, max_kmh: float = 1000.0,
                      dedupe: bool = True, bucket_seconds: int = 3600) -> DataFrame:
    """Neighbouring events at mapped sites too far apart for the time between them.

    Only events at a registered site with coordinates take part; the register is
    joined map-side when its measured size allows. A pair is reported when the sites are more than
    ``min_km`` apart and the implied speed exceeds ``max_kmh`` (or no time passed).
    """
    e = events.select("log_id", "user_id", "timestamp", "location")
    if dedupe:
        e = distinct_events(e)
    mapped_sites = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("location", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    mapped = e.where(F.col("timestamp").isNotNull()).join(mapped_sites, "location")
    pairs = consecutive_pairs(mapped, ("location", "_lat", "_lon"), bucket_seconds)
    dist = great_circle_km(F.col("prev__lat"), F.col("prev__lon"), F.col("_lat"), F.col("_lon"))
    hours = (epoch_micros(F.col("timestamp")) - epoch_micros(F.col("prev_timestamp"))).cast("double") / 3.6e9
    scored = pairs.select("user_id", "prev_log_id", "log_id", "prev_location", "location",
                          dist.alias("distance_km"), hours.alias("_h"))
    speed = F.when(F.col("_h") > 0, F.col("distance_km") / F.col("_h"))
    return scored.where((F.col("distance_km") > min_km) & ((F.col("_h") == 0) | (speed > max_kmh))) \
        .select("user_id", "prev_log_id", "log_id", "prev_location", "location", "distance_km",
                speed.alias("speed_kmh"))
