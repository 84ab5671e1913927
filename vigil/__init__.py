"""vigil: behavioural insider-threat scoring of access logs on Spark.

Raw access events are rolled up into one activity row per user and day, each day
is compared with that user's own recent history, and six signals (volume spikes,
off-hours work, downloads and exports, shifts in working hours, several
locations, failed logins) are combined into an explainable 0-100 score and tier.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
keeps the arithmetic inside whole-stage code generation.
"""

from vigil.config import ScoringConfig, DEFAULT_CONFIG

__all__ = ["ScoringConfig", "DEFAULT_CONFIG"]
