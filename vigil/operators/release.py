"""A copy of the access log that others may work on: pseudonyms in place of accounts, names and resources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.activity import distinct_whole_events
from vigil.sources.schema import ACCESS_LOG_COLUMNS

HIDDEN_COLUMNS = ("user_id", "employee_name", "resource_accessed")


def pseudonym(column: str, key: Column) -> Column:
    """128 bits in hex that only the holder of ``key`` (binary) can link to the column's value; null stays null.

    The value is hashed with the key twice, so nobody can extend a hash. The column's name
    is part of it, so equal texts of two columns can't be recognised.
    """
    inner = F.sha2(F.concat(key, F.lit(f"{column}:").cast("binary"), F.col(column).cast("binary")), 256)
    return F.substring(F.sha2(F.concat(key, F.unhex(inner)), 256), 1, 32)


def shareable_log(logs: DataFrame, key: Column) -> DataFrame:
    """One row per event with pseudonyms in ``HIDDEN_COLUMNS``; all else is unchanged, and so are the scores.

    Only a user with two names on one date may score differently, as names order such rows.
    """
    hidden = {c: pseudonym(c, key) for c in HIDDEN_COLUMNS}
    return distinct_whole_events(logs.select(*ACCESS_LOG_COLUMNS)).withColumns(hidden)


def user_pseudonyms(logs: DataFrame, key: Column) -> DataFrame:
    """``pseudonym`` and ``user_id`` of every user, to find out whom a finding in the shared copy is about."""
    return logs.select("user_id").distinct().select(pseudonym("user_id", key).alias("pseudonym"), "user_id")
