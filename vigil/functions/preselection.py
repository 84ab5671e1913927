"""A cheap first cut of a large table before it is joined with keys of a smaller one.

A join by keys moves and sorts the large table, also where few of its rows have a match.
Here the keys are first noted as bits at places given by their hashes. These bits have at most a fixed
size, however many keys there are, so every task gets them all and drops most rows where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each: 16 MB with their places, when full


def with_possible_match(rows: DataFrame, others: DataFrame, *keys: str, name: str) -> DataFrame:
    """The ``rows`` with a boolean ``name``: true if their ``keys`` are in ``others``, and for few others. Nulls match nulls.

    The more keys there are, the more rows without a match are marked: about 7% with 5 million keys.
    """
    code = F.xxhash64(*keys)
    word, bit = F.pmod(code, F.lit(WORDS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")
    marks = others.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
    words = marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias(name))


def possible_matches(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` may be in ``others``: all that are, and few more. The exact join has to follow."""
    return with_possible_match(rows, others, *keys, name="_possible").where("_possible").drop("_possible")
