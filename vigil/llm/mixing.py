"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key, ``-ln(u) / weight``, so that taking
documents in key order draws them without replacement with chances in proportion
to their quality weights (Efraimidis and Spirakis). A source that is to give more
words than it has is taken whole once or more; the rest of its target is filled in
key order, and the last document is cut where the target is reached.

The mix is described by one row per source. Whether a document is taken follows from
its own key and that row, so texts are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.words import first_words, word_count


def quality_weight(text: Column) -> Column:
    """From 0.1 to 1: the share of letters among the text's characters other than white space."""
    marks = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - marks / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def sampling_key(seed: int, weight: Column, *identity: Column) -> Column:
    """An exponential key with rate ``weight``; the same for the same identity on every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 12)
    return -F.log((bits + 0.5) / float(1 << 52)) / weight


def measured(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with their ``_size`` in words and their sampling ``_key``."""
    return (docs.withColumn("_size", word_count(F.col("text")))
            .withColumn("_key", sampling_key(seed, quality_weight(F.col("text")), F.col("doc_id"), F.col("text"))))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Word targets per source: source, source_size, target.

    Sources, ordered by code point with null last, weigh ``weights``, repeating, and
    share ``share`` times all words. No target exceeds ``most`` times its source; what
    a source can't give is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    # One row per source from here on, so windows over all of them stay small.
    capped = (sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * float(most)))
    # Sources reach their caps in this order; the first that doesn't sets the words per unit of weight.
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    open_weight = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levelled = capped.withColumn("_level", left / open_weight)
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(everything)
    return (levelled.withColumn("_unit", level)
            .select("source", "source_size",
                    F.coalesce(F.least("_cap", F.col("_unit") * F.col("_weight")), F.col("_cap")).alias("target")))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mix, one row per source: target, whole epochs, and the key at which the last, partial epoch ends.

    ``sizes`` is a stored table with source, _size and _key. ``last_words`` is what
    each row with the key ``last_key`` still gives; more than one has it only where
    rows repeat.
    """
    targets = (source_targets(sizes, weights, share, most)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(F.lit(0)).cast("long"))
               .withColumn("_rest", F.floor("target") - F.col("epochs") * F.col("source_size"))
               .withColumn("_group", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    ids = targets.select(F.col("source").alias("_source"), "_group", "_rest").where("_rest > 0")
    slim = sizes.where("_size > 0").select(
        "source", "_size", "_key", F.floor(F.log(F.col("_key")) * 1024).alias("_bucket"))
    open_rows = slim.join(ids, slim["source"].eqNullSafe(ids["_source"])).select("_group", "_rest", "_bucket", "_key", "_size")
    # Which bucket of keys reaches the target is known from the buckets' totals; only its rows are sorted.
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = (open_rows.groupBy("_group", "_rest", "_bucket").agg(F.sum("_size").alias("_words"))
               .withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
               .where("_before < _rest and _before + _words >= _rest").select("_group", "_bucket", "_before"))
    by_key = Window.partitionBy("_group").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    last = (open_rows.join(reached, ["_group", "_bucket"])
            .groupBy("_group", "_rest", "_before", "_key").agg(F.sum("_size").alias("_words"), F.count("*").alias("_rows"))
            .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("_words").over(by_key), F.lit(0)))
            .where("_sum < _rest and _sum + _words >= _rest")
            .select("_group", F.col("_key").alias("last_key"),
                    F.floor((F.col("_rest") - F.col("_sum")) / F.col("_rows")).alias("last_words")))
    return targets.join(last, "_group", "left").select("source", "source_size", "target", "epochs", "last_key", "last_words")


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (measured) with their source's plan and ``_part``, the words the partial epoch takes."""
    # Stored, its size is known before the join is planned, and texts stay where they are if it is small.
    plan = stored(plan.withColumnRenamed("source", "_source"), "mix_plan")
    part = (F.when(F.col("_key") < F.col("last_key"), F.col("_size"))
            .when(F.col("_key") == F.col("last_key"), F.least("_size", "last_words")).otherwise(F.lit(0)))
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"])).drop("_source").withColumn("_part", part)


def mix_sizes(docs: DataFrame, **mix) -> DataFrame:
    """How many words of every document the mix takes: doc_id, size, source_size, target, taken.

    ``docs`` has doc_id, text and source; other columns are ignored and ``mix`` is
    passed to :func:`plan_mix`. A null text has no words and nothing is taken of it.
    Null sources form one source, the last. Repeated rows share a key, and share what
    is left where the target ends between them. An empty table gives no rows.
    """
    sizes = stored(measured(docs.select("doc_id", "text", "source")).drop("text"), "mix_sizes")
    return with_plan(sizes, plan_mix(sizes, **mix)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("epochs") * F.col("_size") + F.col("_part")).alias("taken"))


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as it is taken, cut where its source's target ends.

    All columns are kept; ``n_chars``, if there, follows the text. Null and empty texts
    are in no mix. See :func:`mix_sizes` for odd rows.
    """
    sizes = stored(measured(docs.select("doc_id", "text", "source")).select("source", "_size", "_key"), "mix_plan")
    # The row travels as one struct, so no column of it can clash with the plan's.
    rows = measured(docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))).where("_size > 0")
    whole = F.col("epochs") + (F.col("_part") == F.col("_size")).cast("long")
    copies = F.concat(F.array_repeat(F.col("_size"), whole.cast("int")),
                      F.when((F.col("_part") > 0) & (F.col("_part") < F.col("_size")), F.array("_part"))
                      .otherwise(F.array().cast("array<bigint>")))
    text = (F.when(F.col("_take") < F.col("_size"), first_words(F.col("_row.text"), F.col("_take")))
            .otherwise(F.col("_row.text")))
    taken = with_plan(rows, plan_mix(sizes, **mix)).select("_row", "_size", F.explode(copies).alias("_take"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return taken.select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
