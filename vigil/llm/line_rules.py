"""Quality rules for documents: simple text counts, and lines that a host repeats across its documents.

A host's boilerplate is found by hashing normalised lines and counting the distinct
documents that hold them. Copies of one document, exact or edited, are no sign of
boilerplate, however many there are: only documents whose SimHash fingerprints differ
clearly from each other's count. Lines above the limit are removed; a document that
loses most of its words that way is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vigil.llm.simhash import fingerprint
from vigil.llm.storage import stored
from vigil.llm.words import text_bytes

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # of a document's words, in 3-word windows that recur in it
MOST_DOCUMENTS = 20  # of a host, that may hold a line
COPY_BITS = 12  # of 64, in which the fingerprints of a text and its edited copy may differ
COPY_PARTS = 64  # in which the documents that hold a line are compared before the rest meet
LEAST_LEFT = 0.5  # of a document's words, after frequent lines are removed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE = StructType([StructField(name, LongType()) for name in ("line", "words")])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which the text has at least twice."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[window] > 1)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[again + shift] = True
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for a UTF-8 text.

    Words are runs of anything but ASCII white space; ``word_chars`` counts their code
    points. ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    words = text.split()
    joined = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), int(np.count_nonzero((joined & 0xC0) != 0x80)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def line_hashes(text: bytes) -> list[tuple[int, int]]:
    """(hash, words) of each line with a word, normalised by case, digits and white space."""
    split = [line.split() for line in text.lower().translate(_DIGITS).split(b"\n")]
    return [(xxhash.xxh64_intdigest(b" ".join(words)) >> 1, len(words)) for words in split if words]


_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def measured_lines(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, host, text_hash, the text counts, ``fingerprint`` and ``lines``."""
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         StructField("host", docs.schema["source"].dataType), StructField("text_hash", LongType()),
                         *(StructField(name, LongType()) for name in (*COUNTS, "fingerprint")), StructField("lines", ArrayType(_LINE))])
    line_type = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = list(text_bytes(batch.column("text")))
                counts = np.array([text_counts(t) for t in texts], np.int64).T
                prints = np.fromiter(map(fingerprint, texts), np.uint64, len(texts)).view(np.int64)
                lines = [line_hashes(t) for t in texts]
                flat = np.array([line for of_text in lines for line in of_text], np.int64).reshape(-1, 2).T
                items = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in flat], names=["line", "words"])
                offsets = pa.array(np.cumsum([0, *map(len, lines)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("host"), batch.column("text_hash"),
                     *(pa.array(np.ascontiguousarray(c)) for c in counts), pa.array(prints),
                     pa.ListArray.from_arrays(offsets, items).cast(line_type)], names=schema.names)

    return docs.select("doc_id", F.col("source").alias("host"), text_hash().alias("text_hash"), "text").mapInArrow(count, schema)


def text_hash():
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def unlike(prints: Column, most: int) -> Column:
    """Fingerprints from an array that all differ in over ``COPY_BITS`` bits; ``most`` + 1 of them are enough."""
    def add(found: Column, new: Column) -> Column:
        copy = F.exists(found, lambda old: F.bit_count(old.bitwiseXOR(new)) <= COPY_BITS)
        return F.when((F.size(found) > most) | copy, found).otherwise(F.concat(found, F.array(new)))

    return F.aggregate(F.array_sort(prints), F.array().cast("array<bigint>"), add)


def frequent_lines(measured: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """The lines (host, line) that too many documents of a host hold which are no copies of each other.

    Documents that consist almost wholly of the same lines can't be told from copies.
    """
    held = measured.select("host", "fingerprint", F.explode("lines.line").alias("line"))
    # Few lines have many fingerprints; only theirs are compared.
    often = (held.distinct().groupBy(F.col("host").alias("_host"), F.col("line").alias("_line")).count()
             .where(F.col("count") > most_documents))
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(COPY_PARTS))
    parts = (held.join(often, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")), "left_semi")
             .groupBy("host", "line", part.alias("part")).agg(F.collect_set("fingerprint").alias("prints"))
             .select("host", "line", unlike(F.col("prints"), most_documents).alias("prints")))
    return (parts.groupBy("host", "line").agg(F.flatten(F.collect_list("prints")).alias("prints"))
            .where(F.size(unlike(F.col("prints"), most_documents)) > most_documents).select("host", "line"))


def judge(docs: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: doc_id, host, text_hash, the text counts, ``removed`` (line hashes), base_failed and kept.

    ``docs`` has doc_id, text and source, the host; other columns are ignored. A null
    text has no words and so fails the base rules, as does an empty one. Documents of a
    null source form one host. Repeated rows count as one document and all come back. An
    empty table gives no rows.
    """
    measured = stored(measured_lines(docs).withColumn("row", F.monotonically_increasing_id()), "line_counts")
    frequent = frequent_lines(measured, most_documents).select(F.col("host").alias("_host"), "line")
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
    lost = (lines.join(frequent, (lines["line"] == frequent["line"]) & lines["host"].eqNullSafe(frequent["_host"]))
            .groupBy("row").agg(F.sum("words").alias("lost"), F.collect_set(lines["line"]).alias("removed")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (measured.join(lost, "row", "left")
            .select("doc_id", "host", "text_hash", *COUNTS, F.coalesce("removed", F.array().cast("array<bigint>")).alias("removed"),
                    failed.alias("base_failed"), (~failed & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept")))


def cleaned_documents(docs: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """The documents that pass, without their hosts' frequent lines; all columns are kept and ``n_chars`` follows the text.

    See :func:`judge` for odd rows.
    """
    verdicts = (judge(docs, most_documents).where("kept").select("doc_id", "host", "text_hash", "removed")
                .dropDuplicates(["doc_id", "host", "text_hash"]).alias("v"))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", text_hash().alias("text_hash")).alias("d")
    same = (F.col("d.text_hash") == F.col("v.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("v.doc_id")) \
        & F.col("d.source").eqNullSafe(F.col("v.host"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([without_lines(t, {*r}) if len(r) else t for t, r in zip(texts, removed)], dtype=object)

    kept = rows.join(verdicts, same).select("_row", without("_row.text", "removed").alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def without_lines(text: str, removed: set[int]) -> str:
    """The text without the lines whose hashes are in ``removed``."""
    lines = text.split("\n")
    return "\n".join(line for line in lines if not {h for h, _ in line_hashes(line.encode())} & removed)
