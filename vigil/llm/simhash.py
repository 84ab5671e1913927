"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, in connected groups.

Fingerprints are compared by the pigeonring principle. Cut 64 bits into a ring of
``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, some segment
starts a chain in which the first ``l`` segments together differ in at most
``l * d / (d + 1)`` bits, for every ``l``. So the first segment is equal and the
second differs in one bit at most, which leaves one of its halves equal: those bits
are the keys under which candidates meet. The rest of the chain is checked before
the full distance.

Equal fingerprints are one class from the start, and a bucket returns a tree of
links, not all pairs, so groups of many copies cost no more than other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigil.llm.components import connected_components
from vigil.llm.storage import stored
from vigil.llm.words import text_bytes

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
# Larger buckets are dealt to several tasks, block against block.
BUCKET_ROWS = 10_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit integer; 0 for a text without words.

    Words are parted by ASCII white space and A-Z are lower-cased. Shingles, repeats
    included, are hashed with XXH64; a bit is set if it is in over half the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - span], ends[span:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048)
        ones += np.einsum("pv,vb->pb", seen.reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``text_hash`` (null for a null text) and ``fingerprint`` (signed) of every row of ``docs``."""
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("text_hash", LongType()),
                         StructField("fingerprint", LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))), np.uint64,
                                 batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))], names=schema.names)

    return docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"), "text"
                       ).mapInArrow(hashed, schema)


def segment_widths(most_bits: int) -> list[int]:
    """64 bits in ``most_bits + 1`` segments of nearly equal width, lowest bits first."""
    each, more = divmod(64, most_bits + 1)
    return [each + (i < more) for i in range(most_bits + 1)]


def bucket_keys(prints: DataFrame, most_bits: int) -> DataFrame:
    """``prints`` (column ``f``) once for every key: ``start``, the segment the chain begins with, and ``key``."""
    widths = segment_widths(most_bits)
    offsets = [sum(widths[:i]) for i in range(len(widths))]

    def bits(offset: int, width: int):
        return F.shiftrightunsigned("f", offset).bitwiseAND(F.lit((1 << width) - 1))

    keys = []
    for i, width in enumerate(widths):
        after = (i + 1) % len(widths)
        half = widths[after] // 2
        for part, (offset, size) in enumerate([(offsets[after], half), (offsets[after] + half, widths[after] - half)]):
            value = F.shiftleft(bits(offsets[i], width), size).bitwiseOR(bits(offset, size))
            keys.append(F.struct(F.lit(i).alias("start"), (value * (2 * len(widths)) + (2 * i + part)).alias("key")))
    return prints.select("f", F.explode(F.array(*keys)).alias("k")).select("f", "k.start", "k.key")


class Chains:
    """Tells which pairs of fingerprints pass the chain from a given segment, and the full distance."""

    def __init__(self, most_bits: int):
        self.most = most_bits
        widths = segment_widths(most_bits)
        masks, offset = [], 0
        for width in widths:
            masks.append(((1 << width) - 1) << offset)
            offset += width
        # prefixes[i][l]: the bits of the first l + 1 segments of the chain from segment i
        self.prefixes = np.array([[sum(masks[(i + j) % len(widths)] for j in range(n + 1)) for n in range(len(widths))]
                                  for i in range(len(widths))], np.uint64)
        self.budgets = [(n + 1) * most_bits // (most_bits + 1) for n in range(len(widths))]

    def near(self, start: np.ndarray, differing: np.ndarray) -> np.ndarray:
        """Positions in ``differing`` (two fingerprints' XOR each) that pass; ``start`` has the segment of each."""
        passed = np.arange(len(differing))
        for n, budget in enumerate(self.budgets):
            passed = passed[np.bitwise_count(differing[passed] & self.prefixes[start[passed], n]) <= budget]
        return passed


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows and all that hang on them the smallest label among them."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, higher := label[label]):
            label[:] = higher
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]


def bucket_links(group: np.ndarray, start: np.ndarray, prints: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints that share a group: a tree for each set of them. Rows come sorted by group."""
    label = np.arange(len(prints))
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(first, len(group)))
    after = np.repeat(first + sizes, sizes) - np.arange(len(group)) - 1  # rows of the group after each row
    small = np.repeat(sizes <= 64, sizes)
    rows, step = np.flatnonzero(small & (after > 0)), 1
    while len(rows):
        near = rows[chains.near(start[rows], prints[rows] ^ prints[rows + step])]
        _join(label, near, near + step)
        step += 1
        rows = rows[after[rows] >= step]
    for begin, size in zip(first[sizes > 64], sizes[sizes > 64]):
        end = begin + size
        for row in range(begin, end - 1):
            others = np.arange(row + 1, end)
            others = others[label[others] != label[row]]  # linked already
            near = others[chains.near(start[others], prints[others] ^ prints[row])]
            _join(label, np.full(len(near), row), near)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever fingerprints (column ``f``, distinct, stored) differ in few bits."""
    keyed = bucket_keys(prints, most_bits)
    large = (keyed.groupBy("key").count().where(F.col("count") > BUCKET_ROWS)
             .select("key", F.ceil(F.col("count") / BUCKET_ROWS).alias("blocks")))
    block = F.pmod(F.xxhash64("f"), F.col("blocks"))
    # A large bucket is cut into blocks, and every pair of its blocks is a group of its own.
    dealt = (keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("f", "start", "key", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("f", "start", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
    chains = Chains(most_bits)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            more = [batch.column("group").to_numpy(), batch.column("start").to_numpy(),
                    batch.column("f").to_numpy().view(np.uint64)]
            held = [np.concatenate(x) for x in zip(held, more)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last group may go on
            if whole:
                yield links(*(x[:whole] for x in held))
                held = [x[whole:] for x in held]
        if len(held[0]):
            yield links(*held)

    def links(group: np.ndarray, start: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(group, start, f, chains)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Every row's doc_id, text_hash, ``fingerprint`` (signed long), group and ``component_id``, its group's smallest doc_id.

    ``docs`` has doc_id and text; other columns are ignored. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. Repeated rows come back as often as
    they were given. A null doc_id names its group only if the group has no other. An
    empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("first_id")), "fingerprint_classes")
    roots = connected_components(near_links(classes, most_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("f").alias("fingerprint"), F.col("root").alias("group"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest doc_id; all columns are kept."""
    groups = near_duplicate_groups(docs, shingle_words, most_bits)
    stay = (groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("s"))
            .select(_row_key("s.doc_id", "s.text_hash").alias("_key")))
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    rows = docs.select(F.struct("*").alias("_row"), text_hash.alias("_hash"), "doc_id")
    kept = rows.select("_row", _row_key("doc_id", "_hash").alias("_key")).join(stay, "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select("_row.*")


def _row_key(doc_id: str, text_hash: str):
    """A string without nulls that only repeated rows share."""
    return F.concat_ws("/", F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.coalesce(F.col(text_hash).cast("string"), F.lit("")))
