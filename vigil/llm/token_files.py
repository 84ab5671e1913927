"""Token ids on disk as grammars: Re-Pair compression, shard by shard, that can be read from any position.

Documents are encoded in ascending order of doc_id and cut into shards. In each shard
the most frequent pairs of neighbouring symbols are replaced by new symbols, again and
again; every new symbol is a rule. Rules never cross documents. A shard is one Parquet
row:

``part, shard``
    its place in the order of all shards
``doc_ids, doc_tokens``
    its documents and how many ids each has
``rules``
    the two symbols of each rule; rule ``i`` is symbol ``first_rule + i``
``lengths``
    how many ids each rule stands for, so a reader can skip to any id
``symbols``
    the shard's text in symbols

Symbols are little-endian unsigned 16-bit integers, so ids must be below 65,536.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from vigil.llm.storage import stored
from vigil.llm.tokens import default_tokenizer, encoder
from vigil.llm.words import text_bytes

SHARD_TOKENS = 1 << 20
LEAST_USES = (32, 5)  # of a pair: frequent ones get their symbols first, then all that save more than their rule takes
_TABLE_BITS = 18


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TABLE_BITS)


def repair(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules) of ``ids``; ``ends`` marks the last id of each document.

    Each round takes the pairs with enough uses, most frequent first, and replaces them
    from left to right, until no such pair or no 16-bit symbol is left.
    """
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    least = list(LEAST_USES)
    while least and first_rule + len(rules) < 1 << 16:
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        ordered = np.sort(pairs[~ends[:-1]])
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
        uses = np.diff(np.append(first, len(ordered)))
        often = np.flatnonzero(uses >= least[0])
        often = often[np.argsort(-uses[often], kind="stable")][:(1 << 16) - first_rule - len(rules)]
        if not len(often):
            least.pop(0)
            continue
        chosen = ordered[first[often]]
        table = np.full(1 << _TABLE_BITS, -1, np.int32)
        table[_slot(chosen[::-1])] = np.arange(len(chosen))[::-1]  # of two pairs in a slot, the more frequent
        taken = table[_slot(chosen)] == np.arange(len(chosen))
        number = np.cumsum(taken) - 1
        rule = table[_slot(pairs)]
        hit = np.flatnonzero((rule >= 0) & (chosen[rule] == pairs) & ~ends[:-1])
        # of pairs that overlap in a row, every other one is replaced
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
        symbols[hit] = first_rule + len(rules) + number[rule[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        ends[hit] |= ends[hit + 1]
        symbols, ends = symbols[keep], ends[keep]
        rules = np.concatenate([rules, np.stack([chosen[taken] >> np.uint32(16), chosen[taken] & np.uint32(0xFFFF)], axis=1)])
    return symbols, rules


class Shard:
    """Reads a shard from any position."""

    def __init__(self, first_rule: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.symbols = np.frombuffer(symbols, "<u2")
        rules = np.frombuffer(rules, "<u2").reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(first_rule, np.int64), np.frombuffer(lengths, "<u4")])
        self.starts = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(self.lengths[first_rule:]) - self.lengths[first_rule:]])
        # what every symbol stands for, one after the other; a rule's parts come before it
        self.ids = np.empty(first_rule + int(self.lengths[first_rule:].sum()), "<u4")
        self.ids[:first_rule] = np.arange(first_rule)
        starts, sizes, ids = self.starts.tolist(), self.lengths.tolist(), self.ids
        for symbol, (left, right) in enumerate(rules.tolist(), first_rule):
            at, middle = starts[symbol], starts[symbol] + sizes[left]
            ids[at:middle] = ids[starts[left]:starts[left] + sizes[left]]
            ids[middle:middle + sizes[right]] = ids[starts[right]:starts[right] + sizes[right]]
        self.ends = np.cumsum(self.lengths[self.symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, from the symbols that hold them alone."""
        low, high = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left") + 1
        symbols, ends = self.symbols[low:high], self.ends[low:high]
        if start >= stop or not len(symbols):
            return np.empty(0, "<u4")
        sizes = self.lengths[symbols]
        begin = int(ends[0] - sizes[0])
        ids = self.ids[np.repeat(self.starts[symbols] - (ends - sizes - begin), sizes) + np.arange(int(ends[-1]) - begin)]
        return ids[start - begin:stop - begin]


def token_files(docs: DataFrame, tokenizer: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Shards of the ids of all ``docs`` (doc_id, text), each document's end id included; see the module's description.

    A null text counts as empty and is its end id alone. Repeated ids are in order of
    their texts, a null id comes first, and an empty table gives no shards.
    """
    path = tokenizer or default_tokenizer()
    id_type = docs.schema["doc_id"].dataType
    schema = StructType([StructField("part", IntegerType()), StructField("shard", IntegerType()),
                         StructField("doc_ids", ArrayType(id_type)), StructField("doc_tokens", ArrayType(LongType())),
                         StructField("first_rule", IntegerType()),
                         *(StructField(name, BinaryType()) for name in ("rules", "lengths", "symbols"))])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number, held, size = encoder(path), 0, [], 0
        first_rule = words.tokenizer.get_vocab_size()
        for batch in batches:
            part = batch.column("part")[0] if batch.num_rows else None
            for doc_id, text in zip(batch.column("doc_id"), text_bytes(batch.column("text"))):
                held.append((doc_id, words.document(text)))
                size += len(held[-1][1]) // 4
                if size >= shard_tokens:
                    yield packed(part, number, held, first_rule)
                    number, held, size = number + 1, [], 0
        if held:
            yield packed(part, number, held, first_rule)

    def packed(part: pa.Scalar, number: int, held: list, first_rule: int) -> pa.RecordBatch:
        sizes = np.array([len(ids) // 4 for _, ids in held])
        ids = np.frombuffer(b"".join(ids for _, ids in held), "<u4")
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum(sizes) - 1] = True
        symbols, rules = repair(ids, ends, first_rule)
        lengths = [1] * first_rule
        for left, right in rules.tolist():
            lengths.append(lengths[left] + lengths[right])
        values = [part.as_py(), number, [d.as_py() for d, _ in held], sizes.tolist(), first_rule, rules.astype("<u2").tobytes(),
                  np.array(lengths[first_rule:], "<u4").tobytes(), symbols.astype("<u2").tobytes()]
        types = [pa.int32(), pa.int32(), pa.list_(held[0][0].type), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=schema.names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(shards, schema)


def document_digests(shards: DataFrame) -> DataFrame:
    """From stored shards, per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    id_type = shards.schema["doc_ids"].dataType.elementType
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))  # a row per shard
    schema = StructType([StructField("part", IntegerType()), StructField("shard", IntegerType()), StructField("doc_id", id_type),
                         *(StructField(name, LongType()) for name in ("at", "n_tokens", "ids_crc32"))])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first_rule, *files = (batch.column(c)[row].as_py() for c in ("first_rule", "rules", "lengths", "symbols"))
                shard = Shard(first_rule, *files)
                sizes = batch.column("doc_tokens")[row].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = memoryview(shard.read(0, int(ends[-1]))).cast("B")
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("part")[row], len(sizes)), pa.repeat(batch.column("shard")[row], len(sizes)),
                     batch.column("doc_ids")[row].values, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=schema.names)

    return (shards.select("part", "shard", "doc_ids", "doc_tokens", "first_rule", "rules", "lengths", "symbols")
            .mapInArrow(digests, schema).join(starts, ["part", "shard"])
            .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def written_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the token files of ``docs`` to the shared folder and returns their documents' digests."""
    return document_digests(stored(token_files(docs, tokenizer), "token_files"))
