"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces of at most a sequence's length. Pieces are placed by
the histogram of their lengths alone, longest first, each into the emptiest
sequence that has room (shortest-pack-first). The plan counts how often each
pattern of lengths is used; a piece then finds its place by its rank among the
pieces of its length. Only the histogram, of at most one row per length, reaches
the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from vigil.llm.running import total_before
from vigil.llm.storage import stored
from vigil.llm.tokens import default_tokenizer, encoder
from vigil.llm.words import text_bytes

SEQUENCE_TOKENS = 4096
RANK_BUCKETS = 4096


def token_pieces(docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids in pieces of at most ``most``: doc_id, start, length, doc_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id last. A null text
    counts as empty and gives the end id alone; repeated rows are documents of their
    own.
    """
    path = tokenizer or default_tokenizer()
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("doc_tokens", LongType()),
                         StructField("ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).document
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                some = batch.slice(part, 256)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(text_bytes(some.column("text"))):
                    tokens = encode(text)
                    for at in range(0, len(tokens), 4 * most):
                        piece = tokens[at:at + 4 * most]
                        rows.append(row)
                        starts.append(at // 4)
                        lengths.append(len(piece) // 4)
                        totals.append(len(tokens) // 4)
                        ids.append(piece)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_histogram(counts: dict[int, int], most: int) -> list[tuple[int, list[int]]]:
    """Patterns of piece lengths with how many sequences follow each: shortest-pack-first.

    Sequences that look alike are one pattern, so the work depends on the number of
    different lengths and patterns, not on the number of pieces.
    """
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    done: list[tuple[int, list[int]]] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                # new sequences hold as many pieces of this length as fit, and the last one what is left
                full, rest = divmod(left, most // length)
                for uses, pieces in ((full, most // length), (min(rest, 1), rest)):
                    if uses:
                        by_room[most - pieces * length].append((uses, [length] * pieces))
                break
            uses, pattern = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            filled = min(uses, left)
            if filled < uses:
                by_room[room].append((uses - filled, pattern))
            (by_room[room - length] if room > length else done).append((filled, [*pattern, length]))
            left -= filled
        done += by_room.pop(0, [])
    return done + [p for patterns in by_room.values() for p in patterns]


class Places:
    """Where the ``rank``-th piece of a length goes: a sequence and an offset in it."""

    def __init__(self, patterns: list[tuple[int, list[int]]]):
        slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        sequence = 0
        for uses, lengths in patterns:
            offset = 0
            for length in lengths:
                slots[length].append((uses, sequence, offset))
                offset += length
            sequence += uses
        self.by_length = {}
        for length, of_length in slots.items():
            uses, sequences, offsets = np.array(of_length, np.int64).T
            self.by_length[length] = np.cumsum(uses) - uses, sequences, offsets

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
        for length in np.unique(lengths):
            mine = lengths == length
            first_ranks, sequences, offsets = self.by_length[int(length)]
            slot = np.searchsorted(first_ranks, ranks[mine], "right") - 1
            sequence[mine], offset[mine] = sequences[slot] + ranks[mine] - first_ranks[slot], offsets[slot]
        return sequence, offset


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences have no gaps and at most ``most`` tokens.

    ``pieces`` is a stored table with doc_id, start and length (1 to ``most``); other
    columns are carried along. Which of several equal pieces goes where may vary; every
    piece is in exactly one place.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    places = spark.sparkContext.broadcast(Places(pack_histogram(counts, most)))
    ranked = total_before(
        pieces.withColumns({"_bucket": F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)), "_one": F.lit(1)}),
        "length", "_bucket", [F.col("doc_id"), F.col("start")], "_one", "_rank").drop("_bucket", "_one")
    kept = [f for f in ranked.schema if f.name != "_rank"]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch.column("length").to_numpy(), batch.column("_rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sequence), pa.array(offset)],
                                             names=schema.names)

    return ranked.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as packed training sequences, one row per piece with its ids, sequence_id and offset.

    An empty table gives no rows; see :func:`token_pieces` for odd rows.
    """
    return pack(stored(token_pieces(docs, tokenizer, most), "token_pieces"), most)


def packing_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece lies, with a checksum in place of its ids, so that no ids are shuffled."""
    pieces = stored(token_pieces(docs, tokenizer), "token_pieces")
    placed = pack(pieces.select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
