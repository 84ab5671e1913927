"""Ranked lexical search over an index in strata of documents of equal weight ``m``.

A document's ``m`` grows with its length, and a term's impact on its score depends only on
``m`` and on how often the document holds the term. So the index is a table sorted by ``m``:
within a stratum, impacts are worked out once per term frequency, and the highest impact of
every term bounds the scores that the stratum can give a query. A task visits its strata
by descending bound and passes over those that can't reach a query's k-th best score so far.

The queries are few against the documents. They are taken in blocks of bounded size, which
go to every task; of the documents, only the terms that some query holds are indexed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.words import text_bytes

QUERY_BYTES = 16 << 20  # query text sent to every task at once
MATRIX_CELLS = 1 << 22  # of queries by terms, or of terms by documents
TOP_IMPACT = 1_000_000  # no impact reaches it
NO_ID = np.iinfo(np.int64).max

# ASCII letters in lower case, digits and all bytes of other characters; the rest parts terms
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(FOLD).split()


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What a term that stands ``tf`` times in a document of weight ``m`` adds per unit of its own weight."""
    return 10**9 * tf // (1000 * tf + 8 * m)


class QueryBlock(NamedTuple):
    """Some queries (their positions) and the weights of their terms, as entries of a matrix."""

    queries: np.ndarray
    terms: np.ndarray  # the distinct term numbers, ascending: the columns
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def matrix(self) -> np.ndarray:
        """Queries by terms; of doubles where they hold every score exactly."""
        whole = np.zeros((len(self.queries), len(self.terms)), np.int64)
        whole[self.rows, self.columns] = self.weights
        return whole.astype(float) if whole.sum(axis=1).max() * TOP_IMPACT < 2**53 else whole


def query_blocks(queries: list[Counter], weight: np.ndarray) -> list[QueryBlock]:
    """``queries`` (times per term number) in blocks whose matrices have at most ``MATRIX_CELLS`` cells, or one query."""
    blocks, start, held = [], 0, set()
    for i, query in enumerate([*queries, None]):
        if query is not None and (i == start or (i + 1 - start) * len(held | query.keys()) <= MATRIX_CELLS):
            held |= query.keys()
            continue
        if held:
            rows, numbers, times = (np.array(x) for x in zip(*(
                (row, term, n) for row, counts in enumerate(queries[start:i]) for term, n in counts.items())))
            distinct, columns = np.unique(numbers, return_inverse=True)
            blocks.append(QueryBlock(np.arange(start, i), distinct, rows, columns, times * weight[numbers]))
        start, held = i, set(query or ())
    return blocks


class Best:
    """The ``k`` best documents of every query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), NO_ID)

    def least(self, queries: np.ndarray) -> np.ndarray:
        """The lowest score that could still enter."""
        return np.maximum(self.scores[queries, -1], 1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        worth = (scores >= self.least(queries)[:, None]).any(axis=0)
        scores = np.hstack([self.scores[queries], scores[:, worth].astype(np.int64)])
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids[worth], (len(queries), worth.sum()))])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)


def visit_strata(ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray,
                 block: QueryBlock, best: Best) -> None:
    """Brings documents sorted by ``m`` into ``best``; posting i says that document ``doc[i]`` holds ``term[i]`` ``tf[i]`` times."""
    weights = block.matrix()
    column = np.searchsorted(block.terms, term).clip(max=len(block.terms) - 1)
    mine = block.terms[column] == term
    doc, column, tf = doc[mine], column[mine], tf[mine]
    rows = max(1, MATRIX_CELLS // len(block.terms))
    edges = np.unique(np.concatenate([np.arange(0, len(m), rows), np.flatnonzero(np.diff(m)) + 1, [len(m)]]))
    strata = []
    for first, last, start, end in zip(edges, edges[1:], *(np.searchsorted(doc, x) for x in (edges[:-1], edges[1:]))):
        if start == end:
            continue
        frequencies, which = np.unique(tf[start:end], return_inverse=True)
        impacts = impact(frequencies, int(m[first]))[which]
        present, place = np.unique(column[start:end], return_inverse=True)
        highest = np.zeros(len(present), np.int64)
        np.maximum.at(highest, place, impacts)
        bound = weights[:, present] @ highest
        strata.append((bound.max(), first, last, doc[start:end] - first, present, place, impacts, bound))
    for _, first, last, document, present, place, impacts, bound in sorted(strata, key=lambda s: -s[0]):
        live = np.flatnonzero(bound >= best.least(block.queries))
        if len(live):
            grid = np.zeros((len(present), last - first), weights.dtype)
            grid[place, document] = impacts
            best.add(block.queries[live], weights[np.ix_(live, present)] @ grid, ids[first:last])


def indexed_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and ``terms`` of the vocabulary, by number, with their ``tfs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in text_bytes(batch["text"]):
                words = terms(text)
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<long>")


def _search_block(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """:func:`ranked_documents` for queries (item_id, text) that fit into every task."""
    vocabulary: dict[bytes, int] = {}
    counts = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms((text or "").encode())) for _, text in queries]
    index = stored(indexed_terms(docs, vocabulary), "indexed_terms")
    documents, length = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more than the vocabulary
        frequency[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    blocks = query_blocks(counts, weight)
    item_ids = pa.array([item for item, _ in queries], pa.int64())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            lists = batch["terms"]
            doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
            for block in blocks:
                visit_strata(ids, batch["m"].to_numpy(), doc, lists.flatten().to_numpy(), batch["tfs"].flatten().to_numpy(), block, best)
        query, place = np.nonzero(best.scores)
        ids = best.ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), item_ids.take(pa.array(query)), pa.array(ids, mask=ids == NO_ID), pa.array(best.scores[query, place])],
            names=["query", "item_id", "doc_id", "score"])

    # Ranges over m and doc_id keep strata together and part one that is too large for a task.
    strata = (index.where(F.size("terms") > 0).withColumn("m", F.expr(f"25 + (75 * n * {documents}L) div {length or 1}L"))
              .repartitionByRange("m", "doc_id").sortWithinPartitions("m"))
    found = strata.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each item's text (item_id, text) best: item_id, rank, doc_id and score.

    A document's score sums, over the item's terms with repeats, the term's weight (higher
    for rarer terms) times its impact; all documents with at least one term count for the
    weights. Only scores above 0 are returned. Ties go to the smaller doc_id, null last.

    Other columns are ignored. Null and empty texts hold no terms. Rows of ``docs`` are as
    many documents, also if they repeat. Rows of ``items`` that repeat in id and text count
    once; one id with several texts is as many searches. Empty tables give no rows.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(block == b).collect(), k) for b in range(blocks)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]
