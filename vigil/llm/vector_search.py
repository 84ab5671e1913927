"""Exact top-k search by inner product over a vector-approximation file.

Every vector is stored with its cells: each component's place on a grid of 256 steps.
The cells bound a vector's score from both sides. A search scans the cells of a block
of vectors, then reads exact vectors in order of their upper bounds, best first, and
stops when no bound left can reach the k-th best score. The result is exact.

Queries and vectors meet in blocks of fixed size, and a block returns at most k rows
per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

CELLS = 256
BLOCK_ROWS = 4096


def whole_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """vec_id and ``vector``, each component as ``floor(scale * x)``.

    Leaves out vectors that are null or hold a null or non-finite component. Rows that
    repeat in both id and vector count once. Shorter vectors end in zeros.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vectors = (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
               .where(F.col("vec_id").isNotNull() & F.col("e").isNotNull() & F.forall("e", finite))
               .select("vec_id", F.transform("e", lambda x: F.floor(x * scale)).alias("vector")).distinct())
    vectors = stored(vectors, "vectors")
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    return vectors.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
                          .alias("vector"))


def approximation_file(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """``vectors`` with their ``cells``, one byte per component, and the grid: its lowest value and its step."""
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = low or 0, high or 0
    step = (high - low) // CELLS + 1
    cell = F.transform("vector", lambda x: F.lpad(F.hex(F.floor((x - low) / step)), 2, "0"))
    return vectors.select("vec_id", "vector", F.unhex(F.array_join(cell, "")).alias("cells")), low, step


def best_in_block(ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  low: int, step: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's position, vector's position, score) of each query's ``k`` best in a block, and ties of the last."""
    edges = low + cells.astype(float) * step  # the lowest value in each cell; the highest is step - 1 above
    found = []
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        at_edge = edges @ query.astype(float)
        upper = at_edge + np.maximum(query, 0).sum(dtype=float) * (step - 1)
        upper += 1e-12 * (np.abs(at_edge) + np.abs(query).sum(dtype=float) * max(abs(low), abs(low + CELLS * step)))
        order = np.argsort(-upper)
        order = order[ids[order] != query_id]
        scores = np.empty(0, np.int64)
        while len(scores) < len(order):
            if len(scores) >= k and upper[order[len(scores)]] < np.partition(scores, -k)[-k]:
                break
            scores = np.append(scores, vectors[order[len(scores):len(scores) + 4 * k]] @ query)
        best = np.lexsort((ids[order[:len(scores)]], -scores))[:k]
        found.append((np.full(len(best), q), order[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank (from 1), vec_id and score.

    ``rows`` has vec_id and embedding; other columns are ignored. Queries are the rows for
    which ``is_query`` holds; their candidates are all rows of another id. Ties go to the
    smaller vec_id. A query with fewer than ``k`` candidates returns them all. See
    :func:`whole_vectors` for odd rows; one id with several vectors is as many queries and
    candidates. An empty table gives no rows. Scores must fit 64 bits.
    """
    vectors = whole_vectors(rows, scale)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's best.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    file, low, step = approximation_file(candidates)
    file = stored(file, "approximation_file")
    queries = vectors.where(is_query)
    blocks, query_blocks = (max(1, -(-table.count() // BLOCK_ROWS)) for table in (file, queries))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(file: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "query", "vec_id", "score"]
        types = [pa.int64()] * 4
        if not file.num_rows or not queries.num_rows:
            return pa.table([pa.array([], t) for t in types], names=names)
        matrix = [t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (file, queries)]
        cells = np.frombuffer(b"".join(file["cells"].to_pylist()), np.uint8).reshape(file.num_rows, -1)
        ids, query_ids = file["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        q, v, score = best_in_block(ids, cells, matrix[0], query_ids, matrix[1], low, step, k)
        return pa.table([query_ids[q], queries["query"].to_numpy()[q], ids[v], score], names=names)

    found = (dealt(file, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
             .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks)
                      .withColumn("query", F.xxhash64("vector")).groupBy("block", "query_block"))
             .applyInArrow(search, "query_id long, query long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
