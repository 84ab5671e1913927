"""Hard negatives for training an embedding model: rows of another label that score close to a positive.

The vectors lie in a vertical file, where a block of rows holds one array per dimension with
its lowest and highest value. An anchor reads a block's dimensions in descending order of its
own magnitudes. After some dimensions, what the others can still add at least and at most
bounds every row's score, and rows that can't matter any more leave the candidates. Few are
left when the last dimensions are read, and their scores are exact.

A first pass finds each anchor's positives, a second one its negatives in the windows of
scores that the positives set. Anchors are taken in blocks of bounded size, which go to
every task; the file itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.session import new_run_folder

CELLS = 1 << 20  # of rows by dimensions, in a block of the file or of anchors
DIMENSIONS_AT_ONCE = 8
LOWEST = np.iinfo(np.int64).min


def labelled_vectors(rows: DataFrame, scale: float) -> tuple[DataFrame, int]:
    """vec_id, label and ``vector``, each component as ``floor(scale * x)``, and the number of dimensions.

    Rows with a null id, label, vector or component, or with a component that isn't finite,
    are left out. Rows that repeat in all three count once. Shorter vectors end in zeros.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vectors = (rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("e"))
               .where("vec_id is not null and label is not null and e is not null").where(F.forall("e", finite))
               .select("vec_id", "label", F.transform("e", lambda x: F.floor(x * scale)).alias("vector")).distinct())
    vectors = stored(vectors, "labelled_vectors")
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))
    return vectors.withColumn("vector", F.concat("vector", zeros)), size


def vertical_file(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` in blocks of rows, with one array per dimension in ``columns``, and the extremes of each."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, CELLS // size)):
                part = batch.slice(start, max(1, CELLS // size))
                columns = part["vector"].flatten().to_numpy().reshape(part.num_rows, size).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (part["vec_id"].to_numpy(), part["label"].to_numpy(), columns.min(axis=1), columns.max(axis=1))]
                    + [pa.array([list(columns)], pa.list_(pa.list_(pa.int64())))], names=["ids", "labels", "low", "high", "columns"])

    return stored(vectors.mapInArrow(turn, "ids array<long>, labels array<long>, low array<long>, high array<long>, columns array<array<long>>"),
                  "vertical_file")


Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def resolved(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray, live: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that stay alive to the last dimension, and their scores.

    ``live`` tells from the rows' lowest and highest possible scores which of them stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * low, anchor * high], axis=0)[:, order]
    left = np.hstack([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]]])  # what dimensions from here on add, at least and at most
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        dimensions = order[start:start + DIMENSIONS_AT_ONCE]
        scores = scores + anchor[dimensions] @ columns[np.ix_(dimensions, rows)]
        least, most = left[:, min(start + DIMENSIONS_AT_ONCE, len(order))]
        alive = live(scores + least, scores + most)
        rows, scores = rows[alive], scores[alive]
        if not len(rows):
            break
    return rows, scores


def kth_highest(values: np.ndarray, k: int) -> int:
    return np.partition(values, -k)[-k] if len(values) >= k else LOWEST


class Best:
    """The ``k`` best rows so far for each key: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.rows = k, {}

    def least(self, key: tuple) -> int:
        scores, _ = self.rows.get(key, ((), ()))
        return scores[-1] if len(scores) == self.k else LOWEST

    def add(self, key: tuple, scores: np.ndarray, ids: np.ndarray) -> None:
        if key in self.rows:
            scores, ids = (np.concatenate(x) for x in zip(self.rows[key], (scores, ids)))
        order = np.lexsort((ids, -scores))[:self.k]
        self.rows[key] = scores[order], ids[order]


def file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """ids, labels, columns, and the columns' lowest and highest values, block by block."""
    for batch in batches:
        for block in range(batch.num_rows):
            ids, labels, low, high = (batch[name][block].values.to_numpy() for name in ("ids", "labels", "low", "high"))
            yield ids, labels, batch["columns"][block].values.flatten().to_numpy().reshape(len(low), len(ids)), low, high


def best_rows(file: DataFrame, scan: Callable[[tuple, Best], None], k: int) -> DataFrame:
    """The ``k`` best rows of each key (anchor, window), by what ``scan`` finds in every block: anchor, window, rank, vec_id, score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for block in file_blocks(batches):
            scan(block, best)
        for (anchor, window), (scores, ids) in best.rows.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), x)) for x in (anchor, window)] + [pa.array(ids), pa.array(scores)],
                                             names=["anchor", "window", "vec_id", "score"])

    best_first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return (file.mapInArrow(search, "anchor long, window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))


def positives(file: DataFrame, anchors: list, k: int) -> DataFrame:
    """Each anchor's ``k`` best other rows of its own label, as :func:`best_rows`."""
    def scan(block: tuple, best: Best) -> None:
        ids, labels, columns, low, high = block
        for i, (anchor_id, label, vector) in enumerate(anchors):
            least = best.least((i, 0))
            rows, scores = resolved(np.array(vector), columns, low, high, np.flatnonzero((labels == label) & (ids != anchor_id)),
                                    lambda lowest, highest: highest >= max(least, kth_highest(lowest, k)))
            best.add((i, 0), scores, ids[rows])

    return best_rows(file, scan, k)


def negatives(file: DataFrame, anchors: list, windows: list[np.ndarray], least_share: int, k: int) -> DataFrame:
    """Per anchor and positive score in ``windows``, the ``k`` best rows of other labels in the window below it, as :func:`best_rows`."""
    def scan(block: tuple, best: Best) -> None:
        ids, labels, columns, low, high = block
        for i, (_, label, vector) in enumerate(anchors):
            tops = windows[i]
            floors = [best.least((i, w)) for w in range(len(tops))]

            def live(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
                alive = np.zeros(len(lowest), bool)
                for top, floor in zip(tops, floors):
                    inside = (100 * lowest >= least_share * top) & (highest <= top)
                    alive |= ((100 * highest >= least_share * top) & (lowest <= top)
                              & (highest >= max(floor, kth_highest(lowest[inside], k))))
                return alive

            rows, scores = resolved(np.array(vector), columns, low, high, np.flatnonzero(labels != label), live) if len(tops) else ((), ())
            for w, top in enumerate(tops):
                inside = (100 * scores >= least_share * top) & (scores <= top) if len(rows) else []
                if np.any(inside):
                    best.add((i, w), scores[inside], ids[rows[inside]])

    return best_rows(file, scan, k)


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_share: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels with the highest scores up to the positive's.

    ``rows`` has vec_id, label (a whole number) and embedding; other columns are ignored.
    Anchors are the rows for which ``is_anchor`` holds. A row's score is its inner product
    with the anchor; ties go to the smaller vec_id. An anchor's positives are its
    ``n_positives`` best other rows of the same label. Negatives score at least
    ``least_share`` percent of the positive and no more than it, so a positive below 0 has none.

    See :func:`labelled_vectors` for odd rows; one id with several vectors or labels is as many
    anchors and candidates. An empty table gives no rows. A hundred scores must fit 64 bits.
    """
    vectors, size = labelled_vectors(rows, scale)
    result = new_run_folder(rows.sparkSession, "hard_negatives")
    file = vertical_file(vectors.where(F.lit(size > 0)), size)
    anchors = vectors.where(is_anchor)
    blocks = 1 + anchors.count() * size // CELLS
    for block in range(blocks):
        mine = [tuple(row) for row in anchors.where(F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(blocks)) == block).collect()]
        found = [[] for _ in mine]
        for row in positives(file, mine, n_positives).collect():  # a few for each anchor of the block
            found[row["anchor"]].append((row["score"], row["vec_id"]))
        windows = [np.array(sorted({score for score, _ in pairs})) for pairs in found]
        pairs = [(i, int(np.searchsorted(windows[i], score)), mine[i][0], vec_id, score) for i, of_one in enumerate(found) for score, vec_id in of_one]
        pairs = rows.sparkSession.createDataFrame(pairs, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        (negatives(file, mine, windows, least_share, n_negatives).join(pairs, ["anchor", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(result))
    return rows.sparkSession.read.parquet(result)
