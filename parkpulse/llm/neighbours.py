"""Approximate nearest neighbours by collision counting.

Each random projection of the rows is kept as a sorted array.  A query opens a
window around its own projection in every array; rows that fall into enough
windows are verified by their inner product.  The windows are widened from the
same arrays (virtual rehashing): narrow ones find a first set of neighbours,
whose distance sets the final width and the number of collisions to ask for.

Rows are indexed by ranges of similar length.  A few very long vectors would
otherwise make all others look alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table, sorted_groups
from parkpulse.llm.vectors import matrix, usable_vectors
from parkpulse.session import staged

PROJECTIONS = 64
ROW_BLOCK, QUERY_BLOCK = 16_384, 4_096
FIRST = 10
"""Rows verified first, for each neighbour asked for."""
CERTAINTY = 1.0
"""Standard deviations below the expected collisions of a true neighbour at
which a row is still verified.  Projections at right angles vary less than
independent ones, so that 1 keeps over 99 of 100."""


RANGE = math.sqrt(2)
"""Most times that the longest vector of an index is as long as its shortest."""


def length_ranges(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the rows in ranges of similar length, longest first."""
    norms = np.linalg.norm(rows, axis=1)
    order = np.argsort(-norms, kind="stable")
    falling, at = -norms[order], 0
    while at < len(order):
        end = max(at + 1, int(falling.searchsorted(falling[at] / RANGE, "right")))
        yield order[at:end]
        at = end


class CollisionIndex:
    """Sorted projections of rows of similar length.

    The largest inner product becomes the smallest distance by one more
    component, which lifts all rows to the norm of the longest."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        norms = (rows**2).sum(1)
        self.norm = math.sqrt(norms.max())
        lifted = np.column_stack([rows, np.sqrt(np.maximum(norms.max() - norms, 0))]) / self.norm
        planes = np.random.RandomState(11).standard_normal((lifted.shape[1], PROJECTIONS))
        if lifted.shape[1] >= PROJECTIONS:  # at right angles no projection repeats another
            planes = np.linalg.qr(planes)[0] * math.sqrt(lifted.shape[1])
        self.planes = planes
        projected = lifted @ planes
        self.sorted = np.sort(projected.T, axis=1)
        # Where each row stands in each sorted array: it is in a window if its
        # place is, which numpy tests for all rows at once.
        self.place = np.argsort(np.argsort(projected.T, axis=1), axis=1).astype(np.uint16 if len(rows) < 1 << 16 else np.uint32)

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows verified and their inner products."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres = unit @ self.planes[:-1]
        for query, direction, centre in zip(queries, unit, centres, strict=True):
            count = self._collisions(centre, 0.5)
            first = np.argpartition(-count, min(FIRST * k, len(count) - 1))[: FIRST * k].astype(np.int64)
            near = np.sort(self.rows[first] @ direction)[::-1][min(k, len(first)) - 1] / self.norm
            distance = math.sqrt(max(2 - 2 * near, 1e-12))
            # A row at this distance falls into a window of this width with chance 0.68.
            count = self._collisions(centre, distance)
            expected = 0.683 * PROJECTIONS
            asked = expected - CERTAINTY * math.sqrt(expected * (1 - 0.683))
            near_enough = count >= asked
            near_enough[first] = True
            found = np.flatnonzero(near_enough)
            yield found, self.rows[found] @ query

    def _collisions(self, centre: np.ndarray, width: float) -> np.ndarray:
        ends = np.array([v.searchsorted((c - width, c + width)) for c, v in zip(centre.tolist(), self.sorted, strict=True)])
        low, size = ends[:, :1].astype(self.place.dtype), (ends[:, 1:] - ends[:, :1]).astype(self.place.dtype)
        # Places before the window wrap round to large numbers.
        return (self.place - low < size).view(np.uint8).sum(0, dtype=np.uint8).astype(np.int16)


def search_rows(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and inner products of its ``k`` nearest rows found,
    without rows of its own id.  An id counts once, by its nearest vector."""
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    least, lengths = np.full(len(queries), -np.inf), np.linalg.norm(queries, axis=1)
    for part in length_ranges(rows):
        index = CollisionIndex(rows[part])
        open_queries = np.flatnonzero(least <= lengths * index.norm * (1 + 1e-9))  # no shorter row can be nearer
        for i, (found, score) in zip(open_queries.tolist(), index.search(queries[open_queries], k + 1), strict=True):
            other = ids[part[found]] != own[i]
            near, score = np.concatenate([best[i][0], ids[part[found]][other]]), np.concatenate([best[i][1], score[other]])
            order = np.lexsort((near, -score))
            first = np.sort(np.unique(near[order], return_index=True)[1])[:k]
            best[i] = near[order[first]], score[order[first]]
            if len(first) == k:
                least[i] = best[i][1][-1]
    return best


def _search_cells(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, 3):
            asks, ids = cell["query"].to_numpy(zero_copy_only=False), cell["vec_id"].to_numpy()
            vectors = matrix(cell["embedding"])
            if asks.all() or not asks.any():
                continue
            found = search_rows(vectors[~asks], ids[~asks], vectors[asks], ids[asks], k)
            near, score = (np.concatenate(c) for c in zip(*found, strict=True))
            query = np.repeat(ids[asks], [len(n) for n, _ in found])
            yield pa.record_batch([pa.array(query), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def _each(blocks: int) -> Column:
    """A row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))


def nearest(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    Input: vec_id and embedding of both; a query's own vec_id is no neighbour of
    it.  Output: query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id.  Vectors that cannot be compared (see ``usable_vectors``) take no
    part, nor do rows with another number of components than the query.  A row that
    occurs several times counts once, and so does a vec_id with several vectors, by
    its nearest.  Blocks of queries meet blocks of rows, so a task holds two blocks
    whatever the size of the tables.
    """
    queries, rows = staged(usable_vectors(queries).distinct(), "queries"), staged(usable_vectors(rows).distinct(), "rows")
    across, down = (max(1, math.ceil(t.count() / size)) for t, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)))
    size = F.size("embedding").alias("size")
    spread = queries.select(
        size, F.pmod(F.xxhash64("vec_id"), F.lit(across)).alias("i"), _each(down).alias("j"),
        F.lit(True).alias("query"), "vec_id", "embedding")
    cells = spread.unionByName(rows.select(
        size, _each(across).alias("i"), F.pmod(F.xxhash64("vec_id"), F.lit(down)).alias("j"),
        F.lit(False).alias("query"), "vec_id", "embedding"))
    found = cells.repartition(max(across * down, 1), "size", "i", "j").sortWithinPartitions("size", "i", "j").mapInArrow(
        _search_cells(k), "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = read_table(spark, folder, "embeddings")
    return nearest(table.where(F.col("vec_id") % 20 == 0), table, 20)
