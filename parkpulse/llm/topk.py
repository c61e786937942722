"""Exact search for the rows with the largest integer inner product.

Every component is a term, and the rows' weights for it are its postings.  A
query adds its weighted postings, term after term, to a dense array with a score
for every row of a block; partition selection then takes the best.  All rows are
scored, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table
from parkpulse.llm.vectors import finite_vectors, padded
from parkpulse.session import staged

SCORED = 16_384
"""Rows scored at once: their scores stay in a core's cache."""
BLOCK_BYTES = 256 << 20
"""Largest size of the postings that a task holds."""
SPREAD = 64
"""Blocks that even rows for which fewer would do are dealt to.  Queries meet
every block, so more blocks mean more copies of the queries."""
LONG = np.iinfo(np.int64)


class Postings:
    """The weights of some rows by component."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.kind = ids, weights.dtype
        self.terms = []
        for column in weights.T:
            at = np.flatnonzero(column)
            # Where a good part of the rows have the term, adding zeros to the others is faster.
            self.terms.append((slice(None), column.copy()) if 4 * len(at) > len(column) else (at, column[at]))

    def scores(self, query: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.ids), self.kind)
        for term in np.flatnonzero(query):
            at, weights = self.terms[term]
            total[at] += weights * query[term]
        return total if self.kind != object else np.clip(total, LONG.min, LONG.max).astype(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; of equal ones the first count."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _search_block(width: int, scale: float, kind: type, k: int):
    """The ``k`` best rows of a block for each query.  The rows come before the
    queries, both by vec_id; of rows that share one the first counts."""

    def weights(column: pa.Array) -> np.ndarray:
        whole = np.floor(np.clip(scale * padded(column, width), -1e300, 1e300))
        return whole.astype(kind) if kind != object else np.frompyfunc(int, 1, 1)(whole)

    def answers(blocks: list[Postings], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        for block in blocks:
            for place, query in enumerate(queries):
                scores = block.scores(query)
                near, held = found[place]
                if len(held) > k and scores.max() <= held[-1]:  # ties go to the rows before
                    continue
                top = best(scores, k + 1)
                near, held = np.concatenate([near, block.ids[top]]), np.concatenate([held, scores[top].astype(np.int64)])
                order = np.lexsort((near, ~held))[: k + 1]
                found[place] = near[order], held[order]
        for query, (near, held) in zip(ids.tolist(), found, strict=True):
            other = near != query
            yield query, near[other][:k], held[other][:k]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[np.ndarray, np.ndarray]] = []
        blocks: list[Postings] | None = None
        last = None
        for batch in batches:
            ids, asks = batch.column(1).to_numpy(), batch.column(0).to_numpy(zero_copy_only=False)
            values = weights(batch.column(2))
            if not asks.all():
                rows.append((ids[~asks], values[~asks]))
            if not asks.any() or not rows:
                continue
            if blocks is None:
                known, all_weights = (np.concatenate(part) for part in zip(*rows, strict=True))
                first = np.append(True, known[1:] != known[:-1])
                known, all_weights = known[first], all_weights[first]
                blocks = [Postings(known[at : at + SCORED], all_weights[at : at + SCORED]) for at in range(0, len(known), SCORED)]
                rows, all_weights = rows[:1], None
            ids, values = ids[asks], values[asks]
            first = np.append(ids[0] != last, ids[1:] != ids[:-1])
            last = ids[-1]
            out = [(np.full(len(near), query), near, held) for query, near, held in answers(blocks, ids[first], values[first])]
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    return search


def largest_products(queries: DataFrame, rows: DataFrame, k: int, scale: float = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, where every
    component x counts as floor(scale * x).

    Input: vec_id and embedding of both (other columns are ignored).  Output:
    query_id, rank from 1, vec_id, score (long); ties go to the smaller vec_id,
    and a query's own vec_id is none of its results.  Rows without a vec_id, and
    vectors that are null or hold null or non-finite components, take no part.
    Shorter vectors count as zero in the components they lack.  Of rows that
    share a vec_id the one with the smallest vector counts.  Scores beyond the
    range of a long count as its end.

    Each task holds a block of the rows while all queries pass by.  Rows are
    shuffled once, and queries once for each block.
    """
    queries, rows = (staged(finite_vectors(t).where("vec_id is not null"), name) for t, name in ((queries, "queries"), (rows, "rows")))
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(scale * x.cast("double")) + 1, F.lit(2.0)))
    sizes = [t.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm)).first() for t in (queries, rows)]
    count, width = sizes[1][0], max(s[1] or 0 for s in sizes)
    bound = 1.01 * math.sqrt((sizes[0][2] or 0) * (sizes[1][2] or 0)) + max(math.sqrt(s[2] or 0) for s in sizes)
    kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object
    blocks = max(min(math.ceil(count / SCORED), SPREAD), math.ceil(count * max(width, 1) * 8 / BLOCK_BYTES), 1)

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"), "vec_id", "embedding")
    dealt = dealt.unionByName(queries.select(every, F.lit(True).alias("query"), "vec_id", "embedding"))
    found = dealt.repartitionById(blocks, "block").drop("block").sortWithinPartitions("query", "vec_id", "embedding").mapInArrow(
        _search_block(width, scale, kind, k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the largest product for every fiftieth one."""
    table = read_table(spark, folder, "embeddings")
    return largest_products(table.where(F.col("vec_id") % 50 == 0), table, 5)
