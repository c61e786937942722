"""Near-duplicate embeddings by sorted projection passes.

A pass hashes every vector to the signs of its random projections and sorts by
these bits in order, so that close vectors tend to stand close.  Projections are
taken from the mean direction of all vectors, so that the signs part the table
evenly even where the vectors lean one way.  Each vector is
compared with a bounded window of neighbours, and verified pairs are united
across all passes.  The links inside each group found are then counted exactly.

Passes carry a byte for each component instead of whole vectors, with a bound on
what the rounding can change.  It settles most pairs; the others are verified on
the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table, sorted_groups, spanning_links
from parkpulse.llm.vectors import comparable, matrix, usable_vectors
from parkpulse.operators.components import connected_components
from parkpulse.session import staged

WINDOW = 64
"""Neighbours after it in the order that a vector is compared with."""
MISSED = 0.002
"""Share of the pairs at the threshold that all passes together may miss."""
CHUNK = 1024
"""Vectors of one group that are compared with as many others in one step."""


WIDEST = 0.5
"""Smallest cosine, seen from the mean, that the number of passes allows for.  It
is reached where vectors have a mean cosine of 0.8; they are mostly one group."""


def passes_needed(rows: int, cosine: float, lean: float = 0.0) -> int:
    """Two vectors meet in a pass if they agree in the bits that narrow ``rows``
    down to a window; more rows take more bits, and so more passes.  ``lean`` is
    the mean cosine of all vectors: the more they lean one way, the wider apart
    two of them look from their mean."""
    seen = 1 - (1 - cosine) / max(1 - lean, 1e-9)
    agree = 1 - math.acos(max(seen, min(cosine, WIDEST))) / math.pi
    meet = agree ** max(1.0, math.log2(max(rows, 2) / WINDOW))
    return math.ceil(math.log(MISSED) / math.log1p(-meet)) if meet < 1 else 1


ORDERED = "size int, turn int, bits long, vec_id long, code binary, step float, error float"


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions of the vectors as whole steps of at most 127, the step of each,
    and a bound on the distance between a direction and its rounded form."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = (np.abs(unit).max(1) / 127).astype(np.float32)
    codes = np.clip(np.rint(unit / step[:, None]), -127, 127).astype(np.int8)
    error = np.linalg.norm(unit - codes * step[:, None].astype(float), axis=1) + 1e-6
    return codes, step, error.astype(np.float32)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows (vec_id, embedding) of a batch, by the length of their vectors."""
    sizes = np.array([len(v) for v in batch.column(1)])
    for size in np.unique(sizes).tolist():
        yield size, batch.take(pa.array(np.flatnonzero(sizes == size)))


def _direction_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, part in _by_size(batch):
            vectors = matrix(part.column(1))
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            totals[size] = totals.get(size, 0) + np.append(unit.sum(0), len(unit))
    yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([t.tolist() for t in totals.values()], pa.list_(pa.float64()))], ["size", "total"])


def mean_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, the mean of their directions."""
    sums = vectors.select("vec_id", "embedding").mapInArrow(_direction_sums, "size int, total array<double>")
    places = sums.select("size", F.posexplode("total")).groupBy("size", "pos").agg(F.sum("col").alias("total")).orderBy("size", "pos").collect()
    found: dict[int, list[float]] = {}
    for place in places:  # one for each component, and the count last
        found.setdefault(place["size"], []).append(place["total"])
    return {size: np.array(total[:-1]) / total[-1] for size, total in found.items()}


def _order_keys(passes: dict[int, int], means: dict[int, np.ndarray]):
    """Rows (vec_id, embedding) to a row of ``ORDERED`` for each pass."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _by_size(batch):
                vectors = matrix(part.column(1))
                centred = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - means[size]
                codes, step, error = rounded(vectors)
                carried = [part.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(step), pa.array(error)]
                for turn in range(passes[size]):
                    planes = np.random.RandomState(turn + 1).standard_normal((size, 62))
                    bits = (centred @ planes > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                    n = len(vectors)
                    yield pa.record_batch(
                        [pa.array(np.full(n, size, np.int32)), pa.array(np.full(n, turn, np.int32)), pa.array(bits), *carried],
                        ["size", "turn", "bits", "vec_id", "code", "step", "error"])

    return keys


def _window_links(cosine: float):
    """Pairs in a window, by the order of the rows: of those surely linked as few
    as unite the same vectors, and all pairs too close to tell."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, vectors, error = None, np.zeros(0, np.int64), None, None
        for batch in batches:
            for group in sorted_groups(iter([batch]), 2):
                new_ids, new_error = group["vec_id"].to_numpy(), group["error"].to_numpy().astype(float)
                codes = np.frombuffer(b"".join(group["code"].to_pylist()), np.int8).reshape(len(new_ids), -1)
                new = codes * group["step"].to_numpy().astype(float)[:, None]
                key = group["size"][0].as_py(), group["turn"][0].as_py()
                if key == last:
                    ids, vectors = np.concatenate([ids[-WINDOW:], new_ids]), np.concatenate([vectors[-WINDOW:], new])
                    error = np.concatenate([error[-WINDOW:], new_error])
                else:
                    last, ids, vectors, error = key, new_ids, new, new_error
                for at in range(0, len(ids), 4 * WINDOW):
                    rows, columns = slice(at, at + 4 * WINDOW), slice(at, at + 5 * WINDOW)
                    found = vectors[rows] @ vectors[columns].T
                    doubt = np.outer(1 + error[rows], 1 + error[columns]) - 1
                    apart = np.arange(found.shape[1]) - np.arange(found.shape[0])[:, None]
                    within = (apart > 0) & (apart <= WINDOW)
                    sure = within & (found >= cosine + doubt)
                    places = np.arange(found.shape[1])
                    left, right = (np.array(end, np.int64) for end in spanning_links(sure, places[: found.shape[0]], places, places.copy()))
                    open_left, open_right = np.nonzero(within & ~sure & (found >= cosine - doubt))
                    yield pa.record_batch(
                        [pa.array(ids[at + np.concatenate([left, open_left])]), pa.array(ids[at + np.concatenate([right, open_right])]),
                         pa.array(np.arange(len(left) + len(open_left)) < len(left))], ["a", "b", "sure"])

    return links


def _verified(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The pairs (a, b) whose vectors have at least this cosine."""

    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    for end in ("a", "b"):
        pairs = pairs.join(vectors.select(F.col("vec_id").alias(end), F.col("embedding").alias(f"vector_{end}")), end)
    norms = F.sqrt(dot("vector_a", "vector_a")) * F.sqrt(dot("vector_b", "vector_b"))
    return pairs.where(dot("vector_a", "vector_b") / norms >= cosine).select("a", "b")


def _count_links(cosine: float):
    """Links of the rows marked as ``own`` to all rows of their group's part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = [], []
        for group in sorted_groups(batches, 3):
            vectors, vec = matrix(group["embedding"]), group["vec_id"].to_numpy()
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            role, copies = group["role"].to_numpy(), group["copies"].to_numpy()
            own, other = role != 1, role != 0
            ids.append(vec[own])
            found.append((vectors[own] @ vectors[other].T >= cosine) @ copies[other])
            if sum(map(len, ids)) > 10_000:
                yield pa.record_batch([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["vec_id", "links"])
                ids, found = [], []
        if ids:
            yield pa.record_batch([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["vec_id", "links"])

    return count


def near_duplicates(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Input: vec_id, embedding (other columns are ignored).  Output: a row for
    each input row: vec_id, n_links, component_id (smallest vec_id that links
    reach) and kept (it is that one).  Vectors that are null, zero or hold null
    or non-finite components, and vectors of different lengths, have no link.
    Equal vectors are compared once and count as often as they occur.
    """
    usable = usable_vectors(table)
    distinct = staged(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    rows, means = distinct.count(), mean_directions(distinct)
    passes = {size: passes_needed(rows, cosine, float(mean @ mean)) for size, mean in means.items()}
    ordered = distinct.select("vec_id", "embedding").mapInArrow(_order_keys(passes, means), ORDERED)
    pairs = staged(ordered.repartitionByRange("size", "turn", "bits").sortWithinPartitions("size", "turn", "bits", "vec_id").mapInArrow(
        _window_links(cosine), "a long, b long, sure boolean"), "pairs")
    close = pairs.where(~F.col("sure")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    groups = connected_components(pairs.where("sure").select("a", "b").unionByName(_verified(close, distinct, cosine)))

    members = groups.join(distinct, groups["node"] == distinct["vec_id"]).drop("node")
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    members = staged(members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")), "groups")
    # Every part of a group meets every other: role 0 is counted for, role 1
    # counted against, and role 2 is both, where a part meets itself.
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = members.select("component", F.col("part").alias("i"), every.alias("j"), F.lit(0).alias("role"), "vec_id", "copies", "embedding").where("i != j")
    cells = cells.unionByName(members.select("component", every.alias("i"), F.col("part").alias("j"), F.lit(1).alias("role"), "vec_id", "copies", "embedding").where("i != j"))
    cells = cells.unionByName(members.select("component", F.col("part").alias("i"), F.col("part").alias("j"), F.lit(2).alias("role"), "vec_id", "copies", "embedding"))
    counted = cells.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(
        _count_links(cosine), "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))

    found = distinct.select("vec_id", "embedding", "copies").join(counted, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "embedding", (F.coalesce("links", "copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    placed = usable.join(found, "embedding").select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    vec = F.col("vec_id").cast("long")
    alone = table.where(~comparable()).select(vec.alias("vec_id"), F.lit(0).cast("long").alias("n_links"), vec.alias("component_id"))
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
