"""Text quality by gradient-boosted trees over document statistics.

Each text is reduced to a few statistics (lengths, kinds of characters,
repetition).  Trees are grown on histograms of these and flattened into arrays,
so that numpy walks all trees for a slice of documents at once.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table

SAMPLE_ROWS = 20_000
"""About this many labelled documents are learned from at most."""

BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"#$%&*|~^=+<>{}[]\\/@_", b"'\"();:-", b" \t", b"\n"]
KIND_OF_BYTE = np.array([[b in kind for kind in BYTE_KINDS] for b in range(256)], float)


def statistics(text: str) -> list[float]:
    """What the classifier sees of a text; all zero for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * (8 + len(BYTE_KINDS))
    raw = text.encode("utf-8", "replace")
    lines = text.split("\n")
    n = len(words)
    return [
        float(np.log1p(len(text))), float(np.log1p(n)), len(text) / n, float(max(map(len, words))),
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        sum(map(str.isupper, words)) / n,
        *(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ KIND_OF_BYTE / len(raw)).tolist(),
    ]


@dataclass
class BoostedTrees:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    above: np.ndarray  # go right if the feature exceeds this
    value: np.ndarray  # trees x leaves

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.2,
            bins: int = 64, ridge: float = 5.0) -> BoostedTrees:
        """``y`` holds 0 and 1.  With no rows, or one class only, the trees add nothing."""
        inner, n, wide = (1 << depth) - 1, len(y), x.shape[1]
        feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        value = np.zeros((trees, inner + 1))
        share = (y.sum() + 0.5) / (n + 1)
        base = float(np.log(share / (1 - share)))
        if n == 0 or y.min() == y.max():
            return cls(base, feature, above, value)
        edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(wide)], 1)
        score = np.full(n, base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend, node = p - y, p * (1 - p), np.zeros(n, np.int64)
            for level in range(depth):
                first, width = (1 << level) - 1, 1 << level
                cell = (((node - first)[:, None] * wide + np.arange(wide)) * bins + binned).ravel()
                sums = [np.bincount(cell, np.repeat(w, wide), width * wide * bins).reshape(width, wide, bins) for w in (slope, bend)]
                g, h = (s.cumsum(2) for s in sums)
                gain = g**2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge) - g[..., -1:] ** 2 / (h[..., -1:] + ridge)
                best = gain[..., :-1].reshape(width, -1).argmax(1)
                f, cut = best // (bins - 1), best % (bins - 1)
                splits = gain[np.arange(width), f, cut] > 1e-6
                here = slice(first, first + width)
                feature[t, here], above[t, here] = f, np.where(splits, edges[cut, f], np.inf)
                node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > above[t, node])
            leaf = node - inner
            value[t] = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
            score += value[t][leaf]
        return cls(base, feature, above, value)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row, all trees at once."""
        trees, inner = self.feature.shape
        tree, node = np.arange(trees), np.zeros((len(x), trees), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (np.take_along_axis(x, self.feature[tree, node], 1) > self.above[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - inner].sum(1)))


def text_statistics(text: Column) -> Column:
    """The statistics of each text as an array."""

    @F.pandas_udf("array<double>")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([statistics(t or "") for t in batch], dtype=object)

    return describe(text.cast("string"))


def learn_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    Rows without a label or a document are left out.  Of more than
    ``SAMPLE_ROWS`` labels, about so many are drawn by a hash of the doc_id;
    their ids are sent to the documents, and only statistics come back.
    """
    known = labels.select("doc_id", F.col("quality").cast("int")).where(F.col("quality").isin(0, 1))
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        text_statistics(F.col("text")).alias("x"), "quality").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), 8 + len(BYTE_KINDS))
    return BoostedTrees.fit(x, rows["quality"].to_numpy(float))


def quality_of(text: Column, model: BoostedTrees) -> Column:
    """The chance from 0 to 1 that a text is good (null: as an empty text)."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            x = np.array([statistics(t or "") for t in batch], float).reshape(len(batch), -1)
            yield pd.Series(np.concatenate([model.predict(x[i : i + 512]) for i in range(0, len(x), 512)] or [np.zeros(0)]))

    return score(text.cast("string"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned without the held-out third."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
