"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit, a binary classifier over hashed
character n-grams tells the languages with a 1 from those with a 0: the mean
log-odds of the text's n-grams under the two groups.  Decoding weighs each
bit's loss by how well its classifier separates the groups and takes the
nearest codeword; two codewords that are about as near flag the text as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table, text_slices

BUCKETS = 1 << 13
SAMPLE_PER_LANGUAGE = 5_000
"""About this many labelled rows of each language are learned from at most."""
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
"""A score under this flags a text: another language is nearly as likely."""

RESULT = "lang_pred string, score double, ambiguous boolean"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed character pairs and triples; letters count in lower
    case, and everything else as a blank."""
    raw = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    c = np.where((raw >= 97) & (raw <= 122) | (raw >= 192), raw, np.uint32(32))
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(31) + c[2:] * np.uint32(0xC2B2AE35)
    found = np.concatenate([pairs, triples])
    found ^= found >> np.uint32(15)
    return np.bincount(found * np.uint32(0x2C1B3C6D) >> np.uint32(32 - 13), minlength=BUCKETS)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` languages: all distinct splits for
    up to six, else the most separated of many random codes."""
    if n <= 6:
        splits = range(1, 1 << max(0, n - 1)) if n > 1 else ()
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(n)], float).reshape(n, len(splits))
    random, best, width = np.random.RandomState(seed), (-1, None), 8 * int(np.ceil(np.log2(n))) + 8
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (n, width))
        code[:, abs(code.sum(0)) == n] *= np.where(np.arange(n) % 2, 1, -1)[:, None]
        apart = (width - code @ code.T) / 2
        best = max(best, (apart[np.triu_indices(n, 1)].min(), code), key=lambda x: x[0])
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # n-gram buckets x bits
    middle: np.ndarray
    reach: np.ndarray

    @classmethod
    def learn(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """``counts``: n-gram counts, a row for each language."""
        code = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        groups = [[share[code[:, b] == side].mean(0) for b in range(code.shape[1])] for side in (1, -1)]
        ones, zeros = (np.array(g).reshape(-1, BUCKETS).T for g in groups)
        odds = np.log(ones) - np.log(zeros)
        high, low = (ones * odds).sum(0), (zeros * odds).sum(0)
        return cls(languages, code, odds, (high + low) / 2, np.maximum((high - low) / 2, 1e-9))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[bool]]:
        """Language, score from 0 to 1 and ambiguity of each text; ``und`` and 0
        for texts without a letter."""
        known = np.array([bool(self.languages) and any(map(str.isalpha, t)) for t in texts], bool)
        counts = np.array([ngram_counts(f" {t} ") for t, k in zip(texts, known, strict=True) if k], float)
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if len(counts):
            size = counts.sum(1, keepdims=True)
            bits = (counts / size @ self.weights - self.middle) / self.reach
            loss = np.log1p(np.exp(-2 * bits[:, None, :] * self.code))  # texts x languages x bits
            distance = (loss * self.reach).sum(2) / max(self.reach.sum(), 1e-9)
            # Longer texts give the same distance with more certainty.
            near = np.exp(-(distance - distance.min(1, keepdims=True)) * np.minimum(20, np.sqrt(size)))
            names[known] = np.array(self.languages, object)[distance.argmin(1)]
            scores[known] = near.max(1) / near.sum(1)
        return names.tolist(), scores.tolist(), (scores < AMBIGUOUS_BELOW).tolist()


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from rows of (text, lang); rows without either are left out.

    At most about ``SAMPLE_PER_LANGUAGE`` rows of each language are read, drawn
    by a hash of the text.  N-grams are counted where the rows are; only one
    vector of counts for each language reaches the driver.
    """
    rows = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), SAMPLE_PER_LANGUAGE / F.count("*")).alias("share"))
    share = {r["lang"]: r["share"] for r in share.collect()}
    if not share:
        return LanguageModel.learn([], np.zeros((0, BUCKETS)))
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < wanted * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for langs, texts in text_slices(batches):
            for lang, text in zip(langs, texts, strict=True):
                found = ngram_counts(f" {text} ")
                # Each text counts alike, whatever its length.
                total[lang] = total.get(lang, 0) + found / max(1, found.sum())
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
                              ["lang", "counts"])

    sums: dict[str, np.ndarray] = dict.fromkeys(share, 0)
    for row in drawn.mapInArrow(count, "lang string, counts array<double>").toLocalIterator():
        sums[row["lang"]] = sums[row["lang"]] + np.array(row["counts"]) * 1000
    names = sorted(sums)
    return LanguageModel.learn(names, np.array([np.broadcast_to(sums[n], BUCKETS) for n in names]))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score and ambiguous for each text (null: empty)."""

    @F.pandas_udf(RESULT)
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [model.predict([t or "" for t in batch[i : i + 64]]) for i in range(0, len(batch), 64)]
            columns = [sum(column, []) for column in zip(*parts, strict=True)] or [[], [], []]
            yield pd.DataFrame(dict(zip(("lang_pred", "score", "ambiguous"), columns, strict=True)))

    return predict(text.cast("string"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")
