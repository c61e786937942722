"""Counting the tokens of texts under a unigram model of a public vocabulary.

A word is cut into the pieces whose log-probabilities add up to the most.  The
distinct words of a slice of text form a trie, stored level by level in numpy
arrays: the best score of a prefix is computed once for all words below it, and
the number of pieces is stored where a word ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.bpe import HashIndex
from parkpulse.llm.common import read_table, text_slices

WORD_START = "▁"
CACHED_WORDS = 500_000
TRIE_DEPTH = 40
"""Longer words have their prefixes scored alone, outside the trie."""

_BASE = np.uint64(0x100000001B3)


class UnigramCounter:
    """Counts the pieces of words; remembers the words it has seen.

    Piece number r of the vocabulary has the log-probability -log(r + 2), the
    rank-frequency law of words.  A character that no piece covers costs as
    many of the rarest pieces as it has UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(processor)) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.scores = {processor.id_to_piece(i): -float(np.log(r + 2)) for r, i in enumerate(ids)}
        self.rarest = -float(np.log(len(ids) + 2))
        self.longest = max(map(len, self.scores), default=1)
        self.powers = _BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        keys = np.array([self._key(p) for p in self.scores], np.uint64).view(np.int64)
        self.index = HashIndex(keys, np.array(list(self.scores.values())), -np.inf)
        self.known: dict[str, int] = {}

    def _key(self, piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c)) & 0xFFFFFFFFFFFFFFFF
        return key

    def count(self, texts: list[str]) -> list[int]:
        words = [t.split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = sorted(set().union(*words).difference(self.known))
        short = [w for w in new if len(w) < TRIE_DEPTH]
        self.known.update(zip(short, self._count_trie(short), strict=True))
        self.known.update((w, self._count_alone(w)) for w in new if len(w) >= TRIE_DEPTH)
        return [sum(map(self.known.__getitem__, ws)) for ws in words]

    def _count_trie(self, words: list[str]) -> list[int]:
        """``words`` are sorted, so that the words under a trie node are neighbours.
        The node of word i at depth d is new if no word before it shares the
        prefix; otherwise its score is read from the row that has it."""
        if not words:
            return []
        n, depth = len(words), max(map(len, words)) + 1
        chars = np.array([WORD_START + w for w in words], f"<U{depth}").view(np.uint32).reshape(n, depth)
        differs = np.ones((n, depth), bool)
        differs[1:] = np.logical_or.accumulate(chars[1:] != chars[:-1], axis=1)
        score, pieces = np.zeros((n, depth + 1)), np.zeros((n, depth + 1), np.int32)
        prefix = np.zeros((n, depth + 1), np.uint64)
        for d in range(depth):
            prefix[:, d + 1] = prefix[:, d] * _BASE + chars[:, d]
            rows = np.flatnonzero(differs[:, d] & (chars[:, d] != 0))
            c = chars[rows, d]
            size = 1 + (c > 0x7F).astype(int) + (c > 0x7FF) + (c > 0xFFFF)
            best, parts = score[rows, d] + size * self.rarest, pieces[rows, d] + size
            for length in range(1, min(d + 1, self.longest) + 1):
                start = d + 1 - length
                key = prefix[rows, d + 1] - prefix[rows, start] * self.powers[length]
                total = score[rows, start] + self.index.find(key.view(np.int64))
                better = total > best
                best = np.where(better, total, best)
                parts = np.where(better, pieces[rows, start] + 1, parts)
            holder = np.zeros(n, np.int64)
            holder[differs[:, d]] = np.flatnonzero(differs[:, d])
            holder = np.maximum.accumulate(holder)
            score[rows, d + 1], pieces[rows, d + 1] = best, parts
            score[:, d + 1], pieces[:, d + 1] = score[holder, d + 1], pieces[holder, d + 1]
        return pieces[np.arange(n), np.fromiter(map(len, words), int, n) + 1].tolist()

    def _count_alone(self, word: str) -> int:
        text = WORD_START + word
        score, pieces = [0.0], [0]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode("utf-8", "replace"))
            best, parts = score[-1] + size * self.rarest, pieces[-1] + size
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                total = score[start] + self.scores.get(text[start:end], -np.inf)
                if total > best:
                    best, parts = total, pieces[start] + 1
            score.append(best)
            pieces.append(parts)
        return pieces[-1]


@lru_cache(maxsize=1)
def counter(model: bytes) -> UnigramCounter:
    """One counter, with the words it knows, per worker and vocabulary."""
    return UnigramCounter(model)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of every whole text.  Input: doc_id, text.  Output:
    doc_id, n_words (parted by white space), n_tokens.

    ``vocabulary`` is the path of a sentencepiece model.  Null and empty texts
    have none; repeated rows stay repeated; other columns are ignored.
    """
    with open(vocabulary, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            counts = counter(model.value).count(texts)
            columns = [pa.array(c, pa.int64()) for c in (ids, [len(t.split()) for t in texts], counts)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
