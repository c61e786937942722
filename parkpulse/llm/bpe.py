"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A word's parts stand in a contiguous array beside the ranks of its adjacent
pairs.  The lowest rank is found by a scan, the boundary it stands for is
deleted, and the two neighbouring ranks are looked up again, until no pair of
the word can be merged.  Numpy runs this for all new words of a slice of text
at once (one column per word).  Words longer than ``SHORT`` bytes would make
the repeated scans quadratic; a heap of ranks gives the same parts for them.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table, text_slices

SHORT = 48
CACHED_WORDS = 500_000
NO_PAIR = np.int32(1 << 24)

# Pre-token pattern that the byte-level vocabulary was built with.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


MIXED_SPACE = re.compile(r"[^\S \n]|[ \n][ \n]|[ \n]\Z")


class HashIndex:
    """Finds many 64-bit keys at once: open addressing over numpy arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing):
        self.bits = max(8, int(len(keys) * 8).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, missing, values.dtype)
        self.missing = missing
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            _, first = np.unique(slots[free], return_index=True)
            won = free[first]
            self.keys[slots[won]] = keys[won]
            self.values[slots[won]] = values[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.values[slots], self.missing)
        left = np.flatnonzero((held != keys) & (held != -1))
        while len(left):
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[left]]
            hit = held == keys[left]
            found[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (held != -1)]
        return found


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    visible Latin-1 characters for themselves, the rest from U+0100 upwards."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        vocab: dict[str, int] = model["vocab"]
        symbols, end = byte_symbols(), model.get("end_of_word_suffix") or ""
        self.word_ends = bool(end)
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.pairs = HashIndex(
            np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64),
            np.arange(len(merges), dtype=np.int32), NO_PAIR,
        )
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.pieces = {i: bytes(to_byte[c] for c in t.removesuffix(end)) + b" " * (end != "" and t.endswith(end))
                       for t, i in vocab.items() if t.strip("<|>") not in ("startoftext", "endoftext")}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.pieces |= {i: t.encode() for t, i in special.items()}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        if self.word_ends:
            pattern = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.words = regex.compile(pattern).findall
        else:
            self.words = regex.compile(BYTE_LEVEL_WORDS).findall
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  A special token's own string gives its id."""
        split = [self.split_special.split(t) if "<|" in t else [t] for t in texts]
        parts = iter(self._encode_plain([p for s in split for p in s[::2]]))
        out = []
        for s in split:
            ids = [next(parts)]
            for name in s[1::2]:
                ids += [self.special[name], next(parts)]
            out.append(ids[0] if len(ids) == 1 else b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Texts are cut at blanks and most chunks looked up, so that the
        pattern runs over new chunks only."""
        if self.word_ends:  # white space parts words and gives no ids
            cut = [_lower(t).replace("\n", " ").split(" ") for t in texts]
            return self._encode_chunks(cut, "")
        # A blank belongs to the word after it, unless white space meets white
        # space: only then does a chunk not show its own words.
        whole = [i for i, t in enumerate(texts) if t[:1] == " " or MIXED_SPACE.search(t)]
        cut = [t.split(" ") for t in texts]
        first = [c[0] for c in cut]
        for i in whole:
            first[i], cut[i] = texts[i], []
        heads = [self.words(t) for t in first]
        self._learn(set().union(*heads))
        heads = [b"".join(map(self.known.__getitem__, ws)) for ws in heads]
        return [a + b for a, b in zip(heads, self._encode_chunks([c[1:] for c in cut], " "), strict=True)]

    def _encode_chunks(self, cut: list[list[str]], lead: str) -> list[bytes]:
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        new = {c: [lead + c] if c.isalpha() else self.words(lead + c) for c in set().union(*cut).difference(self.chunks)}
        self._learn(set().union(*new.values()))
        known = self.known
        for c, ws in new.items():
            self.chunks[c] = known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws])
        return [b"".join(map(self.chunks.__getitem__, cs)) for cs in cut]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [(w, w.encode()) for w in words.difference(self.known)]
        new.sort(key=lambda x: len(x[1]))
        at = 0
        for width in (4, 8, 12, 16, 24, SHORT):
            upto = at
            while upto < len(new) and len(new[upto][1]) <= width:
                upto += 1
            if upto > at:
                ids = self._merge([b for _, b in new[at:upto]], width)
                self.known.update(zip((w for w, _ in new[at:upto]), ids, strict=True))
            at = upto
        for w, b in new[at:]:
            self.known[w] = self._merge_long(b)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.find(left.astype(np.int64) << 32 | right)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of 1 to ``width`` bytes; row j holds every word's part j."""
        n, of = len(words), np.arange(len(words))
        size = np.fromiter(map(len, words), np.int64, n)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width).T
        parts = self.inner[raw]
        parts[size - 1, of] = self.last[raw[size - 1, of]]
        row = np.arange(width, dtype=np.int32)[:, None]
        ranks = np.full((width, n), NO_PAIR, np.int32)
        ranks[:-1] = self._ranks(parts[:-1].ravel(), parts[1:].ravel()).reshape(width - 1, n)
        ranks[row >= size - 1] = NO_PAIR
        done, done_size = np.zeros((n, width), "<u4"), np.zeros(n, np.int64)
        while len(of):
            lowest = (ranks << 6 | row).min(0)
            ended = lowest >> 6 >= NO_PAIR
            if ended.any():
                done[of[ended]], done_size[of[ended]] = parts[:, ended].T, size[ended]
                on = ~ended
                parts, ranks, size, of, lowest = parts[:, on], ranks[:, on], size[on], of[on], lowest[on]
                if not len(of):
                    break
            at, col = lowest & 63, np.arange(len(of))
            parts[at, col] = self.merged[lowest >> 6]
            parts[:-1] = np.where(row[:-1] > at, parts[1:], parts[:-1])
            ranks[:-1] = np.where(row[:-1] >= at, ranks[1:], ranks[:-1])
            size -= 1
            has = np.flatnonzero(at > 0)
            ranks[at[has] - 1, has] = self._ranks(parts[at[has] - 1, has], parts[at[has], has])
            has = np.flatnonzero(at < size - 1)
            ranks[at[has], has] = self._ranks(parts[at[has], has], parts[at[has] + 1, has])
        flat, step = done.tobytes(), 4 * width
        return [flat[i * step : i * step + 4 * k] for i, k in enumerate(done_size.tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        raw = np.frombuffer(word, np.uint8)
        first = self.inner[raw]
        first[-1] = self.last[raw[-1]]
        parts, n = first.tolist(), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(self._ranks(first[:-1], first[1:]).tolist()) if r < NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r = int(self._ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if r < NO_PAIR:
                        heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()


def _lower(text: str) -> str:
    """Composed (NFC) and lower-cased character by character."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder, with its cache of words, per worker and vocabulary."""
    return Encoder(spec)


def vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file (a few MB), read once and sent to executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text.  Input: doc_id, text.  Output: doc_id,
    token_ids (binary, little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a byte-level vocabulary in the ``tokenizers``
    format.  A null or empty text gives no ids.  Repeated rows stay repeated,
    other columns are ignored, an empty table gives an empty result.
    """
    spec = vocabulary(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(encoder(spec.value).encode(texts), pa.binary())],
                                  ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, token_ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Turn ids back into text.  Input: doc_id, token_ids as ``encode_texts``
    gives them (null: no ids).  Output: doc_id, token_ids, text; bytes that are
    not UTF-8 become U+FFFD."""
    spec = vocabulary(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [encoder(spec.value).decode(x.as_py() or b"") for x in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, text string")


def document_token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; report the number of ids and digests
    of the ids and of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
