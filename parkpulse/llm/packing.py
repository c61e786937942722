"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are dealt to groups, and each group packs its own by best-fit
decreasing.  Dual feasible functions give a lower bound on the sequences that
the group's lengths need.  A group that meets its bound is certified and done.
A group with gaps gives up the documents of its emptiest sequences; these
exchange places across fewer groups and are packed again, until one group is
left.  Only ids and lengths are moved, never texts or tokens.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.bpe import encoder, vocabulary
from parkpulse.llm.common import read_table, text_slices
from parkpulse.session import staged

GROUP_PIECES = 40_000
"""Pieces that one group packs on average."""

END_OF_DOCUMENT = 1

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Tokenize every whole text, close it with ``END_OF_DOCUMENT`` and cut it
    into pieces of at most ``capacity`` tokens.

    Input: doc_id, text (null: empty, which gives one piece of one token).
    Output: doc_id, piece, start, length, ids_crc32.
    """
    spec = vocabulary(docs.sparkSession, tokenizer)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            rows = [
                (doc, at // capacity, at, min(capacity, len(tokens) // 4 - at), zlib.crc32(tokens[4 * at : 4 * (at + capacity)]))
                for doc, tokens in zip(ids, (t + end for t in encoder(spec.value).encode(texts)), strict=True)
                for at in range(0, len(tokens) // 4, capacity)
            ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def sequences_needed(lengths: np.ndarray, capacity: int) -> float:
    """A lower bound, before rounding up, on the sequences that any packing of
    ``lengths`` (each 1 to ``capacity``) uses: the largest total under several
    dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.cumsum(count * np.arange(capacity + 1))
    upto = np.cumsum(count)
    # Lengths over capacity - k fill a sequence, those under k count nothing.
    k = np.arange(1, capacity // 2 + 1)
    best = ((upto[-1] - upto[capacity - k]) + (total[capacity - k] - total[k - 1]) / capacity).max(initial=0)
    x = np.arange(capacity + 1)
    for m in range(1, 21):  # lengths rounded to steps of 1/m, whole multiples of 1/(m+1) kept
        whole = (m + 1) * x % capacity == 0
        best = max(best, float((count * np.where(whole, x / capacity, (m + 1) * x // capacity / m)).sum()))
    return max(float(best), total[-1] / capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each length, and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room
    rooms = 0  # bit r is set while a sequence with room r exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            s = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            s, room = len(left), capacity
            left.append(capacity)
        sequence[i], offset[i], left[s] = s, capacity - room, room - size
        if room > size:
            open_at[room - size].append(s)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(left, np.int64)


def _packer(capacity: int, turn: int, last: bool):
    """Packs one group; marks the pieces of sequences that are given up."""

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        excess = len(room) - sequences_needed(lengths, capacity)
        given_up = np.zeros(len(room), bool)
        if not last and excess > 1e-6:
            given_up[np.argsort(-room, kind="stable")[: math.ceil(2 * excess) + 1]] = True
        first = (turn << 56) + (int(rows["part"].iloc[0]) << 32)
        return rows.drop(columns="part").assign(sequence_id=first + sequence, offset=offset, again=given_up[sequence])

    return pack_group


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Input: the columns of ``token_pieces``, staged.  Output: these and
    sequence_id and offset; offsets have no gaps from 0.  Repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    """
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    done, turn, left = None, 0, pieces
    while True:
        last = groups == 1
        dealt = left.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        packed = staged(
            dealt.groupBy("part").applyInPandas(
                _packer(capacity, turn, last), f"{PIECES}, sequence_id long, offset long, again boolean"),
            "packing")
        kept = packed.where(~F.col("again")).drop("again")
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done
        left = packed.where("again").drop("again", "sequence_id", "offset")
        groups, turn = max(1, groups // 16), turn + 1


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Tokenize and pack documents; see ``token_pieces`` and ``pack``."""
    return pack(staged(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(read_table(spark, folder, "documents"), tokenizer)
