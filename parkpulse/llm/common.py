"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.session import configure

BROADCAST_BYTES = 32 << 20
"""Largest estimated size of a table that ``attach`` sends to every executor."""


def prepare(spark: SparkSession) -> None:
    """Set up the session: whole texts travel to Python a thousand at a time, as
    ten thousand long ones would take too much memory."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of ``folder``, with the session set up for the operators."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def attach(large: DataFrame, small: DataFrame, key: str | list[str], how: str, row_bytes: int) -> DataFrame:
    """Join a usually small (already staged) table to rows that carry whole texts.

    The small side is broadcast only if its counted rows stay within
    ``BROADCAST_BYTES``; beyond that both sides are shuffled.
    """
    if small.count() * row_bytes <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return large.join(small, key, how)


def text_slices(batches: Iterator[pa.RecordBatch], chars: int = 1 << 20) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null: empty) from batches of (id, text), about ``chars``
    characters at a time, so that memory follows the longest text and not the
    number of rows in a batch."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, value in zip(batch.column(0), batch.column(1), strict=True):
            text = value.as_py() or ""
            ids.append(doc.as_py())
            texts.append(text)
            size += len(text) + 100
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of neighbouring rows that agree in the first ``keys`` columns.

    For partitions sorted by these columns, this gives one whole group after
    another without a call for each.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray, group: np.ndarray) -> tuple[list[int], list[int]]:
    """As few of the marked pairs as unite the same groups.

    ``linked`` marks pairs of the positions ``left`` (rows) and ``right``
    (columns).  ``group`` holds the group of each position and is updated.
    """
    a: list[int] = []
    b: list[int] = []
    for row in np.flatnonzero(linked.any(1)):
        own, met = left[row], right[linked[row]]
        met = met[group[met] != group[own]]
        if len(met):
            others, first = np.unique(group[met], return_index=True)
            a += [int(own)] * len(first)
            b += met[first].tolist()
            group[np.isin(group, others)] = group[own]
    return a, b
