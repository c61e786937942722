"""Stretches of a text in which words repeat periodically.

Candidates come from string synchronising sets.  For a context length that
doubles from pass to pass, a position is chosen if the hash of its context is the
smallest around; equal texts choose equal positions.  Where the context of a
chosen position comes back at the next distance in reach, that distance is
proposed as a period, and the words themselves tell how far it holds.  Contexts
that are highly periodic themselves never count as the smallest, since they
would choose every position; the periods there are those of shorter contexts,
found before, and the shortest periods of all are found by comparing words
directly.

Why no run is missed: take contexts of t words and a run of smallest period q,
2t <= q < 4t, that is at least 3q long.  A stretch without a chosen position has
a period of at most t/3, so one lies less than q - t words into the run (or less
than t).  The 3t or 4t words from there (at least q) come back q words later,
still within the run, and not sooner, as the run would have a smaller period.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.llm.common import prepare, text_slices

WORD = re.compile(r"[^ \t-\r]+")
SHORTEST = 24
"""Words in the shortest run that counts."""
TURNS = 3
"""Times that a period must fit into a run; the argument above needs 3."""
SMALL = 8
"""Periods below this are found by comparing words directly."""
NEVER = np.uint64(2**64 - 1)

FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Whole numbers to well mixed hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of contexts made of two neighbouring parts."""
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common start."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        upto = min(at + step, end)
        differ = a[at:upto] != b[at:upto]
        if differ.any():
            return at + int(differ.argmax())
        at, step = upto, 2 * step
    return end


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of stretches with a period below ``SMALL``, those
    included that are too short for a run but can fill a context."""
    found, taken = [], set()
    for period in range(1, min(SMALL, len(words))):
        least = min(SHORTEST, 1 << (3 * period - 1).bit_length())
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + period
        for start, end in zip(*(e[ends - starts >= least].tolist() for e in (starts, ends)), strict=True):
            if (start, end) not in taken:  # otherwise a smaller period holds there
                taken.add((start, end))
                found.append((start, end, period))
    return found


def _chosen(contexts: np.ndarray, size: int, periodic: list[tuple[int, int, int]]) -> np.ndarray:
    """The synchronising set for contexts of ``size`` words, given by their hashes."""
    order = np.minimum(contexts, NEVER - np.uint64(1))
    for start, end, period in periodic:
        if 3 * period <= size <= end - start:
            order[start : end - size + 1] = NEVER
    least, width = order, 1
    while width < size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    ends = (least == order[: len(least)]) | (least == order[size : size + len(least)])
    return np.flatnonzero(ends & (least != NEVER))


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run: a stretch with this smallest period that
    no neighbouring word continues, at least ``SHORTEST`` words and ``TURNS``
    periods long.  ``longest`` bounds the length of a run."""
    found = _small_periods(words)
    size, contexts = 1, _mixed(words.astype(np.uint64))
    while 2 * size * TURNS <= longest:
        double = _joined(contexts[:-size], contexts[size:])
        if 2 * size >= SMALL:
            at = _chosen(contexts, size, found)
            proposals = []
            for part, low, high in ((contexts, 2 * size, 3 * size), (double, 3 * size, 4 * size)):
                inside = at[at < len(part) - 2 * size]
                whole = _joined(double[inside], part[inside + 2 * size])
                order = np.argsort(whole, kind="stable")
                gap = np.diff(inside[order])
                again = np.flatnonzero((whole[order[1:]] == whole[order[:-1]]) & (gap >= low) & (gap < high))
                proposals += zip(gap[again].tolist(), inside[order[again]].tolist(), strict=True)
            last, covered = 0, 0
            for period, place in sorted(proposals):
                if period == last and place < covered:
                    continue
                start = place - _agreeing(words[:place][::-1], words[: place + period][::-1])
                covered = place + _agreeing(words[place:], words[place + period :])
                last = period
                if covered + period - start >= max(SHORTEST, TURNS * period):
                    found.append((start, covered + period, period))
        size, contexts = 2 * size, double
    return sorted((s, e, p) for s, e, p in found if e - s >= max(SHORTEST, TURNS * p))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of many texts at once: words of different texts are never equal."""
    for ids, texts in text_slices(batches):
        split = [WORD.findall(text) for text in texts]
        sizes = np.array([len(words) for words in split])
        first = np.append(0, np.cumsum(sizes))
        known: dict[str, int] = {}
        numbers = np.fromiter((known.setdefault(word, len(known)) for words in split for word in words), np.int64, first[-1])
        numbers += np.repeat(np.arange(len(split)) << 32, sizes)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
        for start, end, period in periodic_runs(numbers, int(sizes.max())):
            doc = int(np.searchsorted(first, start, "right")) - 1
            runs[doc].append((start - int(first[doc]), end - start, period))
        collapsed = []
        for words, own in zip(split, runs, strict=True):
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            collapsed.append(" ".join(words))
        each = [dict(zip(("start", "length", "period"), run, strict=True)) for own in runs for run in own]
        ends = np.append(0, np.cumsum([len(own) for own in runs]))
        structs = pa.array(each, pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.record_batch(
            [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs), pa.array(collapsed, pa.string())],
            ["doc_id", "runs", "collapsed"])


def periodic_texts(docs: DataFrame) -> DataFrame:
    """Find periodic runs of words in every text.

    Input: doc_id, text (other columns are ignored).  Output: a row for each input
    row: doc_id, runs (start and length in words, numbered from 0, and the smallest
    period; by start, then period) and collapsed (the words joined by one space,
    without those after a run's first period).  Words are parted by spaces and the
    control characters from tab to carriage return.  Null and empty texts have no
    runs and an empty collapsed text.
    """
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_find, FOUND)


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many runs each text has, the one with most turns, and digests of all
    runs and of the collapsed text.  Input as for ``periodic_texts``."""

    def before(a, b):
        """Most turns first, compared as exact fractions; then the first."""
        turns = b["length"] * a["period"] - a["length"] * b["period"]
        place = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(turns != 0, turns).otherwise(place)).cast("int")

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    top = F.col("top")
    return periodic_texts(docs).withColumn("top", F.get(F.array_sort("runs", before), F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"), top["period"].alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
