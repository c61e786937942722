"""Near-duplicate texts: a Jaccard join of word n-gram sets in prefix trees.

Texts with the same set are joined first and go on as one.  Min-hash bands then
gather texts that may be similar into bundles, so that only these ship their
sets.  Within a bundle the sets stand in one common order, most frequent n-grams
first, and share the nodes of a prefix tree.  A set is compared by walking the
tree: a node's overlap counts for all sets below it, and a subtree is left as
soon as its remaining lengths cannot reach the threshold, or all of it is
already linked with the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import attach, read_table, sorted_groups, spanning_links, text_slices
from parkpulse.operators.components import connected_components
from parkpulse.session import staged

WORDS = 5
PERCENT = 75
"""Two sets link if they share at least this percentage of their union."""

BANDS, ROWS = 32, 4
"""Two sets at the threshold miss all 32 bands of 4 hashes once in 190,000 times."""
ALIKE = 84
"""Of 128 two-bit hashes, two sets at the threshold agree in 104 on average;
fewer than 84 are four and a half standard deviations away."""
BLOCK = 4096
"""Texts that share a band key and are compared with as many others in one step."""

SHARP_ALIKE = 376
"""The same for 512 hashes: 416 on average.  Two sets that share half of their
union agree in 320, five standard deviations below."""

KNOWN_WORDS = 200_000
"""Word hashes that a task remembers before it starts anew."""

CELL = 2048
PIVOTS = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _factors(seed: int, n: int) -> np.ndarray:
    return np.random.RandomState(seed).randint(1, 2**62, n).astype(np.uint64) * np.uint64(2) + np.uint64(1)


_FACTORS, _SHARP_FACTORS = _factors(3, BANDS * ROWS), _factors(5, 512)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def ngram_set(text: str, known: _WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of words: ASCII letters in lower
    case, parted by ASCII white space.  A shorter text is one n-gram."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(known) > KNOWN_WORDS:
        known.clear()
    hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    n = len(words) - size + 1
    grams = np.full(n, size, np.uint64)
    for i in range(size):
        grams = (grams ^ hashed[i : i + n]) * _MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _least(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of the set for each factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        np.minimum(least, (grams[at : at + 1024] * factors[:, None]).min(1), out=least)
    return least


def _two_bits(least: np.ndarray) -> list[int]:
    """Two bits of each hash: the words of all first bits, then those of all second bits."""
    return np.packbits([least >> np.uint64(at) & np.uint64(1) == 1 for at in (40, 41)]).view(np.int64).tolist()


def _signature(grams: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """Fingerprint, band keys and two-bit hashes."""
    least = _least(grams, _FACTORS)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        bands = (bands ^ row) * _MIX
        bands ^= bands >> np.uint64(31)
    return xxhash.xxh3_128_digest(grams.tobytes()), bands.view(np.int64).tolist(), _two_bits(least)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        at = 0
        for ids, texts in text_slices(iter([batch])):
            sizes, prints, bands, bits = [], [], [], []
            for text in texts:
                grams = ngram_set(text, known)
                sizes.append(len(grams))
                found = _signature(grams) if len(grams) else (None, None, None)
                for column, value in zip((prints, bands, bits), found, strict=True):
                    column.append(value)
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), batch.column(2).slice(at, len(ids)), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "print", "bands", "bits"])
            at += len(ids)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for ids, texts in text_slices(batches):
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([ngram_set(t, known).tobytes() for t in texts], pa.binary())], ["set_id", "grams"])


def _sharp_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, set_id, group, grams) with more hashes in place of the set."""
    for batch in batches:
        bits = [_two_bits(_least(np.frombuffer(g.as_py(), np.uint64), _SHARP_FACTORS)) for g in batch.column(3)]
        yield pa.record_batch([*batch.columns[:3], pa.array(bits, pa.list_(pa.int64()))], ["key", "set_id", "group", "bits"])


class _Node:
    __slots__ = ("part", "below", "ends", "fewest", "longest", "member")

    def __init__(self, part: np.ndarray, size: int, member: int, ends: list[int]):
        self.part, self.below, self.ends = part, {}, ends
        self.fewest = self.longest = size  # sizes of the sets in this subtree
        self.member: int | None = member  # any of its sets, while all are linked


class PrefixTree:
    """Joins sets one after another; ``group`` unites what is linked.
    ``parent`` holds an earlier set, or itself, that each is known to link with."""

    def __init__(self, parent: list[int]):
        self.parent, n = parent, len(parent)
        self.root = _Node(np.zeros(0, np.int64), 0, -1, [])
        self.root.fewest, self.root.member = 1 << 60, None
        self.sizes: list[int] = [0] * n

    def group(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, grams: np.ndarray, held: np.ndarray) -> None:
        """Link set ``i`` with what the tree holds; ``held`` marks its n-grams."""
        size, stack = len(grams), [(self.root, 0, 0)]
        while stack:
            node, depth, shared = stack.pop()
            if node.member is not None and self.group(node.member) == self.group(i):
                continue
            depth += len(node.part)
            if len(node.part):
                shared += int(np.count_nonzero(held[node.part]))
                left = min(node.longest - depth, size - int(grams.searchsorted(node.part[-1], "right")))
                if (100 + PERCENT) * (shared + left) < PERCENT * (size + node.fewest):
                    continue
            for other in node.ends:
                if (100 + PERCENT) * shared >= PERCENT * (size + self.sizes[other]):
                    self.parent[self.group(i)] = self.group(other)
            stack += [(child, depth, shared) for child in node.below.values()]

    def add(self, i: int, grams: np.ndarray) -> None:
        size, at, node = len(grams), 0, self.root
        self.sizes[i] = size
        while True:
            node.fewest, node.longest = min(node.fewest, size), max(node.longest, size)
            if node.member is not None and self.group(node.member) != self.group(i):
                node.member = None
            if at == size:
                node.ends.append(i)
                return
            child = node.below.get(int(grams[at]))
            if child is None:
                node.below[int(grams[at])] = _Node(grams[at:], size, i, [i])
                return
            n = min(len(child.part), size - at)
            differs = child.part[:n] != grams[at : at + n]
            same = int(differs.argmax()) if differs.any() else n
            if same < len(child.part):  # part the node where the sets part
                upper = _Node(child.part[:same], child.fewest, child.member, [])
                upper.longest, upper.member = child.longest, child.member
                child.part = child.part[same:]
                upper.below[int(child.part[0])] = child
                node.below[int(grams[at])] = child = upper
            node, at = child, at + same


HELD, ASKS, BOTH = 0, 1, 2
"""Sets that are held are compared only with those that ask."""


def link_sets(sets: list[np.ndarray], role: np.ndarray, known: np.ndarray) -> list[int]:
    """For each set, the position of a set that stands for all linked with it.
    Sets with the same value in ``known`` are linked already."""
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(values))
    ordered = [np.sort(s) for s in np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])]
    _, first, group = np.unique(known, return_index=True, return_inverse=True)
    tree, held = PrefixTree(first[group].tolist()), np.zeros(len(values), bool)
    for i in np.argsort(role, kind="stable").tolist():
        grams = ordered[i]
        if role[i] != HELD:
            held[grams] = True
            tree.join(i, grams, held)
            held[grams] = False
        if role[i] != ASKS:
            tree.add(i, grams)
    return [tree.group(i) for i in range(len(sets))]


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cell in sorted_groups(batches, 3):
        ids = cell["set_id"].to_numpy()
        to = link_sets([np.frombuffer(g.as_py(), np.uint64) for g in cell["grams"]], cell["role"].to_numpy(), cell["group"].to_numpy())
        yield pa.record_batch([pa.array(ids), pa.array(ids[to])], ["a", "b"])


def _linked(cells: DataFrame) -> DataFrame:
    return cells.select("bundle", "i", "j", "role", "group", "set_id", "grams").repartition("bundle", "i", "j").sortWithinPartitions(
        "bundle", "i", "j").mapInArrow(_link_cells, "a long, b long").where("a != b")


def _alike(a: Column, b: Column) -> Column:
    differ = [F.bit_count(a[k].bitwiseXOR(b[k]).bitwiseOR(a[k + 2].bitwiseXOR(b[k + 2]))) for k in (0, 1)]
    return 128 - differ[0] - differ[1] >= ALIKE


def _meet(fewest: int):
    """Links between the groups of a cell, by hashes that agree in ``fewest`` places."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for cell in sorted_groups(batches, 3):
            group = np.unique(cell["group"].to_numpy(), return_inverse=True)[1]
            if not group.any():
                continue
            ids, part = cell["set_id"].to_numpy(), cell["part"].to_numpy()
            left, right = (np.flatnonzero(part == cell[side][0].as_py()) for side in ("i", "j"))
            first, second = np.split(pc.list_flatten(cell["bits"]).to_numpy().reshape(len(ids), -1), 2, axis=1)
            places = 64 * first.shape[1]
            for at in range(0, len(left), 256):
                rows = left[at : at + 256]
                differ = np.zeros((len(rows), len(right)), np.int16)
                for x, y in zip(first.T, second.T, strict=True):
                    differ += np.bitwise_count(((x[rows, None] ^ x[right]) | (y[rows, None] ^ y[right])).view(np.uint64))
                for ends, found in zip((a, b), spanning_links(places - differ >= fewest, rows, right, group), strict=True):
                    ends += ids[found].tolist() if found else []
            if len(a) > 10_000:
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return meet


def _alike_across(rows: DataFrame, fewest: int) -> DataFrame:
    """Links (a, b) that unite all groups of a key between which two texts look
    alike.  Input: key, n (its number of texts), set_id, group, bits.  The texts
    of a key are dealt to blocks, and every block meets every other."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    met = rows.select(
        "key", F.pmod(F.xxhash64("set_id"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
        "set_id", "group", "bits")
    cells = met.select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "set_id", "group", "bits")
    return cells.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_meet(fewest), "a long, b long")


def _bundles(distinct: DataFrame) -> DataFrame:
    """Texts that may link: node, component.  In every band, each text is
    measured against the first and the last text that share its key.  Where this
    leaves several groups with one key, all their texts are measured."""
    # Most keys belong to one text alone.  Ids find the others; only their rows carry hashes.
    keys = distinct.select("set_id", F.explode("bands").alias("key"))
    met_keys = staged(keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high").select("key"), "shared-keys")
    keyed = staged(keys.join(met_keys, "key").join(distinct.select("set_id", "bits"), "set_id"), "shared-hashes")
    row = F.struct("set_id", "bits")
    ends = staged(keyed.groupBy("key").agg(F.min(row).alias("first"), F.max(row).alias("last"), F.count("*").alias("n")), "ends")
    met = keyed.join(ends, "key").select("set_id", "bits", F.explode(F.array("first", "last")).alias("other"))
    groups = connected_components(met.where(_alike(F.col("bits"), F.col("other.bits"))).select("set_id", F.col("other.set_id").alias("other")))

    grouped = keyed.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "bits", F.coalesce("component", "set_id").alias("group"), "key")
    shared = grouped.join(ends.where("n > 2").select("key", "n"), "key")
    several = staged(shared.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key"), "open-keys")
    more = _alike_across(shared.join(several, "key"), ALIKE)
    return connected_components(groups.unionByName(more.select(F.col("a").alias("node"), F.col("b").alias("component"))))


def _linked_across(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Links between the groups that ``links`` leaves in bundles of several parts.

    More hashes first part such a bundle into those whose texts are near the
    threshold.  In each of these, the texts outside its largest group are dealt
    to blocks, which meet each other and the blocks of the largest group.
    """
    groups = connected_components(links)
    grouped = sets.where("parts > 1").join(groups, F.col("set_id") == F.col("node"), "left").select(
        F.col("bundle").alias("key"), "set_id", F.coalesce("component", "set_id").alias("group"), "grams")
    hashed = staged(grouped.mapInArrow(_sharp_hashes, "key long, set_id long, group long, bits array<long>"), "sharp-hashes")
    near = _alike_across(hashed.join(hashed.groupBy("key").agg(F.count("*").alias("n")), "key"), SHARP_ALIKE)
    bundles = connected_components(near.unionByName(hashed.select(F.col("set_id").alias("a"), F.col("group").alias("b"))))
    placed = staged(hashed.join(bundles, F.col("set_id") == F.col("node")).select("set_id", "group", F.col("component").alias("bundle")), "near")

    sizes = placed.groupBy("bundle", "group").count().groupBy("bundle").agg(
        F.max_by("group", "count").alias("main"), F.max("count").alias("inside"), F.sum("count").alias("n")).where("inside < n")
    # Blocks of the largest group are numbered after the others.
    strays, mains = (F.ceil(n / CELL).cast("int") for n in (F.col("n") - F.col("inside"), F.col("inside")))
    stray, turn = F.col("group") != F.col("main"), F.xxhash64("set_id")
    dealt = placed.join(sizes, "bundle").select(
        "bundle", "set_id", "group", stray.alias("stray"), strays.alias("strays"),
        F.when(stray, F.pmod(turn, strays)).otherwise(strays + F.pmod(turn, mains)).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.when(stray, strays + mains).otherwise(strays) - 1)).alias("other"))
    asks = F.col("stray") & ((F.col("other") < F.col("own")) | (F.col("other") >= F.col("strays")))
    role = F.when(F.col("own") == F.col("other"), BOTH).when(asks, ASKS).otherwise(HELD)
    cells = dealt.select("bundle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), role.alias("role"), "group", "set_id")
    return _linked(cells.join(sets.select("set_id", "grams"), "set_id"))


def text_key() -> tuple[Column, Column]:
    """What tells a row of documents: its doc_id (null: -1) and the hash of its text."""
    return (F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("owner"),
            F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash"))


def ngram_duplicates(docs: DataFrame) -> DataFrame:
    """Group the texts whose sets of five-word n-grams have a Jaccard similarity
    of 0.75 or more, directly or through others.

    Input: doc_id, text.  Output: a row for each input row: doc_id, n_shingles,
    component_id (smallest doc_id of its group), text_hash, and kept, which marks
    one doc_id and text of each group.  Null texts and texts without words have an
    empty set and are alone.  Texts that share a doc_id are grouped each for
    itself, and so are texts without one.  Other columns are ignored.
    """
    owner, text_hash = text_key()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash, owner)
    signed = staged(docs.select("doc_id", "text", "text_hash").mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, print binary, bands array<long>, bits array<long>"), "signatures")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = staged(
        signed.where("print is not null").groupBy("print").agg(least, F.any_value(F.struct("bands", "bits")).alias("hashes")).select(
            F.monotonically_increasing_id().alias("set_id"), "print", "first", "hashes.*"), "distinct")
    bundles = _bundles(distinct)
    sizes = bundles.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    firsts = distinct.select("set_id", F.coalesce("first.doc_id", F.lit(-1)).alias("owner"), "first.text_hash")
    members = staged(bundles.join(sizes, "component").select(
        F.col("node").alias("set_id"), F.col("component").alias("bundle"), "parts").join(firsts, "set_id"), "bundles")
    texts = attach(docs, members, ["owner", "text_hash"], "inner", 40)
    sets = staged(texts.select("set_id", "text").mapInArrow(_sets, "set_id long, grams binary").dropDuplicates(["set_id"]).join(
        members.select("set_id", "bundle", "parts"), "set_id"), "ngram-sets")

    # A bundle larger than a cell is dealt to several, which share some pivots.
    place = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    pivot = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts") * CELL) < PIVOTS
    cells = sets.withColumn("i", F.explode(F.when(pivot, every).otherwise(F.array(place)))).withColumns(
        {"j": F.col("i"), "role": F.lit(BOTH), "group": F.col("set_id")})
    links = staged(_linked(cells), "links")
    if not members.where("parts > 1").isEmpty():
        links = links.unionByName(_linked_across(sets, links))
    groups = staged(connected_components(links).join(distinct.select(F.col("set_id").alias("node"), "first"), "node"), "linked-sets")
    leasts = groups.groupBy("component").agg(F.min("first").alias("least"))
    named = distinct.select("print", "set_id", "first").join(
        groups.join(leasts, "component").select(F.col("node").alias("set_id"), "least"), "set_id", "left").select(
        "print", F.coalesce("least", "first").alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return signed.select("doc_id", "n_shingles", "text_hash", "print").join(named, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), "text_hash",
        (F.col("print").isNull() | is_first).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return ngram_duplicates(read_table(spark, folder, "documents"))
