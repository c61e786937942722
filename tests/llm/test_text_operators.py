import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parkpulse.llm import bpe, langid, ngram_join, packing, pii, quality, token_counts

# Texts, addresses, numbers and keys below are made up for the tests.
ODD = ["", None, " ", "a", "\n\n x  y\t", "é" * 70, "ab" * 400, "don't WE'LL <|endoftext|>x", "日本語 ½ 12345", "same words here", "same words here"]
DOCS = "doc_id long, text string, score string, part int"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(ODD)], DOCS)


def test_encoding_equals_the_library_and_decodes_back(docs):
    library = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    rows = bpe.decode_ids(bpe.encode_texts(docs, _path("byte_bpe_50k.json")), _path("byte_bpe_50k.json")).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_lower_case_vocabulary_equals_the_library():
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    own = bpe.encoder(open(_path("word_bpe_49k.json"), encoding="utf-8").read())
    letters = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(letters.choice("aébC Σ'st\n.!9") for _ in range(40)) for _ in range(300)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize(("group", "above"), [(40_000, 1.0), (50, 1.02)])  # one group; many tiny ones that exchange documents
def test_packing_fills_sequences_without_gaps(spark, docs, monkeypatch, group, above):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    texts = [(i, "word " * (i * 37 % 90)) for i in range(400)]
    for rows in (docs, spark.createDataFrame(texts, "doc_id long, text string"), docs.where("false")):
        packed = packing.packed_sequences(rows, _path("word_bpe_49k.json"), capacity=64).toPandas()
        placed = packed.sort_values(["sequence_id", "offset"])
        filled = placed.groupby("sequence_id")["length"]
        assert (placed["offset"] == filled.cumsum() - placed["length"]).all() and filled.sum().max() in range(65) or packed.empty
        assert packed["doc_id"].nunique() == rows.count()
        bound = packing.sequences_needed(packed["length"].to_numpy(np.int64), 64)
        assert packed["sequence_id"].nunique() <= np.ceil(above * bound) + 1


def test_bound_never_exceeds_a_packing():
    numbers = np.random.RandomState(1)
    for _ in range(50):
        lengths = numbers.randint(1, 101, 60)
        _, _, room = packing.best_fit_decreasing(lengths, 100)
        assert packing.sequences_needed(lengths, 100) <= len(room) + 1e-9
    assert packing.sequences_needed(np.full(10, 51), 100) == 10


def test_trie_counts_equal_all_segmentations():
    counter = token_counts.UnigramCounter(open(_path("piece_bpe_32k.model"), "rb").read())

    def best(text):
        if not text:
            return 0.0, 0
        found = [(best(text[:-1])[0] + len(text[-1].encode()) * counter.rarest, best(text[:-1])[1] + len(text[-1].encode()))]
        for cut in range(len(text)):
            if text[cut:] in counter.scores:
                score, n = best(text[:cut])
                found.append((score + counter.scores[text[cut:]], n + 1))
        return max(found, key=lambda f: f[0])

    words = ["the", "then", "thence", "a", "é", "qqé", "日本", "inging", "x" * 7]
    assert counter.count(words) == [best(token_counts.WORD_START + w)[1] for w in words]
    assert counter.count(["", "the then the", "x" * 500])[:2] == [0, sum(counter.count(["the", "then", "the"]))]


def test_token_counts_of_odd_rows(docs):
    rows = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, _path("piece_bpe_32k.model")).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[9] == rows[10] > 0 and len(rows) == len(ODD)


def _sentences(words, n, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(4, 40))) for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house with that thing there when shall".split(), "de": "das haus nicht durch und schön über zwei".split(),
             "fr": "les maison avec était même où chez une".split()}
    rows = [(t, lang) for i, lang in enumerate(words) for t in _sentences(words[lang], 60, i)] + [(None, "en"), ("x", None)]
    model = langid.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    for i, lang in enumerate(words):
        names, scores, _ = model.predict(_sentences(words[lang], 40, 100 + i))
        assert names == [lang] * 40 and min(scores) > 0.4
    found = spark.createDataFrame([(t,) for t in (None, "", "12 !?")], "text string").select(langid.language_of(F.col("text"), model).alias("f")).collect()
    assert [tuple(r["f"]) for r in found] == [("und", 0.0, True)] * 3
    empty = langid.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict(["words"]) == (["und"], [0.0], [True])


def test_codewords_are_apart():
    for n in (2, 3, 6, 9, 20):
        code = langid.codewords(n)
        apart = (code.shape[1] - code @ code.T) / 2
        assert apart[np.triu_indices(n, 1)].min() >= (1 if n == 2 else 2)


def test_quality_of_held_out_texts(spark):
    good = _sentences("some ordinary words make up a text of prose".split(), 200, 1)
    bad = [t.upper().replace(" ", " ### ") for t in _sentences("buy cheap things now and win".split(), 200, 2)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)] + [(9999, 1), (3, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scored = docs.unionByName(spark.createDataFrame([(-1, None), (-2, "")], docs.schema)).select("doc_id", quality.quality_of(F.col("text"), model).alias("p"))
    found = {r["doc_id"]: r["p"] for r in scored.collect()}
    assert all((found[i] >= 0.5) == (i < 200) for i in range(1, 400, 2)) and found[-1] == found[-2]
    assert 0 < quality.learn_quality(docs, labels.where("false")).predict(np.zeros((1, 16)))[0] < 1


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _base(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text) if valid(k, m.group())]


def test_personal_data_is_found_by_form_and_by_context(spark):
    draw, parts = random.Random(4), ["a", "b.", "@", "x-", "1", "2.", "45", "255.", "256.", "+1 ", "(5)", " ", "é", "4111 1111-1111 1111", "\n", ".."]
    texts = ["".join(draw.choice(parts) for _ in range(30)) for _ in range(500)] + [None, "", "1" * 30_000, "a" * 30_000 + "@"]
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    texts += [f'set token = "{k}" now' for k in keys] + ['set token = "5d190bd7c0']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i]["base"]] == _base(text or "")
    assert [tuple(s) for s in rows[len(texts) - 1]["spans"]] == [("secret", 13, 23)]
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert masked[504] == 'set token = "[SECRET]" now' and masked[500] is None
    assert pii.personal_data(docs.where("false")).count() == 0


def test_join_equals_comparing_all_pairs(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "one", "ONE", "a b c d", "A  b\nc d"]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.randrange(20, 120))]
        for _ in range(draw.randrange(1, 7)):
            copy = base[:]
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for cell in (2048, 3):  # in one cell, and dealt to several
        monkeypatch.setattr(ngram_join, "CELL", cell)
        monkeypatch.setattr(ngram_join, "PIVOTS", 1)
        rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_duplicates(docs).collect()}
        assert rows == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_texts_between_strangers_of_a_key_are_measured(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 2, raising=False)
    ends = [[0] * 4, [0x5555555555555555] * 4]  # made-up hashes that differ from each other and from the rest
    bits = [ends[0], [-1] * 4, [0x3333333333333333] * 4, [-1] * 4, [0x3333333333333333] * 4, ends[1]]
    distinct = spark.createDataFrame([(i, [7], b) for i, b in enumerate(bits)], "set_id long, bands array<long>, bits array<long>")
    assert {tuple(r) for r in ngram_join._bundles(distinct).collect()} == {(1, 1), (3, 1), (2, 2), (4, 2)}


def test_a_bundle_without_links_is_not_copied_to_every_cell(spark, monkeypatch):
    largest = []
    monkeypatch.setattr(ngram_join, "CELL", 40)
    monkeypatch.setattr(ngram_join, "PIVOTS", 1)
    template = " ".join(f"t{i}" for i in range(120))
    texts = [f"{template} " + " ".join(f"u{i // 2 if i in (70, 71) else i + 500}x{j}" for j in range(50)) + f" e{i}" for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    real = ngram_join._linked

    def watched(cells):
        largest.append(cells.groupBy(*[c for c in ("bundle", "part", "i", "j") if c in cells.columns]).count().agg({"count": "max"}).first()[0] or 0)
        return real(cells)

    monkeypatch.setattr(ngram_join, "_linked", watched)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_duplicates(docs).collect()}
    assert found == {i: 70 if i == 71 else i for i in range(240)} and max(largest) <= 4 * 40
