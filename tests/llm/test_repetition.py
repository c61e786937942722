import hashlib

import numpy as np

from parkpulse.llm import repetition


def _brute_force(words):
    """All runs, by trying every period from the smallest."""
    words, found, taken = np.array(words), [], []
    for period in range(1, len(words) // 3 + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + period).tolist(), strict=True):
            if end - start >= 3 * period and not any(period % p == 0 and s <= start and end <= e for s, e, p in taken):
                taken.append((start, end, period))
                if end - start >= 24:
                    found.append((start, end, period))
    return sorted(found)


def _texts():
    """Random words with periodic parts, some inside the period of others."""
    draw = np.random.RandomState(3)
    for turn in range(400):
        letters = draw.randint(2, 30)
        text = draw.randint(0, letters, draw.randint(0, 80)).tolist()
        for _ in range(draw.randint(0, 4)):
            unit = draw.randint(0, letters, draw.randint(1, 120)).tolist()
            if turn % 3 == 0:
                small = draw.randint(0, letters, draw.randint(1, 6)).tolist()
                unit = unit + small * draw.randint(2, 30)
            text += (unit * 6)[: draw.randint(1, 5 * len(unit))]
            text += draw.randint(0, letters, draw.randint(0, 40)).tolist()
        yield text


def test_runs_equal_brute_force():
    seen = 0
    for words in _texts():
        expected = _brute_force(words)
        seen += len(expected)
        assert repetition.periodic_runs(np.array(words, np.int64), len(words)) == expected
    assert seen > 300


def test_texts_of_one_batch_do_not_touch(spark):
    texts = list(_texts())[:60] + [[7] * 40, [7] * 40, [7] * 23]
    rows = [(i, " ".join(f"w{w}" for w in words), "x") for i, words in enumerate(texts)]
    found = repetition.periodic_texts(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect()
    assert {r["doc_id"]: [(run["start"], run["start"] + run["length"], run["period"]) for run in r["runs"]] for r in found} == {
        i: _brute_force(words) for i, words in enumerate(texts)}


def test_report_and_odd_texts(spark):
    song = "start " + "la " * 30 + "\t" + "one two three four\n" * 8 + "end"
    rows = [(1, song), (1, song), (2, None), (3, ""), (4, " \t\n"), (5, "a b " * 24), (None, "word")]
    found = repetition.repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(by_id[1]) == (1, 2, 1, 30, 1, 30000, digest("1,30,1\n31,32,4\n"), digest("start la one two three four end"))
    for doc in (2, 3, 4):
        assert tuple(by_id[doc]) == (doc, 0, None, None, None, None, digest(""), digest(""))
    assert by_id[5]["n_runs"] == 1 and by_id[5]["collapsed_sha256"] == digest("a b")
    assert by_id[None]["n_runs"] == 0
    assert repetition.repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
