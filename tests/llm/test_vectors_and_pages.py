import math

import numpy as np
import pyarrow as pa

from parkpulse.llm import embedding_dedup, html, neighbours

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 16, 1), (9004, [1.0] * 15 + [None], 1), (9005, [1.0] * 15 + [float("nan")], 1),
       (9006, [float("inf")] * 16, 1)]


def _vectors():
    draw = np.random.RandomState(2)
    centres = draw.standard_normal((150, 16))
    near = np.repeat(centres[:20], 6, 0) + 0.2 * draw.standard_normal((120, 16))
    rows = np.concatenate([centres, near, near[:5]]).astype(np.float32)  # the last five repeat others
    return rows, [(i, r.tolist(), 0) for i, r in enumerate(rows)]


def test_links_equal_comparing_all_pairs(spark):
    vectors, rows = _vectors()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(near))
    while (lower := np.where(near, group, len(near)).min(1)).tolist() != group.tolist():
        group = lower
    found = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows + ODD, VECTORS)).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(g), bool(g == i)) for i, g in enumerate(group)} | {r[0]: (0, r[0], True) for r in ODD}


def test_rounding_stays_within_its_bound():
    vectors = np.concatenate([_vectors()[0].astype(float), np.eye(16), 1e-9 * np.ones((1, 16))])
    codes, step, error = embedding_dedup.rounded(vectors)
    unit, near = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), codes * step[:, None].astype(float)
    doubt = np.outer(1 + error.astype(float), 1 + error.astype(float)) - 1
    assert (np.abs(unit @ unit.T - near @ near.T) <= doubt).all() and doubt.max() < 0.05


def test_a_window_keeps_both_links_of_a_bridge():
    angles = np.radians([0, 40, 20])  # the last is near both others, which are apart
    codes, step, error = embedding_dedup.rounded(np.column_stack([np.cos(angles), np.sin(angles)]))
    rows = pa.record_batch(
        [pa.array([2] * 3, pa.int32()), pa.array([0] * 3, pa.int32()), pa.array([0, 1, 2]), pa.array([10, 11, 12]),
         pa.array([c.tobytes() for c in codes]), pa.array(step), pa.array(error)],
        ["size", "turn", "bits", "vec_id", "code", "step", "error"])
    found = [pair for batch in embedding_dedup._window_links(0.9)(iter([rows])) for pair in batch.to_pylist()]
    assert {(*sorted((p["a"], p["b"])), p["sure"]) for p in found} == {(10, 12, True), (11, 12, True)}


def test_nearest_are_found(spark):
    vectors, rows = _vectors()
    table = spark.createDataFrame(rows + ODD, VECTORS)
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table, 10).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, rows_found in found.groupby("query_id"):
        own = scores[query].copy()
        own[query] = -np.inf
        best = np.lexsort((np.arange(len(own)), -own))[:10]
        hits += len(set(best) & set(rows_found["vec_id"]))
        assert rows_found.sort_values("rank")["score"].is_monotonic_decreasing and query not in set(rows_found["vec_id"])
        assert np.allclose(rows_found["score"], scores[query, rows_found["vec_id"]])
    assert hits >= 0.9 * 10 * found["query_id"].nunique()
    few = neighbours.nearest(table.where("vec_id = 0"), table.where("vec_id < 4"), 10)
    assert few.count() == 3 and neighbours.nearest(table.where("false"), table, 10).count() == 0


def test_repeated_rows(spark):
    rows = [(i, [1.0, i / 10], 0) for i in range(1, 8)] + [(1, [1.0, 0.1], 0)] * 2 + [(20, [1.0, 0.0], 0), (3, [-1.0, 0.0], 0), (9, None, 0), (9, None, 0)]
    table = spark.createDataFrame(rows, VECTORS)
    found = embedding_dedup.near_duplicates(table.where("vec_id != 3")).groupBy("vec_id").count().collect()
    assert dict(map(tuple, found)) == {1: 3, 2: 1, 4: 1, 5: 1, 6: 1, 7: 1, 20: 1, 9: 2}
    near = neighbours.nearest(table.where("vec_id = 20"), table, 5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in near] == [(i, i, 1.0) for i in range(1, 6)]


def test_pairs_are_found_among_vectors_that_lean_one_way(spark):
    draw, n, pairs = np.random.RandomState(4), 6000, 500
    rest = draw.standard_normal((n, 64))
    rest /= np.linalg.norm(rest, axis=1, keepdims=True)
    common = np.append(np.zeros(64), math.sqrt(0.7))
    vectors = np.column_stack([rest * math.sqrt(0.3), np.zeros(n)]) + common  # a mean cosine of 0.7
    side = draw.standard_normal((pairs, 64))
    side -= (side * rest[:pairs]).sum(1, keepdims=True) * rest[:pairs]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    seen = 1 - (1 - 0.905) / 0.3
    near = np.column_stack([(seen * rest[:pairs] + math.sqrt(1 - seen**2) * side) * math.sqrt(0.3), np.zeros(pairs)]) + common
    rows = [(i, r.tolist(), 0) for i, r in enumerate(np.concatenate([vectors, near]))]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    linked = {r["vec_id"] for r in found.where("vec_id != component_id").collect()}
    assert sum(n + i in linked for i in range(pairs)) >= 0.98 * pairs


def test_nearest_are_found_among_vectors_of_any_length():
    draw = np.random.RandomState(6)
    for spread in (0.0, 1.0):
        rows = draw.standard_normal((8000, 32)) * np.exp(spread * draw.standard_normal((8000, 1)))
        rows[0] *= 20
        ids, asked = np.arange(len(rows)), np.arange(0, len(rows), 80)
        hits = 0
        for query, (near, _) in zip(asked, neighbours.search_rows(rows, ids, rows[asked], asked, 20), strict=True):
            scores = rows @ rows[query]
            scores[query] = -np.inf
            hits += len(set(np.argsort(-scores)[:20]) & set(near))
        assert hits >= 0.95 * 20 * len(asked)


def test_article_text(spark):
    page = ('<html><head><title>T</title></head><body><nav><ul><li>menu</ul></nav><div class="ad">buy</div><article><h1>Head &amp;amp; &eacute;</h1>'
            "<p>one\n two<br>three<p><b>four<aside>side</aside><form><p>ask</form><div class='comments'><p>reply</div></article><footer>end</footer>")
    plain = [f"<div>Site of things</div><div>Story {i} is here</div><p>and goes on {i}</p><div>All rights kept</div>" for i in range(4)]
    rows = [(1, "https://a.example/x", page, 1), (2, None, None, 1), (3, "a.example", "", 1), (4, "http://a.example/x?b", page, 1)]
    rows += [(10 + i, f"http://b.example/story/{i}", p, 1) for i, p in enumerate(plain)]
    found = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, path int")).collect()}
    assert found[1] == found[4] == "Head &amp; é\none two three\nfour"
    assert found[2] == found[3] == ""
    assert [found[10 + i] for i in range(4)] == [f"Story {i} is here\nand goes on {i}" for i in range(4)]


def test_names_decide_as_a_whole():
    def text(page):
        return [t for _, t in html.blocks(page)]

    article = ("<article><header><h1>Title</h1></header><h2 id='related-work'>Related work</h2><section id=search-methods><p>We search</section>"
               "<section class='comment-list'><p>First!</section><div class='share'>Share</div><p title=it's>Its <b>end</b></article>")
    assert text(article) == ["Title", "Related work", "We search", "Its end"]
    assert text('<div class="page has-sidebar"><header>Site</header><div class="site-header">Name</div><div class="entry-header"><h1>Head</h1></div>'
                '<p>Body</p><div id="ad-slot-3">Buy</div><ul class="nav-links"><li>Home</ul></div>') == ["Head", "Body"]
    assert text("<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> hold</p>") == ["Let x=1 hold"]
    assert text('<p data-a="1 > 0" data-b=\'<\'>shown</p><br/><p>a < b and b > a</p>') == ["shown", "a < b and b > a"]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = np.random.RandomState(3)
    for _ in range(300):
        a, b = (draw.randint(0, 4, draw.randint(0, 9)).tolist() for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        shared, rest = html.shared_lines(a, b), iter(b)
        assert len(shared) == table[-1, -1] and all(a[i] in rest for i in sorted(shared))
