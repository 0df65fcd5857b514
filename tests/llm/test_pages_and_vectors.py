"""Page texts, archives and vector search, on made-up pages and vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riverbank.llm import html_wrappers, vector_search, warc

PAGES = "page_id long, url string, html string, text string, host string, digest int"


def page(k, extra="", body=None):
    # an invented page with everything that surrounds an article
    body = body or f"<h1>Title {k}</h1><p>First &amp; <b>bo</b>ld {k}.<p>Second<br>line {k}</p>{extra}"
    return (
        f"<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies</div><aside>Other news {k}</aside><article>{body}"
        f"<script>var t='</p>';</script><form><input>Write to us</form><section id=comments><p>Reader {k} says</p></section></article><footer>&copy; us</footer>"
    )


def test_main_text(spark):
    rows = [(k, "http://a.example/x", page(k, "<ul><li>x<li>y</ul>" * (k % 3)), None, None, 1) for k in range(12)]
    odd = [
        (20, None, None, None, None, None), (None, "http://b.example", "", None, None, None), (21, "?", "no markup  at\nall", None, None, None),
        (22, "http://c.example", "<p>unclosed <b", None, None, None), (23, "http://c.example", "<div>" * 3000 + "deep", None, None, None), rows[0],
        (24, "http://d.example", page(1, body="<p>x</p><h2>y</h2>" * 5000), None, None, None),
    ]
    found = html_wrappers.extract_main_text(spark.createDataFrame([*rows, *odd], PAGES)).collect()
    assert len(found) == len(rows) + len(odd)
    texts = {r.page_id: r.text for r in found}
    for k in range(12):
        assert texts[k] == f"Title {k} First & bold {k}. Second line {k}" + " x y" * (k % 3)
    assert (texts[20], texts[None], texts[21], texts[23]) == ("", "", "no markup at all", "deep")
    assert texts[24] == " ".join(["x y"] * 5000)
    assert all(r.n_chars == len(r.text) for r in found)
    assert html_wrappers.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_without_article_elements_template_text_is_left_out(spark):
    rows = [(k, "http://a.example/", f"<div>Our site</div><div id=top><p>News of day {k}</p></div>", None, None, None) for k in range(12)]
    found = html_wrappers.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted(r.text for r in found) == sorted(f"News of day {k}" for k in range(12))


def test_what_a_single_page_holds_is_no_template_text(spark):
    bodies = {k: f"<h1>Title {k}</h1><p>First {k}</p>" + ("<blockquote>Quoted</blockquote><p>After it</p>" if k == 5 else "") for k in range(12)}
    rows = [(k, "http://a.example/", page(k, body=body), None, None, None) for k, body in bodies.items()]
    texts = {r.page_id: r.text for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {k: f"Title {k} First {k}" + (" Quoted After it" if k == 5 else "") for k in range(12)}


@pytest.mark.parametrize("pages", [9, 12, 40])
@pytest.mark.parametrize("copies", [1, 19])
def test_what_all_articles_say_is_kept(spark, pages, copies):
    bodies = [f"<h1>Cake {k}</h1><p>Stir {k} eggs.</p><blockquote>Good</blockquote><p>Serves four people.</p>" for k in range(pages)]
    rows = [(k, "http://a.example/", page(k, body=body), None, None, None) for k, body in enumerate(bodies)] + [(0, "http://a.example/", page(0, body=bodies[0]), None, None, None)] * (copies - 1)
    found = html_wrappers.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted((r[0], f"Cake {r[0]} Stir {r[0]} eggs. Good Serves four people.") for r in rows)


@pytest.mark.parametrize("pages", [2, 9, 40])
def test_where_nothing_marks_the_article_it_is_where_pages_differ(pages):
    # an invented site whose elements and classes say nothing about their content
    def markup(k):
        quote = "<blockquote>Quoted</blockquote>" if k == 1 else ""
        return (
            "<div class=a><div class=b>Our site</div><ul><li>Home<li>News<li>About</ul><div class=c><div class=d><h2>Latest</h2></div>"
            f"<div class=e><h1>Day {k}</h1>{quote}<div><p>It rained {k} times.</p></div><p>More tomorrow.</p></div></div><div class=b>Call us</div></div>"
        )

    trees = [html_wrappers.parse(markup(k)) for k in range(pages)]
    wrapper = html_wrappers.as_parts(trees[0])
    for tree in trees[1:]:
        wrapper = html_wrappers.align(wrapper, html_wrappers.as_parts(tree))
    for k in range(pages):
        assert html_wrappers.main_text(markup(k), wrapper) == f"Day {k} " + "Quoted " * (k == 1) + f"It rained {k} times. More tomorrow."
    alone = html_wrappers.as_parts(trees[0])
    assert html_wrappers.main_text(markup(0), alone) == "Our site Home News About Latest Day 0 It rained 0 times. More tomorrow. Call us"


def test_an_article_is_found_at_any_depth():
    markup = "<div class=content>" * 300 + "<p>Links</p><article>News</article>"
    assert html_wrappers.main_text(markup, html_wrappers.as_parts(html_wrappers.parse(markup))) == "News"


@pytest.mark.parametrize(("markup", "text"), [
    ("<div class=content-sidebar-wrap><main><article><p>News</p></article></main><div class=sidebar><article>Teaser</article></div></div>", "News"),
    ("<div class=content-sidebar-wrap><main><p>News</p><div class=sidebar>Links</div></main></div>", "News"),
    ("<div class=has-sidebar><article><p>News</p></article></div><p>Imprint</p>", "News"),
    ("<main><h2>Blog</h2><div class=content-sidebar-wrap><article>News</article><div class=sidebar>Links</div></div></main>", "Blog News"),
    ("<main><p>News</p><div id=comments><article>Reader</article></div></main>", "News"),
    ("<div class=post>News</div><div id=comments><article>Reader</article></div>", "News"),
    ("<div class=no-sidebar><div class=entry-content>News</div><div class=sidebar>Links</div></div>", "News"),
    ("<form><div><article>News<form>Write to us</form></article></div></form>", "News"),
    ("<article><header class=entry-header><h1>Title</h1></header><p>News</p><div class=comments-header>Reader</div></article>", "Title News"),
    ("<header><div class=main-logo>Our site</div></header><div class=post>News</div>", "News"),
    ("<div class=site-header>Our site</div><header><h1>Title</h1></header><p>News</p>", "Title News"),
])
def test_articles_are_found_in_elements_named_after_their_surroundings(markup, text):
    assert html_wrappers.main_text(markup, html_wrappers.as_parts(html_wrappers.parse(markup))) == text


@pytest.mark.parametrize("depth", [10, 100, 3000])
def test_deep_elements_end_where_their_tags_do(depth):
    menu = "<nav><div><ul><li>Menu</ul></div></nav><div class=comments><div><p>Reader</p></div></div>"
    nested = "<div>" * depth + f"<p>Deep</p>{menu}<p>News</p>" + "</div>" * depth
    for markup in (f"<div><article>{nested}<p>After</p></article><p>Imprint</p></div>", "<div>" * depth + f"<article><p>Deep</p>{menu}<p>News</p><p>After</p></article>Imprint" + "</div>" * depth):
        assert html_wrappers.main_text(markup, html_wrappers.as_parts(html_wrappers.parse(markup))) == "Deep News After"


def test_many_marked_elements_in_each_other():
    markup = "<div class=content>" * 3000 + "News"
    parts = html_wrappers.as_parts(html_wrappers.parse(markup))
    assert html_wrappers.main_text(markup, html_wrappers.align(parts, parts)) == "News"


def test_wrapper_parts():
    wrapper = html_wrappers.align(*(html_wrappers.as_parts(html_wrappers.parse(p)) for p in ("<h1>a</h1><p>x</p><p>y</p>", "<h1>a</h1><hr><ul><li>1<li>2</ul><p>x</p>")))
    assert [p[:3] for p in wrapper] == [["h1", False, False], ["ul", True, False], ["p", False, True]]
    assert wrapper[0][3][0][3] is not None and wrapper[2][3][0][3] is None


def test_bundles_have_frames_and_an_index(monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    records = [(k, bytes([k]) * 700 * k) for k in range(20)]
    read = list(warc.read_bundle(warc.bundle(records)))
    assert [(number, data) for number, _, _, data in read] == records and len({frame for _, frame, _, _ in read}) > 10
    assert list(warc.read_bundle(warc.bundle([]))) == []


def test_archive_round_trip(spark, scratch):
    big = "é" * 600
    rows = [(1, "http://a/é\r\nx", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 90), (None, "u", big), (3, "u", "small")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/archive", "2024-05-01T00:00:00Z")
    found = warc.read_archive(spark, f"{scratch}/archive").collect()
    assert len(found) == len(rows)
    for r in found:
        payloads = [(html or "").encode() for page_id, _, html in rows if page_id == r.page_id]
        assert r.payload_bytes == len(payloads[0]) and r.payload_digest == hashlib.sha1(payloads[0]).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))
        assert r.payload is None if r.page_id == 1 else bytes(r.payload) == payloads[0]
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none", "2024-05-01T00:00:00Z")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def test_each_payload_of_a_repeated_page_id_is_stored(spark, scratch):
    a, b, c = ("a" * 1000, "b" * 1000, "c" * 1000)
    rows = [(1, "u", a), (1, "u", b), (1, "u", c), (2, "u", a), (3, "u", b)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive", "2024-05-01T00:00:00Z")
    found = warc.read_archive(spark, f"{scratch}/archive").collect()
    digest = {html: hashlib.sha1(html.encode()).hexdigest() for html in (a, b, c)}
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in found) == sorted(
        [(1, digest[a], 2), (1, digest[b], 3), (1, digest[c], 0), (2, digest[a], 0), (3, digest[b], 0)]
    )
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {a, b, c}


@pytest.mark.parametrize("shard", [8192, 300])
def test_exact_search(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.1, 3, (900, 1))
    vectors[100:160] = vectors[100]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [float("inf")] * 8), (1100, []), (None, [1.0] * 8), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert len(got) == 45
    for q, ids in got.items():
        scores = np.einsum("j,ij->i", vectors[q], vectors)
        assert ids == [k for k in np.lexsort((np.arange(900), -scores)).tolist() if k != q][:20]
    assert vector_search.nearest(table.limit(0), table, k=3).count() == 0


def test_relaxed_search_keeps_most_neighbours():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5000, 16))
    tree = vector_search.Tree(np.arange(5000), vectors)
    ids = np.arange(0, 5000, 50)
    exact, relaxed = (tree.search(ids, vectors[ids], 20, factor)[0] for factor in (1.0, 0.5))
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(exact, relaxed)]) >= 0.9


def test_all_vectors_of_a_repeated_id_are_candidates_and_huge_vectors_end_no_search(spark):
    rows = [(20, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [(r.rank, r.vec_id, r.score) for r in vector_search.nearest(table, table.where("vec_id = 20"), k=3).orderBy("rank").collect()]
    assert found == [(1, 1, 3.0), (2, 1, 2.0), (3, 2, 1.0)]
    huge = spark.range(1200).selectExpr("id AS vec_id", "array(double(id) * 1e158, 1D) AS embedding")
    best = vector_search.nearest(huge, spark.createDataFrame([(5000, [0.0, 2.0])], "vec_id long, embedding array<double>"), k=2)
    assert [(r.vec_id, r.score) for r in best.orderBy("rank").collect()] == [(0, 2.0), (1, 2.0)]
