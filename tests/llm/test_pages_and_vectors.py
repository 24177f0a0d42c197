"""Archives, main text and neighbours on made-up rows."""

from __future__ import annotations

import io
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import main_text, neighbours, warc


def test_archives_give_back_every_page_at_any_split(spark, scratch_dir):
    html = ["<p>one</p>", "<p>one</p>", None, "", "x" * 70000 + "é", "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    files = [r.path for r in warc.write(pages, f"file://{scratch_dir}/archives").collect()]
    for split in (97, 1 << 20):
        rows = {r.record_id: r for r in warc.read(spark, files, split).collect()}
        assert len(rows) == len(html)
        for i, h in enumerate(html):
            row, data = rows[f"<urn:page:{i}>"], (h or "").encode()
            assert (row.payload_bytes, row.payload_digest) == (len(data), warc.digest(data))
            first = [x or "" for x in html].index(h or "")
            assert row.refers_to == (None if first == i else f"<urn:page:{first}>")
            assert row.payload == (data if first == i else None)


def test_unseen_page_layouts_are_labelled_right():
    rng, right = np.random.default_rng(123), 0
    for _ in range(100):
        html, good = main_text.sample_page(rng)
        page = main_text.Page(html)
        right += main_text.decode(page.parents, main_text.train().score(main_text.features(page)))[1:].tolist() == good
    assert right >= 95


def test_an_archive_is_read_about_once():
    data = b"".join(warc.record(i, f"http://a.example/{i}", b"%d " % i * 300, None, "2024-01-01T00:00:00Z") for i in range(3000))
    source, asked = io.BytesIO(data), []

    class Counted:
        seek = source.seek

        def read(self, n):
            asked.append(n)
            return source.read(n)

    assert len([*warc.read_range(Counted(), len(data), 0, len(data))]) == 3000
    assert sum(asked) <= 1.1 * len(data)


# Made-up prose and the parts around it.
PROSE = "<p>" + "The river rose again in spring, and the town moved its market up the hill. " * 3 + "</p>"
ARTICLE = f"<article><h1>The river</h1>{PROSE * 3}</article>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="page has-sidebar">{ARTICLE}</div>',
        f'<div>{ARTICLE}<div id="disqus_thread"><p>Great read, thanks!</p><p>I agree with you.</p></div></div>',
        f'<div>{ARTICLE}<div class="kommentare"><p>Sehr schön, danke!</p></div></div>',
        f'<div class="gdpr"><p>We value your privacy. Accept all?</p></div>{ARTICLE}',
    ],
)
def test_ordinary_layouts_keep_the_article_alone(page):
    assert main_text.extract_texts([f"<html><body>{page}</body></html>"], main_text.train()) == [" ".join(re.sub("<[^>]+>", " ", ARTICLE).split())]


def test_main_text_leaves_out_the_rest(spark):
    # A made-up page with unclosed tags.
    page = """<body><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>First
      <b>part.<br><p>Second &lt;part&gt;.</p></article><div class="comments"><p>Nice text!</p></div><footer>(c)</footer>"""
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in main_text.extract(df).collect()} == {1: "A & B First part. Second <part>.", 2: "", 3: ""}


def test_icons_and_unclosed_buttons_hide_no_text():
    article = "<article><h1>A title</h1><p>First part of the text.</p><p>Second part.</p></article>"
    for before in ('<svg class="icon"/>', "<math/>", "<div><button>Menu</div>", "<div><svg><path/></div>", "<div><button><div>Menu</div>more</button></div>"):
        page = f"<body>{before}{article}"
        assert main_text.extract_texts([page], main_text.train()) == ["A title First part of the text. Second part."], before


def test_neighbours_match_brute_force_and_skip_bad_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((700, 16)).round(3)
    vectors[300:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0, None]), (704, []), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, F.expr("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 700, 50):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        hits += len({*np.lexsort((np.arange(700), -score))[:5].tolist()} & {*found[q]})
    assert found[0] == [300, 301, 302, 303, 304] and hits >= 0.9 * 5 * 14 and len(found) == 14


def test_searches_skip_parts_that_hold_nothing_near(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.standard_normal((40, 32)), 50, axis=0) + 0.05 * rng.standard_normal((2000, 32))
    # The same vector under many ids lies in one part and may not crowd out others.
    vectors[::3] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, part string")
    asked = F.expr("vec_id % 20 = 0")
    parts = neighbours.fit_parts(df, "vec_id", "embedding")
    index = neighbours.build_index(df, "vec_id", "embedding", parts, 6)
    near = neighbours.search(neighbours.pack_queries(neighbours.deal_rows(df.where(asked), "vec_id", "embedding", parts, None)), index, 5, 0.97)
    elsewhere = neighbours.open_parts(neighbours.worst_found(near, 5), neighbours.part_bounds(index), 0.97)
    visits = sum(len(r.ids) // 8 for r in elsewhere.collect())
    assert 2**parts.depth >= 16 and visits < 0.5 * 100 * (2**parts.depth - 1)
    found = {}
    for r in neighbours.nearest(df, asked).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 2000, 20):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        hits += len({*np.lexsort((np.arange(2000), -score))[:5].tolist()} & {*found[q]})
    assert len(found) == 100 and hits >= 0.9 * 5 * 100


def test_the_tree_of_parts_is_fitted_on_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 500)
    df = spark.range(20000, numPartitions=20).selectExpr("id vec_id", "array(sin(id), cos(3 * id)) embedding")
    assert 400 < neighbours.sample_rows(df, "vec_id", "embedding", 20000).count() < 600
    assert neighbours.sample_rows(df.limit(300), "vec_id", "embedding", 300).count() == 300
    assert neighbours.fit_parts(df, "vec_id", "embedding").depth == 3


def test_searches_of_empty_tables_and_single_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert neighbours.nearest(df, F.expr("vec_id >= 0")).count() == 0
    assert neighbours.nearest(df.where("vec_id > 0"), F.expr("vec_id >= 0")).count() == 0
