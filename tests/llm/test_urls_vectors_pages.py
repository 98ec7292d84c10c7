"""URL rules, vector searches and page texts on made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment.llm.page_text import fit_labeller, main_text, text_blocks
from catchment.llm.url_rules import judge_urls
from catchment.llm.vectors import highest_products, nearest_vectors

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/")]


def test_longest_stated_rule_wins(spark):
    cases = {
        "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "HTTP://WWW.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/b#c": ("a.net", "/fr/b", "net/fr/", "block"),
        "http://b.com?x=://y/": ("b.com", "", None, "allow"),
        "b.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "kept", "old") for u in cases], "url string, other string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, RULES, min_support=0.9).collect()}
    assert got == cases


def test_rules_are_mined_from_judged_urls(spark):
    urls = ([f"http://s{i}.bad.net/fr/{i}" for i in range(20)] + [f"http://s{i}.fine.com/de/{i}" for i in range(20)]
            + ["http://x.bad.org/fr/1", "http://x.fine.org/de/1", "http://x.other.org/it/1"])
    judged = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES)
    assert [r.verdict for r in judged.where("rule is null").orderBy("url").collect()] == ["block", "allow", "allow"]
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0


def vectors(spark, n=900, copies=200):
    rng = np.random.default_rng(2)
    rows = [(i, x.tolist(), "x") for i, x in enumerate(rng.normal(0, 0.3, (n, 12)))]
    rows += [(n + i, rows[7][1], "copy") for i in range(copies)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.0] * 12]
    return rows + [(2000 + 20 * i, x, "odd") for i, x in enumerate(odd)] + [(None, rows[0][1], "no id")]


@pytest.mark.parametrize("exact", [True, False])
def test_search_against_brute_force(spark, exact):
    rows = vectors(spark)
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string").repartition(3)
    search = highest_products if exact else nearest_vectors
    found = {}
    for r in search(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = [(i, np.array(x)) for i, x, _ in rows
              if i is not None and x and None not in x and np.isfinite(x).all() and (exact or any(x))]
    ids, x = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    x = np.floor(64 * x) if exact else x
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = total = 0
    for q, got in found.items():
        score = x @ x[ids == q][0]
        best = [i for i in np.lexsort((ids, -np.round(score, 9))) if ids[i] != q][:20]
        if exact:
            assert got == [(ids[i], score[i]) for i in best]
        hits += len({ids[i] for i in best} & {i for i, _ in got})
        total += 20
        assert all(s == pytest.approx(score[ids == i][0]) for i, s in got)
    assert hits >= 0.9 * total


def test_search_with_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    few = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1.0, 2.0]), (20, [3.0])], schema)
    for search in (nearest_vectors, highest_products):
        assert {(r.query_id, r.vec_id) for r in search(few, F.col("vec_id") % 20 == 0).collect()} == {(0, 1)}
        assert search(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0


def made_page(i):
    body = "".join(f"<p>Sentence {j} of text {i} &amp; more words in it.</p>" for j in range(1 + i % 7))
    return (f"<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><ul><li><a href=/>Home</a>"
            f"</li></ul></nav><!-- <p>no</p> --><div class='ad'>Buy this now.</div><article><h1>Head {i}</h1>{body}</article>"
            f"<footer>&copy; site</footer></body></html>")


def test_blocks_follow_broken_markup():
    page = "<div id='a'>x &lt; y<p>one<br>two<p>three <b>bold</b></div>\n tail\xa0 end <script>never closed"
    assert [(names, text) for names, text, _ in text_blocks(page)] == [
        ("div a", "x < y"), ("div a p", "one"), ("div a p", "two"), ("div a p", "three bold"), ("", "tail end")]
    assert text_blocks(None) == text_blocks("") == text_blocks("<p> </p>") == []


def test_main_text_of_known_and_unknown_layouts(spark):
    pages = spark.createDataFrame([(i, made_page(i)) for i in range(40)] + [(40, None), (41, "")], "page_id int, html string")
    model = fit_labeller(pages)
    got = {r.page_id: r.text for r in pages.select("page_id", main_text(model).alias("text")).collect()}
    for i in range(40):
        assert got[i] == " ".join([f"Head {i}", *(f"Sentence {j} of text {i} & more words in it." for j in range(1 + i % 7))])
    assert got[40] == got[41] == ""
    # Deep inside other elements, an article stays one.
    deep = made_page(3).replace("<article>", "<article>" + "<div>" * 40).replace("</article>", "</div>" * 40 + "</article>")
    assert spark.createDataFrame([(deep,)], "html string").select(main_text(model)).first()[0] == got[3]
    other = ("<body><div class='menu'><a href=/>Start</a></div><main><h1>News</h1><p>The text has a long first sentence.</p>"
             "<p>It also has a second one.</p></main><section id='comments'><p>I liked the text, thank you.</p></section></body>")
    row = spark.createDataFrame([(other,)], "html string").select(main_text(model)).first()
    assert row[0] == "News The text has a long first sentence. It also has a second one."
    assert spark.createDataFrame([], "html string").select(main_text(model)).count() == 0
