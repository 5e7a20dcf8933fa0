"""Main text of made-up pages, and of the given ones against a plain pattern."""

import html as entities
import os
import re

from rollcall.llm import extraction

PAGES = "page_id long, url string, html string, text string"


def texts(spark, rows):
    found = extraction.extract(spark.createDataFrame([(*r, "clash") for r in rows], PAGES))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = found.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    return sorted((r.page_id if r.page_id is not None else -1, r.text) for r in rows)


def test_declared_parts_are_left_out():
    page = """<!doctype html><html><head><title>T &amp; t</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li>Home<li>News</ul></nav><!-- <p>no</p> --><div class='cookie-notice'><p>We use cookies</p></div><script>var a = "<p>no</p>";</script>
    <main><article class="post"><header><h1>A&nbsp;<i>ti</i>tle</h1></header><p title="a > b">One <b>t</b>wo<br>three
      four<p>Five &lt;six&gt; 1 < 2<ul><li>x<li>y</ul><form><input><p>Name</p></form><table><tr><td>a<td>b</table><img src="x.png">tail</article>
    <section id=comments><article><p>First!</p></article></section></main><aside><p>side</p></aside><div role="search">find</div><footer>&copy; me</footer></body></html>"""
    assert extraction.main_text(page, set()).split("\n") == ["A title", "One two three four", "Five <six> 1 < 2", "x", "y", "a", "b", "tail"]


def test_odd_pages():
    for page, want in {"": "", "plain  text": "plain text", "<p>a": "a", "a<br/>b</div></p>c": "a b\nc", "<p class=>x</p><b": "x\n<b", "<script>no": "", "<p title=it's>a</p>'b": "a\n'b", "&#233;&eacute;&bogus;": "éé&bogus;"}.items():
        assert extraction.main_text(page, set()) == want, page
    assert extraction.main_text("<div>" * 20_000 + "deep", set()) == "deep"
    assert extraction.main_text("<a" * 100_000, set()) == "<a" * 100_000


def test_what_a_site_repeats_is_left_out(spark):
    # made-up pages without a word on what their parts are
    page = lambda i: f"<div class=x{i}><p>Our shop, open daily</p><p>Call us</p></div><div class=y><h2>Story {i}</h2><p>Text of number {i}</p></div><div><span>All rights reserved</span></div>"
    rows = [(i, f"https://Shop.example.com/{i}", page(i)) for i in range(8)]
    lone = [(100, "https://other.example.com/", page(1)), (101, None, page(2)), (102, "no address", None), (None, None, ""), (103, "http://copies.example.com/", page(3))]
    found = dict(texts(spark, rows + lone + [lone[-1]] * 9))
    assert {i: found[i] for i in range(8)} == {i: f"Story {i}\nText of number {i}" for i in range(8)}
    whole = lambda i: f"Our shop, open daily\nCall us\nStory {i}\nText of number {i}\nAll rights reserved"
    assert {i: found[i] for i in (-1, 100, 101, 102, 103)} == {-1: "", 100: whole(1), 101: whole(2), 102: "", 103: whole(3)}
    assert texts(spark, []) == []


def test_given_pages(spark):
    for scale in ("odd", "sf0.01"):
        pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{scale}/pages.parquet")
        found = sorted((str(r.page_id), r.url or "", r.text) for r in extraction.extract(pages).collect())
        want = []
        for r in pages.collect():
            article = (re.findall("<article>(.*)</article>", r.html or "", re.S) or [""])[0]
            blocks = [" ".join(entities.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
            want.append((str(r.page_id), r.url or "", "\n".join(b for b in blocks if b)))
        assert found == sorted(want)
