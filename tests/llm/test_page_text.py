"""Main texts of pages whose articles are known."""

import random

import numpy as np
import pytest

from casewatch.llm import page_text
from tests.llm.conftest import prose

# The pages below are made up for the tests.
MENU = "".join(f'<div class="m"><a href="/{w}">{w.title()}</a></div>' for w in "home world sport culture science travel opinion weather".split())
FOOT = "<div>Published by the Example Company, 12 Example Street. All rights are reserved, terms apply.</div>"


def plain_page(seed: int, n: int = 3) -> tuple[str, str]:
    """A page without any element or class that tells its article from the rest."""
    parts = [prose(1000 * seed + k, 25) for k in range(n)]
    return f"<html><body>{MENU}<div>{'</div><div>'.join(parts)}</div>{FOOT}</body></html>", " ".join(parts)


LABELLED = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style><script>var t="<p>no</p>";</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><div id="cookieNotice">We use cookies</div>
<form><label>Name</label><input></form><div class="main-text"><h1>Tea &amp; caf&eacute;<br>here</h1><p>One<b>two</b>  three\n four<p>Five&nbsp;six &lt;b&gt; &#8364;
<aside>Aside</aside></div><div class="comments"><p>First!</p></div><footer>&copy; Site</footer>"""


def test_markup_names_what_is_not_the_article():
    assert page_text.main_text(page_text.page_blocks(LABELLED), np.empty(0, np.int64)) == "Tea & café here Onetwo three four Five six <b> €"
    article = "<form><nav>x</nav><article class='post'><header><h1>T</h1></header><p>a<p>b<div class='share-bar'>Share</div><footer>by X</footer></article> y</form>"
    assert page_text.main_text(page_text.page_blocks(article), np.empty(0, np.int64)) == "T a b"
    for odd in (None, "", "<", "<p", "<article>a &am", "<title>t", "<script>x", "</div></p>", "<article><p>a</article></article>"):
        assert page_text.main_text(page_text.page_blocks(odd), np.empty(0, np.int64)) in ("", "a &am", "a", "<", "<p")


@pytest.fixture(scope="module")
def extracted(spark):
    pages = [(i, f"https://one.example.com/{i}", *plain_page(i)) for i in range(30)]
    pages += [(100 + i, f"http://Two.example.com/{i}?p", *plain_page(5)) for i in range(4)]             # copies of one page
    pages += [(200 + i, f"https://three.example.com/{i}", f"<article>{prose(7, 60)}</article>{FOOT}<div>{prose(300 + i, 9)}</div>",
               f"{prose(7, 60)} {prose(300 + i, 9)}") for i in range(3)]
    pages += [(300, None, None, ""), (300, None, None, ""), (None, "not a url", "<p>x  y</p>", "x y"), (301, "https://one.example.com/", "", "")]
    rows = [(*p, "k") for p in pages]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, key string").repartition(5)
    return pages, page_text.extract_text(df).collect()


def test_text_that_a_site_repeats_goes(extracted):
    pages, found = extracted
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(pages)
    for page_id, _, _, text in pages:
        if page_id is None or not 100 <= page_id < 300:
            assert texts[page_id] == text


def test_copied_articles_stay(extracted):
    pages, found = extracted
    texts = {r.page_id: r.text for r in found}
    for page_id, _, _, text in pages:
        if page_id is not None and 100 <= page_id < 200:
            assert text in texts[page_id]
        elif page_id is not None and 200 <= page_id < 300:
            # The pages hold the same article, so they count as one and their footer is no repeat.
            assert texts[page_id].startswith(prose(7, 60)) and text.endswith(texts[page_id][-20:])


def test_repeats_are_found_as_by_comparing_all_stretches():
    rng = np.random.default_rng(4)
    pages = [(int(rng.integers(0, 2)), k, int(rng.integers(0, 12)), rng.integers(0, 2, rng.integers(0, 60)).astype(np.uint64)) for k in range(25)]
    expected = {}
    for host, key, article, words in pages:
        for at in range(len(words) - page_text.STRETCH + 1):
            low_high_places = expected.setdefault((host, tuple(words[at:at + page_text.STRETCH])), ([], []))
            low_high_places[0].append(article)
            low_high_places[1].append((key, at))
    found = page_text._stretches(pages)
    unpack = lambda keys, places: sorted(zip(np.frombuffer(keys, np.int64).tolist(), np.frombuffer(places, "<i4").tolist()))
    assert sorted((r["low"], r["high"], unpack(r["keys"], r["places"])) for r in found.to_pylist()) == sorted(
        (min(a), max(a), sorted(p)) for a, p in expected.values())
    assert len(set(found["stretch"].to_pylist())) == len(expected)


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
