"""Extracting the main text of web pages.

What surrounds an article on a site repeats from page to page. The words around the articles
of each host are put one page after another, with a mark where a block starts, and their
suffixes are sorted, so that stretches found on several pages lie side by side. Blocks that
such stretches cover go; what is unique to a page stays, unless its markup names it as
something else, as with readers' comments or an advert seen once. Text inside an
``article`` element is never judged by repeats, since articles can be copied as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.common import mix, run_hashes, stored, word_hashes
from casewatch.llm.suffixes import Suffixes
from casewatch.session import ship_package

#: Words and marks in a stretch that counts as repeated.
STRETCH = 8
#: Pages are sorted together up to this many words.
WORDS_AT_ONCE = 300_000

#: Elements that leave a block of text whole.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base basefont br col embed frame hr img input link meta param source track wbr".split())
#: Elements whose text is not part of a page.
SILENT = frozenset("audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
                   "title video".split())
#: Elements that hold something other than an article.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
#: Elements that the next one of their kind ends.
ENDED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
#: Words in classes, ids and roles that name something other than an article.
NAMES = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter "
                  "notice notices pager pagination popup promo promotion recommended related replies search share sharing sidebar signup "
                  "skip social sponsor sponsored subscribe subscription teaser toolbar widget".split())
#: Names of this kind describe a page's layout, not the element itself.
_LAYOUT = re.compile(r"^(has|is|no|not|with|without)(?![a-z])")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

OUTSIDE, ARTICLE, NAMED, NO_TEXT = range(4)


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes name it as something other than an article."""
    for key, value in attrs:
        if key == "hidden" or key == "aria-modal":
            return True
        if key in ("class", "id", "role") and value and tag not in ("html", "body"):
            for name in value.split():
                if tag in ("article", "main"):
                    found = name.lower() in NAMES
                else:
                    found = not _LAYOUT.match(name) and any(word.lower() in NAMES for word in _NAME_WORDS.findall(name))
                if found:
                    return True
    return False


class _Blocks(HTMLParser):
    """The blocks of a page in order: where they stand, their element and their text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, str, str]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, int, str]] = [("html", OUTSIDE, "html")]

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts = []
            _, kind, mark = self.open[-1]
            if text:
                self.found.append((kind, mark, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append("\n")
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open[-1][0] == "p" or tag in ENDED_BY_NEXT and self.open[-1][0] == tag:
            self.open.pop()
        parent, kind, _ = self.open[-1]
        if tag in SILENT:
            kind = NO_TEXT
        elif kind in (OUTSIDE, ARTICLE) or kind == NAMED and any(t == "form" for t, *_ in self.open) and tag == "article":
            header = kind == OUTSIDE and tag == "header"
            if tag in FURNITURE or header or _named(tag, attrs):
                kind = NAMED
            elif tag == "article":
                kind = ARTICLE
        name = next((value for key, value in attrs if key == "class" and value), "")
        self.open.append((tag, kind, f"{tag}.{'.'.join(name.split())}"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in ("html", "body"):
            return
        self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] != NO_TEXT:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str, str]]:
    """Each block of a page: whether it stands outside, in an article or in something named otherwise; its element; its text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def surroundings(blocks: list[tuple[int, str, str]]) -> np.ndarray:
    """The hashed words of all blocks outside of articles, each block led by a mark for its element."""
    text = " ".join(f"\0{mark} {text}" for kind, mark, text in blocks if kind != ARTICLE)
    return word_hashes(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))


def main_text(blocks: list[tuple[int, str, str]], starts: np.ndarray) -> str:
    """The blocks that stay, given where repeated stretches start in the page's ``surroundings``."""
    total = sum(text.count(" ") + 2 for kind, _, text in blocks if kind != ARTICLE)
    steps = np.zeros(total + STRETCH + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + STRETCH, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps) > 0)])
    kept, at = [], 0
    for kind, _, text in blocks:
        if kind != ARTICLE:
            first, at = at + 1, at + text.count(" ") + 2
            if 2 * (covered[at] - covered[first]) >= at - first or kind == NAMED:
                continue
        kept.append(text)
    return " ".join(kept)


def _stretches(pages: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
    """One row per distinct stretch in the surroundings of ``pages`` (host, key, article, words), with all its places."""
    sizes = [len(words) for *_, words in pages]
    owner = np.repeat(np.arange(len(pages)), sizes)
    hosts, keys, articles = (np.array([p[k] for p in pages], np.int64) for k in range(3))
    words = np.concatenate([w for *_, w in pages])
    words = mix(words + mix(hosts.view(np.uint64)[owner]))
    suffixes = Suffixes(words)
    # Stretches with the same rank at this height are the same; those that run into the next page don't count.
    same = suffixes.levels[min(STRETCH.bit_length(), len(suffixes.levels)) - 1]
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = suffixes.order[(place + STRETCH <= np.repeat(sizes, sizes))[suffixes.order]]
    first = np.flatnonzero(np.diff(same[inside], prepend=-1))
    ends = np.append(first[1:], len(inside))
    hashes = run_hashes(words, STRETCH)
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())
    found = articles[owner[inside]]
    low, high = (f.reduceat(found, first) if len(first) else found for f in (np.minimum, np.maximum))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[inside[first]].view(np.int64) if len(first) else np.empty(0, np.int64)), pa.array(low), pa.array(high),
         cut(keys[owner[inside]]), cut(place[inside].astype("<i4"))], ["stretch", "low", "high", "keys", "places"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page.

    Needs ``page_id``, ``url`` and ``html``. White space in a block becomes one space, and blocks are
    joined by one. Pages of a host with the same article count as one when repeats are
    sought. A null or empty page has an empty text; pages without a url count as one host.
    Repeated rows pass through.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("key"))

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, articles = [], []
            for html in batch["html"]:
                blocks = page_blocks(html.as_py())
                inside = " ".join(text for kind, _, text in blocks if kind == ARTICLE) or max((text for *_, text in blocks), key=len, default="")
                articles.append(int(run_hashes(word_hashes(np.frombuffer(inside.encode("utf-8", "replace"), np.uint8)), inside.count(" ") + 1)
                                    .view(np.int64)[0]) if inside else 0)
                words.append(surroundings(blocks).tobytes())
            yield pa.RecordBatch.from_arrays([batch["host"], batch["key"], pa.array(articles, pa.int64()), pa.array(words, pa.binary())],
                                             ["host", "key", "article", "words"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, total = [], 0
        for batch in batches:
            for host, key, article, words in zip(*(batch[c].to_pylist() for c in ("host", "key", "article", "words"))):
                together.append((host, key, article, np.frombuffer(words, np.uint64)))
                total += len(together[-1][3])
                if total >= WORDS_AT_ONCE:
                    yield _stretches(together)
                    together, total = [], 0
        if total:
            yield _stretches(together)

    def by_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.int64)
            places = np.frombuffer(b"".join(batch["places"].to_pylist()), "<i4")
            by = np.argsort(keys, kind="stable")
            found, first = np.unique(keys[by], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([p.tobytes() for p in np.split(places[by], first[1:])], pa.binary())],
                                             ["key", "starts"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page_blocks(html.as_py()), np.frombuffer(b"".join(starts or ()), "<i4").astype(np.int64))
                     for html, starts in zip(batch["html"], batch["starts"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    around = stored(pages.select(F.xxhash64(host).alias("host"), "key", "html").mapInArrow(
        outside, "host long, key long, article long, words binary"), "surroundings")
    # A host's pages lie together; those of a large host spread over several tasks.
    dealt = around.dropDuplicates(["key"]).repartitionByRange("host", "key").sortWithinPartitions("host", "key")
    stretches = dealt.mapInArrow(sort, "stretch long, low long, high long, keys binary, places binary")
    same = Window.partitionBy("stretch")
    repeated = (stretches.withColumn("more", F.min("low").over(same) != F.max("high").over(same)).where("more")
                .select("keys", "places").mapInArrow(by_page, "key long, starts binary")
                .groupBy("key").agg(F.collect_list("starts").alias("starts")))
    own = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.join(repeated, "key", "left").select("page_id", "url", "html", "starts").mapInArrow(
        write, f"page_id {own['page_id']}, url {own['url']}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
