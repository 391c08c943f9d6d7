"""Exact copies, near copies and repeated passages against plain Python versions."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import pytest

from casewatch.llm import exact_dedup, ngram_join, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows, n, percent):
    sets = [(doc, shingles(text, n)) for doc, text in rows if doc is not None]
    root = {doc: doc for doc, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, s), (b, t) in itertools.combinations(sets, 2):
        if s and t and 100 * len(s & t) >= percent * len(s | t):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return Counter((doc, len(s), find(doc)) for doc, s in sets)


@pytest.mark.parametrize("words, percent, part_tokens", [(3, 90, 3_000_000), (5, 80, 3_000_000), (3, 80, 200)])
def test_near_duplicates_match_all_pairs(odd_docs, odd_rows, words, percent, part_tokens):
    found = ngram_join.near_duplicates(odd_docs, words, percent, part_tokens).collect()
    assert Counter(tuple(r) for r in found if r.doc_id is not None) == plain_components([r[:2] for r in odd_rows], words, percent)
    assert [r.component_id for r in found if r.doc_id is None] == [None, None]


def test_near_duplicates_of_real_tables_match_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("length(text) < 3000 or text is null")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for percent in (90, 60):
        found = ngram_join.near_duplicates(docs, 3, percent).collect()
        assert Counter(map(tuple, found)) == plain_components(rows, 3, percent)


def test_groups_too_large_for_one_task_lose_no_link(spark, monkeypatch):
    """A chain of texts, each linked only with its neighbours, split over many parts."""
    link, held = ngram_join._parts_linked, []

    def watched(members, *rest):
        held.append(members.groupBy("block", "part").count().agg({"count": "max"}).first()[0])
        return link(members, *rest)

    monkeypatch.setattr(ngram_join, "_parts_linked", watched)
    words = [f"w{i}" for i in range(260)]
    rows = [(i, " ".join(words[2 * i:2 * i + 100])) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.near_duplicates(docs, 3, 90, part_tokens=500).collect()
    assert Counter(map(tuple, found)) == plain_components(rows, 3, 90)
    # A part has about 5 of the 80 texts, and a task at most two parts; hashing deals them unevenly.
    assert len(held) == 2 and max(held) < 40


def test_near_copies_leave_one_row_with_all_columns(odd_docs):
    kept = ngram_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and not {2, 3, 4} & set(ids) and set(range(100, 160)) < set(ids)


def test_exact_copies_match_plain_grouping(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc, text, _ in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    expected = Counter((doc, min(g)[3], len(g), hashlib.sha256(c.encode()).hexdigest()) for c, g in groups.items() for *_, doc in g)
    found = exact_dedup.content_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert len({(r.doc_id, r.text_sha256) for r in found if r.kept}) == len(groups)
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)


def plain_removal(texts, n):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
    for w in words:
        gone = {j for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for j in range(i, i + n)}
        yield len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


def test_repeated_passages_match_plain_removal(odd_docs, odd_rows):
    texts = [r[1] for r in odd_rows]
    # Passages of just the wanted length and one word less, shifted against each other.
    found = repeated_passages.remove_repeats(odd_docs).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *x) for r, x in zip(odd_rows, plain_removal(texts, 35)))


@pytest.mark.parametrize("shift", range(21))
def test_passages_are_found_at_every_shift(shift):
    cover = set(repeated_passages.COVER.tolist())
    assert any(a in cover and (a + shift) % 21 in cover for a in range(21))


def test_short_repeats_stay_and_long_ones_go(spark):
    passage = [f"p{i}" for i in range(35)]
    rows = [(i, " ".join([f"a{i}_{j}" for j in range(17 * i % 40)] + passage[:35 - i % 2] + [f"b{i}"])) for i in range(24)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *x) for r, x in zip(rows, plain_removal([t for _, t in rows], 35)))


def test_empty_tables_give_empty_results(no_docs):
    assert ngram_join.near_duplicates(no_docs).count() == 0
    assert exact_dedup.content_groups(no_docs).count() == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0
