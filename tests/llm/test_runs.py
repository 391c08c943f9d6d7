"""Periodic runs against a search of every stretch."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from casewatch.llm import periodic_runs
from casewatch.llm.suffixes import Suffixes, lower_neighbours


def plain_runs(words):
    """Every maximal stretch of each period, the smallest period of a stretch only."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            if words[at] != words[at + q]:
                at += 1
                continue
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)
            at = end
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_summary(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), *best, best[0] is not None and 1000 * best[1] // best[2] or None,
            sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def test_runs_match_a_search_of_every_stretch():
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(0, 12))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words = words[:at] + words[at:at + rng.randrange(1, 7)] * rng.randrange(1, 12) + words[at:]
        texts.append(words)
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    start, length, period = periodic_runs.find_runs(owners, np.array([w for t in texts for w in t], np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    for k, words in enumerate(texts):
        own = (start >= bounds[k]) & (start < bounds[k + 1])
        assert list(zip(start[own] - bounds[k], length[own], period[own])) == plain_runs(words)


def test_summary_of_odd_rows(spark, odd_docs):
    rng = random.Random(5)
    looped = [(2000 + i, " ".join(map(str, ([rng.randrange(9) for _ in range(rng.randrange(1, 9))] * 30)[:rng.randrange(200)])) + " x \v y")
              for i in range(40)] + [(3000, "a b " * 40_000), (3001, "x" + " x" * 5), (3002, "x" + " x" * 4), (3003, "one" + " two" * 70_000)]
    docs = odd_docs.select("doc_id", "text", "kept").union(spark.createDataFrame([(i, t, "k") for i, t in looped], "doc_id long, text string, kept string"))
    expected = Counter((r.doc_id, *plain_summary(r.text)) for r in docs.collect() if r.doc_id not in (11, 3000, 3003))
    found = [tuple(r) for r in periodic_runs.run_summary(docs).collect()]
    assert Counter(r for r in found if r[0] not in (11, 3000, 3003)) == expected
    assert {r[0]: r[1:6] for r in found if r[0] in (3000, 3003)} == {3000: (1, 0, 80_000, 2, 40_000_000), 3003: (1, 1, 70_000, 1, 70_000_000)}


def test_no_documents(no_docs):
    assert periodic_runs.run_summary(no_docs).count() == 0


def test_suffix_order_and_shared_lengths():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 60, 300):
        symbols = rng.integers(0, 3, n)
        suffixes = Suffixes(symbols)
        texts = [list(symbols[i:]) for i in range(n)]
        assert list(suffixes.order) == sorted(range(n), key=texts.__getitem__)
        shared = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert list(suffixes.neighbours()[1:]) == [shared(texts[a], texts[b]) for a, b in zip(suffixes.order, suffixes.order[1:])]
    values = rng.integers(0, 5, 200)
    at = np.flatnonzero(values)
    for k, before, after in zip(at, *lower_neighbours(values, at)):
        assert before == max([j for j in range(k) if values[j] < values[k]], default=-1)
        assert after == min([j for j in range(k + 1, 200) if values[j] <= values[k]], default=200)
