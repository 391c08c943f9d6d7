"""Language identification, exact search, reply linking and personal data."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch.llm import language_id, personal_data, quoted_replies, top_k


def test_held_out_texts_get_their_language(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = language_id.learn_languages(docs)
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 .. %%", None), (-4, "a", None)], "doc_id long, text string, lang string")
    found = language_id.predict_languages(docs.select("doc_id", "text", "lang").union(odd), network).withColumn(
        "out", language_id.held_out(F.col("doc_id"))).collect()
    judged = [r.lang == r.lang_pred for r in found if r.out and r.lang and r.doc_id >= 0]
    assert np.mean(judged) > 0.95
    assert {r.doc_id: (r.lang_pred, r.score) for r in found if -4 < r.doc_id < 0} == {i: ("und", 0.0) for i in (-1, -2, -3)}
    assert all(0 <= r.score <= 1 for r in found)


def test_rejected_documents_go_and_columns_stay(spark, odd_docs, no_docs):
    network = language_id.train([b"the quick brown fox", b"der schnelle braune fuchs"], ["en", "de"], steps=20)
    kept = language_id.predict_languages(odd_docs, network, keep_from=0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    kept = language_id.predict_languages(odd_docs, network, keep_from=1e-9).collect()
    assert {5, 6, 7} & {r.doc_id for r in kept} == set()
    assert language_id.predict_languages(no_docs, language_id.learn_languages(no_docs)).count() == 0


def test_texts_in_several_languages_stay(spark, tables_dir):
    """A text made for the test of equal parts in every language."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = language_id.learn_languages(docs)
    parts = {r.lang: r.text for r in docs.where("lang is not null and length(text) > 1500").collect()}
    assert len(parts) >= 3
    mixed = spark.createDataFrame([(1, "\n".join(t[:1280] for t in parts.values()))], "doc_id long, text string")
    assert language_id.predict_languages(mixed, network).first().score < 0.5
    assert language_id.predict_languages(mixed, network, keep_from=0.5).count() == 1


def test_without_labels_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 %", None), (3, None, None)], "doc_id long, text string, lang string")
    kept = language_id.predict_languages(docs, language_id.learn_languages(docs), keep_from=0.5).collect()
    assert [r.doc_id for r in kept] == [1]


def plain_top(vectors, k):
    rows = {i: np.floor(64 * np.array(v, float)).astype(object) for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    for q in (q for q in rows if q % 20 == 0):
        scored = sorted((-int(sum(a * b for a, b in zip(rows[q], rows[v]))), v) for v in rows if v != q)[:k]
        yield from ((q, rank, v, -s) for rank, (s, v) in enumerate(scored, 1))


@pytest.mark.parametrize("leaf", [4, 256])
def test_search_matches_all_products(spark, monkeypatch, leaf):
    monkeypatch.setattr(top_k, "LEAF", leaf)
    monkeypatch.setattr(top_k, "SAMPLE", 100)
    monkeypatch.setattr(top_k, "VECTORS_AT_ONCE", 150)
    monkeypatch.setattr(top_k, "QUERIES_AT_ONCE", 10)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) + 3 * (i % 5)).round(1).tolist()) for i in range(700)]
    rows += [(i, rows[40][1]) for i in range(700, 900)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [float("inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = top_k.top_k(top_k.whole_vectors(table, 64.0), F.col("vec_id") % 20 == 0, 20).collect()
    assert sorted(map(tuple, found)) == sorted(plain_top(rows, 20))


def test_search_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (20, [1.0, 2.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    search = lambda t: top_k.top_k(top_k.whole_vectors(t, 64.0), F.col("vec_id") % 20 == 0, 20)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in search(few).collect()) == [(0, 1, 20), (0, 2, 3), (20, 1, 0), (20, 2, 3)]
    assert search(few.where("vec_id < 0")).count() == 0


def test_replies_are_linked_through_their_quotes(spark):
    """Invented mails: two threads with the same short answer, an inline quote, and odd rows."""
    rows = [(1, "Shall we meet on Monday?"), (2, "Is the report ready?"),
            (3, "Yes.\n> Shall we meet on  Monday?"), (4, "Yes.\n> Is the report ready?"),
            (5, "Great, at ten?\n> Yes.\n>> Is the report ready?"), (6, "Fine.\r\n> Yes.\r\n> > Shall we meet on Monday?"),
            (7, "> Nobody wrote this\nNew words"), (8, None), (9, ""), (None, "lost"), (2, "Is the report ready?"),
            (10, "See below\n> Great, at ten?\nand above"), (11, "Shall we meet on Monday?\n> See below\n> and above")]
    found = quoted_replies.conversations(spark.createDataFrame([(*r, "x") for r in rows], "message_id long, text string, turn string")).collect()
    assert {(r.message_id, r.reply_to, r.conversation_id, r.turn) for r in found} == {
        (1, None, 1, 0), (2, None, 2, 0), (3, 1, 1, 1), (4, 2, 2, 1), (5, 4, 2, 2), (6, 3, 1, 2), (7, None, 7, 0),
        (8, None, 8, 0), (9, None, 9, 0), (10, 5, 2, 3), (11, 10, 2, 4)}
    assert {r.message_id: r.text for r in found}[10] == "See below\nand above"
    assert len(found) == 11
    assert quoted_replies.conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_replies_are_linked_through_parts_of_messages(spark):
    """Invented mails that quote single paragraphs, and passages of two messages."""
    rows = [(1, "First point.\n\nSecond point.\n\nRegards"), (2, "Another matter.\n\nRegards"), (3, "Agreed.\n> Second  point."),
            (4, "Yes.\n> First point.\nNo.\n> Another matter."), (5, "Fine\n> Another matter.\n> \n> Regards\n> Never written"),
            (6, "Why?\n> Never written"), (7, "Because.\n> No.")]
    found = quoted_replies.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.reply_to, r.conversation_id) for r in found} == {
        1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 2), 5: (2, 2), 6: (None, 6), 7: (4, 2)}


def test_replies_answer_the_latest_message_they_quote(spark):
    """Made-up threads of few words, against a search through all earlier messages."""
    rng, said = random.Random(8), []
    for _ in range(400):
        own, quoted, deeper = rng.choice(["hello", "yes", "no", "fine"]), None, None
        if said and rng.random() < 0.7:
            quoted, deeper = rng.choice(said)[:2] if rng.random() < 0.9 else ("never said", None)
        said.append((own, quoted, deeper if rng.random() < 0.7 else None))
    expected = {}
    for i, (_, quoted, deeper) in enumerate(said):
        same = [j for j in range(i) if quoted == said[j][0]]
        expected[i] = max([j for j in same if said[j][1] == deeper] or same, default=None)
    rows = [(i, "\n".join(mark + t for mark, t in zip(("", "> ", ">> "), turn) if t)) for i, turn in enumerate(said)]
    found = quoted_replies.conversations(spark.createDataFrame(rows, "message_id long, text string").repartition(5)).collect()
    assert {r.message_id: r.reply_to for r in found} == expected
    top = {}
    for i in expected:
        top[i] = i if expected[i] is None else top[expected[i]]
    assert {r.message_id: r.conversation_id for r in found} == top


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in m[0] if d in "0123456789"]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_strict_spans_match_the_plain_patterns(spark, odd_dir):
    """Invented addresses and numbers, pieced together at random, and texts of the tables."""
    rng = np.random.default_rng(0)
    bits = ["a.b", "@", "x.org", ".", "..", "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "999.1.1.1", ".5.6.7.8", "+1 (171) 555-2028",
            "+", "0", "12", " ", "-", "é", "+49 30 1234567", "0001.2.3.4", "@mail9.example.com", "5.6.", "%"]
    texts = ["".join(rng.choice(bits, 12)) for _ in range(3000)]
    texts += [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    for text in texts:
        assert personal_data.strict_spans(text or "") == list(plain_spans(text)), text


def test_personal_data_keeps_strict_spans_and_adds_likely_ones(spark, odd_docs, no_docs):
    """Invented numbers: phones without a plus sign after telling words, and order numbers."""
    rows = [(i, f"call me by phone 030 555 {1000 + i} or +49 30 555{1000 + i}") for i in range(40)]
    rows += [(100 + i, f"order 20{i:02} 555 {1000 + i} shipped") for i in range(40)] + [(200, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    counts = Counter((r.doc_id // 100, len(r.spans), sum(s.strict for s in r.spans)) for r in found)
    assert counts == {(0, 2, 1): 40, (1, 0, 0): 40, (2, 0, 0): 1}
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_candidates_of_every_kind_are_judged(spark, tmp_path):
    """Invented addresses and numbers that no strict pattern finds, beside look-alikes that are none."""
    texts = {"email": "contact jane.roe{} (at) example (dot) org now", "ip": "server 2001:db8::{} is up", "card": "credit card 3782 822463 100{} expires",
             "phone": "my phone 030 555 10{} rings"}
    strict = "mail a{0}@example.org, host 10.1.2.{0}, card 4111 1111 1111 1111, phone +49 30 55510{0}"
    luhn = [n for n in range(10, 100) if personal_data.luhn(f"3782822463100{n}")]
    rows = [(i, texts[kind].format(luhn[i % len(luhn)] if kind == "card" else 10 + i % 90)) for i, kind in enumerate(list(texts) * 15)]
    rows += [(100 + i, strict.format(10 + i)) for i in range(60)] + [(200 + i, f"at 12:30:{10 + i} we met at noon") for i in range(40)] + [(300, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        r, plain = found[doc_id], sorted(plain_spans(text), key=lambda s: (list(PLAIN).index(s[0]), s[1]))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in plain).encode()).hexdigest()
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert {s[0] for s in spans} == ({list(texts)[doc_id % 4]} if doc_id < 60 else set(PLAIN) if doc_id < 200 else set()), text
    assert found[0].spans == "email:8:41"


def test_a_long_directory_takes_little_time():
    """Invented numbers."""
    text = " ".join(f"+49 30 {i:07} 030 555 {i % 9000 + 1000}" for i in range(100_000))
    start = time.process_time()
    strict = personal_data.strict_spans(text)
    personal_data.loose_spans(text, strict)
    assert time.process_time() - start < 20


def test_estimation_finds_reliable_labelers():
    rng = np.random.default_rng(1)
    truth = rng.random(20000) < 0.4
    cast = ["".join("+" if t == (rng.random() < right) else "-" for right in (0.95, 0.9, 0.55)) for t in truth]
    counts = Counter(cast)
    belief = dict(zip(counts, personal_data.estimate_reliabilities(list(counts), np.array(list(counts.values()), float))))
    assert np.mean([(belief[c] > 0.5) == t for c, t in zip(cast, truth)]) > 0.93
