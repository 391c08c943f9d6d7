"""Token store, packing and source mixture."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewatch.llm import mixing, packing, token_store
from casewatch.llm.tokens import WORDS, WORDS_WITH_BLANKS, Encoder, tokenizer_file


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


#: Made-up texts with odd white space, capitals whose small letters depend on their neighbours, and spelled-out added tokens.
BLANKS = ["a  b", " \n x", "x\n\n\ty \t\tz ", "foo\n bar", "it's  'tis\n\n", "a\x1cb\x85c\xa0 d", "\t", "end \n", "<|endoftext|> x",
          "\u039f\u0394\u039f\u03a3 \u03a3", "J\u030c", "a<|endoftext|>B  c", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def spaced_docs(spark, odd_docs):
    return odd_docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(BLANKS)], "doc_id long, text string"))


def test_store_gives_back_the_ids_of_every_document(spark, spaced_docs, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_store(spaced_docs, tokenizer_file("byte_bpe_50k.json"), path, shard_bytes=2000)
    found = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r.start)
    rows = spaced_docs.collect()
    ids = [(r.doc_id, plain_ids("byte_bpe_50k.json", r.text)) for r in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((d, len(x), checksum(x)) for d, x in ids)
    assert [r.doc_id or 0 for r in found] == sorted(r.doc_id or 0 for r in rows)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    by_id = dict(ids)
    got = token_store.fetch_tokens(spark, path, [8, 13, 120, 99999, -5]).collect()
    assert {r.doc_id: list(r.ids) for r in got} == {d: by_id[d] for d in (8, 13, 120)}


def test_documents_with_one_key_are_all_fetched(spark, tmp_path):
    rows = [(7, f"text {i}") for i in range(12)] + [(0, "zero"), (None, "no key"), (8, "other")]
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "store"))
    got = token_store.fetch_tokens(spark, str(tmp_path / "store"), [0, 7]).collect()
    assert Counter((r.doc_id, *r.ids) for r in got) == Counter((d, *plain_ids("byte_bpe_50k.json", t)) for d, t in rows[:13])


def test_index_is_minimal_and_rejects_strangers():
    hashes = token_store.entry_hashes(np.arange(5000), np.zeros(5000, int))
    index = token_store.build_index(hashes)
    assert sorted(token_store.find_slots(index, hashes)) == list(range(5000))
    assert (token_store.find_places(index, hashes) == np.arange(5000)).all()
    strangers = token_store.find_places(index, token_store.entry_hashes(np.arange(10**6, 10**6 + 5000), np.zeros(5000, int)))
    assert (strangers >= 0).mean() < 0.01


@pytest.mark.parametrize("name, pieces", [("word_bpe_49k.json", WORDS), ("byte_bpe_50k.json", WORDS_WITH_BLANKS)])
def test_words_are_encoded_once_for_all_marks_after_them(monkeypatch, name, pieces):
    encoder, asked, ids = Encoder(tokenizer_file(name), pieces), [], Encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda texts: asked.extend(texts) or ids(encoder, texts))
    texts = ["the river, the river. the river?! the river", "river's, river', caf\u00e9, cafe\u0301, 12%, a\u2026, ,, \u03c3.", "a,\u0301 b\x1c, " + "x" * 300 + "."]
    found = encoder.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain_ids(name, text) for text in texts]
    assert len([word for word in asked if word.strip(" ,.?!") == "river"]) == 1


def test_packed_pieces_hold_all_ids_without_gaps(spaced_docs):
    found = packing.pack_documents(spaced_docs, tokenizer_file("word_bpe_49k.json")).collect()
    expected = Counter()
    for row in spaced_docs.collect():
        ids = plain_ids("word_bpe_49k.json", row.text)
        expected.update((row.doc_id, k, at, len(ids[at:at + 2048]), checksum(ids[at:at + 2048])) for k, at in enumerate(range(0, len(ids), 2048)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 2048 + 1


def test_plan_gives_every_rank_one_slot():
    rng = np.random.default_rng(0)
    histogram = {int(n): int(c) for n, c in zip(rng.permutation(np.arange(1, 101))[:60], rng.integers(1, 500, 60))}
    used, ranks = defaultdict(int), defaultdict(list)
    for length, first, last, sequence, offset in packing.best_fit_plan(histogram, 100):
        ranks[length] += range(first, last + 1)
        for s in range(sequence, sequence + last - first + 1):
            assert used[s] == offset
            used[s] += length
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(1, c + 1)) for n, c in histogram.items()}
    assert max(used.values()) <= 100 and len(used) <= 1.02 * sum(n * c for n, c in histogram.items()) / 100 + 1


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, open_, targets = sum(sizes.values()), dict(weights), {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s in open_ if 3 * sizes[s] <= level * open_[s]]
        if not full:
            return targets | {s: level * w for s, w in open_.items()}
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_mixture_meets_the_sources_budgets(spark, odd_docs):
    slim = mixing.sized_rows(odd_docs.select("doc_id", "text", "source"), 17)
    found = mixing.with_copies(slim, mixing.mixing_plan(slim)).collect()
    assert len(found) == odd_docs.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r._size
        taken[r.source] += r.copies * r._size
        largest[r.source] = max(largest[r.source], r._size)
    targets = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({d: n for d, n in _copies(found).items() if n})
    assert Counter(mixed.collect()) == Counter(mixing.mix_sources(odd_docs.repartition(3)).collect())


def test_mixing_leaves_other_columns_alone(spark):
    names = ["target", "last", "passes", "source_size", "copies", "row", "_key"]
    docs = spark.createDataFrame([(i, "some words " * i, "ab"[i % 2], *range(i, i + 7)) for i in range(40)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0 and mixed.exceptAll(docs.crossJoin(spark.range(3)).drop("id")).isEmpty()


def _copies(rows):
    copies = Counter()
    for r in rows:
        copies[r.doc_id] += r.copies
    return copies


def test_better_documents_are_sampled_more_often(spark):
    rows = [(i, " ".join(["plain words here"] * 40) if i % 2 else " ".join(["a b c"] * 40), "b" if i else "a") for i in range(3000)]
    slim = mixing.sized_rows(spark.createDataFrame(rows, "doc_id long, text string, source string"), 17)
    keys = {odd: [r._key for r in slim.collect() if r.doc_id % 2 == odd] for odd in (0, 1)}
    assert np.mean(keys[0]) == pytest.approx(2, rel=0.1) and np.mean(keys[1]) == pytest.approx(1, rel=0.1)


def test_empty_tables_give_empty_results(spark, no_docs, tmp_path):
    token_store.write_store(no_docs, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert token_store.read_store(spark, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
