"""Linking the token ids that two tokenizers give the same text.

Where tokens of both tokenizers end at the same byte, the text has a shared cut. Cuts are
found by divide and conquer: a shared one near the middle is looked up by bisection, and both
halves are cut further; what has no shared cut inside is a group, and all its ids of one
tokenizer are linked with all those of the other. How often two ids are linked tells which id of
the other vocabulary stands for the same text, as needed to carry embeddings or
probabilities over from one model to another.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.common import documents, stored
from casewatch.llm.tokens import tokenizer_file
from casewatch.session import ship_package

#: Both tokenizers end a token where a blank follows anything but white space.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= )")
#: Texts are aligned together up to this many words, each distinct word once.
WORDS_AT_ONCE = 500_000


def shared_groups(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """The smallest groups of tokens that cover the same bytes, as rows (a, b, c, d) in order.

    ``first`` and ``second`` hold the ends of two tokenizers' tokens, ascending. Each interval, tokens a to b
    of the first and c to d of the second (ends exclusive), covers the same bytes. All
    intervals are halved at once, at the shared end next to their middle.
    """
    leaves = []
    while len(a):
        middle = (a + b - 1) // 2
        # Each side in turn looks up its first end that is not before the other's, until both agree.
        at, open_ = middle.copy(), np.arange(len(a))
        there = np.zeros(len(a), np.int64)
        while len(open_):
            there[open_] = np.searchsorted(second, first[at[open_]])
            open_ = open_[second[there[open_]] != first[at[open_]]]
            at[open_] = np.searchsorted(first, second[there[open_]])
        # Where only the interval's own end agrees, the other half is searched towards its start.
        open_ = np.flatnonzero(at == b - 1)
        at[open_] = middle[open_] - 1
        while len(open_):
            open_ = open_[at[open_] >= a[open_]]
            there[open_] = np.searchsorted(second, first[at[open_]], "right") - 1
            open_ = open_[there[open_] >= c[open_]]
            open_ = open_[second[there[open_]] != first[at[open_]]]
            at[open_] = np.searchsorted(first, second[there[open_]], "right") - 1
        whole = (at < a) | (there < c)
        leaves.append(np.stack([a, b, c, d], 1)[whole])
        a, b, c, d, at, there = (x[~whole] for x in (a, b, c, d, at + 1, there + 1))
        a, b, c, d = np.append(a, at), np.append(at, b), np.append(c, there), np.append(there, d)
    groups = np.concatenate([*leaves, np.empty((0, 4), np.int64)])
    return groups[np.argsort(groups[:, 0])]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _distinct(owner: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each of ``n`` owners: how many, where they start, the ids, and how often each occurs."""
    keys, times = np.unique(owner << 32 | ids, return_counts=True)
    counts = np.bincount(keys >> 32, minlength=n)
    return counts, np.cumsum(counts) - counts, keys & 0xFFFFFFFF, times


class Aligned:
    """How both tokenizers write some words.

    ``kept`` says whether a word's tokens hold all its bytes, ``sizes`` counts its tokens of both kinds, groups
    and links, and ``written`` spells its groups. The links of word w are ``pairs`` and
    ``times`` from ``starts[w]`` on, ``counts[w]`` of them.
    """

    def __init__(self, words: list[str], sides: list[list[list[int]]], spelled: list[list[bytes]]):
        n = len(words)
        octets = [word.encode() for word in words]
        sizes = np.fromiter(map(len, octets), np.int64, n)
        counts = [np.fromiter(map(len, side), np.int64, n) for side in sides]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, c.sum()) for side, c in zip(sides, counts)]
        lengths = [np.fromiter(map(len, table), np.int64, len(table))[i] for table, i in zip(spelled, ids)]
        owners = [np.repeat(np.arange(n), c) for c in counts]
        self.kept = np.logical_and(*(np.bincount(o, x, n) == sizes for o, x in zip(owners, lengths)))
        text = np.frombuffer(b"".join(o for o, k in zip(octets, self.kept) if k), np.uint8)
        byte_owner = np.repeat(np.flatnonzero(self.kept), sizes[self.kept])
        for table, i, owner in zip(spelled, ids, owners):
            own = np.frombuffer(b"".join(map(table.__getitem__, i[self.kept[owner]].tolist())), np.uint8)
            self.kept[byte_owner[own != text]] = False
        ids = [i[self.kept[o]] for i, o in zip(ids, owners)]
        ends = [np.cumsum(x[self.kept[o]]) for x, o in zip(lengths, owners)]
        counts = [c * self.kept for c in counts]
        until = [np.cumsum(c)[self.kept] for c in counts]
        groups = shared_groups(*ends, until[0] - counts[0][self.kept], until[0], until[1] - counts[1][self.kept], until[1])
        inside = np.repeat(np.arange(n), counts[0])[groups[:, 0]]
        self.written = self._write(ids, groups, inside, n)
        # Every distinct id of one side of a group is linked with every one of the other.
        members = [np.repeat(np.arange(len(groups)), groups[:, k + 1] - groups[:, k]) for k in (0, 2)]
        (a_counts, _, a_ids, a_times), (b_counts, b_starts, b_ids, b_times) = (_distinct(m, i, len(groups)) for m, i in zip(members, ids))
        group = np.repeat(np.arange(len(groups)), a_counts)
        other = _spread(b_starts[group], b_counts[group])
        self.pairs = np.repeat(a_ids, b_counts[group]) << 32 | b_ids[other]
        self.times = np.repeat(a_times, b_counts[group]) * b_times[other]
        owner = np.repeat(inside[group], b_counts[group])
        self.counts = np.bincount(owner, minlength=n)
        self.starts = np.cumsum(self.counts) - self.counts
        self.sizes = np.stack([*counts, np.bincount(inside, minlength=n), np.bincount(owner, self.times, n).astype(np.int64)], 1)

    @staticmethod
    def _write(ids: list[np.ndarray], groups: np.ndarray, inside: np.ndarray, n: int) -> list[str]:
        a, b = groups[:, 1] - groups[:, 0], groups[:, 3] - groups[:, 2]
        texts, marks = np.empty(a.sum() + b.sum(), np.int64), np.zeros(a.sum() + b.sum(), np.int64)
        ends = np.cumsum(a + b)
        texts[_spread(ends - a - b, a)], texts[_spread(ends - b, b)] = ids
        marks[ends - b - 1], marks[ends - 1] = 1, 2
        parts = list(map("".join, zip(map(str, texts.tolist()), map(",|;".__getitem__, marks.tolist()))))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(inside, a + b, n).astype(np.int64))]).tolist()
        return ["".join(parts[i:j]) for i, j in zip(bounds, bounds[1:])]


class Aligner:
    """Aligns words by a byte-level tokenizer and one that writes pieces."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        letters = _byte_of_letter()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.blank = self.second.piece_to_id("▁")

    def align(self, words: list[str]) -> Aligned:
        """The alignment of ``words``, each with the blank before it."""
        first, second = [], []
        for at in range(0, len(words), 10_000):
            part = words[at:at + 10_000]
            first += [found.ids for found in self.first.encode_batch_fast(part, add_special_tokens=False)]
            # The piece tokenizer puts a blank before every text itself, but for an empty one.
            second += [ids or [self.blank] for ids in self.second.encode([word[1:] for word in part], num_threads=1)]
        return Aligned(words, [first, second], [self.first_bytes, self.second_bytes])


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    key = (byte_tokenizer, piece_tokenizer)
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


def _divide(text: str | None) -> list[str]:
    return BETWEEN_WORDS.split(" " + text) if text else []


class _Texts:
    """Some texts as uses of their distinct words, all aligned."""

    def __init__(self, texts: list[list[str]], aligner: Aligner):
        number: dict[str, int] = {}
        self.uses = [[number.setdefault(word, len(number)) for word in words] for words in texts]
        self.words = aligner.align([*number])
        lost = set(np.flatnonzero(~self.words.kept).tolist())
        if lost:
            self.uses = [uses if lost.isdisjoint(uses) else [] for uses in self.uses]

    def written(self) -> list[str]:
        return ["".join(map(self.words.written.__getitem__, uses))[:-1] for uses in self.uses]


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """``doc_id`` and ``groups``: per group, the ids of both tokenizers, as ``1,2|3;4|5,6``.

    ``groups`` is empty where a text is null or empty, or where a tokenizer does not keep its bytes.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _Texts([_divide(text) for text in batch["text"].to_pylist()], _aligner(byte_tokenizer, piece_tokenizer))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts.written(), pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, "doc_id long, groups string")


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _counted(chunk: int, ids: list[int | None], divided: list[list[str]], aligner: Aligner) -> pa.RecordBatch:
    """One row per document with its links as places in the list of all id pairs linked in these documents.

    The first row also carries that list and how many of the documents link each pair.
    """
    texts = _Texts(divided, aligner)
    words, n = texts.words, len(ids)
    hashes = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in texts.written()]
    used = np.fromiter(map(len, texts.uses), np.int64, n)
    word = np.fromiter(chain.from_iterable(texts.uses), np.int64, used.sum())
    _, _, word, often = _distinct(np.repeat(np.arange(n), used), word, n)
    owner = np.repeat(np.arange(n), [len(set(uses)) for uses in texts.uses])
    sizes = np.stack([np.bincount(owner, column[word] * often, n) for column in words.sizes.T], 1).astype(np.int64)
    # From words to their links: one row for each link of each word that a document uses.
    pairs, places = np.unique(words.pairs, return_inverse=True)
    at = _spread(words.starts[word], words.counts[word])
    keys, where = np.unique(np.repeat(owner, words.counts[word]) << 32 | places[at], return_inverse=True)
    totals = np.bincount(where, words.times[at] * np.repeat(often, words.counts[word]), len(keys))
    slots, bounds = keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(n + 1))
    cut = lambda values: pa.array([values[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
    first = lambda values: pa.array([values.tobytes()] + [None] * (n - 1), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * n, pa.int64()), pa.array(ids, pa.int64()), *map(pa.array, sizes.T.copy()), pa.array(hashes, pa.string()),
         cut(slots.astype("<i4")), cut(totals.astype("<i8")), first(pairs), first(np.bincount(slots, minlength=len(pairs)).astype("<i8"))],
        ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "slots", "times", "pairs", "documents"])


def linked_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """One row per document: how its tokens align and how usual its links are among all documents.

    ``n_a`` and ``n_b`` count the tokens of both tokenizers, ``n_groups`` and ``n_links`` their groups
    and links. Each pair of ids counts in how many documents it is linked: ``count_sum``
    adds this up over the document's links, ``n_best`` counts links to the id linked most often
    (ties included) with that id of the byte-level tokenizer. ``groups_sha256`` is the
    checksum of ``token_groups``. Texts that are null, empty or not kept byte by byte have
    zeros and an empty checksum. Repeated rows count as documents of their own.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, chunk = _aligner(byte_tokenizer, piece_tokenizer), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(_divide(text.as_py()))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield _counted(chunk, ids, texts, align)
                    ids, texts, size, chunk = [], [], 0, chunk + 1
        if ids:
            yield _counted(chunk, ids, texts, align)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, found in zip(batch["chunk"], batch["pairs"], batch["documents"]):
                pairs, found = np.frombuffer(pairs.as_py(), "<i8"), np.frombuffer(found.as_py(), "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk.as_py())), pa.array(np.arange(len(pairs))),
                                                  pa.array(pairs), pa.array(found)], ["chunk", "slot", "pair", "documents"])

    def judge(texts: pa.Table, links: pa.Table) -> pa.Table:
        by_slot = np.argsort(links["slot"].to_numpy())
        counts, best = links["n"].to_numpy()[by_slot], links["best"].to_numpy()[by_slot]
        sums, bests = [], []
        for slots, times in zip(texts["slots"], texts["times"]):
            slots, times = np.frombuffer(slots.as_py(), "<i4"), np.frombuffer(times.as_py(), "<i8")
            sums.append(int(counts[slots] @ times))
            bests.append(int(best[slots] @ times))
        return texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(bests, pa.int64())).append_column(
            "count_sum", pa.array(sums, pa.int64())).append_column("groups_sha256", texts["groups_sha256"])

    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        write, f"chunk long, {DOCUMENT}, slots binary, times binary, pairs binary, documents binary"), "alignments")
    links = texts.where("pairs is not null").select("chunk", "pairs", "documents").mapInArrow(
        unpack, "chunk long, slot long, pair long, documents long")
    totals = links.groupBy("pair").agg(F.sum("documents").alias("n")).withColumn("first", F.shiftright("pair", 32))
    most = totals.groupBy("first").agg(F.max("n").alias("most"))
    judged = totals.join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    counted = links.join(judged, "pair").select("chunk", "slot", "n", "best")
    return texts.drop("pairs", "documents").groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        judge, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every document's tokens by a byte-level and a piece tokenizer."""
    return linked_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
