"""Aligned tokens of two tokenizers against whole texts encoded one by one."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from casewatch.llm import token_alignment
from casewatch.llm.tokens import tokenizer_file

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

#: Made-up texts with odd white space, spelled-out special tokens, and a character that the piece tokenizer takes for a blank.
ODD_TEXTS = ["a  b", " lead", "tail  ", "a\nb c", "a \n b\n  c\t d", "x▁y", "　x \xa0 y", "<|endoftext|> <s> </s><unk> x", "a\x00b \x1cq r",
             "\U0001f600 \U0001f600\U0001f600", " ", "\n", "it's don't", "汉字 漢字の文字列", "a\r\nb", "ééé " * 30, "naïveté's coöperation" * 3]


def plain_groups(text):
    """Ids of both tokenizers between all shared ends, from encoding the whole text; none if bytes are lost."""
    if not text:
        return []
    folder = os.environ["TOKENIZER_DIR"]
    a_side, b_side = Tokenizer.from_file(f"{folder}/{FILES[0]}"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{FILES[1]}")
    a_side.encode_special_tokens = True
    found = a_side.encode(" " + text, add_special_tokens=False)
    a, b = found.ids, b_side.encode(text)
    # Each byte is one character of a byte-level token.
    a_ends = {sum(map(len, found.tokens[:i + 1])): i + 1 for i in range(len(a))}
    spelled = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) and b_side.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
    if b"".join(spelled) != (" " + text).encode():
        return []
    groups, at, last = [], 0, (0, 0)
    for j, piece in enumerate(spelled, 1):
        at += len(piece)
        if at in a_ends:
            groups.append((a[last[0]:a_ends[at]], b[last[1]:j]))
            last = (a_ends[at], j)
    return groups


def test_links_match_whole_texts(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text", "kept").where("coalesce(length(text), 0) < 20000").union(
        spark.createDataFrame([(1000 + i, t, "k") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, kept string"))
    rows = [(r.doc_id, plain_groups(r.text)) for r in docs.collect()]
    documents, most = Counter(), defaultdict(int)
    for _, groups in rows:
        documents.update({(x, y) for a, b in groups for x in a for y in b})
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    expected = Counter()
    for doc_id, groups in rows:
        links = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[(doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                  sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
                  hashlib.sha256(written.encode()).hexdigest() if groups else "")] += 1
    files = [tokenizer_file(name) for name in FILES]
    assert Counter(map(tuple, token_alignment.linked_tokens(docs, *files).collect())) == expected
    written = {r.doc_id: r.groups for r in token_alignment.token_groups(docs, *files).collect()}
    assert written[1005] == "" and written[1000].count("|") == len(plain_groups(ODD_TEXTS[0]))


def test_shared_groups_are_the_smallest():
    rng = random.Random(2)
    for _ in range(500):
        n = rng.randrange(1, 40)
        first, second = (sorted({*rng.sample(range(1, n + 1), rng.randrange(1, n + 1)), n}) for _ in range(2))
        shared = sorted({*first} & {*second})
        bounds = [np.array([x]) for x in (0, len(first), 0, len(second))]
        groups = token_alignment.shared_groups(np.array(first), np.array(second), *bounds).tolist()
        assert [first[b - 1] for _, b, _, _ in groups] == [second[d - 1] for *_, d in groups] == shared
        assert [g[::2] for g in groups] == [[0, 0], *(g[1::2] for g in groups[:-1])]


def test_no_documents(no_docs):
    files = [tokenizer_file(name) for name in FILES]
    assert token_alignment.linked_tokens(no_docs, *files).count() == 0
