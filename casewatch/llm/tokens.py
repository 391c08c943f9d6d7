"""Turning texts into token ids inside Spark tasks.

Most words of a corpus repeat, so each worker encodes every distinct word once
and joins the stored ids. Texts are only divided where the tokenizer divides them
anyway, so the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
import struct
import unicodedata

#: White space as the tokenizers' patterns see it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: For tokenizers that drop white space.
WORDS = re.compile(f"[^{_SPACE}]+")
#: For tokenizers that keep white space and join one blank to the next word.
WORDS_WITH_BLANKS = re.compile(f"[ \\n]?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")
#: Marks at the end of a word are tokens of their own where a letter or digit stands before them.
#: An apostrophe may belong to a contraction.
MARKS = string.punctuation.replace("'", "")
BEFORE_MARKS = frozenset(string.ascii_letters + string.digits + "àáâäãåæçèéêëìíîïñòóôöõøùúûüýßÀÁÂÄÃÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÖÕØÙÚÛÜÝ")
#: Distinct words in each half of a worker's memory (about 80 MB).
REMEMBERED = 400_000
LONGEST_REMEMBERED = 200

_encoders: dict[tuple[str, str], "Encoder"] = {}


def lower_case(text: str) -> str:
    """``text`` in lower case, or unchanged where that would give other ids.

    The tokenizers lower-case each letter by itself, so a sigma never takes its final form, and
    they compose accents before, so small letters must not find an accent that the capital left.
    """
    lower = text.replace("\u03a3", "\u03c3").lower()
    return lower if unicodedata.is_normalized("NFC", lower) else text


def divide(text: str, pieces: re.Pattern) -> list[str]:
    """``pieces.findall(text)``, in less time for texts without rare white space."""
    if pieces is WORDS and not any(control in text for control in "\x1c\x1d\x1e\x1f"):
        return text.split()
    return pieces.findall(text)


class Encoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, pieces: re.Pattern):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = pieces
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, taking over those that the older half still has.

        A word is encoded once for all the marks that may follow it.
        """
        self.known.update((word, self.earlier[word]) for word in words if word in self.earlier)
        new = [word for word in words if word not in self.earlier]
        marked = {word: bare for word in new if (bare := word.rstrip(MARKS)) != word and bare[-1:] in BEFORE_MARKS
                  and len(word) <= LONGEST_REMEMBERED}
        if marked:
            parts = set(marked.values()).union(word[len(bare):] for word, bare in marked.items())
            self.learn([part for part in parts if part not in self.known])
            self.known.update((word, self.known[bare] + self.known[word[len(bare):]]) for word, bare in marked.items())
            new = [word for word in new if word not in self.known]
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            self.known.update(zip(part, self.ids(part)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, followed by the end id 0; a null text counts as empty.

        A text that spells out one of the tokenizer's added tokens is encoded whole, as
        the tokenizer looks for those before it divides a text.
        """
        texts = [text or "" for text in texts]
        # Some tokenizers lower-case every text; doing it first leaves fewer distinct words.
        plain = [lower_case(text) for text in texts] if self.pieces is WORDS else texts
        whole = {i: self.ids([texts[i]])[0] for i, text in enumerate(plain) if any(token in text for token in self.added)}
        divided = [[] if i in whole else divide(text, self.pieces) for i, text in enumerate(plain)]
        words = set().union(*divided)
        if len(self.known) > REMEMBERED:
            # The memory has two halves; when the newer one is full, the older one goes.
            self.known, self.earlier = {}, self.known
        new = [word for word in words if word not in self.known]
        self.learn(new)
        encoded = [whole.get(i, b"") + b"".join(map(self.known.__getitem__, found)) + b"\0\0\0\0" for i, found in enumerate(divided)]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return encoded


def encoder(path: str, pieces: re.Pattern) -> Encoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    key = (path, pieces.pattern)
    if key not in _encoders:
        _encoders[key] = Encoder(path, pieces)
    return _encoders[key]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
