"""Finding personal data by weak supervision.

Strict patterns give spans that count in any case. Looser patterns add candidates,
and several weak labelers vote on every span: its shape, lists of known
prefixes and endings, check digits, and the words before it. Nobody has labelled
these spans, so expectation-maximisation estimates from all votes of the corpus how
reliable each labeler is and how likely each span is personal data. A logistic
classifier learns those estimates and decides on the candidates.

Only the counts of vote patterns leave the tasks; there are at most a few hundred.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.common import documents, stored
from casewatch.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is matched from its start and as a whole; nothing else can match inside it.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Candidates beyond the strict patterns: spelled-out email addresses, IPv6 addresses, phone numbers
#: without a plus sign or run together with other numbers, and cards of 13 to 15 digits.
SPELLED_AT = re.compile(r" ?[(\[](?:at|AT)[)\]] ?| (?:at|AT) (?=[A-Za-z0-9-]{1,63} (?:dot|DOT) )")
SPELLED_DOT = re.compile(r" ?[(\[](?:dot|DOT)[)\]] ?| (?:dot|DOT) ")
SPELLED_DOMAIN = re.compile(rf"[A-Za-z0-9-]{{1,63}}(?:(?:{SPELLED_DOT.pattern}|\.)[A-Za-z0-9-]{{1,63}})+")
#: Every text with a spelled-out address has one of these, which are found much faster.
SPELLED_SIGNS = ("at)", "at]", "AT)", "AT]", " dot ", " DOT ")
COLON_GROUP = re.compile(r":[0-9A-Fa-f]{0,4}:")
COLON_GROUPS = re.compile(r"[0-9A-Fa-f:]+")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
LOOSE_PHONE = re.compile(r"(?<![0-9+.\w])(?:\+[0-9]{1,3}[ ])?(?:\([0-9]{2,4}\)[ ]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.\w])")
LOOSE_CARD = re.compile(r"(?<![0-9+.\w-])[0-9]{4}(?:[ -]?[0-9]){9,11}(?![0-9.\w-])")

#: Country calling codes of one and two digits.
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48",
                 "49", "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84",
                 "86", "90", "91", "92", "93", "94", "95", "98")
#: Common top-level domains.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at")
#: First digits of payment cards.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6")
#: Words that announce each kind, in four languages.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|kontakt|correo|courriel|write to", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|adresse|dirección", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|tel\b|tel\.|call|fax|mobile|telefon|téléphone|teléfono", re.I),
}
#: Words before numbers that are not personal data.
OTHER_NUMBERS = re.compile(r"isbn|invoice|order|version|serial|part no|page|vol\.", re.I)
CONTEXT_CHARS = 30


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _digits(text: str, start: int, end: int) -> str:
    return "".join(filter(str.isdigit, text[start:end]))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind's pattern that also pass its check."""
    spans = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16
                  and 16 <= len(number := _digits(m[0], 0, len(m[0]))) <= 19 and luhn(number)]
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0], 0, len(m[0]))) <= 15]
    return spans


def spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with their signs written as words, as in ``name (at) host (dot) org``."""
    end = 0
    for m in SPELLED_AT.finditer(text) if any(sign in text for sign in SPELLED_SIGNS) else ():
        start, domain = m.start(), SPELLED_DOMAIN.match(text, m.end())
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if domain and start < m.start():
            end = domain.end()
            yield start, end


def colon_groups(text: str) -> Iterator[tuple[int, int]]:
    """Runs of hexadecimal groups between colons: IPv6 addresses, but also times of day."""
    m = COLON_GROUP.search(text)
    while m:
        start = m.start()
        while start > max(0, m.start() - 4) and text[start - 1] in HEX_DIGITS:
            start -= 1
        end = COLON_GROUPS.match(text, start).end()
        if not (start and text[start - 1].isalnum() or text[end:end + 1].isalnum()):
            yield start, end
        m = COLON_GROUP.search(text, end)


def loose_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates that do not touch a strict span or one another."""
    spans, busy = [], bytearray(len(text))
    for _, start, end in taken:
        busy[start:end] = b"\1" * (end - start)
    numbers = DIGIT.search(text)
    for kind, found in (("email", spelled_emails(text)), ("ip", colon_groups(text)),
                        ("card", (m.span() for m in LOOSE_CARD.finditer(text)) if numbers else ()),
                        ("phone", (m.span() for m in LOOSE_PHONE.finditer(text)) if numbers else ())):
        for start, end in found:
            if busy.find(1, start, end) < 0:
                spans.append((kind, start, end))
                busy[start:end] = b"\1" * (end - start)
    return spans


def is_ipv6(span: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(span))
    except ValueError:
        return False


def votes(text: str, kind: str, start: int, end: int) -> str:
    """One character per labeler: ``+`` for personal data, ``-`` against, ``0`` for no opinion."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    digits = _digits(span, 0, len(span))
    if kind == "email":
        span = SPELLED_DOT.sub(".", SPELLED_AT.sub("@", span))
        shape, listed, checked = span.count("@") == 1 and ".." not in span, span.rpartition(".")[2].lower() in DOMAIN_ENDINGS, None
    elif kind == "ip" and ":" in span:
        # Addresses in use begin with 2 or 3 (public), fc or fd (private) or fe80 (one network).
        first = span.partition(":")[0].lower()
        shape, listed, checked = span.count(":") == 7 or "::" in span, len(first) == 4 and first.startswith(("2", "3", "fc", "fd", "fe80")), is_ipv6(span)
    elif kind == "ip":
        first = int(span.partition(".")[0])
        shape, listed, checked = len(span) >= 7, 0 < first < 240 and first != 127, not any(len(x) > 1 and x[0] == "0" for x in span.split("."))
    elif kind == "card":
        shape, listed, checked = len(digits) in (13, 14, 15, 16), digits.startswith(CARD_PREFIXES), luhn(digits)
    else:
        shape, checked = bool(re.search(r"[ ().-]", span)), 9 <= len(digits) <= 13
        listed = digits.startswith(CALLING_CODES) if span[0] == "+" else None
    context = False if OTHER_NUMBERS.search(before) else True if CONTEXT[kind].search(before) else None
    return "".join("0" if v is None else "+" if v else "-" for v in (shape, listed, checked, context))


def estimate_reliabilities(patterns: list[str], counts: np.ndarray, strict: np.ndarray | None = None, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern means personal data, by expectation-maximisation.

    Each labeler has a rate of ``+`` and ``-`` among true and among false spans. Patterns
    marked in ``strict`` come from strict spans and count as true throughout; the others start
    from the labelers' majority. One imagined span per rate keeps all above 0.
    """
    sure = np.zeros(len(patterns), bool) if strict is None else strict
    cast = np.array([[("-0+".index(v)) for v in p] for p in patterns])
    belief = np.where(sure, 1.0, 0.5 + 0.45 * np.tanh((cast - 1).sum(axis=1) - (1.5 if strict is not None else 0)))
    for _ in range(rounds):
        logs = []
        for side in (belief, 1 - belief):
            weight = side * counts
            log = np.full(len(patterns), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for labeler in range(cast.shape[1]):
                rates = np.bincount(cast[:, labeler], weight, minlength=3) + 1
                log += np.log(rates / rates.sum())[cast[:, labeler]]
            logs.append(log)
        belief = np.where(sure, 1.0, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50))))
    return belief


def train_classifier(patterns: list[str], counts: np.ndarray, belief: np.ndarray, steps: int = 500) -> np.ndarray:
    """Each pattern's probability by a logistic regression on its votes, fitted to ``belief``."""
    votes_for = np.array([[v == "+" for v in p] + [v == "-" for v in p] + [True] for p in patterns], float)
    weights, share = np.zeros(votes_for.shape[1]), counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-votes_for @ weights))
        weights -= 2.0 * (votes_for.T @ (share * (guess - belief)) + 1e-4 * weights)
    return 1 / (1 + np.exp(-votes_for @ weights))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Per document its strict and loose spans with their votes."""
    schema = "doc_id long, spans array<struct<kind int, start int, end int, strict boolean, votes string>>"
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                               ("strict", pa.bool_()), ("votes", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py() or ""
                strict = strict_spans(text)
                spans = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
                found.append([{"kind": KINDS.index(s[0]), "start": s[1], "end": s[2], "strict": sure, "votes": votes(text, *s)}
                              for s, sure in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, schema)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, sorted by kind and start.

    A span has ``kind`` (its place in ``KINDS``), ``start`` and ``end`` in characters, the
    end exclusive, and ``strict``. A null text counts as empty and has none.
    """
    found = stored(find_candidates(docs), "spans")
    patterns = (found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.strict").count()
                .orderBy("kind", "votes", "strict").collect())
    accepted = []
    for kind in range(len(KINDS)):
        own = [r for r in patterns if r["kind"] == kind]
        if own:
            names, counts = [r["votes"] for r in own], np.array([r["count"] for r in own], float)
            sure = train_classifier(names, counts, estimate_reliabilities(names, counts, np.array([r["strict"] for r in own])))
            accepted += [f"{kind}{name}" for name, p in zip(names, sure) if p >= 0.5]
    known = F.array(*map(F.lit, accepted)) if accepted else F.array(F.lit(""))
    stays = lambda s: s["strict"] | F.array_contains(known, F.concat(s["kind"].cast("string"), s["votes"]))
    return found.select("doc_id", F.array_sort(F.filter("spans", stays)).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = find_personal_data(documents(spark, tables_dir))
    names = F.array(*map(F.lit, KINDS))
    strict = F.filter("spans", lambda s: s["strict"])
    listing = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(listing(strict), 256).alias("base_sha256"),
                        listing(F.col("spans")).alias("spans"))
