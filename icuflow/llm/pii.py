"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from icuflow.llm.common import identified_texts

#: Base kinds in the order in which spans of equal start are listed, then the kinds that need a checksum or context.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "id_number")

EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are matched whole (possessive, from their first digit), so long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead from every possible start, since words around the number can look like parts of it.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b))")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Characters of an account number by country; those of other countries may have any length.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Words within CONTEXT_CHARS before a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "id_number": ("ssn", "social security", "id number", "identity"),
}
CONTEXT_CHARS = 40
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "id_number": 0.3}
CONTEXT_BONUS = 0.3
MIN_ADDED_SCORE = 0.5


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers: every second digit from the right counts double, its digits summed."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Checksum of bank account numbers: first four characters moved last, letters as 10 to 35, remainder 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in EMAIL_LOCAL:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        else:
            last = at + 1
        at = text.find("@", last)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that end with a word, have their country's length and pass the checksum; the longest at each start."""
    last = 0
    for m in IBAN.finditer(text):
        if m.start() < last:
            continue
        words = m[1].split(" ")
        for n in range(len(words), 0, -1):
            number = "".join(words[:n])
            if len(number) < 15:
                break
            if IBAN_LENGTHS.get(number[:2], len(number)) == len(number) and mod97(number):
                last = m.start() + len(number) + n - 1
                yield m.start(), last
                break


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def proposed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Leftmost non-overlapping matches of each kind that pass its checks; of base kinds, a failed match is not tried again."""
    for start, end in _emails(text):
        yield start, end, "email"
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield *m.span(), "ip"
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield *m.span(), "card"
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield *m.span(), "phone"
    for start, end in _ibans(text):
        yield start, end, "iban"
    for m in ID_NUMBER.finditer(text):
        yield *m.span(), "id_number"


def find_personal_data(text: str) -> list[Span]:
    """Spans by start, then kind. Kinds beyond the base ones need a score of at least ``MIN_ADDED_SCORE``."""
    spans = []
    for start, end, kind in proposed_spans(text):
        before = text[max(0, start - CONTEXT_CHARS) : start].lower()
        near = any(re.search(rf"\b{word}", before) for word in CONTEXT[kind])
        score = min(1.0, START_SCORE[kind] + CONTEXT_BONUS * near)
        if kind in BASE_KINDS or score >= MIN_ADDED_SCORE:
            spans.append(Span(start, end, kind, round(score, 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of every document (doc_id, text): doc_id, spans array<start, end, kind, score>.

    Positions count code points, ends are exclusive. Null and empty texts have
    no spans. Each row is searched on its own, so repeated rows and ids give
    repeated results. Rows without a doc_id are left out; other columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[s._asdict() for s in find_personal_data(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<start: long, end: long, kind: string, score: double>>"
    return identified_texts(docs).mapInPandas(search, f"doc_id {doc_id}, spans {span}")
