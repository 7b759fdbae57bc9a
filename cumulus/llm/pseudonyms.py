"""Replace personal data by pseudonyms of the same format.

A keyed permutation maps every valid value of a kind to another valid value of
that kind: a card number keeps its length and a right check digit, an address
its four parts up to 255, a date stays a date.  Punctuation and blanks stay.
Equal values get equal pseudonyms in all documents, so records stay linked, and
different values never meet in one.  Whoever holds the key can undo it.

The permutation is a Feistel network over the digits and letters of a value;
when it leaves the valid values, it is applied again until it returns to them.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from math import prod
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_KEEP = 100_000
_ACCENTS = "".join(chr(c) for c in range(0xE0, 0x100) if chr(c).isalpha())
_ALPHABET = {c: a for a in ("0123456789", ascii_lowercase, ascii_uppercase, _ACCENTS) for c in a}


def digits_of(value: str) -> str:
    return "".join(c for c in value if c in digits)


def is_card(value: str) -> bool:
    """13 to 19 digits, not all the same, with a right Luhn check digit."""
    d = [int(c) for c in reversed(digits_of(value))]
    doubled = (2 * x - 9 * (x > 4) for x in d[1::2])
    return 13 <= len(d) <= 19 and len(set(d)) > 1 and (sum(d[::2]) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Country code, check digits and account whose rearranged number leaves 1 on division by 97."""
    v = value.replace(" ", "")
    return 15 <= len(v) <= 34 and int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97 == 1


def is_address(value: str) -> bool:
    """Four parts from 0 to 255 without leading zeros."""
    return all(p == str(int(p)) and int(p) < 256 for p in value.split("."))


def is_social_number(value: str) -> bool:
    """An area, group and serial number that can have been given out."""
    a, b, c = value.split("-")
    return a not in ("000", "666") and a < "900" and b != "00" and c != "0000"


def is_date(value: str) -> bool:
    """A day of the years 1900 to 2099, year first or last; day and month in either order."""
    parts = re.split(r"\D", value)
    if len(parts[0]) != 4:
        parts.reverse()
    y, a, b = map(int, parts)

    def exists(m: int, d: int) -> bool:
        try:
            return bool(datetime.date(y, m, d))
        except ValueError:
            return False

    return 1900 <= y < 2100 and (exists(a, b) or (len(re.split(r"\D", value)[0]) != 4 and exists(b, a)))


def is_phone(value: str) -> bool:
    """10 to 15 digits."""
    return 10 <= len(digits_of(value)) <= 15


#: Kinds in order of precedence: name, pattern, check of a value, what of it stays as it is.
KINDS: tuple[tuple[str, str, Callable[[str], bool], str], ...] = (
    ("email", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", lambda v: True, r"@.*"),
    ("iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", is_iban, r"^[A-Z]{2}"),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", is_address, r"(?!)"),
    ("date", r"(?<![\w./-])(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?:(?=[Tt]\d\d)|(?![\w/-]))", is_date, r"(?!)"),
    ("social", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", is_social_number, r"(?!)"),
    ("card", r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", is_card, r"(?!)"),
    ("phone", r"(?<![\w.+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])|(?<![\w.+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-])", is_phone, r"^\+\d{1,3}(?=[ .(-])"),
)
_PATTERNS = [(name, re.compile(p), check, re.compile(stays)) for name, p, check, stays in KINDS]
#: What a value must look like where it is only a part of a match: card numbers are printed in groups of three
#: digits or more, while columns of short numbers often have a right check digit by chance.
_PARTS = {"card": re.compile(r"\d{4,}(?:[ -]\d{3,})*")}
#: What stands before a mailbox name: another sign, or a character escaped as in a URL, such as %20.
_BEFORE_MAILBOX = re.compile(r"%[0-9A-Fa-f]{2}|[^\w.%+-]")
_LONGEST_MAILBOX = 64
_DIGIT_NEAR = re.compile(r"\d[\d().+ /-]*\d")


def valid_matches(text: str, pattern: re.Pattern[str], check: Callable[[str], bool], part: re.Pattern[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each valid value, also where other digits or words stand a separator away.

    A match that fails its check is tried without its last parts, the longest form
    first, and then from its next part on; such forms must look like ``part``.
    """
    at = seen = 0
    while m := pattern.search(text, at):
        start, at = m.start(), m.start() + 1
        ends = [m.end(), *(k for k in range(m.end() - 1, start, -1) if text[k] in " -")]
        for end in ends:
            whole = end == m.end() and start >= seen
            if (whole or part.fullmatch(text, start, end)) and check(text[start:end]):
                yield start, end
                at = end
                break
        seen = max(seen, m.end())


def mail_addresses(text: str, domain: re.Pattern[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address, looking back from its @ no further than a mailbox name can reach."""
    done = 0
    for m in domain.finditer(text):
        near = text[max(done, m.start() - _LONGEST_MAILBOX - 3) : m.start()]
        name = _BEFORE_MAILBOX.split(near)[-1].lstrip(".%+-")
        if 0 < len(name) <= _LONGEST_MAILBOX:
            done = m.end()
            yield m.start() - len(name), done


PSEUDONYMS = "doc_id long, text string, n_replaced int, spans array<struct<start:int,end:int,kind:string>>"


def _with_free(spans: list[tuple[int, int, str]], found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans, which are in order and apart, and those found that touch none of them."""
    out, at = [], 0
    for s in found:
        while at < len(spans) and spans[at][1] <= s[0]:
            at += 1
        if at == len(spans) or s[1] <= spans[at][0]:
            out.append(s)
    return sorted(spans + out) if out else spans


class Pseudonymizer:
    """Keyed pseudonyms for single values and for all values in a text."""

    def __init__(self, key: bytes) -> None:
        self.key = key
        self.known: dict[tuple[str, str], str] = {}

    def _mix(self, kind: str, step: int, half: int, size: int) -> int:
        word = hmac.digest(self.key, f"{kind}:{step}:{half}".encode(), hashlib.sha256)
        return int.from_bytes(word, "big") % size

    def _permute(self, value: str, kind: str, moving: list[int], back: bool) -> str:
        """One pass of the network over the characters at ``moving``, each within its own alphabet."""
        alphabets = [_ALPHABET[value[i]] for i in moving]
        cut = len(moving) // 2
        sides = [alphabets[:cut], alphabets[cut:]]
        sizes = [prod(map(len, s)) for s in sides]
        halves = [0, 0]
        for k, side in enumerate(sides):
            for a, i in zip(side, moving[k * cut :], strict=False):
                halves[k] = halves[k] * len(a) + a.index(value[i])
        label = f"{kind}:{''.join(a[0] for a in alphabets)}"
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            k = step % 2
            m = self._mix(label, step, halves[1 - k], sizes[k])
            halves[k] = (halves[k] + (-m if back else m)) % sizes[k]
        out = list(value)
        for k, side in enumerate(sides):
            rest = halves[k]
            for a, i in reversed(list(zip(side, moving[k * cut :], strict=False))):
                rest, at = divmod(rest, len(a))
                out[i] = a[at]
        return "".join(out)

    def value(self, value: str, kind: str, back: bool = False) -> str:
        """The pseudonym of a valid value, or with ``back`` the value of a pseudonym."""
        known = self.known.get((kind, value)) if not back else None
        if known is not None:
            return known
        _, _, check, stays = next(k for k in _PATTERNS if k[0] == kind)
        kept = stays.search(value)
        fixed = range(*kept.span()) if kept else range(0)
        moving = [i for i, c in enumerate(value) if c in _ALPHABET and i not in fixed]
        out = self._permute(value, kind, moving, back)
        while not check(out):
            out = self._permute(out, kind, moving, back)
        if not back:
            if len(self.known) > _KEEP:
                self.known.clear()
            self.known[kind, value] = out
        return out

    def text(self, text: str) -> tuple[str, list[tuple[int, int, str]]]:
        """A text with its values replaced, and (start, end, kind) of each; lengths don't change."""
        spans: list[tuple[int, int, str]] = []
        numbers = _DIGIT_NEAR.search(text) is not None
        for kind, pattern, check, _ in _PATTERNS:
            if kind == "email":
                spans += [(start, end, kind) for start, end in mail_addresses(text, pattern)]
            elif numbers:
                found = valid_matches(text, pattern, check, _PARTS.get(kind, pattern))
                spans = _with_free(spans, [(start, end, kind) for start, end in found])
        parts, at = [], 0
        for s, e, kind in spans:
            parts += [text[at:s], self.value(text[s:e], kind)]
            at = e
        return "".join(parts) + text[at:], spans


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the new ``text``, ``n_replaced`` and the ``spans`` replaced, for each row.

    E-mail names, account and card numbers, internet addresses, dates, social
    security numbers and phone numbers are replaced if they are valid; other
    numbers stay.  Positions count characters, the end exclusive, and hold for
    the old and the new text.  A null text stays null with no spans.  Repeated
    rows and null ids are kept; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = Pseudonymizer(key)
        for b in batches:
            done = [(None, []) if t is None else p.text(t) for t in b["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": b["doc_id"],
                    "text": [t for t, _ in done],
                    "n_replaced": [len(s) for _, s in done],
                    "spans": [[{"start": a, "end": e, "kind": k} for a, e, k in s] for _, s in done],
                }
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, PSEUDONYMS)
