"""Finding personal data: patterns propose spans, checksums confirm them, and
words nearby raise or lower the score.

Some kinds have a form that is proof enough (an e-mail address, a card number
that passes its checksum); these are always reported.  Others look like plain
numbers and are reported only where their checksum and the words around them
give a high enough score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

#: Characters before and after a span in which context words count.
NEARBY = 40
#: The least score of a reported span whose form alone is no proof.
LEAST_SCORE = 0.5

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long words without one cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(text: str) -> bool:
    """The checksum of payment cards: every second digit from the right is doubled."""
    digits = [int(c) for c in reversed(_digits(text))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """The checksum of international bank account numbers."""
    account = re.sub(r"\s", "", text).upper()
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _card(text: str) -> bool:
    return 14 <= len(_digits(text)) <= 19 and luhn(text)


def _address_parts(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _social_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


@dataclass(frozen=True)
class Kind:
    name: str
    find: re.Pattern | Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern
    proven: bool  # reported whatever the words nearby are


def _words(*words: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(words) + r")\b", re.IGNORECASE)


#: In the order in which spans with the same start are listed.  A digit before a
#: number would be part of it, so patterns begin where no digit precedes.
KINDS = (
    Kind("email", emails, lambda _: True, 0.9, _words("e-?mail", "mail", "contact", "write"), True),
    Kind("ip", re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _address_parts, 0.6, _words("ip", "address", "host", "server", "login"), True),
    Kind("card", re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+"), _card, 0.7, _words("card", "visa", "mastercard", "credit", "payment"), True),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _phone, 0.7, _words("phone", "call", "tel", "mobile", "fax"), True),
    Kind("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), mod97, 0.8, _words("iban", "account", "bank", "konto", "cuenta", "compte"), False),
    Kind("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _social_number, 0.4, _words("ssn", "social", "security", "insurance"), False),
)
_ANY_DIGIT = re.compile("[0-9]")


def _proposed(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    if isinstance(kind.find, re.Pattern):
        return (m.span() for m in kind.find.finditer(text))
    return kind.find(text)


def personal_spans(text: str) -> list[dict]:
    """All personal data of one text as kind, start, end (exclusive, in characters) and score from 0 to 1."""
    found = []
    has_digit = _ANY_DIGIT.search(text)
    for order, kind in enumerate(KINDS):
        if kind.name != "email" and not has_digit:
            continue
        for start, end in _proposed(kind, text):
            if not kind.valid(text[start:end]):
                continue
            around = text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY]
            score = round(kind.score + (0.1 if kind.proven else 0.2) * bool(kind.context.search(around)), 2)
            if kind.proven or score >= LEAST_SCORE:
                found.append((start, order, {"kind": kind.name, "start": start, "end": end, "score": score}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def personal_data(text: Column | str) -> Column:
    """A column with the personal data of each text, ordered by start and then by kind.

    Kinds are matched independently, so spans of different kinds may overlap.
    Null and empty texts give an empty list.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for texts in batches:
            yield pa.array([personal_spans(t.as_py() or "") for t in texts], kind)

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, SPANS).asNondeterministic()(text)
