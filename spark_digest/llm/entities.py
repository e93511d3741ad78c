"""Detect PII in a single text: identifiers by regex, and personal names by context."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from spark_digest.llm.names import FAMILY, TITLES, UNMARKED

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_CARD = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[0-9]{3} [0-9]{6} [0-9]{5}"
_IDENTIFIER_PATTERN = re.compile(
    "|".join(
        [
            r"(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
            r"(?i:token|secret|password|key)[\"']? ?[=:] ?[\"']?(?P<secret>(?a:[\w/+-]){16,})",
            r"\b(?:AKIA|gh[opsu]_|sk[-_])(?P<access_key>(?a:[\w-]){16,})",
            r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
            rf"(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\w)",
            rf"(?<![\w+])(?P<card>{_CARD})\b",
            r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
            r"(?:(?<![\w-])|(?<=\+1)|(?<=1-))"
            r"(?P<phone>(?:\([0-9]{3}\)\W{0,4}|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
            r"(?<!\w)\+(?:[17]|[2-9][0-9]{1,2}?)[ .-]?"
            r"(?P<world_phone>[0-9](?:[ .-]?[0-9]){6,11})\b",
        ]
    )
)
_IDENTIFIER_HINT = re.compile(r"[0-9@=:_-]|AKIA")

_CAPITAL = "[{}]".format("".join(filter(str.isupper, map(chr, range(0x530)))))
_NAME_WORD = (
    rf"{_CAPITAL}(?<!\w.)(?:['’]{_CAPITAL})?[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)?\b"
)
_ANY_NAME_WORD = re.compile(_NAME_WORD)
_NAME_RUN = re.compile(rf"({_NAME_WORD})(?=(\.)? ({_NAME_WORD})(?: ({_NAME_WORD}))?)")


class Mention(NamedTuple):
    """An entity mention at character offsets ``start`` (inclusive) to ``end`` (exclusive).

    ``value`` is the normalised form, independent of formatting. For names, ``role`` is a gender
    or ``FAMILY``; for other kinds it is empty.
    """

    start: int
    end: int
    kind: str
    role: str
    value: str


def find_mentions(text: str, given_names: Mapping[str, str]) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest match."""
    candidates = [*_find_identifiers(text), *_find_names(text, given_names)]
    mentions: list[Mention] = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_identifiers(text: str) -> Iterator[Mention]:
    for match in (
        _IDENTIFIER_PATTERN.finditer(text) if _IDENTIFIER_HINT.search(text) else ()
    ):
        kind = match.lastgroup.removeprefix("world_")
        value = match[match.lastgroup].lower()
        if kind in ("card", "iban", "phone", "ssn"):
            value = "".join(filter(str.isalnum, value))
        # Skip the Luhn check for 16-digit numbers: a mistyped card number is still sensitive.
        if kind == "card" and len(value) != 16 and luhn_checksum(value):
            continue
        if kind != "iban" or iban_remainder(value) == 1:
            yield Mention(*match.span(match.lastgroup), kind, "", value)


def _find_names(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Detect names by a leading title or known given name, then yield every use of their words."""
    roles: dict[str, str] = {}
    for match in _NAME_RUN.finditer(text):
        first, period, second, third = (
            word and word.lower() for word in match.groups()
        )
        if second in TITLES:
            continue
        if first in TITLES and third:
            gender = (
                TITLES[first]
                if TITLES[first] != UNMARKED
                else given_names.get(second, UNMARKED)
            )
            roles.setdefault(second, gender)
            roles.setdefault(third, FAMILY)
        elif first in TITLES:
            roles.setdefault(second, FAMILY)
        elif first in given_names and not period:
            roles.setdefault(first, given_names[first])
            roles.setdefault(
                second, given_names.get(second, FAMILY) if third else FAMILY
            )
    for match in _ANY_NAME_WORD.finditer(text) if roles else ():
        if role := roles.get(match[0].lower()):
            yield Mention(*match.span(), "name", role, match[0].lower())
