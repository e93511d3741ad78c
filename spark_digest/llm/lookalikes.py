"""Generate keyed, format-preserving surrogates and format them to match the original mention."""

import hmac
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from random import Random

from spark_digest.llm.entities import iban_remainder, luhn_checksum
from spark_digest.llm.names import (
    FAMILY,
    GENDERED_ENDINGS,
    PHONEMES_BY_SCRIPT,
    get_script,
)

_VOWELS = "aeiou"
_CONSONANTS = "".join(c for c in string.ascii_lowercase if c not in _VOWELS)
_ASCII_CLASSES = (string.digits, _VOWELS, _CONSONANTS)
_HEX = "0123456789abcdef"

# From this attempt on, format constraints are relaxed to help find an unused surrogate.
_RELAX_FORMAT_AT_ATTEMPT = 3


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates. Without the key, a surrogate reveals only the original's format."""

    key: bytes
    given_names: Mapping[str, str]

    def draw(self, kind: str, role: str, value: str, attempt: int) -> str:
        """Generate a lowercase candidate surrogate for an entity. Attempts are independent."""
        rng = self._random(kind, role, value, str(attempt))
        if kind == "name":
            return self._name(value, role, attempt, rng)
        if kind == "email":
            return self._email(value, attempt, rng)
        if kind == "ip":
            return ".".join(
                _random_octet(len(octet), attempt, rng) for octet in value.split(".")
            )
        if kind == "card":
            payload = value[0] + _randomize_characters(value[1:-1], rng)
            return payload + str(
                (luhn_checksum(value) - luhn_checksum(payload + "0")) % 10
            )
        if kind == "iban":
            country = value[:2]
            account = _randomize_characters(value[4:], rng)
            return (
                f"{country}{98 - iban_remainder(country + '00' + account):02}{account}"
            )
        if kind == "ssn":
            area, group, serial = (
                rng.randint(1, max_value) for max_value in (665, 99, 9999)
            )
            return f"{area:03}{group:02}{serial:04}"
        if kind == "secret" and not value.isdigit() and set(value) <= set(_HEX):
            return "".join(rng.choices(_HEX, k=len(value)))
        return _randomize_characters(value, rng)

    def _random(self, *seed_parts: str) -> Random:
        return Random(hmac.digest(self.key, "\0".join(seed_parts).encode(), "sha256"))

    @cached_property
    def _pools(self) -> dict[tuple[str, str], list[str]]:
        pools: dict[tuple[str, str], list[str]] = {}
        for name, gender in sorted(self.given_names.items()):
            pools.setdefault((get_script(name[0]), gender), []).append(name)
        return pools

    def _name(self, name: str, role: str, attempt: int, rng: Random) -> str:
        """Pick a known name of the same script and gender, or generate one (longer on retries)."""
        script = get_script(name[0])
        if attempt < _RELAX_FORMAT_AT_ATTEMPT and (script, role) in self._pools:
            return rng.choice(self._pools[script, role])
        if script not in PHONEMES_BY_SCRIPT:
            return _randomize_characters(
                name + name[0] * (attempt // _RELAX_FORMAT_AT_ATTEMPT), rng
            )
        consonants, vowels, endings = PHONEMES_BY_SCRIPT[script]
        n_syllables = 2 + attempt // 2
        syllables = [
            rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
        ]
        suffix = next(
            (end for end in GENDERED_ENDINGS if role == FAMILY and name.endswith(end)),
            "",
        )
        return "".join(syllables) + endings.get(role, rng.choice(consonants) + suffix)

    def _email(self, address: str, attempt: int, rng: Random) -> str:
        """Generate an email address, mapping each domain consistently and preserving its TLD."""
        user, _, domain = address.rpartition("@")
        host, dot, tld = domain.rpartition(".")
        user = _randomize_characters(
            user + "0" * (attempt // _RELAX_FORMAT_AT_ATTEMPT), rng
        )
        return f"{user}@{_randomize_characters(host, self._random('host', domain))}{dot}{tld}"


def match_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators and letter case to a surrogate."""
    if (
        kind != "name"
        and surrogate.isalnum()
        and len(surrogate) == sum(map(str.isalnum, mention))
    ):
        chars = iter(surrogate)
        surrogate = "".join(next(chars) if c.isalnum() else c for c in mention)
    if mention.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.capitalize()
    pattern = mention.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(pattern, surrogate)
    )


def _random_octet(n_digits: int, attempt: int, rng: Random) -> str:
    bounds = {1: (0, 9), 2: (10, 99), 3: (100, 255)}[n_digits]
    return str(
        rng.randint(*(bounds if attempt < _RELAX_FORMAT_AT_ATTEMPT else (0, 255)))
    )


def _randomize_characters(value: str, rng: Random) -> str:
    """Replace each digit or letter with a random one of the same type and script; keep the rest."""
    return "".join(rng.choice(_replacement_alphabet(character)) for character in value)


def _replacement_alphabet(character: str) -> str:
    if character.isascii() or not character.isalnum():
        return next(
            (charset for charset in _ASCII_CLASSES if character in charset), character
        )
    block_start = ord(character) // 128 * 128
    alphabet = [
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if (candidate.isalpha(), candidate.isalnum()) == (character.isalpha(), True)
        and candidate.upper().lower() == candidate
        and get_script(candidate) == get_script(character)
    ]
    return "".join(alphabet) or character
