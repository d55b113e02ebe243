"""Keyed pseudonymization of PII that preserves type, format, script and gender.

The key defines a cyclic permutation of all values in a format, and a value's surrogate is its successor. Across
a whole corpus, with no lookup table or shuffle, equal values get equal surrogates, distinct values get distinct
surrogates, and no value maps to itself. If a surrogate is unusable, the next one in the cycle is taken.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

from stayrisk.llm.entities import iban_checksum, luhn_checksum
from stayrisk.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES, HAN_SURNAMES

# Groups of interchangeable characters: digits, and the vowels and consonants of each script.
_ALPHABETS = f"""
    {string.digits}
    aeiou bcdfghjklmnpqrstvwxyz àáâäèéêëìíîïòóôöùúûü çñčšž
    аеёиоуыэюя бвгджзклмнпрстфхцчшщ
    αεηιουω άέήίόύώ βγδζθκλμνξπρστφχψ
    {HAN_SURNAMES}
""".split()
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_POOL_BY_NAME = {name: names for names in GIVEN_NAMES.values() for name in names}
_FEISTEL_ROUNDS = 10


class Surrogates:
    """Generates surrogate candidates for one key, in order of preference. Inputs and outputs are lowercase."""

    def __init__(self, key: str) -> None:
        self.key = hashlib.sha256(key.encode()).digest()

    def candidates(
        self, entity_type: str, value: str, gender: str | None = None
    ) -> Iterator[str]:
        """Return surrogate candidates for a value of any entity type. Pass numbers without separators."""
        match entity_type:
            case "email":
                return self._email(value)
            case "card":
                return self._card(value)
            case "iban":
                return self._iban(value)
            case "ipv4":
                return self._ipv4(value)
            case "ipv6":
                return self._others(
                    value, [":" if c == ":" else string.hexdigits[:16] for c in value]
                )
            case "phone" | "ssn":
                return self._scrambled(value)
            case _:
                return self._word(value, gender)

    def successors(self, number: int, domain_size: int) -> Iterator[int]:
        """Iterate over all other integers below ``domain_size`` in keyed cycle order, starting after ``number``."""
        position = self._permuted(number, domain_size, forward=True)
        return (
            self._permuted((position + step) % domain_size, domain_size, forward=False)
            for step in range(1, domain_size)
        )

    def digest(self, text: str, num_bytes: int = 8) -> int:
        """Return a keyed BLAKE2b hash of ``num_bytes`` bytes as a signed integer."""
        return int.from_bytes(
            hashlib.blake2b(
                text.encode(), key=self.key, digest_size=num_bytes
            ).digest(),
            signed=True,
        )

    def _permuted(self, number: int, domain_size: int, forward: bool) -> int:
        """Apply a Feistel permutation, cycle walking until the result is in the domain (Black and Rogaway 2002)."""
        modulus = math.isqrt(domain_size - 1) + 1
        while True:
            left, right = divmod(number, modulus)
            for round_idx in (
                range(_FEISTEL_ROUNDS) if forward else reversed(range(_FEISTEL_ROUNDS))
            ):
                if forward:
                    left, right = (
                        right,
                        (left + self.digest(f"{domain_size}:{round_idx}:{right}", 64))
                        % modulus,
                    )
                else:
                    left, right = (
                        right - self.digest(f"{domain_size}:{round_idx}:{left}", 64)
                    ) % modulus, left
            if (number := left * modulus + right) < domain_size:
                return number

    def _others(
        self,
        parts: Sequence[str],
        choices: Sequence[Sequence[str]],
        separator: str = "",
    ) -> Iterator[str]:
        """Yield every combination of ``choices`` other than ``parts``, in keyed cycle order."""
        number = 0
        for part, options in zip(parts, choices, strict=True):
            number = number * len(options) + options.index(part)
        for successor in self.successors(number, math.prod(map(len, choices))):
            new_parts = []
            for options in reversed(choices):
                successor, option_idx = divmod(successor, len(options))
                new_parts.append(options[option_idx])
            yield separator.join(reversed(new_parts))

    def _scrambled(self, value: str) -> Iterator[str]:
        return self._others(value, [_get_alphabet(character) for character in value])

    def _word(self, word: str, gender: str | None = None) -> Iterator[str]:
        """Yield other given names of the same gender and script, then synthetic words of the same shape and suffix."""
        pool = _POOL_BY_NAME.get(word) or GIVEN_NAMES.get(
            (_get_script(word[0]), gender)
        )
        if pool:
            yield from self._others(
                [word if word in pool else pool[self.digest(word) % len(pool)]], [pool]
            )
        suffix = _get_gendered_suffix(word)
        synthetic = (
            stem + suffix for stem in self._scrambled(word.removesuffix(suffix))
        )
        yield from (
            name
            for name in synthetic
            if _get_gendered_suffix(name) == suffix and name not in _POOL_BY_NAME
        )

    def _email(self, address: str) -> Iterator[str]:
        """Yield addresses with each run of letters or digits replaced like a name, keeping the top-level domain."""
        prefix, _, tld = address.rpartition(".")
        parts = re.split(r"([^\W\d_]+|\d+)", prefix)
        for replacements in zip(*map(self._word, parts[1::2])):
            parts[1::2] = replacements
            yield f"{''.join(parts)}.{tld}"

    def _card(self, digits: str) -> Iterator[str]:
        """Yield card numbers with the same network digit and Luhn checksum, so valid numbers stay valid."""
        for middle in self._scrambled(digits[1:-1]):
            yield f"{digits[0]}{middle}{(luhn_checksum(digits) - luhn_checksum(f'{digits[0]}{middle}0')) % 10}"

    def _iban(self, iban: str) -> Iterator[str]:
        for bban in self._scrambled(iban[4:]):
            yield f"{iban[:2]}{98 - iban_checksum(f'{iban[:2]}00{bban}'):02d}{bban}"

    def _ipv4(self, address: str) -> Iterator[str]:
        octets = address.split(".")
        return self._others(
            octets,
            [_list_padded_octets(len(str(int(octet))), len(octet)) for octet in octets],
            ".",
        )


def _get_gendered_suffix(word: str) -> str:
    return next(
        (
            suffix
            for suffix in GENDERED_ENDINGS
            if word.endswith(suffix) and len(word) > len(suffix) + 1
        ),
        "",
    )


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


@cache
def _list_padded_octets(digits: int, width: int) -> list[str]:
    return [str(octet).zfill(width) for octet in _OCTET_RANGES[digits]]


@cache
def _get_alphabet(character: str) -> str:
    """Return the character's predefined alphabet, or else nearby unlisted code points of its script and category."""
    if predefined := next(
        (alphabet for alphabet in _ALPHABETS if character in alphabet), ""
    ):
        return predefined
    if not character.isalnum() or character.upper().lower() != character:
        return character
    start = ord(character) & ~127
    char_class = (_get_script(character), unicodedata.category(character))
    similar = (
        c
        for c in map(chr, range(start, start + 128))
        if (_get_script(c), unicodedata.category(c)) == char_class
    )
    return "".join(
        c for c in similar if c.upper().lower() == c and c not in "".join(_ALPHABETS)
    )
