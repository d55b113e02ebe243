"""Detect PII in text: identifiers by their format, and person names by titles and known given names."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from stayrisk.llm.person_names import (
    ABBREVIATED_TITLES,
    GIVEN_NAMES,
    HAN_SURNAMES,
    HAN_TITLES,
    TITLES,
)

GIVEN_NAME, SURNAME = "given_name", "surname"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_COUNTRY_CODE = r"\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"

# Alternatives are tried in order. Groups are named by entity kind, with a numeric suffix if a kind has several formats.
_IDENTIFIER_PATTERN = re.compile(
    rf"""
    (?<![A-Za-z0-9]) (?P<email> \w[\w.%+'-]{{0,63}} @ (?:[\w-]{{1,63}}\.){{1,8}} [^\W\d_]{{2,24}} )
    | (?<![A-Za-z0-9]) (?:
        (?P<iban> [A-Z]{{2}}[0-9]{{2}} (?:\ ?[A-Z0-9]{{4}}){{2,7}} (?:\ ?[0-9]{{1,3}})? )
      | (?P<ipv6> (?:[0-9A-Fa-f]{{1,4}}::?){{2,7}} [0-9A-Fa-f]{{1,4}} )
      | (?<![0-9]\.) (?:
          (?P<ipv4> (?:{_OCTET}\.){{3}} {_OCTET} ) (?!\.[0-9])
        | (?P<ssn> [0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}} )
        | (?P<card> [0-9]{{13,19}} | [0-9]{{4}} (?:[ -][0-9]{{4}}){{3}} | [0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}} )
        | (?:{_COUNTRY_CODE})? (?P<phone1> (?:\([0-9]{{3}}\)\ ?|[0-9]{{3}}[ .-]) [0-9]{{3}}[ .-][0-9]{{4}} )
        | {_COUNTRY_CODE} (?P<phone2> (?:\([0-9]{{1,4}}\)[ .-]?)? [0-9] (?:[ .-]?[0-9]){{6,11}} )
        | 0 (?P<phone3> [1-9] (?:[ .][0-9]{{2}}){{4}} | [1-9][0-9]{{1,3}} [ /-] [0-9]{{3,4}}\ ?[0-9]{{3,4}} )
      )
    ) (?![A-Za-z0-9])
    """,
    re.VERBOSE,
)
_LINE_WITH_IDENTIFIER = re.compile(r"^[^\n0-9@]*+[0-9@].*", re.MULTILINE)

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_CAPITALIZED_WORD = regex.compile(
    r"(?<![\p{L}\p{N}])\p{Lu}(?:['’]\p{Lu})?[\p{Lu}\p{Ll}]{1,39}(?![\p{L}\p{N}])"
)
_NAME_SEPARATOR = regex.compile(
    r"[ \xa0-]| \p{Lu}\. | (?:de|del|van|von|de la|van der) "
)
_HAN_SURNAME = re.compile(f"[{HAN_SURNAMES}](?={'|'.join(HAN_TITLES)})")

_NAME_PREFIXES = "|".join(
    form
    for word in (*_GENDER_BY_NAME, *_GENDER_BY_TITLE)
    for form in (word.title(), word.upper())
)
# Prefilter for texts that may contain PII. Uses Arrow-compatible regex syntax so it can run on whole columns.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|(?:{_NAME_PREFIXES})[ .\x{{a0}}-]|{'|'.join(HAN_TITLES)}"
)


class Entity(NamedTuple):
    """A PII span from ``start`` to ``end`` (exclusive). ``gender`` applies only to given names."""

    start: int
    end: int
    kind: str
    gender: str | None = None


def find_entities(text: str) -> list[Entity]:
    """Return non-overlapping PII entities in text order. Phone number spans exclude the dialling prefix."""
    entities, last_end = [], 0
    for entity in sorted(
        [*_find_identifiers(text), *_find_name_mentions(text)],
        key=lambda entity: (entity.start, -entity.end),
    ):
        if entity.start >= last_end:
            entities.append(entity)
            last_end = entity.end
    return entities


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the number is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if the IBAN is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Entity]:
    for line in _LINE_WITH_IDENTIFIER.finditer(text):
        offset = line.start()
        while match := _IDENTIFIER_PATTERN.search(text, offset, line.end()):
            kind = "phone" if match.lastgroup.startswith("phone") else match.lastgroup
            if is_plausible := _is_plausible_identifier(kind, match[match.lastgroup]):
                yield Entity(*match.span(match.lastgroup), kind)
            offset = match.end() if is_plausible else match.start() + 1


def _is_plausible_identifier(kind: str, value: str) -> bool:
    if kind == "card":
        # Accept 16 digits even if the Luhn check fails, since a mistyped card number is still sensitive.
        digits = re.sub("[ -]", "", value)
        return len(digits) == 16 or luhn_checksum(digits) == 0
    if kind == "iban":
        return iban_checksum(value.replace(" ", "")) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True


def _find_name_mentions(text: str) -> Iterator[Entity]:
    """Yield an entity for each word of a detected full name and for all other capitalized mentions of that word."""
    words = list(_CAPITALIZED_WORD.finditer(text))
    tags_by_word: dict[str, tuple[str, str | None]] = {}
    for gender, name_parts in _find_full_names(text, words):
        if len(name_parts) > 1:
            tags_by_word.setdefault(
                name_parts[0], (GIVEN_NAME, _GENDER_BY_NAME.get(name_parts[0], gender))
            )
        for word in name_parts:
            tags_by_word.setdefault(
                word,
                (
                    (GIVEN_NAME, _GENDER_BY_NAME[word])
                    if word in _GENDER_BY_NAME
                    else (SURNAME, None)
                ),
            )
    yield from (
        Entity(*word.span(), *tags_by_word[word[0].lower()])
        for word in words
        if word[0].lower() in tags_by_word
    )
    yield from (Entity(*match.span(), SURNAME) for match in _HAN_SURNAME.finditer(text))


def _find_full_names(
    text: str, words: list[regex.Match]
) -> Iterator[tuple[str | None, list[str]]]:
    """Yield (gender implied by the title, name parts) for each title or known given name followed by a name.

    Up to three capitalized words after the title or given name are included.
    """
    for index, first_match in enumerate(words):
        first_word = first_match[0].lower()
        if first_word not in _GENDER_BY_TITLE and first_word not in _GENDER_BY_NAME:
            continue
        next_words = []
        end = first_match.end() + (
            first_word in ABBREVIATED_TITLES and text.startswith(".", first_match.end())
        )
        for word in words[index + 1 : index + 4]:
            if word[0].lower() in _GENDER_BY_TITLE or not _NAME_SEPARATOR.fullmatch(
                text, end, word.start()
            ):
                break
            next_words.append(word[0].lower())
            end = word.end()
        if next_words:
            yield (
                (_GENDER_BY_TITLE[first_word], next_words)
                if first_word in _GENDER_BY_TITLE
                else (None, [first_word, *next_words])
            )
