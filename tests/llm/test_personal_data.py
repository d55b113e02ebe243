"""Tests for PII detection and surrogate replacement. All names, addresses and numbers are synthetic."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrisk.llm import queries
from stayrisk.llm.corpus import load
from stayrisk.llm.entities import find_entities, iban_checksum, luhn_checksum
from stayrisk.llm.person_names import FEMALE, GIVEN_NAMES, HAN_SURNAMES, MALE
from stayrisk.llm.personal_data import (
    SURROGATE_KEY_CONF,
    replace_in_text,
    replace_personal_data,
    count_surrogate_collisions,
)
from stayrisk.llm.surrogates import Surrogates
from tests.helpers import column
from tests.llm.helpers import table

SURROGATES = Surrogates("test key")

IDENTIFIERS = {
    "Weber.34+x@mail7.example.com": "email",
    "çé.5@mail.example.org": "email",
    "+1 (017) 555-7713": "phone",
    "202.555.0147": "phone",
    "+49 30 901820": "phone",
    "01 99 00 12 34": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "9807915762804490": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "078-05-1120": "ssn",
}
FRAGMENTS = [
    *IDENTIFIERS,
    *"@. -\nİßǅ²9",
    "Dr. ",
    "Anna ",
    "O'Neil",
    "Straße",
    "İz",
    "a",
]


def replaced(text):
    return replace_in_text(SURROGATES, text)[0]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256])
def test_successors_form_single_cycle(size):
    assert sorted([0, *SURROGATES.successors(0, size)]) == list(range(size))
    assert sorted(
        next(SURROGATES.successors(number, size), 0) for number in range(size)
    ) == list(range(size))


@pytest.mark.parametrize(("value", "kind"), IDENTIFIERS.items())
def test_surrogate_preserves_identifier_type_and_format(value, kind):
    text, (span,) = replace_in_text(SURROGATES, f"é: {value}### ok.")
    assert span["kind"] == kind and value not in text
    assert re.sub(r"\w", "x", text) == re.sub(r"\w", "x", f"é: {value}### ok.")
    assert find_entities(text) == [(span["start"], span["end"], kind, None)]
    assert replace_in_text(Surrogates("other key"), value)[0] not in text


def test_detects_full_email_address_next_to_punctuation():
    text = "-a.b@example.com, +c@example.org; 'o'neil@example.net'"
    emails = [text[entity.start : entity.end] for entity in find_entities(text)]
    assert emails == ["a.b@example.com", "c@example.org", "o'neil@example.net"]


def test_surrogates_have_valid_checksums():
    assert (
        luhn_checksum(replaced("4111111111111111"))
        == 0
        == luhn_checksum(replaced("378282246310005"))
    )
    assert iban_checksum(replaced("GB82WEST12345698765432")) == 1


@pytest.mark.parametrize(
    ("name", "script", "gender", "ending"),
    [
        ("Laura Weber", "LATIN", FEMALE, ""),
        ("Mr. Zoltan Kowalski", "LATIN", MALE, "ski"),
        ("Ольга Смирнова", "CYRILLIC", FEMALE, "ова"),
        ("Νίκος Παπαδόπουλος", "GREEK", MALE, "ος"),
    ],
)
def test_surrogate_name_preserves_gender_and_script(name, script, gender, ending):
    *_, given_name, surname = replaced(name).split()
    assert given_name.lower() in GIVEN_NAMES[script, gender] and surname.endswith(
        ending
    )
    assert (
        given_name not in name
        and surname not in name
        and f"{given_name} {surname}".istitle()
    )
    assert all(unicodedata.name(letter).startswith(script) for letter in surname)


def test_mentions_of_same_entity_get_consistent_surrogates():
    text = replaced(
        "Laura Weber ; Mrs. Weber ; LAURA ; laura.weber@example.com ; (202) 555-0147 ; 202-555-0147"
    )
    full_name, titled_name, uppercase_name, email, *phones = text.split(" ; ")
    given_name, surname = full_name.split()
    assert (titled_name, uppercase_name) == (f"Mrs. {surname}", given_name.upper())
    assert email.startswith(f"{given_name}.{surname}@".lower())
    assert len({re.sub(r"\D", "", phone) for phone in phones}) == 1


def test_surrogates_stay_unique_when_name_list_is_exhausted():
    names = [name.title() for name in GIVEN_NAMES["CYRILLIC", MALE]]
    surrogate_names = [
        person.split()[0]
        for person in replaced(", ".join(f"{name} Петров" for name in names)).split(
            ", "
        )
    ]
    assert len(set(surrogate_names) - set(names)) == len(names)
    assert len(
        set(replaced(" ".join(f"{name}先生" for name in HAN_SURNAMES)).split())
    ) == len(HAN_SURNAMES)
    assert replaced("王先生")[0] in HAN_SURNAMES[1:]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "On 2024-01-15 at 12:30:45, pi was 3.1415926535897932 and the build 1.2.3.4.5 or 999.1.1.1.",
        "We met Laura. Then we left for New York, which we miss. Miss. Nothing",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert replace_in_text(SURROGATES, text) == (text, [])


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@settings(max_examples=300, deadline=None)
def test_text_outside_entity_spans_is_unchanged(text):
    def split_on_spans(text, spans):
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        return [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]

    new_text, spans = replace_in_text(SURROGATES, text)
    assert split_on_spans(
        new_text, [(s["start"], s["end"]) for s in spans]
    ) == split_on_spans(text, [e[:2] for e in find_entities(text)])
    assert len({span["entity"] for span in spans}) == len(
        {span["surrogate"] for span in spans}
    )


def test_surrogate_mapping_is_one_to_one_across_documents(spark):
    texts = [
        f"from 1.{number // 100}.{number // 10 % 10}.{number % 10}"
        for number in range(1_000)
    ] * 2
    result_df = replace_personal_data(table(spark, texts), "test key")
    assert count_surrogate_collisions(result_df).collect() == [("ipv4", 1_000, 0, 0)]
    assert column(result_df.orderBy("doc_id"), "text") == list(map(replaced, texts))


def test_query_replaces_all_identifiers_and_preserves_other_text(spark, large_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}",
        re.IGNORECASE,
    )
    spark.conf.set(SURROGATE_KEY_CONF, "test key")
    try:
        output_texts = dict(
            queries.surrogate_texts(spark, large_dir).select("doc_id", "text").collect()
        )
    finally:
        spark.conf.unset(SURROGATE_KEY_CONF)
    for doc_id, text in (
        load(spark, large_dir, "documents").select("doc_id", "text").collect()
    ):
        pii_values = pii_pattern.findall(text) if re.search(r"\d", text) else []
        assert output_texts[doc_id] == (replaced(text) if pii_values else text)
        assert not any(value in output_texts[doc_id] for value in pii_values)


def test_handles_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    result_df = replace_personal_data(odd_documents, "test key")
    assert (
        column(result_df, "text") == column(odd_documents, "text")
        and column(result_df, "entities") == [[]] * 11
    )
    long_text = "word " * 200_000 + "«Ольга Смирнова»"
    assert (
        column(replace_personal_data(table(spark, [long_text]), "test key"), "text")
        == [replaced(long_text)]
        != [long_text]
    )
    assert replace_personal_data(no_documents, "test key").isEmpty()
    with pytest.raises(ValueError):
        replace_personal_data(no_documents, "")
