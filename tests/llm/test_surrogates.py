"""Test PII pseudonymization. All names, addresses, numbers, keys and secrets are synthetic."""

import ipaddress
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spark_digest.llm.entities import find_mentions, iban_remainder, luhn_checksum
from spark_digest.llm.names import FEMININE, GIVEN_NAMES, MASCULINE, get_script
from spark_digest.llm.surrogates import replace_entities
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    make_empty_documents,
    make_edge_case_documents,
)

KEY = b"made-up key"

IDENTIFIERS = {
    "email": "Jo.Doe42@mail.example.com",
    "phone": "(017) 555-0134",
    "ip": "203.0.113.77",
    "card": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "ssn": "078-05-1120",
    "secret": "0123456789abcdef0123456789abcdef",
}
CONTACT_TEMPLATE = "Write {email}, call +1 {phone}; {ip} paid {card} to {iban}, {ssn}, token={secret} 😀."


def collect_verified_surrogates(
    spark, texts: dict[int, str], key: bytes = KEY
) -> dict[int, list[str]]:
    """Return each document's surrogates after verifying that the surrounding text is unchanged."""
    result = collect_by_doc_id(
        replace_entities(corpus(spark, texts), key), "text", "surrogates"
    )

    def get_text_outside_spans(text: str, spans: list) -> list[str]:
        boundaries = [
            0,
            *(offset for span in spans for offset in (span.start, span.end)),
            len(text),
        ]
        return [
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]

    for doc_id, text in texts.items():
        assert get_text_outside_spans(*result[doc_id]) == get_text_outside_spans(
            text, find_mentions(text, GIVEN_NAMES)
        )
    return {
        doc_id: [text[span.start : span.end] for span in spans]
        for doc_id, (text, spans) in result.items()
    }


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5 of 2025-03-10 costs 1,234,567.89 or 999.1.1.1.",
        "Order 1234567890123 @ home, key: short, GB00 WEST 1234 5698 7654 32.",
        "The Red Sea. Anna. Went home.",
    ],
)
def test_text_without_pii_has_no_mentions(text):
    assert find_mentions(text, GIVEN_NAMES) == []


def test_identifier_surrogates_preserve_format_and_have_valid_checksums(spark):
    surrogates = dict(
        zip(
            IDENTIFIERS,
            collect_verified_surrogates(
                spark, {1: CONTACT_TEMPLATE.format(**IDENTIFIERS)}
            )[1],
        )
    )
    assert (
        surrogates.keys() == IDENTIFIERS.keys()
        and not surrogates.items() & IDENTIFIERS.items()
    )
    assert re.fullmatch("[0-9a-f]{32}", surrogates.pop("secret"))
    assert all(
        shape(value) == shape(IDENTIFIERS[entity_type])
        for entity_type, value in surrogates.items()
    )
    assert luhn_checksum(
        surrogates["card"].replace(" ", "")
    ) == 0 and ipaddress.ip_address(surrogates["ip"])
    assert iban_remainder(surrogates["iban"].replace(" ", "")) == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = {
        1: "Anna Vell met Peter Osk. Later VELL thanked Peter.",
        2: "Ms. Vell left.",
        3: "Ольга Зюкова и Γιώργος Βλαμίδης",
    }
    surrogates = collect_verified_surrogates(spark, texts)
    anna, vell, peter, osk, *repeat_mentions = surrogates[1]
    assert repeat_mentions == [vell.upper(), peter] and surrogates[2] == [vell]
    assert len({anna, vell, peter, osk, "Anna", "Vell", "Peter", "Osk"}) == 8
    genders = [
        GIVEN_NAMES[name.lower()] for name in (anna, peter, *surrogates[3][0::2])
    ]
    assert genders == [FEMININE, MASCULINE] * 2
    assert [set(map(get_script, name)) for name in surrogates[3]] == [
        {"CYRILLIC"}
    ] * 2 + [{"GREEK"}] * 2
    assert surrogates[3][1].endswith("ова") and surrogates[3][3].endswith("ης")


def test_surrogate_is_determined_by_normalized_value_and_key(spark):
    texts = {1: "017-555-0134", 2: f"{LONG_TEXT} (017) 555 0134"}
    surrogates = collect_verified_surrogates(spark, texts)
    assert re.sub(r"\D", "", surrogates[1][0]) == re.sub(r"\D", "", surrogates[2][0])
    assert (
        collect_verified_surrogates(spark, {9: texts[1]})[9]
        == surrogates[1]
        != collect_verified_surrogates(spark, texts, b"other")[1]
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    texts = {doc_id: ".".join(f"{doc_id:04}") for doc_id in range(3000)}
    surrogates = {
        value for [value] in collect_verified_surrogates(spark, texts).values()
    }
    assert len(surrogates) == len(texts) and surrogates.isdisjoint(texts.values())


def test_no_raw_pii_remains_in_checkpoint_dir(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    files_before = list_checkpoint_files()
    replace_entities(corpus(spark, {1: IDENTIFIERS["ip"]}), KEY)
    new_file_contents = [
        str(pq.read_table(file).to_pylist())
        for file in list_checkpoint_files() - files_before
    ]
    assert new_file_contents and IDENTIFIERS["ip"] not in "".join(new_file_contents)


def test_edge_case_documents(spark):
    assert collect_by_doc_id(
        replace_entities(make_edge_case_documents(spark), KEY), "text"
    ) == EDGE_CASE_TEXTS | {0: ""}


def test_empty_input(spark):
    assert replace_entities(make_empty_documents(spark), KEY).collect() == []
