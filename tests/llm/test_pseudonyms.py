"""Pseudonymisation preserves formats and referential integrity. All PII here is synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clickcast.llm.pseudonyms import feistel, pseudonymise
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import get_explain_plan

VALID_PII_BY_TYPE = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "email": ["ann.lee7@mail.example.com", "ANN.LEE7@MAIL.EXAMPLE.COM"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "February 29, 1984",
        "29 February 1984",
    ],
}
INVALID_PII_TEXT = "4111111111111112 GB00WEST12345698765432 666-12-3456 1.2.3.4.5 300.1.1.1 2023-02-29 v2.0"
VALID_PII_VALUES = [value for values in VALID_PII_BY_TYPE.values() for value in values]
ROWS = [
    *[(n, f"see <{value}>!!") for n, value in enumerate(VALID_PII_VALUES)],
    (100, INVALID_PII_TEXT),
    (101, ", ".join(VALID_PII_VALUES * 20)),
    (102, "at 1984-02-29T10:00"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def rows(spark):
    docs_df = make_documents_df(spark, ROWS).withColumn("original", F.col("text"))
    result_df = pseudonymise(docs_df, "first key", kinds_as="kinds")
    assert not re.search("Python|Arrow|Exchange", get_explain_plan(result_df))
    return result_df.collect()


@pytest.fixture(scope="module")
def new(rows):
    pseudonyms = {value: row.text[5:-3] for value, row in zip(VALID_PII_VALUES, rows)}
    return {
        kind: [pseudonyms[value] for value in values]
        for kind, values in VALID_PII_BY_TYPE.items()
    }


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_replaces_valid_pii_and_preserves_format(rows, new):
    expected_kinds = [
        [kind] for kind, values in VALID_PII_BY_TYPE.items() for _ in values
    ]
    assert [row.kinds for row in rows[: len(VALID_PII_VALUES)]] == expected_kinds
    for kind, values in VALID_PII_BY_TYPE.items():
        for value, pseudonym in zip(values, new[kind], strict=True):
            assert pseudonym != value
            assert shape(pseudonym) == shape(value) or "February" in value


def test_card_iban_and_ip_pseudonyms_pass_validation(new):
    for card in new["card"]:
        luhn_terms = [
            int(digit) << pos % 2
            for pos, digit in enumerate(extract_digits(card)[::-1])
        ]
        assert sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    for iban in new["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )
    assert all(map(ipaddress.ip_address, new["ip"]))


def test_pseudonyms_are_consistent_across_formats_and_documents(rows, new):
    assert extract_digits(new["card"][0]) == extract_digits(new["card"][1])
    assert len({extract_digits(phone)[-10:] for phone in new["phone"][:3]}) == 1
    assert new["email"][0].upper() == new["email"][1]
    formats = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"
    dates = {
        datetime.strptime(*pair).date()
        for pair in zip(new["date"], formats, strict=True)
    }
    assert dates == {date.fromisoformat(new["date"][0])}
    texts = {row.doc_id: row.text for row in rows}
    assert texts[101] == ", ".join(
        [value for values in new.values() for value in values] * 20
    )
    assert texts[102] == f"at {new['date'][0]}T10:00"


def test_detects_pii_adjacent_to_other_numbers(spark):
    templates = {
        "4111 1111 1111 1111": "since 2024 {} is used",
        "5555-5555-5555-4444": "order 5123 {}",
        "BE68 5390 0754 7034": "pay {} 250 euros",
        "ES91 2100 0418 4502 0005 1332": "{} 2024",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "{} 7",
    }
    texts = [
        *templates,
        *(template.format(value) for value, template in templates.items()),
    ]
    result_df = pseudonymise(
        make_documents_df(spark, list(enumerate(texts))), "first key"
    )
    pseudonymised = dict(
        zip(texts, (row.text for row in result_df.collect()), strict=True)
    )
    for value, template in templates.items():
        assert pseudonymised[value] != value and shape(pseudonymised[value]) == shape(
            value
        )
        assert pseudonymised[template.format(value)] == template.format(
            pseudonymised[value]
        )


def test_replaces_all_cards_in_long_digit_sequence_and_trailing_pii(spark, new):
    def build_texts(values: dict[str, list[str]]) -> list[str]:
        _, card, short_card = values["card"]
        sequence = " ".join([card, "1000 " * 20_000 + card, card])
        return [
            f"{sequence} {values['date'][0]}",
            f"{card} {short_card}",
            "2020 2021 2022 2023 2024",
        ]

    docs_df = make_documents_df(spark, list(enumerate(build_texts(VALID_PII_BY_TYPE))))
    rows = pseudonymise(docs_df, "first key", kinds_as="kinds").collect()
    assert [row.text for row in rows] == build_texts(new)
    assert [row.kinds for row in rows] == [["card", "date"], ["card", "card"], []]


def test_non_pii_text_and_extra_columns_are_unchanged(rows):
    non_pii_rows = [row for row in rows if row.doc_id == 100] + rows[
        -len(EDGE_CASE_ROWS) :
    ]
    assert all((row.text, row.kinds) == (row.original, []) for row in non_pii_rows)
    corpus.assert_extra_columns_preserved(rows)


def test_pseudonymisation_is_reversible_only_with_same_key(spark, rows):
    docs_df = make_documents_df(spark, [(row.doc_id, row.text) for row in rows])
    for key, should_restore in ("first key", True), ("second key", False):
        texts = [
            row.text for row in pseudonymise(docs_df, key, backwards=True).collect()
        ]
        assert (texts == [text for _, text in ROWS]) == should_restore


def test_feistel_network_is_a_permutation(spark):
    symbols = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    pairs = (
        spark.range(210)
        .select(symbols, feistel(symbols, F.lit([7, 10, 3]), "key"))
        .collect()
    )
    inputs, outputs = zip(*pairs, strict=True)
    assert sorted(inputs) == sorted(outputs)
    assert sum(original == permuted for original, permuted in pairs) < 8
