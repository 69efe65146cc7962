"""Test containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest

from clickcast.llm.decontamination import drop_contaminated, with_contained_items
from clickcast.llm.jobs_sql import CONTAINED_TEST_ITEMS_SQL
from clickcast.operators import joins
from clickcast.runtime import create_small_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    replace_words,
    random_text,
)

BENCHMARK_ITEMS = [
    (n, f"Which of these is the {random_text(n, n)}")
    for n in (1, 4, 9, 12, 13, 24, 45, 140)
]
EDGE_CASE_ITEMS = [
    (200, None),
    (201, "?!"),
    (202, "solo"),
    (None, random_text(911, 30)),
    (300, BENCHMARK_ITEMS[3][1]),
]
ROWS = [
    *[
        (
            1000 * item_id + offset,
            f"{random_text(7, 200)} {' '.join(text.split()[offset:])} {random_text(8, 9)}",
        )
        for item_id, text in BENCHMARK_ITEMS
        for offset in (0, 1, 2, 3, 5, 9, 10, 28, 29)
    ],
    (1, "!! ".join(BENCHMARK_ITEMS[5][1].upper().split())),
    (2, f"{replace_words(BENCHMARK_ITEMS[7][1], 20, 50, 90)}\n{BENCHMARK_ITEMS[2][1]}"),
    (3, f"{random_text(5, 20_000)} {BENCHMARK_ITEMS[0][1]}"),
    *EDGE_CASE_ROWS,
]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
    )


def expected_containment_matches(text: str | None, threshold: float) -> frozenset:
    items = {
        shingles(item): item_id
        for item_id, item in reversed(BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    }
    doc_shingles = shingles(text)
    scores = (
        (item_id, len(item & doc_shingles) / len(item))
        for item, item_id in items.items()
        if item
    )
    return frozenset(pair for pair in scores if pair[1] >= threshold)


@pytest.fixture
def test_items(spark):
    return create_small_df(
        spark, BENCHMARK_ITEMS * 2 + EDGE_CASE_ITEMS, "item_id long, text string"
    )


@pytest.mark.parametrize(("threshold", "max_broadcast"), [(0.8, 1000), (0.5, 0)])
def test_finds_all_contained_items(
    spark, test_items, monkeypatch, threshold, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    docs = make_documents_df(spark, ROWS)
    rows = with_contained_items(
        docs, test_items, "leaks", min_containment=threshold
    ).collect()
    actual = Counter(
        (row.doc_id, frozenset(map(tuple, row.leaks or ()))) for row in rows
    )
    assert actual == Counter(
        (doc_id, expected_containment_matches(text, threshold)) for doc_id, text in ROWS
    )
    corpus.assert_extra_columns_preserved(rows)


def test_finds_short_items_in_longer_documents(spark):
    items = [(n, random_text(40 + n, n)) for n in (1, 2, 3, 4, 9)]
    templates = [
        "{}",
        "{} end",
        "start {}",
        f"{random_text(1, 9)} {{}}, {random_text(2, 9)}",
        "a b c d e {}",
    ]
    rows = [
        (10 * n + m, template.format(text))
        for n, text in items
        for m, template in enumerate(templates)
    ]
    expected = {doc_id: [(doc_id // 10, 1.0)] for doc_id, _ in rows}
    rows += [
        (1, f"a b c {items[0][1]}s d e"),
        (2, f"a b {replace_words(items[3][1], 2)} c"),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = create_small_df(spark, items, "item_id long, text string")
    actual = with_contained_items(docs, benchmark, "leaks").collect()
    assert {
        row.doc_id: list(map(tuple, row.leaks)) for row in actual if row.leaks
    } == expected

    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        connection.register("benchmark", benchmark.toArrow())
        sql_rows = connection.sql(CONTAINED_TEST_ITEMS_SQL).fetchall()
    assert {row[0]: [row[3:]] for row in sql_rows if row[1]} == expected


def test_preserves_uncontaminated_rows(spark, test_items):
    rows = drop_contaminated(make_documents_df(spark, ROWS), test_items).collect()
    assert to_multiset(rows, "doc_id", "text") == Counter(
        row for row in ROWS if not expected_containment_matches(row[1], 0.8)
    )
    corpus.assert_extra_columns_preserved(rows)
