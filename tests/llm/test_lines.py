"""Test fuzzy line dedup against an all-pairs reference. The copyright notices are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcast.llm import lines
from clickcast.llm.edit_distance import edit_distance
from clickcast.llm.hashing import HashedWords
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    replace_words,
    random_text,
)

LONG_LINE = random_text(1, 150)
DUPLICATE_LINE_ROWS = [
    (1, f"Copyright 2019 Example Press, all rights reserved.\n\n{LONG_LINE}\n---"),
    (
        2,
        f"{random_text(2, 9)}\n\nCOPYRIGHT 2024 “Example Press” — all rights reserved\n---",
    ),
    (3, " ".join(reversed(LONG_LINE.split()))),
    (4, "1 2 3\n4 5 6\nagain\nAgain!\r\n"),
    *[
        (n, f"{replace_words(LONG_LINE, n)}\n{random_text(n, 12)}\nShare this")
        for n in range(10, 30)
    ],
]


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def expected_duplicates(rows: list[tuple], percent: int = 80) -> set[tuple]:
    occurrences = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: corpus.nulls_last_key(row[0])
    ):
        for line_no, line in enumerate(
            lines.normalise_text((text or "").encode()).split(b"\n")
        ):
            if words := tuple(line.split()):
                occurrences.setdefault(words, []).append((doc_id, text, line_no))

    def are_similar(a: tuple, b: tuple) -> bool:
        max_edits = (100 - percent) * max(len(a), len(b)) // 100
        return abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits

    groups = corpus.brute_force_components(occurrences, are_similar)
    first_seen = {
        occurrences[min(group, key=list(occurrences).index)][0]
        for group in groups.values()
    }
    return {
        location for locations in occurrences.values() for location in locations
    } - first_seen


def test_keeps_first_line_of_each_duplicate_group(spark):
    input_rows = DUPLICATE_LINE_ROWS + EDGE_CASE_ROWS
    rows = lines.remove_repeated_lines(
        make_documents_df(spark, input_rows), count_as="n"
    ).collect()
    duplicates = expected_duplicates(input_rows)
    expected = Counter()
    for doc_id, text in input_rows:
        doc_lines = (text or "").split("\n")
        kept_lines = [
            line
            for i, line in enumerate(doc_lines)
            if (doc_id, text, i) not in duplicates
        ]
        expected[
            doc_id, text and "\n".join(kept_lines), len(doc_lines) - len(kept_lines)
        ] += 1
    assert to_multiset(rows, "doc_id", "text", "n") == expected
    corpus.assert_extra_columns_preserved(rows)

    texts = {row.doc_id: row.text for row in rows}
    assert [texts[n] for n in (1, 3)] == [
        DUPLICATE_LINE_ROWS[0][1],
        DUPLICATE_LINE_ROWS[2][1],
    ]
    assert [texts[n] for n in (2, 4)] == [
        f"{random_text(2, 9)}\n\n---",
        "1 2 3\n4 5 6\nagain\n",
    ]
    assert sum(texts[n] == random_text(n, 12) for n in range(11, 30)) == 19


def test_small_tile_size_finds_same_duplicates(spark):
    actual = lines.find_repeated_lines(
        make_documents_df(spark, DUPLICATE_LINE_ROWS), tile_rows=4
    ).collect()
    expected = Counter(
        (doc_id, line_no)
        for doc_id, _, line_no in expected_duplicates(DUPLICATE_LINE_ROWS)
    )
    assert to_multiset(actual, "doc_id", "line_no") == expected


@pytest.mark.parametrize("percent", [80, 50])
def test_duplicates_depend_only_on_edit_similarity(spark, percent):
    rng, rows = random.Random(0), []
    for seed, n_words in enumerate(
        [4, 5, 9, 10, 20, 24, 25, 26, 30, 31, 32, 35, 50] * 4
    ):
        words = corpus.random_words(seed, n_words)
        n_edits = (100 - percent) * n_words // 100
        # Spread edits out to break the most bigrams. Every fourth line is one edit over the limit.
        n_edits += seed % 4 == 3
        replacements = [[], [f"other{seed}"]]
        for edit_index in reversed(range(n_edits)):
            start = edit_index * n_words // n_edits
            words[start : start + 1] = (
                replacements[seed % 4] if seed % 4 < 2 else rng.choice(replacements)
            )
        rows += [
            (2 * seed, random_text(seed, n_words)),
            (2 * seed + 1, " ".join(words)),
        ]
    actual = lines.find_repeated_lines(
        make_documents_df(spark, rows), min_similarity=percent / 100
    ).collect()
    expected = Counter(
        (doc_id, line_no) for doc_id, _, line_no in expected_duplicates(rows, percent)
    )
    assert len(expected) == 39
    assert to_multiset(actual, "doc_id", "line_no") == expected


@pytest.mark.parametrize("band", [3, 8192])
@given(st.text("abc", max_size=14), st.text("abc", max_size=14))
@settings(database=None, max_examples=400, deadline=None)
def test_bit_vector_edit_distance_matches_levenshtein(band, left, right):
    assert edit_distance(left, right, band) == levenshtein(left, right)


@given(st.lists(st.text("aaab\0é \n\x0b\x1c", max_size=40).map(str.encode), min_size=1))
@settings(database=None, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = HashedWords.of(texts)
    words = b" ".join(texts).split()
    hashes = hashed.hashes.tolist()
    assert hashed.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
