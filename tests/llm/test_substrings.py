"""Test substring dedup against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

from clickcast.llm.substrings import remove_repeated_spans, find_repeated_spans
from clickcast.operators import joins
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    replace_words,
    random_text,
)

DUPLICATE_PASSAGE = random_text(1, 130)
ROWS = [
    (5, f"{random_text(2, 20)} {DUPLICATE_PASSAGE} {random_text(3, 20)}"),
    (6, f"Kept\tas  it\nwas {DUPLICATE_PASSAGE.replace(' ', chr(10))}\nand  this too "),
    (7, replace_words(DUPLICATE_PASSAGE, 60)),
    (8, " ".join(DUPLICATE_PASSAGE.split()[:49])),
    (9, " ".join(DUPLICATE_PASSAGE.split()[7:57])),
    (10, DUPLICATE_PASSAGE.upper()),
    (11, f"{random_text(4, 55)} {random_text(4, 55)}"),
    (12, "la " * 60),
    (13, "la " * 200),
    (950, random_text(906, 30_000) + " tail"),
    *[(100 + n, f"{random_text(n + 100, 3)} {DUPLICATE_PASSAGE}") for n in range(40)],
    *EDGE_CASE_ROWS,
]


def compute_expected_rows(rows: list[tuple], window_words: int) -> Counter:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window, result = {}, Counter()
    for doc_id, words in sorted(
        tokenized_docs, key=lambda row: corpus.nulls_last_key(row[0])
    ):
        removed_positions = set()
        for start in range(len(words) - window_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_words]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window_words))
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id, deduped_text, len(removed_positions)] += 1
    return result


def count_normalized_rows(rows: list) -> Counter:
    return Counter(
        (r.doc_id, b" ".join((r.text or "").encode().split()), r.n) for r in rows
    )


def test_removes_exactly_the_windows_seen_in_earlier_documents(spark):
    rows = remove_repeated_spans(make_documents_df(spark, ROWS), count_as="n").collect()
    assert count_normalized_rows(rows) == compute_expected_rows(ROWS, 50)
    texts = dict(to_multiset(rows, "doc_id", "text").keys())
    assert texts[6] == "Kept\tas  it\nwas and  this too "
    assert (texts[901], texts[903], texts[950]) == (None, EDGE_CASE_ROWS[2][1], "tail")
    corpus.assert_extra_columns_preserved(rows)


def test_compacts_graph_with_branches_and_cycles_using_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randrange(40)))) for n in range(60)]
    result_df = remove_repeated_spans(
        make_documents_df(spark, rows), window_words=9, count_as="n"
    )
    assert count_normalized_rows(result_df.collect()) == compute_expected_rows(rows, 9)


def test_nonbranching_path_yields_single_span_with_source_location(spark):
    spans_df = find_repeated_spans(make_documents_df(spark, ROWS[:2])).drop("text_key")
    assert list(map(tuple, spans_df.collect())) == [(6, 4, 134, 5, 20)]
