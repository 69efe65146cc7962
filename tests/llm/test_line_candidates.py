"""Line dedup candidates include all similar pairs and few unrelated ones. All text is synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickcast.llm import buckets, line_matching, lines
from clickcast.llm.hashing import HashedWords
from tests.llm.corpus import make_documents_df, replace_words, random_text


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each call to ``buckets.by_tile``."""
    counts, by_tile = [], buckets.by_tile

    def by_tile_spy(members, columns):
        counts.append(members.count())
        return by_tile(members, columns)

    monkeypatch.setattr(buckets, "by_tile", by_tile_spy)
    return counts


def find_candidates_in_single_tile(contents: list[bytes]) -> list[int]:
    ids = np.arange(len(contents))
    batch = pa.record_batch(
        {"tile": 0 * ids, "id": ids, "line": ids, "content": contents}
    )
    (candidates,) = line_matching.screen_tiles(line_matching.sketch([batch]), 0.8)
    return candidates["id"].to_pylist()


def test_long_lines_that_only_share_a_vocabulary_are_rarely_compared(spark, tiled_rows):
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(400)]
    rows = [(n, " ".join(rng.choices(vocabulary, k=120))) for n in range(500)]
    duplicates_df = lines.find_repeated_lines(
        make_documents_df(spark, [*rows, (500, replace_words(rows[0][1], 3, 70))])
    )
    assert [row.doc_id for row in duplicates_df.collect()] == [500]
    assert sum(tiled_rows) < len(rows) / 2


def test_sketches_distinguish_lines_of_repeated_words():
    contents = [b"buy " * 200, b"now " * 200, b"buy " * 160 + b"now " * 40]
    assert find_candidates_in_single_tile(contents) == [0, 2]


def test_very_long_lines_match_up_to_edit_distance_threshold():
    line = random_text(1, 2000)
    for n_edits, expected in (400, True), (401, False):
        edited = replace_words(line, *range(0, 4 * n_edits, 4))
        assert (
            line_matching.are_similar(line.encode(), edited.encode(), 0.8) == expected
        )


@pytest.mark.parametrize("similarity", [1.0, 0.9, 0.8, 0.75, 0.7, 0.6, 0.5, 0.3])
@pytest.mark.parametrize("n_words", [1, 4, 5, 11, 40, 48, 49, 60, 110, 300])
def test_every_similar_pair_shares_a_bucket(similarity, n_words):
    rng, variants = random.Random(n_words), set()
    original = rng.choices([f"word{n}" for n in range(2 * n_words)], k=n_words)
    # Apply evenly spaced substitutions, deletions or insertions, up to the maximum edit distance.
    for n_old, n_new in (1, 1), (1, 0), (0, 1):
        max_edits = int(
            n_words * (1 - similarity) / (1 if n_old else similarity) + 1e-9
        )
        for n_edits in 0, max_edits // 2, max_edits:
            words = list(original)
            for edit_index in reversed(range(n_edits)):
                start = (2 * edit_index + 1) * n_words // (2 * n_edits)
                words[start : start + n_old] = [f"new{rng.random()}"] * n_new
            variants.add(" ".join(words).encode())
    contents = sorted(variants)
    line_ids = 40_000 * np.arange(len(contents)) - 100_000
    fingerprints = (
        line_matching.fingerprints(HashedWords.of(contents)).ravel().view(np.int64)
    )
    batch = pa.record_batch(
        {"number": line_ids, "fingerprint": fingerprints, "content": contents}
    )
    frequencies = line_matching.FrequencySketch.of(
        contents, 1, line_matching.gram_words(similarity)
    )
    bucketed = line_matching.PrefixFilter(
        frequencies, similarity, 1, buckets.TILE_ROWS
    ).deal([batch])
    buckets_by_id = {line_id: set() for line_id in line_ids}
    for row in line_matching.filter_candidates(
        pa.Table.from_batches(bucketed), similarity
    ).to_pylist():
        buckets_by_id[row["number"]].add(row["bucket"])
    for (a, left), (b, right) in combinations(zip(line_ids, contents, strict=True), 2):
        assert buckets_by_id[a] & buckets_by_id[b] or not line_matching.are_similar(
            left, right, similarity
        )


def test_lines_sharing_boilerplate_are_compared_in_one_pass(spark, monkeypatch):
    second_pass_counts = []
    pairs_of_blocks = buckets.pairs_of_blocks

    def pairs_of_blocks_spy(members, groups, tile_rows):
        second_pass_counts.append(members.count())
        return pairs_of_blocks(members, groups, tile_rows)

    monkeypatch.setattr(buckets, "pairs_of_blocks", pairs_of_blocks_spy)
    rows = [
        (n, f"{random_text(n, 20)} {random_text(1000 + n // 4, 60)}") for n in range(40)
    ]
    duplicates_df = lines.find_repeated_lines(
        make_documents_df(spark, [*rows, (40, replace_words(rows[0][1], 5))])
    )
    assert [row.doc_id for row in duplicates_df.collect()] == [40]
    assert sum(second_pass_counts) == 0
