"""Test SimHash dedup against a naive SimHash implementation with all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcast.llm.buckets import Matcher, cluster_by_fingerprint
from clickcast.llm.components import connected_components
from clickcast.llm.fingerprints import BitSegments
from clickcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from clickcast.runtime import create_small_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    replace_words,
    brute_force_components,
    random_text,
)

ORIGINAL = random_text(1, 400)
ROWS = [
    *[(n, replace_words(ORIGINAL, *range(10, 10 * n, 10))) for n in range(1, 20)],
    *[(n, random_text(n, n)) for n in range(20, 40)],
    *[(n, "Two Words" if n % 2 else "two\nwords") for n in range(40, 70)],
    *EDGE_CASE_ROWS,
]


@cache
def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def are_near(left: int, right: int) -> bool:
    return (left ^ right).bit_count() <= 4


@pytest.fixture(scope="module")
def leaders():
    groups = brute_force_components(
        ROWS, lambda a, b: are_near(simhash(a[1]), simhash(b[1]))
    )
    return {
        row: min(groups[row], key=lambda r: corpus.nulls_last_key(r[0])) for row in ROWS
    }


def test_components_match_brute_force(spark, leaders):
    rows = group_near_duplicates(make_documents_df(spark, ROWS)).collect()
    actual = Counter((doc_id, fp % 2**64, component) for doc_id, fp, component in rows)
    assert actual == Counter((row[0], simhash(row[1]), leaders[row][0]) for row in ROWS)
    assert any(not are_near(simhash(row[1]), simhash(leaders[row][1])) for row in ROWS)


def test_keeps_one_row_per_component(spark, leaders):
    rows = drop_near_duplicates(make_documents_df(spark, ROWS)).collect()
    assert to_multiset(rows, "doc_id", "text") == Counter(set(leaders.values()))
    corpus.assert_extra_columns_preserved(rows)


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(1, 5))
@settings(database=None, max_examples=500, deadline=None)
def test_near_duplicates_share_a_bucket_key_and_pass_ring_filter(bits, extra_segments):
    segments = BitSegments(len(bits) + extra_segments, max_distance=len(bits))
    difference = sum(1 << bit for bit in bits)
    assert any(mask & difference == 0 for mask in segments.key_masks())
    assert segments.has_viable_chain(np.array([difference], np.uint64)).all()


def test_ring_filter_prunes_pairs_that_only_share_a_segment():
    differences = np.random.default_rng(0).integers(0, 2**52, 10_000, np.uint64) << 12
    assert BitSegments(5, 4).has_viable_chain(differences).mean() < 0.01


def test_segment_count_grows_with_corpus_size():
    assert [BitSegments.for_rows(10**n, 4).n_segments for n in (3, 9, 10)] == [5, 6, 7]


def test_oversized_buckets_do_not_drop_matches(spark):
    rng = random.Random(0)
    segments = BitSegments(5, 4)
    fingerprints = {rng.getrandbits(22) for _ in range(150)} | {
        1 << bit for bit in range(40)
    }
    df = create_small_df(
        spark, [(fp, fp) for fp in fingerprints], "id long, fingerprint long"
    )
    matcher = Matcher(segments.key_masks(), segments.within_distance)
    clusters_df = cluster_by_fingerprint(df, matcher, tile_rows=16)
    roots = {
        fp: min(group)
        for fp, group in brute_force_components(fingerprints, are_near).items()
    }
    assert dict(clusters_df.collect()) == {
        fp: root for fp, root in roots.items() if fp != root
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_long_chain_across_partitions_is_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (301, 300)
    ] * 2
    components_df = connected_components(
        create_small_df(spark, edges, "id long, root long")
    )
    assert sorted(components_df.collect()) == [
        *[(n, 0) for n in range(1, 200)],
        (301, 300),
    ]
