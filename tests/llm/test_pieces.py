"""Test shared-prefix Viterbi segmentation against SentencePiece and exhaustive search."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickcast.llm import pieces
from clickcast.llm.tokenizers import read_tokenizer
from clickcast.llm.viterbi import ViterbiSegmenter
from clickcast.runtime import create_small_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import get_explain_plan

# Synthetic test vocabulary.
PIECE_SCORES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.0,
    "ba": -4.9,
    "aba": -5.0,
    "bb": -3.7,
    "abab": -6.4,
}


@pytest.fixture(scope="module")
def model():
    return pieces.load_piece_model()


def best_segmentation_score(word: str) -> float:
    prefixes = [piece for piece in PIECE_SCORES if word.startswith(piece)]
    return max(
        (
            PIECE_SCORES[piece] + best_segmentation_score(word[len(piece) :])
            for piece in prefixes
        ),
        default=0,
    )


@given(st.lists(st.text("ab", max_size=9)).map(sorted))
@settings(database=None, deadline=None)
def test_segmentation_is_optimal_for_each_word(words):
    for word, parts in zip(
        words, ViterbiSegmenter(PIECE_SCORES, False).segment(words), strict=True
    ):
        assert "".join(parts) == word
        assert sum(PIECE_SCORES[part] for part in parts) == pytest.approx(
            best_segmentation_score(word)
        )


def test_each_trie_node_is_computed_once():
    segmenter = ViterbiSegmenter(PIECE_SCORES, False)
    words = ["abab", "ababa", "ababb", "abb", "b"]
    list(segmenter.segment(words))
    hits, misses, *_ = segmenter._endings.cache_info()
    assert hits + misses == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(0)
    fragments = [*"  \n\r\t.;ee==é語🙂0", "the", "ing", " " * 17, "<s>"]
    fuzzed_rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(800)]
    encoded_df = pieces.with_tokens(
        make_documents_df(spark, fuzzed_rows + EDGE_CASE_ROWS), model
    )
    rows = encoded_df.withColumn(
        "decoded", pieces.decode(F.col("token_ids"), model)
    ).collect()
    reference = SentencePieceProcessor(
        model_proto=read_tokenizer(None, pieces.DEFAULT_MODEL)
    )
    for row in rows:
        assert row.round_trip and row.decoded == row.text
        assert row.n_tokens == len(row.token_ids or [])
        if row.text is not None and pieces.WORD_MARK not in row.text:
            assert row.token_ids == reference.encode(row.text)
    corpus.assert_extra_columns_preserved(rows)
    assert get_explain_plan(encoded_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_explain_plan(encoded_df)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_id = model.ids[" word"]
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6],
        [model.byte_ids[0xFF]],
    ]
    df = create_small_df(spark, zip(id_lists), "ids array<int>")
    texts = [
        text for (text,) in df.select(pieces.decode(F.col("ids"), model)).collect()
    ]
    assert texts == [
        None,
        "",
        "word",
        "word" + "\N{REPLACEMENT CHARACTER}" * 3,
        chr(0xFFFD),
    ]
