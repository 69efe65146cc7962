"""A word-level unigram language model over a whole corpus, used as the baseline for other models.

It reads the same packed subword ids as the other models and identifies words by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import (
    SMALL_CHUNK_BYTES,
    WorkerLocal,
    iter_chunks,
    map_chunks,
)
from clickcast.llm.documents import unique_column_name
from clickcast.llm.storage import stored
from clickcast.llm.subwords import SubwordTokenizer, hash_packed_words

SMOOTHING = 0.5
# Maximum number of word counts each task holds in memory. Rarer words are looked up with a join.
MAX_FREQUENT_WORDS = 1_000_000


@dataclass(frozen=True)
class UnigramModel:
    """The ``counts`` (``word``, ``n``) of all words and end-of-text tokens, with their totals.

    ``frequent`` is a size-limited table of the most frequent words, which would skew a join.
    """

    subwords: SubwordTokenizer
    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int


def _count_words(
    batches: Iterator[pa.RecordBatch], begins_word: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hashes = [
            hash_packed_words(chunk, begins_word)[0]
            for chunk in iter_chunks(batch["ids"], SMALL_CHUNK_BYTES)
        ]
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def count_unigrams(
    texts: DataFrame,
    tokenizer: SubwordTokenizer,
    max_frequent: int = MAX_FREQUENT_WORDS,
) -> UnigramModel:
    """Count the tokens in the packed ``ids`` of every row, including duplicate rows."""
    count_partition = partial(_count_words, begins_word=tokenizer.begins_word)
    partial_counts = texts.select("ids").mapInArrow(
        count_partition, "word long, n long"
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))

    buckets = (
        counts.groupBy(F.floor(F.log2("n")))
        .agg(F.min("n"), F.count("*"), F.sum("n"))
        .collect()
    )
    n_distinct = 0
    n_tokens = 0
    is_frequent = F.lit(False)
    for _, min_count, n_bucket_words, n_bucket_tokens in sorted(buckets, reverse=True):
        n_distinct = n_distinct + n_bucket_words
        n_tokens = n_tokens + n_bucket_tokens
        if n_distinct <= max_frequent:
            is_frequent = F.col("n") >= min_count
    return UnigramModel(
        tokenizer, counts, counts.where(is_frequent).toArrow(), n_tokens, n_distinct
    )


def with_unigram_scores(texts: DataFrame, model: UnigramModel) -> DataFrame:
    """Replace the packed ``ids`` column with ``n_tokens``, ``n_known`` and ``base_score``.

    Tokens are the words plus the end-of-text token, so an empty text has one. ``n_known`` counts
    the tokens in the model's vocabulary. The score is the sum over tokens of
    ``log10((count + 0.5) / (all tokens + 0.5 * (distinct tokens + 1)))``. Other columns are
    preserved unless they share a name with an output column.
    """
    frequent_index = WorkerLocal(partial(pd.Index, model.frequent["word"].to_numpy()))
    frequent_log_counts = np.append(
        np.log10(model.frequent["n"].to_numpy() + SMOOTHING), 0
    )
    begins_word = model.subwords.begins_word

    def score_frequent_words(packed: pa.Array) -> pa.Array:
        hashes, offsets = hash_packed_words(packed, begins_word)
        indices = frequent_index.get().get_indexer(hashes)
        misses = np.flatnonzero(indices == -1)
        rare_hashes = pa.ListArray.from_arrays(
            np.searchsorted(misses, offsets), hashes[misses]
        )
        log_sums = np.add.reduceat(frequent_log_counts[indices], offsets[:-1])
        return pa.StructArray.from_arrays(
            [np.diff(offsets), log_sums, rare_hashes], ["n", "logs", "rare"]
        )

    row_id_col, lookup_col, rare_col = (
        unique_column_name(texts, name) for name in ("row", "own", "joined")
    )
    return_type = "struct<n long, logs double, rare array<long>>"
    df = texts.withColumn(
        lookup_col,
        map_chunks(score_frequent_words, F.col("ids"), return_type, SMALL_CHUNK_BYTES),
    )
    df = stored(df.withColumn(row_id_col, F.monotonically_increasing_id()).drop("ids"))

    rare_words = df.select(row_id_col, F.explode(f"{lookup_col}.rare").alias("word"))
    log_sum = F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs")
    totals = F.struct(log_sum, F.count_if(F.isnull("n")).alias("n_unknown")).alias(
        rare_col
    )
    rare_scores = (
        rare_words.join(model.counts, "word", "left").groupBy(row_id_col).agg(totals)
    )

    n_tokens = F.col(f"{lookup_col}.n")
    log_numerator = F.col(f"{lookup_col}.logs") + F.coalesce(
        f"{rare_col}.logs", F.lit(0.0)
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - F.coalesce(f"{rare_col}.n_unknown", F.lit(0)),
        "base_score": log_numerator - n_tokens * log_total,
    }
    return (
        df.join(rare_scores, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, lookup_col, rare_col)
    )
