"""Near-duplicate document detection using SimHash, with pigeonring filtering of candidate pairs."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import SMALL_CHUNK_BYTES, map_chunks
from clickcast.llm.buckets import (
    TILE_ROWS,
    Matcher,
    aggregate_occurrences,
    select_representatives,
    cluster_by_fingerprint,
)
from clickcast.llm.documents import (
    DOC_KEY,
    restore_null_id,
    key_columns,
    unique_column_name,
    to_utf8_bytes,
    with_findings,
)
from clickcast.llm.fingerprints import BitSegments, compute_simhashes
from clickcast.llm.lookups import join_lookup
from clickcast.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's xxhash64, so fingerprints can be reproduced in SQL.
SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's shingles, including duplicates, after ASCII lowercasing.

    Text shorter than ``shingle_words`` is a single shingle. Null or wordless text hashes to 0.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
        return np.fromiter(hashes, np.uint64)

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        hashes = list(map(hash_shingles, texts.to_pylist()))
        return pa.array(
            compute_simhashes(np.concatenate(hashes), np.array(list(map(len, hashes))))
        )

    return map_chunks(fingerprint_chunk, to_utf8_bytes(text), "long", SMALL_CHUNK_BYTES)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``leader``, the smallest key in its component."""
    fingerprints = docs.select(
        *key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stored(fingerprints).withColumn("id", F.col("fingerprint"))
    fingerprint_stats = aggregate_occurrences(fingerprints, F.struct(*DOC_KEY))
    segments = BitSegments.for_rows(fingerprint_stats.count(), max_distance)
    matcher = Matcher(segments.key_masks(), segments.within_distance_by_ring)
    components = cluster_by_fingerprint(
        fingerprint_stats.select("id", "fingerprint"), matcher, tile_rows
    )
    joined = join_lookup(
        fingerprints,
        select_representatives(fingerprint_stats, components),
        ["id"],
        "left",
    )
    return joined.select(
        *DOC_KEY,
        "fingerprint",
        F.coalesce("leader", F.struct(*DOC_KEY)).alias("leader"),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, :func:`fingerprint` and ``component_id`` of each row of ``docs``.

    Documents match if their fingerprints are within Hamming distance ``max_distance``, and each
    connected component is labelled with its smallest id. Null and empty texts match each other.
    Rows with a null id join components but never supply the label. Other columns are ignored, and
    empty input gives empty output. ``tile_rows`` controls task size and never affects the result.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance, tile_rows)
    component_id = restore_null_id("leader.doc_id").alias("component_id")
    return clustered.select(
        restore_null_id("doc_id").alias("doc_id"), "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`group_near_duplicates`.

    The row with the smallest id is kept. If that document has several rows, the choice is arbitrary.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance, TILE_ROWS)
    statuses = clustered.groupBy(
        *DOC_KEY, (F.struct(*DOC_KEY) == F.col("leader")).alias("leads")
    ).count()
    statuses = stored(statuses.filter("NOT leads OR count > 1"))
    status_col = unique_column_name(docs, "fate")
    flagged = with_findings(docs, statuses, status_col)
    deduplicated = flagged.filter(F.col(status_col).isNull())
    if not statuses.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(F.col(status_col)[0]["leads"]).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated.drop(status_col)
