"""Fuzzy line deduplication: keep one line per cluster of exact or near-duplicates in a corpus."""

from __future__ import annotations

import math
import re
import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm import buckets
from clickcast.llm.batches import (
    SMALL_CHUNK_BYTES,
    lengths_to_offsets,
    map_chunks,
    positions_in_runs,
)
from clickcast.llm.components import EDGE_SCHEMA, connected_components
from clickcast.llm.documents import (
    DOC_KEY,
    key_columns,
    evaluate_once,
    unique_column_name,
    to_utf8_bytes,
    with_findings,
)
from clickcast.llm.hashing import HashedWords, hash_runs
from clickcast.llm.line_matching import (
    SHARD_SCHEMA,
    FrequencySketch,
    PrefixFilter,
    fingerprints,
    gram_words,
    link,
    filter_candidates,
    screen_tiles,
    sketch,
)
from clickcast.llm.lookups import join_lookup, row_count
from clickcast.llm.storage import stored
from clickcast.operators.joins import broadcast_if_small

MIN_SIMILARITY = 0.8
# Performance tuning only: the sample size for frequency estimation, the amount of text whose
# n-grams one task filters, and the number of lines per tile in the first pass.
SAMPLE_BYTES = 12 << 20
SHARD_BYTES = 8 << 20
FIRST_TILE_ROWS = 64

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII spaces and punctuation: Latin-1 symbols, general punctuation and ideographic marks.
_OTHER_PUNCTUATION = re.compile(
    r"[\N{NO-BREAK SPACE}-\N{INVERTED QUESTION MARK}"
    r"\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}"
    r"\N{IDEOGRAPHIC SPACE}-\N{DITTO MARK}]"
)
_FIRST_BYTES_OF_OTHER_PUNCTUATION = b"\xc2\xe2\xe3"


def normalise_text(text: bytes) -> bytes:
    """Lowercase UTF-8 text and replace punctuation with spaces."""
    lowered = text.decode(errors="replace").lower()
    if any(byte in text for byte in _FIRST_BYTES_OF_OTHER_PUNCTUATION):
        lowered = _OTHER_PUNCTUATION.sub(" ", lowered)
    return lowered.encode().translate(_PUNCTUATION_AS_SPACE)


def _fingerprint_lines(texts: pa.Array) -> pa.Array:
    """List ``line_no``, ``id``, ``fingerprint`` and ``content`` for each text's lines with words."""
    lines_by_text = [normalise_text(text).split(b"\n") for text in texts.to_pylist()]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    contents = [line for lines in lines_by_text for line in lines]
    words = HashedWords.of(contents)
    columns = {
        "line_no": positions_in_runs(n_lines).astype(np.int32),
        "id": hash_runs(words.hashes, words.counts).view(np.int64),
        "fingerprint": fingerprints(words).ravel().view(np.int64),
        "content": pa.array(contents, pa.binary()),
    }
    line_structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    has_words = words.counts > 0
    offsets = lengths_to_offsets(has_words)[lengths_to_offsets(n_lines)]
    return pa.ListArray.from_arrays(offsets, line_structs.filter(has_words))


def _explode_lines(docs: DataFrame) -> DataFrame:
    return_type = (
        "array<struct<line_no int, id long, fingerprint long, content binary>>"
    )
    lines = map_chunks(
        _fingerprint_lines, to_utf8_bytes(), return_type, SMALL_CHUNK_BYTES
    )
    exploded = docs.select(*key_columns(), lines.alias("lines")).select(
        *DOC_KEY, F.inline("lines")
    )
    extra_columns = {
        "n_bytes": F.length("content"),
        "number": F.monotonically_increasing_id(),
    }
    return stored(exploded.withColumns(extra_columns))


def _deduplicate_lines(
    occurrences: DataFrame, line_stats: DataFrame, line_key: Column
) -> DataFrame:
    """Return one occurrence per ``id``, shuffling only the lines that have duplicates.

    Each row has a unique, materialised ``number``, which is negative for lines with duplicates.
    """
    columns = ["id", "fingerprint", "content", "n_bytes"]
    duplicates = stored(line_stats.filter("n_rows > 1").select("id", "first", "n_rows"))
    joined = join_lookup(occurrences, duplicates, ["id"], "left")
    first_occurrences = (
        joined.filter(line_key == F.col("first")).select(columns).distinct()
    )
    first_occurrences = stored(
        first_occurrences.withColumn("number", -1 - F.monotonically_increasing_id())
    )
    return (
        joined.filter("first IS NULL")
        .select(first_occurrences.columns)
        .union(first_occurrences)
    )


def _find_candidates(
    unique_lines: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return (``bucket``, ``number``) rows such that any two similar lines share a bucket."""
    n_bytes = unique_lines.agg(F.sum("n_bytes")).first()[0] or 1
    sample_factor = math.ceil(n_bytes / SAMPLE_BYTES)
    sample = (
        unique_lines.filter(F.col("id") % sample_factor == 0)
        .select("content")
        .toArrow()
    )
    frequencies = FrequencySketch.of(
        sample["content"].to_pylist(), sample_factor, gram_words(min_similarity)
    )
    n_partitions = int(
        unique_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(n_partitions, math.ceil(n_bytes / SHARD_BYTES))
    prefix_filter = PrefixFilter(frequencies, min_similarity, n_shards, tile_rows)
    shards = unique_lines.select("number", "fingerprint", "content").mapInArrow(
        prefix_filter.deal, SHARD_SCHEMA
    )
    candidates = shards.groupBy("shard").applyInArrow(
        lambda shard: filter_candidates(shard, min_similarity),
        "bucket long, number long",
    )
    return stored(candidates.distinct())


def _with_bucket_stats(members: DataFrame) -> DataFrame:
    """Add each bucket's ``size``, and its smallest ``id`` as ``hub``."""
    aggregates = F.count("*").alias("size"), F.min("id").alias("hub"), row_count()
    return stored(
        join_lookup(
            members, stored(members.groupBy("bucket").agg(*aggregates)), ["bucket"]
        )
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each line to a small tile of its largest bucket, and add the ``hub`` to each tile."""
    largest_buckets = members.groupBy("id").agg(
        F.max(F.struct("size", "hub")).alias("home")
    )
    tile = F.xxhash64(
        "home", F.pmod("id", F.ceil(F.col("home.size") / FIRST_TILE_ROWS))
    )
    assignments = largest_buckets.select(
        tile.alias("tile"), F.explode(F.array("id", "home.hub")).alias("id")
    )
    return assignments.distinct()


def _cluster_similar_lines(
    unique_lines: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return the :func:`connected_components` of all pairs of similar lines.

    The first pass resolves small buckets and cheaply links most near-duplicates in large ones. The
    second compares the lines in large buckets that are still disconnected. Both filter on sketches
    first to minimise the amount of text shuffled.
    """
    candidates = _find_candidates(unique_lines, min_similarity, tile_rows)
    candidate_keys = broadcast_if_small(stored(candidates.select("number").distinct()))
    texts = unique_lines.join(candidate_keys, "number", "semi").selectExpr(
        "number", "id AS line", "content"
    )
    sketch_schema = "number long, line long, content binary, n_words int, wide binary"
    texts = stored(texts.mapInArrow(sketch, sketch_schema))
    id_lookup = broadcast_if_small(texts.selectExpr("number", "line AS id"))
    members = _with_bucket_stats(candidates.join(id_lookup, "number").drop("number"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        columns = ["id", "line", "n_words", "wide"]
        sketches = buckets.by_tile(tiles.join(texts, "line"), columns)
        filter_by_sketch = partial(screen_tiles, min_similarity=min_similarity)
        filtered = stored(
            sketches.mapInArrow(filter_by_sketch, "tile long, id long, line long")
        )
        tiled_texts = buckets.by_tile(
            texts.join(broadcast_if_small(filtered), "line"), ["id", "content"]
        )
        return tiled_texts.mapInArrow(
            partial(link, min_similarity=min_similarity), EDGE_SCHEMA
        )

    is_small = F.col("size") <= min(FIRST_TILE_ROWS, tile_rows)
    small_buckets = members.filter(is_small)
    large_buckets = members.filter(~is_small)
    tiles = small_buckets.selectExpr("bucket AS tile", "id").union(
        _assign_initial_tiles(large_buckets)
    )
    components = connected_components(find_edges(tiles.selectExpr("*", "id AS line")))
    if large_buckets.isEmpty():
        return components
    large_buckets = large_buckets.selectExpr("bucket", "id", "id AS line")
    tiles = buckets.pairs_of_blocks(large_buckets, components, tile_rows)
    return connected_components(components.union(find_edges(tiles)))


def find_repeated_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    tile_rows: int = buckets.TILE_ROWS,
) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of all but the first line per cluster.

    Text is split on line feeds and compared by word after :func:`normalise_text`. Two lines match
    if 1 - word edit distance / max word count is at least ``min_similarity``, with no false
    negatives. Clusters are the connected components of these matches. The first line of a cluster,
    ordered by document id and then line number, is returned as ``leader``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"Similarity must be above 0 and at most 1, but is {min_similarity}"
        )
    line_key = F.struct(*DOC_KEY, "line_no")
    occurrences = _explode_lines(docs)
    line_stats = buckets.aggregate_occurrences(occurrences, line_key)
    unique_lines = _deduplicate_lines(occurrences, line_stats, line_key)
    representatives = buckets.select_representatives(
        line_stats, _cluster_similar_lines(unique_lines, min_similarity, tile_rows)
    )
    locations = occurrences.select(*DOC_KEY, "line_no", "id")
    duplicates = join_lookup(locations, representatives, ["id"]).filter(
        line_key != F.col("leader")
    )
    return duplicates.select(*DOC_KEY, "line_no", "leader")


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines reported by :func:`find_repeated_lines` from the ``text`` column.

    All rows and other columns are preserved, even if a text becomes empty. Null texts and lines
    without words are unchanged. Duplicate rows count as one document and keep the same lines.
    ``count_as`` names a column, added or replaced, for the number of lines removed.
    """
    duplicates_col = unique_column_name(docs, "repeats")
    duplicates = find_repeated_lines(docs, min_similarity).drop("leader")
    duplicate_line_nos = F.col(duplicates_col)["line_no"]

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicate_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = evaluate_once(F.split("text", "\n"), drop_duplicate_lines)
    updates = {
        "text": F.when(duplicate_line_nos.isNull(), F.col("text")).otherwise(
            deduplicated_text
        )
    }
    if count_as:
        updates[count_as] = F.coalesce(F.array_size(duplicate_line_nos), F.lit(0)).cast(
            "long"
        )
    return (
        with_findings(docs, duplicates, duplicates_col)
        .withColumns(updates)
        .drop(duplicates_col)
    )
