"""Benchmark decontamination: find short test items inside long documents, entirely in Spark SQL.

Jaccard similarity is unsuitable because it tends to zero as the document grows. As in LSH Ensemble
(Zhu et al., 2016), the items are instead partitioned by size, and each partition's upper bound
sets the length of its MinHash signatures. These bottom-k signatures are longer than the number of
shingles a matching document may be missing, so every match shares some signature values and there
are no false negatives. Candidates are then verified by exact containment.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.documents import (
    DOC_KEY,
    key_columns,
    evaluate_once,
    unique_column_name,
    with_findings,
)
from clickcast.llm.storage import stored
from clickcast.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# A candidate must share at least this many signature values, unless the item has fewer.
MIN_MATCHES = 2

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _shingle_starts(words: Column, shingle_words: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))


def _shingle_at(words: Column, start: Column, shingle_words: int) -> Column:
    return F.concat_ws(" ", *[F.get(words, start + n) for n in range(shingle_words)])


def _document_shingles(
    docs: DataFrame, shingle_words: int, short_sizes: list[int]
) -> DataFrame:
    """Return one row per document ``shingle``, with its ``hash`` and the document's ``n_words``.

    Shingles are generated for length ``shingle_words`` and for each length in ``short_sizes``.
    """
    words = F.col("words")
    sizes = [shingle_words, *short_sizes]
    shingles = [_shingle_at(words, F.col("start"), size) for size in sizes]
    shingle = F.explode(F.array(*shingles)) if short_sizes else shingles[0]
    return (
        docs.select(*key_columns(), _extract_words().alias("words"))
        .withColumn("start", F.explode(_shingle_starts(words, min(sizes))))
        .select(*DOC_KEY, F.size(words).alias("n_words"), shingle.alias("shingle"))
        .withColumn("hash", F.xxhash64("shingle"))
    )


def _item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items by shingle set and return one row per ``item`` and distinct ``shingle``."""

    def to_shingles(words: Column) -> Column:
        starts = _shingle_starts(words, shingle_words)
        return F.transform(
            starts, lambda start: _shingle_at(words, start, shingle_words)
        )

    shingles = F.sort_array(
        F.array_distinct(
            F.array_remove(evaluate_once(_extract_words(), to_shingles), "")
        )
    )
    items = benchmark.groupBy(shingles.alias("shingles")).agg(
        F.min("item_id").alias("item_id")
    )
    exprs = (
        "xxhash64(item_id, shingles) AS item",
        "item_id",
        "size(shingles) AS n_shingles",
    )
    exploded = items.selectExpr(*exprs, "shingles").withColumn(
        "shingle", F.explode("shingles")
    )
    return stored(exploded.drop("shingles").withColumn("hash", F.xxhash64("shingle")))


def _get_short_item_lengths(items: DataFrame, shingle_words: int) -> list[int]:
    """Return the distinct word counts of items shorter than one shingle."""
    sizes = items.select(F.size(F.split("shingle", " ")).alias("size"))
    return sorted(
        row.size
        for row in sizes.filter(sizes.size < shingle_words).distinct().collect()
    )


def _min_required_shingles(n_shingles: Column, min_containment: float) -> Column:
    """Return the shingle count needed for a match, using decimals to avoid floating-point error."""
    return F.ceil(n_shingles.cast("long") * F.lit(Decimal(str(min_containment)))).cast(
        "long"
    )


def _build_signatures(items: DataFrame, min_containment: float) -> DataFrame:
    """Build each item's bottom-k signature, with its partition's ``size_bound`` and thresholds.

    Shingles common to many items, such as those from a question template, are chosen last.
    """
    size = F.col("n_shingles")
    size_bound = F.pow(2, F.ceil(F.log2(size))).cast("long")
    length = F.least(
        size,
        size_bound - _min_required_shingles(size_bound, min_containment) + MIN_MATCHES,
    )
    n_needed = _min_required_shingles(size, min_containment)
    rank = F.row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    ranked = items.join(stored(items.groupBy("hash").count()), "hash").withColumn(
        "rank", rank
    )
    return stored(
        ranked.filter(F.col("rank") <= length).select(
            "hash",
            "item",
            "rank",
            size_bound.alias("size_bound"),
            n_needed.alias("n_needed"),
            (length - size + n_needed).alias("min_matches"),
        )
    )


def _find_candidate_pairs(shingles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the (document, ``item``) pairs whose sketches share at least ``min_matches`` values.

    A document's sketch keeps its hashes up to the largest signature hash of any size partition
    that the document is long enough to match.
    """
    partitions = (
        signatures.groupBy("size_bound").agg(F.min("n_needed"), F.max("hash")).collect()
    )
    in_sketch = F.lit(False)
    for _, n_needed, max_hash in partitions:
        in_sketch |= (F.col("n_words") >= n_needed) & (F.col("hash") <= max_hash)
    matches = shingles.filter(in_sketch).join(broadcast_if_small(signatures), "hash")
    pairs = matches.groupBy(*DOC_KEY, "item", "min_matches").agg(
        F.count_distinct("rank").alias("n")
    )
    return stored(pairs.filter("n >= min_matches").select(*DOC_KEY, "item"))


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the document key, ``item_id`` and ``containment`` for each test item in a document.

    Containment is the fraction of an item's distinct shingles that appear in the document. Words
    are lowercased runs of letters and digits. An item shorter than a shingle is treated as a single
    shingle and matches any document that contains its words consecutively. Null texts and texts
    with no words match nothing. Items with identical shingles are reported once, under their
    smallest ``item_id``.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"Containment must be above 0 and at most 1, but is {min_containment}"
        )
    docs = docs.select("doc_id", "text")
    items = _item_shingles(benchmark, shingle_words)
    signatures = _build_signatures(items, min_containment)
    short_sizes = _get_short_item_lengths(items, shingle_words)
    pairs = _find_candidate_pairs(
        _document_shingles(docs, shingle_words, short_sizes), signatures
    )

    candidate_docs = with_findings(docs, pairs, "items", "inner")
    item_hashes = broadcast_if_small(items.select("hash"))
    shingles = _document_shingles(candidate_docs, shingle_words, short_sizes)
    hash_matches = shingles.join(item_hashes, "hash", "left_semi")
    overlap = pairs.join(items, "item").join(
        hash_matches, [*DOC_KEY, "shingle"], "left_semi"
    )
    counts = overlap.groupBy(*DOC_KEY, "item", "item_id", "n_shingles").count()
    verified = counts.filter(
        F.col("count") >= _min_required_shingles(F.col("n_shingles"), min_containment)
    )
    return verified.selectExpr(*DOC_KEY, "item_id", "count / n_shingles AS containment")


def with_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "items",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add or replace ``output_col`` with each row's matches from :func:`find_contained_items`.

    The column is sorted by item id, or null if there are no matches. All other columns and all rows
    are preserved, including duplicates and rows with a null id.
    """
    temp_col = unique_column_name(docs, f"{output_col}_found")
    items = find_contained_items(docs, benchmark, shingle_words, min_containment)
    return (
        with_findings(docs, items, temp_col)
        .withColumn(output_col, F.col(temp_col))
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the rows that contain no test item, unchanged. An empty benchmark drops nothing."""
    items_col = unique_column_name(docs, "items")
    annotated = with_contained_items(
        docs, benchmark, items_col, shingle_words, min_containment
    )
    return annotated.filter(F.col(items_col).isNull()).drop(items_col)
