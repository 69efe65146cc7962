"""Test that salting distributes hot keys across tasks without changing results.

All texts and conversations are synthetic.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.llm import (
    chat,
    lines,
    lookups,
    near_duplicates,
    neighbours,
    pieces,
    substrings,
)
from clickcast.runtime import create_small_df
from tests.llm.corpus import make_documents_df, replace_words, random_text

PASSAGE = random_text(1, 200)
NEAR_DUPLICATE_ROWS = [
    (n, f"{replace_words(PASSAGE, n // 3)}\nShare this") for n in range(24)
] + [(24, random_text(2, 60))]


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 20 THEN id div 4 END AS key"
    return spark.range(0, n_rows, 1, 2).selectExpr(key_expr, "id")


@pytest.mark.usefixtures("as_on_a_large_corpus")
@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark, 200)
    lookup_df = (
        skewed_df.groupBy("key")
        .agg(lookups.row_count())
        .filter("key IS NULL OR key % 3 = 0")
    )
    lookup_df = lookup_df.withColumn("value", F.explode(F.lit([1, 2])))
    unsalted = skewed_df.join(lookup_df.drop("n_rows"), "key", how)
    salted = lookups.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert salted.columns == unsalted.columns
    assert Counter(salted.collect()) == Counter(unsalted.collect())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_balances_partitions(spark, setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", 8)
    monkeypatch.setattr(lookups, "ROWS_PER_PART", 20)
    skewed_df = make_skewed_df(spark, 16_000)
    key_counts = skewed_df.groupBy("key").agg(lookups.row_count())
    joined = lookups.join_salted(skewed_df, key_counts, ["key"], "left")
    partition_sizes = Counter(joined.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 16_000
    assert max(partition_sizes.values()) < 1.3 * 16_000 / 8


def cut_passages(spark) -> Counter:
    return Counter(
        substrings.remove_repeated_spans(
            make_documents_df(spark, NEAR_DUPLICATE_ROWS)
        ).collect()
    )


def cut_lines(spark) -> Counter:
    return Counter(
        lines.find_repeated_lines(
            make_documents_df(spark, NEAR_DUPLICATE_ROWS)
        ).collect()
    )


def group_copies(spark) -> Counter:
    groups = near_duplicates.group_near_duplicates(
        make_documents_df(spark, NEAR_DUPLICATE_ROWS), tile_rows=2
    )
    return Counter(groups.collect())


def format_chats(spark) -> tuple[list, list]:
    texts = {
        n: ["Be brief.", f"Question {n % 3}", f"Answer {n % 6}"] for n in range(18)
    }
    roles = ["system", "user", "assistant"]
    rows = [(n, turn, roles[turn], texts[n][turn]) for n in texts for turn in range(3)]
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    model = pieces.load_piece_model()
    forest = chat.format_conversations(turns_df, model)
    decoded = chat.decode_conversations(forest, model)
    return sorted(forest.segments.collect()), sorted(decoded.collect())


def index_copies(spark) -> Counter:
    rows = [(n, [1.0, [0.0, -0.0, n][n % 3]]) for n in range(18)]
    index = neighbours.build_index(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )
    return Counter(index.members.collect())


@pytest.mark.parametrize(
    "run", [cut_passages, cut_lines, group_copies, format_chats, index_copies]
)
def test_salted_joins_preserve_operator_results(spark, request, run):
    unsalted = run(spark)
    request.getfixturevalue("as_on_a_large_corpus")
    assert run(spark) == unsalted
