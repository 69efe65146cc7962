"""Small test corpora with injected duplicates and edge cases. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.runtime import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "id text_key spans repeats items found fate fingerprint words hash score Count".split()


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions in ``text`` with placeholders."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "Solo"),
    (905, "NBSP\xa0inside ÉCOLE 日本語 🙂 \0 ▁mark </s>"),
    (906, random_text(906, 30_000)),
    (907, "x" * 20_000),
    (908, random_text(908, 70)),
    (908, random_text(908, 70)),
    (909, random_text(909, 60)),
    (909, random_text(910, 60)),
    (None, random_text(909, 60)),
    (None, random_text(911, 60)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} <= {"own"}


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return the selected columns as a multiset of tuples, for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def nulls_last_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
