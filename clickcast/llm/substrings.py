"""Substring deduplication using the compacted De Bruijn graph of a corpus.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, so a text is a walk through the graph. A junction is a node where walks branch, merge, start
or end. Splitting the walks at junctions compacts the graph into nonbranching paths (Minkin, Pham
and Medvedev, 2017). A path shared by several documents is a repeated span, which is then verified
by a digest of its words.

Most windows occur only once and are filtered out without being shuffled: equal windows have the
same minimizer (Roberts et al., 2004), so the graph only includes windows whose minimizer occurs in
at least two documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import map_chunks, map_to_struct_arrays
from clickcast.llm.documents import (
    DOC_KEY,
    key_columns,
    unique_column_name,
    to_utf8_bytes,
    with_findings,
)
from clickcast.llm.hashing import HashedWords, mix64
from clickcast.llm.lookups import join_salted, join_lookup, row_count
from clickcast.llm.storage import stored

WINDOW_WORDS = 50

Tables = Iterator[tuple[np.ndarray, ...]]

_SEGMENT_KEY = [*DOC_KEY, "offset"]
_SEGMENT_END = 0
_SPACED_WORD = re.compile(rb"\s*\S+\s*")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _coverage_mask(spans: list[dict[str, int]], length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span["start"] : span["end"]] = True
    return mask


@dataclass(frozen=True)
class _WindowExtractor:
    """Executor-side batch operations on texts and segments, using windows of ``k`` words."""

    k: int

    @cached_property
    def _factors(self) -> np.ndarray:
        return mix64(np.arange(1, self.k + 1, dtype=np.uint64)) | 1

    def _grams(self, word_hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash every n-gram. Requires at least ``n`` word hashes."""
        return np.correlate(word_hashes, self._factors[:n]).view(np.int64)

    def minimizer_runs(self, texts: list[bytes]) -> Tables:
        """Yield the minimizer, start and end of each run of windows that share a minimizer."""
        ngram_size = max(1, self.k // 4)
        for hashes in HashedWords.of(texts).by_text():
            if len(hashes) < self.k:
                yield tuple(np.empty((3, 0), np.int64))
                continue
            minimizers = _sliding_minimum(
                self._grams(hashes, ngram_size), self.k - ngram_size + 1
            )
            bounds = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
            )
            yield minimizers[bounds[:-1]], bounds[:-1], bounds[1:]

    def walks(self, docs: list[dict]) -> Tables:
        """Merge each document's adjacent ``runs`` into segments; yield their offsets and words."""
        for doc in docs:
            words = doc["text"].split()
            is_boundary = np.diff(
                _coverage_mask(doc["runs"], len(words)), prepend=False, append=False
            )
            starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
            texts = [
                b" ".join(words[start : end + self.k - 1])
                for start, end in zip(starts, ends)
            ]
            yield starts, np.array(texts, object)

    def visits(self, segments: list[bytes]) -> Tables:
        """Yield each segment's nodes, with a hash of each node's incoming and outgoing edges."""
        for hashes in HashedWords.of(segments).by_text():
            nodes = self._grams(hashes, self.k - 1)
            yield nodes, np.concatenate(
                [[_SEGMENT_END], nodes[:-2] * 3 + nodes[2:], [_SEGMENT_END]]
            )

    def paths(self, segments: list[dict]) -> Tables:
        """Yield the first edge, start, end and content digest of each path between two ``cuts``."""
        for segment, hashes in zip(
            segments,
            HashedWords.of([segment["words"] for segment in segments]).by_text(),
        ):
            words, cuts = segment["words"].split(), np.array(segment["cuts"], np.int64)
            starts, ends = cuts[:-1], cuts[1:] + self.k - 1
            digests = [
                sha256(b" ".join(words[a:b])).digest() for a, b in zip(starts, ends)
            ]
            yield self._grams(hashes, self.k)[starts], starts, ends, np.array(
                digests, object
            )


def _unnest(df: DataFrame, key: list[str], struct_array: Column) -> DataFrame:
    return df.select(*key, struct_array.alias("table")).select(*key, F.inline("table"))


def _find_candidate_segments(docs: DataFrame, extractor: _WindowExtractor) -> DataFrame:
    """Return segments of ``words`` covering every window that may occur in another document."""

    def select_key_and_text(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(*key_columns(), to_utf8_bytes().alias("text"), *extra_cols)

    runs = map_to_struct_arrays(
        extractor.minimizer_runs, F.col("text"), "least long, start int, end int"
    )
    runs = stored(_unnest(select_key_and_text(docs), DOC_KEY, runs))
    minimizer_stats = runs.groupBy("least").agg(
        F.expr("min(doc_id) < max(doc_id) AS is_shared"), row_count()
    )
    shared_runs = join_salted(
        runs, stored(minimizer_stats.filter("is_shared")), ["least"], "semi"
    ).drop("least")
    candidate_docs = with_findings(
        docs.select("doc_id", "text"), shared_runs, "runs", "inner", are_many=True
    )
    segments = map_to_struct_arrays(
        extractor.walks, F.struct("text", "runs"), "offset int, words binary"
    )
    return stored(
        _unnest(select_key_and_text(candidate_docs, "runs"), DOC_KEY, segments).hint(
            "rebalance"
        )
    )


def _compact(segments: DataFrame, extractor: _WindowExtractor) -> DataFrame:
    """Return one row per occurrence of a nonbranching ``path``, with its position and digest."""
    nodes = map_to_struct_arrays(
        extractor.visits, F.col("words"), "node long, turn long"
    )
    visits = (
        segments.select(*_SEGMENT_KEY, nodes.alias("nodes"))
        .select(*_SEGMENT_KEY, F.posexplode("nodes").alias("place", "visit"))
        .select(*_SEGMENT_KEY, "place", "visit.*")
    )
    is_junction = F.expr(
        f"min(turn) < max(turn) OR min(turn) = {_SEGMENT_END} AS is_junction"
    )
    junctions = stored(
        visits.groupBy("node").agg(is_junction, row_count()).filter("is_junction")
    )
    cuts = (
        join_lookup(visits, junctions, ["node"], "semi")
        .groupBy(_SEGMENT_KEY)
        .agg(F.sort_array(F.collect_set("place")).alias("cuts"))
    )
    schema = "path long, start int, end int, digest binary"
    path_structs = map_to_struct_arrays(
        extractor.paths, F.struct("words", "cuts"), schema
    )
    paths = _unnest(segments.join(cuts, _SEGMENT_KEY), _SEGMENT_KEY, path_structs)
    position_exprs = "offset + start AS start", "offset + end AS end"
    return stored(paths.selectExpr(*DOC_KEY, *position_exprs, "path", "digest"))


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least ``window_words`` words that also occur in a document with a lower id.

    Each row has the document key, the word positions ``start`` and ``end`` (zero-based, end
    exclusive), and the ``source_doc_id`` and ``source_start`` of the span's first occurrence. Spans
    overlap where the graph branches, and together cover exactly the repeated windows. Words are
    split on ASCII whitespace and compared without normalization.
    """
    if window_words < 2:
        raise ValueError(f"A window needs two words or more, but got {window_words}")
    extractor = _WindowExtractor(window_words)
    paths = _compact(_find_candidate_segments(docs, extractor), extractor)
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("source")
    sources = stored(paths.groupBy("path", "digest").agg(first_occurrence, row_count()))
    source_exprs = "source.doc_id AS source_doc_id", "source.start AS source_start"
    duplicates = join_salted(paths, sources, ["path", "digest"]).filter(
        "source.doc_id < doc_id"
    )
    return duplicates.selectExpr(*DOC_KEY, "start", "end", *source_exprs)


def _remove_spans(docs: pa.Array) -> pa.Array:
    def remove_from_text(
        text: bytes | None, spans: list[dict[str, int]]
    ) -> tuple[bytes | None, int]:
        if text is None:
            return None, 0
        words = np.array(_SPACED_WORD.findall(text), object)
        is_removed = _coverage_mask(spans, len(words))
        return b"".join(words[~is_removed]), int(is_removed.sum())

    result_type = pa.struct({"text": pa.binary(), "n_removed": pa.int64()})
    return pa.array([remove_from_text(**doc.as_py()) for doc in docs], result_type)


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, count_as: str | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document's ``text``.

    Each word is removed with its trailing whitespace. All rows and other columns are preserved.
    Null, empty and short texts are unchanged, as is text repeated only within one document id,
    such as in duplicate rows. ``count_as`` names a column to add or replace with the number of
    words removed.
    """
    temp_col = unique_column_name(docs, "spans")
    spans = find_repeated_spans(docs, window_words).select(*DOC_KEY, "start", "end")
    affected_text = F.when(F.col(temp_col).isNotNull(), to_utf8_bytes())
    udf_input = F.struct(affected_text.alias("text"), F.col(temp_col).alias("spans"))
    result = map_chunks(_remove_spans, udf_input, "struct<text binary, n_removed long>")
    updates = {"text": F.coalesce(F.col(temp_col)["text"].cast("string"), "text")}
    if count_as:
        updates[count_as] = F.col(temp_col)["n_removed"]
    result_df = with_findings(docs, spans, temp_col, are_many=True).withColumn(
        temp_col, result
    )
    return result_df.withColumns(updates).drop(temp_col)
