"""Executor-side matching of similar lines. None of these filters produces false negatives.

An n-gram is a sequence of n adjacent words, so one edit changes at most n of them. If every line
sorts its n-grams in the same global order and keeps one more than its allowed edits can change,
similar lines share an n-gram in that prefix (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
Rare n-grams sort first to minimise the number of candidates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickcast.llm.batches import (
    SMALL_CHUNK_BYTES,
    iter_chunks,
    lengths_to_offsets,
    positions_in_runs,
    rebatch_by_key,
)
from clickcast.llm.buckets import Batches
from clickcast.llm.components import UnionFind
from clickcast.llm.edit_distance import edit_distance
from clickcast.llm.hashing import HashedWords, mix64

# In a large corpus, unrelated lines share even their rarest unigrams and bigrams.
GRAM_WORDS = 3
# A 64-bit fingerprint cannot distinguish longer lines, so their fingerprints are not shuffled.
SHORT_LINE_WORDS = 48
# Larger buckets skip the pre-filter so that their many pairs are compared only once.
SCREENED_ROWS = 512
WIDE_FINGERPRINT_LONGS = 16
SHARD_SCHEMA = "shard long, page long, entries binary, fingerprints binary"

_HASH_SLOTS = 1 << 21
# Maximum word frequency level. N-grams that recur in the sample rank after any sum of word levels.
_TOP_LEVEL = 48
_RECURRING = GRAM_WORDS * _TOP_LEVEL
# Each entry stores the low bits of its line's number. The high bits are stored once, as the page.
_PAGE_BITS = 16
_ENTRY_DTYPE = np.dtype(
    [("bucket", "u4"), ("in_page", "u2"), ("length", "u1"), ("reach", "u1")]
)


def _allowed_edits(
    n_words: int | np.ndarray, min_similarity: float
) -> float | np.ndarray:
    return n_words * (1 - min_similarity) + 1e-9


def are_similar(left: bytes, right: bytes, min_similarity: float) -> bool:
    """Check that 1 - word edit distance / max word count >= the threshold for normalised lines."""
    shorter, longer = sorted([left.split(), right.split()], key=len)
    max_edits = _allowed_edits(len(longer), min_similarity)
    # Lines this long saturate even a wide fingerprint, and word counts cost less than edit distance.
    if max_edits > 12 * WIDE_FINGERPRINT_LONGS:
        if (Counter(longer) - Counter(shorter)).total() > max_edits:
            return False
    return (
        len(longer) - len(shorter) <= max_edits
        and edit_distance(longer, shorter) <= max_edits
    )


def fingerprints(words: HashedWords, n_longs: int = 1) -> np.ndarray:
    """Hash each line to ``n_longs`` longs. A word flips one bit, so an edit flips at most two."""
    result = np.zeros(len(words.counts) * n_longs, np.uint64)
    starts = np.repeat(np.arange(0, len(result), n_longs), words.counts)
    indices = starts + (words.hashes >> 6).view(np.int64) % n_longs
    np.bitwise_xor.at(result, indices, 1 << (words.hashes & 63))
    return result.reshape(-1, n_longs)


def gram_words(min_similarity: float) -> int:
    """Return the largest n (at least 1) for which a fifth of the n-grams survive allowed edits."""
    sizes = range(1, GRAM_WORDS + 1)
    return max((n for n in sizes if n * (1 - min_similarity) < 0.81), default=1)


def _lead_values(
    values: np.ndarray, counts: np.ndarray, n: int, fill_value: int
) -> Iterator[np.ndarray]:
    """Yield each word's lead values at offsets 1 to ``n``, with ``fill_value`` past the line end."""
    ends = np.cumsum(counts) - 1
    for _ in range(n):
        values = np.roll(values, -1)
        values[ends] = fill_value
        yield values


def _ngram_hashes(words: HashedWords, size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, padding those at the end of a line."""
    ngrams = words.hashes
    for next_hashes in _lead_values(words.hashes, words.counts, size - 1, 0):
        ngrams = ngrams * 0x9E3779B97F4A7C15 + next_hashes
    return ngrams


def _quantize_lengths(n_words: np.ndarray) -> np.ndarray:
    """Quantize word counts to one byte. The mapping is monotonic, and exact up to 128."""
    log_scaled = 128 + 12 * np.log2(np.maximum(n_words, 128, dtype=np.float64) / 128)
    return np.minimum(np.minimum(n_words, log_scaled), 255).astype(np.uint8)


_QUANTIZED_LENGTHS = _quantize_lengths(np.arange(1 << 16))


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(_is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, split at ``offsets``."""
    buffers = (offsets * values.itemsize).astype(np.int32), values.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


@dataclass(frozen=True)
class FrequencySketch:
    """Approximate word and n-gram counts. They affect performance only, never results."""

    gram_words: int
    of_words: np.ndarray
    of_grams: np.ndarray

    @staticmethod
    def level(count: int | np.ndarray) -> np.ndarray:
        """Quantize a positive count to a one-byte, log-scale frequency level."""
        return (2 * np.log2(count)).astype(np.uint8)

    @classmethod
    def of(
        cls, sample: list[bytes], sample_factor: int, ngram_size: int
    ) -> FrequencySketch:
        """Count words in a 1-in-``sample_factor`` sample and estimate corpus-wide n-gram counts."""

        def build_level_table(
            hashes: np.ndarray, scale: int, max_level: int
        ) -> np.ndarray:
            distinct, counts = np.unique(hashes, return_counts=True)
            levels = np.zeros(_HASH_SLOTS, np.uint8)
            is_repeated = counts > 1
            np.maximum.at(
                levels,
                distinct[is_repeated] % _HASH_SLOTS,
                cls.level(counts[is_repeated] * scale),
            )
            return np.minimum(levels, max_level)

        words = HashedWords.of(sample)
        ngram_levels = build_level_table(
            _ngram_hashes(words, ngram_size), sample_factor, 255 - _RECURRING
        )
        return cls(
            ngram_size, build_level_table(words.hashes, 1, _TOP_LEVEL), ngram_levels
        )

    def ranked_grams(self, words: HashedWords) -> np.ndarray:
        """Encode each n-gram as a one-byte rank (lower is rarer) followed by a five-byte hash."""
        ngrams = _ngram_hashes(words, self.gram_words)
        word_levels = self.of_words[words.hashes.view(np.int64) & _HASH_SLOTS - 1]
        level_sums = sum(
            _lead_values(word_levels, words.counts, self.gram_words - 1, _TOP_LEVEL),
            word_levels,
        )
        ngram_levels = self.of_grams[ngrams.view(np.int64) & _HASH_SLOTS - 1]
        return (
            np.where(ngram_levels > 0, _RECURRING + ngram_levels, level_sums).astype(
                np.uint64
            )
            << 40
            | ngrams >> 24
        )

    def exceed(self, ranked_ngrams: np.ndarray, threshold: int) -> np.ndarray:
        """Return a mask of the :meth:`ranked_grams` whose estimated count exceeds ``threshold``."""
        return ranked_ngrams >> 40 > _RECURRING + int(self.level(threshold))


@dataclass(frozen=True)
class PrefixFilter:
    """Buckets lines by their rarest n-grams and partitions the buckets into shards.

    A hot n-gram that may overflow a tile gets an odd bucket id and is spread across all shards.
    """

    frequencies: FrequencySketch
    min_similarity: float
    n_shards: int
    tile_rows: int

    def grams(self, words: HashedWords) -> tuple[np.ndarray, ...]:
        """Return the line index, ranked hash and reach of each prefix n-gram.

        Similar lines share a prefix n-gram, and enough n-grams must follow the first shared one.
        This bounds the other line's word count, and that bound is the n-gram's reach. The input
        lines must fit in one page.
        """
        counts = words.counts
        size = self.frequencies.gram_words
        # Put the line index in the high bits so that a single sort orders every line's n-grams.
        keys = np.repeat(np.arange(len(counts), dtype=np.uint64) << 48, counts)
        keys |= self.frequencies.ranked_grams(words)
        keys.sort()
        max_changed = (size * _allowed_edits(counts, self.min_similarity)).astype(
            np.int64
        )
        prefix_lengths = np.minimum(max_changed + 1, counts)
        positions = positions_in_runs(prefix_lengths)
        keys = keys[
            np.repeat(lengths_to_offsets(counts)[:-1], prefix_lengths) + positions
        ]
        is_first = _is_run_start(keys)
        keys = keys[is_first]
        positions = positions[is_first]
        line_idx = (keys >> 48).view(np.int64)
        position_bound = (counts[line_idx] - positions) / (
            1 - size * (1 - self.min_similarity)
        )
        length_bound = np.minimum(counts / self.min_similarity, np.iinfo(np.int32).max)
        return (
            line_idx,
            keys & 2**48 - 1,
            (np.minimum(position_bound, length_bound[line_idx]) + 1e-3).astype(
                np.int64
            ),
        )

    def _deal_page(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        words = HashedWords.of(rows["content"].to_pylist())
        row_ids = rows["number"].to_numpy()
        line_idx, ngrams, max_lengths = self.grams(words)
        is_hot = self.frequencies.exceed(ngrams, self.tile_rows)
        hashes = mix64(ngrams)
        entries = np.empty(len(line_idx), _ENTRY_DTYPE)
        entries["bucket"] = hashes >> 33 << 1 | is_hot
        entries["in_page"] = row_ids.astype(np.uint16)[line_idx]
        entries["length"] = _QUANTIZED_LENGTHS.take(words.counts, mode="clip")[line_idx]
        entries["reach"] = _QUANTIZED_LENGTHS.take(max_lengths, mode="clip")

        hashes[is_hot] = mix64(row_ids[line_idx[is_hot]].view(np.uint64))
        shards = hashes.astype(np.uint32) % self.n_shards
        order = np.argsort(
            shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        shards = shards[order]
        entries = entries.take(order)
        starts = _find_runs(shards)[0]
        is_short = entries["length"] <= SHORT_LINE_WORDS
        offsets = np.append(starts, len(entries))
        short_idx = np.flatnonzero(is_short)
        signatures = rows["fingerprint"].to_numpy()[line_idx[order[short_idx]]]
        columns = {
            "shard": shards[starts].astype(np.int64),
            "page": np.full(len(starts), row_ids[0] >> _PAGE_BITS),
            "entries": _to_binary_array(entries, offsets),
            "fingerprints": _to_binary_array(
                signatures, np.searchsorted(short_idx, offsets)
            ),
        }
        return pa.record_batch(columns)

    def deal(self, batches: Batches) -> Batches:
        """Shard lines into ``SHARD_SCHEMA`` rows, packing ``entries`` to avoid one row per entry.

        Every line needs a unique ``number``. Consecutive numbers pack most efficiently.
        """
        for rows in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, SMALL_CHUNK_BYTES)
        ):
            for start, size in zip(
                *_find_runs(rows["number"].to_numpy() >> _PAGE_BITS), strict=True
            ):
                yield self._deal_page(rows.slice(start, size))


def _may_be_similar(
    hamming: np.ndarray,
    left_lengths: np.ndarray,
    right_lengths: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Check the Hamming bound: substitutions flip at most two bits, insertions and deletions one."""
    length_diff = np.abs(left_lengths - right_lengths)
    max_edits = _allowed_edits(np.maximum(left_lengths, right_lengths), min_similarity)
    return np.maximum(hamming, length_diff) + length_diff <= 2 * max_edits


def _near_pairs(
    groups: np.ndarray,
    ids: np.ndarray,
    signatures: np.ndarray,
    n_words: np.ndarray,
    min_similarity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate index pairs within sorted ``groups``, comparing rows at increasing offsets."""
    sizes = np.unique(groups, return_counts=True)[1]
    sizes = np.repeat(sizes, sizes)
    order = np.argsort(sizes, kind="stable")
    offsets = np.arange(1, sizes.max(initial=0))
    groups = groups[order]
    ids = ids[order]
    signatures = signatures[order]
    n_words = n_words[order]
    for offset, start in zip(
        offsets, np.searchsorted(sizes[order], offsets, "right"), strict=True
    ):
        a = slice(start, -offset)
        b = slice(start + offset, None)
        left = start + np.flatnonzero((groups[a] == groups[b]) & (ids[a] != ids[b]))
        hamming = np.bitwise_count(signatures[left] ^ signatures[left + offset])
        left = left[
            _may_be_similar(
                hamming, n_words[left], n_words[left + offset], min_similarity
            )
        ]
        if len(left):
            yield order[left], order[left + offset]


def _find_colliding_entries(shard: pa.Table) -> tuple[np.ndarray, ...]:
    """Return entries that may share a bucket, sorted by bucket, with row ids and fingerprints."""
    packed = shard["entries"].to_pylist()
    entries = np.frombuffer(b"".join(packed), _ENTRY_DTYPE)
    keys = entries["bucket"].astype(np.uint64) << 32 | np.arange(
        len(entries), dtype=np.uint64
    )
    keys.sort()
    buckets = (keys >> 32).astype(np.uint32)
    is_first = _is_run_start(buckets)
    colliding_idx = keys[
        ~(is_first & np.roll(is_first, -1)) | (buckets & 1 == 1)
    ].astype(np.uint32)
    pages = np.repeat(
        shard["page"].to_numpy(),
        [len(blob) // _ENTRY_DTYPE.itemsize for blob in packed],
    )
    signatures = np.zeros(len(entries), np.uint64)
    is_short = entries["length"] <= SHORT_LINE_WORDS
    signatures[is_short] = np.frombuffer(
        b"".join(shard["fingerprints"].to_pylist()), np.uint64
    )
    entries = entries.take(colliding_idx)
    return (
        entries,
        pages[colliding_idx] << _PAGE_BITS | entries["in_page"],
        signatures[colliding_idx],
    )


def filter_candidates(shard: pa.Table, min_similarity: float) -> pa.Table:
    """Return the ``bucket`` and ``number`` of lines that may match another line in their bucket.

    Near-duplicates share many n-grams, so buckets fully contained in this shard are merged when
    they have the same minimum ``number``.
    """
    entries, row_ids, signatures = _find_colliding_entries(shard)
    buckets, lengths, max_lengths = (
        entries[name].astype(np.int64) for name in ("bucket", "length", "reach")
    )
    (starts, sizes), is_hot = _find_runs(buckets), buckets & 1 == 1
    is_candidate = is_hot | np.repeat(sizes > SCREENED_ROWS, sizes)
    left = np.flatnonzero(~is_candidate)
    ends = np.repeat(starts + sizes, sizes)
    for offset in range(1, SCREENED_ROWS):
        if not len(left := left[left + offset < ends[left]]):
            break
        a = left[
            (lengths[left] <= max_lengths[left + offset])
            & (lengths[left + offset] <= max_lengths[left])
        ]
        b = a + offset
        hamming = np.bitwise_count(signatures[a] ^ signatures[b])
        may_match = _may_be_similar(hamming, lengths[a], lengths[b], min_similarity)
        may_match |= np.maximum(lengths[a], lengths[b]) > SHORT_LINE_WORDS
        is_candidate[a[may_match]] = is_candidate[b[may_match]] = True
    buckets = buckets[is_candidate]
    row_ids = row_ids[is_candidate]
    starts, sizes = _find_runs(buckets)
    merged_buckets = np.repeat(
        mix64(np.minimum.reduceat(row_ids, starts).view(np.uint64)), sizes
    )
    merged_buckets = np.where(
        is_hot[is_candidate], buckets, merged_buckets.view(np.int64)
    )
    return pa.table({"bucket": merged_buckets, "number": row_ids})


def _wide_fingerprints(words: HashedWords) -> np.ndarray:
    """Compute wide :func:`fingerprints`, numbering repeated words so that XOR won't cancel them."""
    line_keys = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64) << 40, words.counts
    )
    keys = np.sort(line_keys | words.hashes >> 24)
    occurrence_hashes = mix64(
        (keys << 24) + positions_in_runs(_find_runs(keys)[1]).view(np.uint64)
    )
    return fingerprints(
        words._replace(hashes=occurrence_hashes), WIDE_FINGERPRINT_LONGS
    )


def sketch(batches: Batches) -> Batches:
    """Add the ``n_words`` and ``wide`` fingerprint of ``content``, which distinguish long lines."""
    for rows in (
        chunk for batch in batches for chunk in iter_chunks(batch, SMALL_CHUNK_BYTES)
    ):
        words = HashedWords.of(rows["content"].to_pylist())
        wide = [row.tobytes() for row in _wide_fingerprints(words)]
        rows = rows.append_column("n_words", pa.array(words.counts, pa.int32()))
        yield rows.append_column("wide", pa.array(wide, pa.binary()))


def screen_tiles(batches: Batches, min_similarity: float) -> Batches:
    """Keep rows whose :func:`sketch` is close to that of another ``id`` in the same tile."""
    for rows in rebatch_by_key(batches, "tile"):
        tiles, ids, n_words = (
            rows[name].to_numpy() for name in ("tile", "id", "n_words")
        )
        wide = np.frombuffer(b"".join(rows["wide"].to_pylist()), np.uint64).reshape(
            len(rows), -1
        )
        signatures = np.bitwise_xor.reduce(wide, axis=1)
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _near_pairs(tiles, ids, signatures, n_words, min_similarity):
            needs_check = ~(is_candidate[left] & is_candidate[right])
            left = left[needs_check]
            right = right[needs_check]
            hamming = np.bitwise_count(wide[left] ^ wide[right]).sum(
                axis=1, dtype=np.int64
            )
            may_match = _may_be_similar(
                hamming, n_words[left], n_words[right], min_similarity
            )
            is_candidate[left[may_match]] = is_candidate[right[may_match]] = True
        yield rows.select(["tile", "id", "line"]).filter(is_candidate)


def link(batches: Batches, min_similarity: float) -> Batches:
    """Yield edges with the same connected components as all similar pairs within the tiles."""
    for rows in rebatch_by_key(batches, "tile", min_rows=5_000):
        ids = rows["id"].to_numpy()
        contents = rows["content"].to_pylist()
        words = HashedWords.of(contents)
        union_find = UnionFind(ids)
        n_words = words.counts
        wide = _wide_fingerprints(words)
        tiles = rows["tile"].to_numpy()
        signatures = np.bitwise_xor.reduce(wide, axis=1)
        for left, right in _near_pairs(tiles, ids, signatures, n_words, min_similarity):
            is_disconnected = union_find.are_apart(left, right)
            left = left[is_disconnected]
            right = right[is_disconnected]
            hamming = np.bitwise_count(wide[left] ^ wide[right]).sum(
                axis=1, dtype=np.int64
            )
            is_match = _may_be_similar(
                hamming, n_words[left], n_words[right], min_similarity
            )
            for i in np.flatnonzero(is_match):
                is_match[i] = are_similar(
                    contents[left[i]], contents[right[i]], min_similarity
                )
            union_find.unite(left[is_match], right[is_match])
        yield union_find.links()
