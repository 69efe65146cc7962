"""Vectorised word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clickcast.llm.batches import lengths_to_offsets, positions_in_runs

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an order-dependent hash of each run of ``values``, or 0 for an empty run."""
    salts = (positions_in_runs(lengths) + 1).view(np.uint64) * 0x9E3779B97F4A7C15
    sums = np.cumulative_sum(mix64(values + salts), include_initial=True)
    return np.diff(sums[lengths_to_offsets(lengths)])


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. ``data`` needs 8 bytes of padding after the last span."""
    chunks = np.ndarray(len(data) - 7, np.uint64, data, strides=1)

    def read(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return chunks[positions] & _BYTE_PREFIX_MASKS.take(n_bytes, mode="clip")

    hashes = mix64(read(starts, lengths)) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 + 8 * positions_in_runs(n_extra)
    hashes[long_spans] += hash_runs(
        read(starts[span_ids] + offsets, lengths[span_ids] - offsets), n_extra
    )
    return mix64(hashes)


class HashedWords(NamedTuple):
    """The ``hashes`` and ``first_bytes`` of all words in a batch, and word ``counts`` per text."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> HashedWords:
        """Split texts on ASCII whitespace and hash each word."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = bounds[::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        hashes = hash_spans(data, starts, bounds[1::2] - starts)
        return cls(hashes, data[starts], np.diff(np.searchsorted(starts, text_starts)))

    def by_text(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return np.split(self.hashes, np.cumsum(self.counts)[:-1])
