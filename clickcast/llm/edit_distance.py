"""Levenshtein distance between two sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


def _common_prefix_length(left: Iterable[Hashable], right: Iterable[Hashable]) -> int:
    length = 0
    for a, b in zip(left, right):
        if a != b:
            break
        length += 1
    return length


def edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], block_size: int = 8192
) -> int:
    """Return the minimum number of insertions, deletions and substitutions between two sequences.

    Uses Myers's bit-vector algorithm (1999). Each integer encodes the deltas for ``block_size``
    rows of one column of the distance matrix, which keeps memory use low for long sequences.
    """
    prefix_len = _common_prefix_length(left, right)
    left = left[prefix_len:]
    right = right[prefix_len:]
    suffix_len = _common_prefix_length(reversed(left), reversed(right))
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]

    # Horizontal deltas between adjacent columns, along the last row processed.
    deltas = [1] * len(right)
    for block_start in range(0, len(left), block_size):
        match_masks: dict[Hashable, int] = {}
        for row, item in enumerate(left[block_start : block_start + block_size]):
            match_masks[item] = match_masks.get(item, 0) | 1 << row
        last_bit = min(block_size, len(left) - block_start) - 1
        block_mask = v_pos = (2 << last_bit) - 1
        v_neg = 0
        for column, item in enumerate(right):
            carry_pos = deltas[column] > 0
            carry_neg = deltas[column] < 0
            matches = match_masks.get(item, 0) | carry_neg
            diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches | v_neg
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            deltas[column] = (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
            h_pos = h_pos << 1 | carry_pos
            h_neg = h_neg << 1 | carry_neg
            v_pos = (h_neg | ~(diag_zero | h_pos)) & block_mask
            v_neg = h_pos & diag_zero & block_mask
    return len(left) + sum(deltas)
