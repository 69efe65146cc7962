"""Shared-prefix Viterbi: optimal segmentation of many words in one traversal of their trie."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

# Each call to ``segment`` first clears the suffix and merge caches if they exceed this size.
MEMO_SIZE = 400_000
# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def merge_greedily(text: str, scores: Mapping[str, float]) -> list[str]:
    """Byte-pair encode a short string, applying the best merge first (leftmost on ties)."""
    pieces = list(text)
    while len(pieces) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(pieces, pieces[1:])
        ]
        if (best_score := max(merge_scores)) == -math.inf:
            break
        index = merge_scores.index(best_score)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


class ViterbiSegmenter:
    """Finds the segmentation with the highest total score; each unknown character is its own piece.

    With ``follow_merges``, two pieces may be adjacent only if byte-pair encoding their
    concatenation yields the same two pieces. Exactly one segmentation of a word satisfies this for
    every pair: its byte-pair encoding.
    """

    def __init__(self, scores: Mapping[str, float], follow_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:n] for piece in scores for n in range(len(piece) + 1)
        }
        self._endings = cache(self._find_endings)
        self._may_follow = cache(self._survives_merging) if follow_merges else None

    def _find_endings(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that is a piece prefix, and the pieces ``text`` ends with."""
        suffixes = [sys.intern(text[start:]) for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        candidates = [
            (piece, len(piece), self._scores.get(piece, self._unknown_score))
            for piece in pieces
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            candidates,
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        return merge_greedily(left + right, self._scores) == (
            [left, right] if left else [right]
        )

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each word.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds the
        nodes from the root down, each with its forward score, best last piece and active suffix,
        so only the nodes past the prefix shared with the previous word are computed.
        """
        match_suffixes = self._endings
        may_follow = self._may_follow
        neg_inf = -math.inf
        for cached_fn in filter(None, [match_suffixes, may_follow]):
            if cached_fn.cache_info().currsize > MEMO_SIZE:
                cached_fn.cache_clear()
        path, prev_word = [(0.0, "", "")], ""
        for word in words:
            depth = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                depth += 1
            del path[depth + 1 :]

            active_suffix = path[-1][2]
            for character in word[depth:]:
                active_suffix, candidates = match_suffixes(active_suffix + character)
                best_score, best_piece = neg_inf, character
                for piece, length, score in candidates:
                    prev_score, prev_piece, _ = path[-length]
                    if may_follow and not may_follow(prev_piece, piece):
                        continue
                    if prev_score + score > best_score:
                        best_score, best_piece = prev_score + score, piece
                    if may_follow:
                        break
                path.append((best_score, best_piece, active_suffix))

            pieces, depth, prev_word = [], len(word), word
            while depth:
                pieces.append(piece := path[depth][1])
                depth -= len(piece)
            yield pieces[::-1]
