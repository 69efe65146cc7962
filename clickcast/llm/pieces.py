"""Encode text to SentencePiece token ids and decode it back, without a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickcast.llm.batches import (
    SMALL_CHUNK_BYTES,
    WorkerLocal,
    DictionaryEncodedWords,
    iter_chunks,
    list_lengths,
    lengths_to_offsets,
    map_chunks,
)
from clickcast.llm.tokenizers import read_tokenizer
from clickcast.llm.viterbi import ViterbiSegmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
# Word-boundary marker that represents a leading space in SentencePiece model files.
WORD_MARK = "▁"

_REPLACEMENT_BYTES = "�".encode()
# This byte never occurs in valid UTF-8, so it is safe to use as a word delimiter.
_SPLIT_MARKER = b"\xff"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of scored pieces that uses a plain space as the word-boundary marker.

    ``spellings`` maps each id to its bytes, and ``controls`` maps control tokens such as ``</s>``
    to their ids. ``follow_merges`` is true if the scores are byte-pair encoding (BPE) merge ranks.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Sequence[int]
    controls: Mapping[str, int]
    spellings: Sequence[bytes]
    follow_merges: bool


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model, which must have byte fallback and no pieces that span words.

    The model's text normalisation rules are not applied, since they are irreversible.
    """
    processor = SentencePieceProcessor(model_proto=read_tokenizer(path, DEFAULT_MODEL))
    piece_ids = {}
    byte_ids = {}
    control_ids = {}
    token_bytes = []
    for token_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(token_id).replace(WORD_MARK, " ")
        if processor.is_byte(token_id):
            byte_ids[int(piece[1:-1], 16)] = token_id
            token_bytes.append(bytes.fromhex(piece[3:-1]))
        else:
            is_control = processor.is_control(token_id) or processor.is_unknown(
                token_id
            )
            (control_ids if is_control else piece_ids)[piece] = token_id
            token_bytes.append(piece.encode())
    if len(byte_ids) < 256:
        raise ValueError(
            "The model has no byte fallback, so it cannot encode every text"
        )
    if any(
        " " in piece.lstrip(" ") or "\n" in piece and len(piece) > 1
        for piece in piece_ids
    ):
        raise ValueError("The model has pieces that span words or lines")
    scores = {
        piece: processor.get_score(token_id) for piece, token_id in piece_ids.items()
    }
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
    return PieceModel(
        piece_ids, scores, ordered_byte_ids, control_ids, token_bytes, scores_are_ranks
    )


class _Encoder:
    """Encodes a batch of UTF-8 texts as lists of token ids."""

    def __init__(self, model: PieceModel, mark_start: bool):
        self.model = model
        self.mark_start = mark_start
        self._segmenter = WorkerLocal(
            partial(ViterbiSegmenter, model.scores, model.follow_merges)
        )

    def _cut_into_words(self, text: bytes | None) -> bytes:
        """Insert a delimiter before each run of spaces and around each newline."""
        prefixed = b" " * self.mark_start + text if text else b""
        delimited = prefixed.replace(b" ", _SPLIT_MARKER + b" ").replace(
            b" " + _SPLIT_MARKER, b" "
        )
        return delimited.replace(b"\n", _SPLIT_MARKER + b"\n" + _SPLIT_MARKER)

    def _ids_of(self, sorted_words: list[str]) -> pa.ListArray:
        piece_ids = self.model.ids
        byte_ids = self.model.byte_ids
        ids, offsets = array("i"), array("i", [0])
        for pieces in self._segmenter.get().segment(sorted_words):
            for piece in pieces:
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                else:
                    ids.extend(byte_ids[byte] for byte in piece.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def __call__(self, texts: pa.Array) -> pa.Array:
        delimited = pa.array(map(self._cut_into_words, texts.to_pylist()), pa.binary())
        words = DictionaryEncodedWords.of(pc.split_pattern(delimited, _SPLIT_MARKER))
        order = pc.sort_indices(words.distinct).to_numpy()
        sorted_words = (
            words.distinct.take(order).cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        ids = words.spelt_with(
            self._ids_of(sorted_words.tolist()).take(np.argsort(order))
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())


class _Decoder:
    """Decodes a batch of token id lists into byte strings."""

    def __init__(
        self, model: PieceModel, mark_start: bool, show_controls: bool = False
    ):
        skipped_ids = () if show_controls else set(model.controls.values())
        token_bytes = [
            b"" if token_id in skipped_ids else piece
            for token_id, piece in enumerate(model.spellings)
        ]
        self._spellings = pa.array([*token_bytes, _REPLACEMENT_BYTES])
        self._mark_start = mark_start

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        )
        offsets = pa.array(lengths_to_offsets(list_lengths(id_lists)), pa.int32())
        pieces = pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null())
        return pc.binary_join(pieces, b"")

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(
            map(self._spell, iter_chunks(id_lists, SMALL_CHUNK_BYTES))
        )
        has_prefix_space = pc.and_(pc.starts_with(texts, " "), self._mark_start)
        return pc.if_else(
            has_prefix_space, pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def _valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(text).cast("binary")


def encode(text: Column | str, model: PieceModel, mark_start: bool = True) -> Column:
    """Encode text as an array of token ids. Empty text gives an empty array; null gives null.

    Each task deduplicates and sorts the words of a batch, then segments each once with
    shared-prefix Viterbi. For a BPE model the ids match SentencePiece's, except that a literal
    word-boundary marker is encoded as bytes, so that :func:`decode` is lossless.
    Control tokens in the input are treated as plain text, and invalid UTF-8 becomes U+FFFD.
    ``mark_start`` also adds a word-boundary marker before the first word.
    """
    return map_chunks(_Encoder(model, mark_start), _valid_utf8(text), "array<int>")


def decode(
    ids: Column, model: PieceModel, mark_start: bool = True, show_controls: bool = False
) -> Column:
    """Decode an array of token ids to text. A null array gives null.

    Control tokens are skipped unless ``show_controls`` is set. Null ids, out-of-vocabulary ids and
    invalid UTF-8 bytes become U+FFFD.
    """
    texts = map_chunks(_Decoder(model, mark_start, show_controls), ids, "binary")
    return F.make_valid_utf8(texts.cast("string"))


def with_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding or replacing ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text, which holds for valid UTF-8 and null.
    Rows are processed independently, regardless of id, and other columns are preserved.
    """
    encoder = _Encoder(model, mark_start=True)
    decoder = _Decoder(model, mark_start=True)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        is_lossless = pc.equal(decoder(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "is_same"])

    encoded = map_chunks(
        encode_and_verify,
        _valid_utf8("text"),
        "struct<ids array<int>, is_same boolean>",
    )
    columns = {
        "token_ids": F.col("token_ids.ids"),
        "n_tokens": F.coalesce(F.array_size("token_ids.ids"), F.lit(0)).cast("long"),
        "round_trip": F.expr("token_ids.is_same AND is_valid_utf8(text) IS NOT FALSE"),
    }
    return docs.withColumn("token_ids", encoded).withColumns(columns)
