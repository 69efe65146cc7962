"""Tokenization of text into packed subword ids, the input format of the language models."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.llm.batches import (
    WorkerLocal,
    DictionaryEncodedWords,
    iter_chunks,
    lengths_to_offsets,
    map_chunks,
)
from clickcast.llm.documents import to_utf8_bytes
from clickcast.llm.hashing import hash_spans
from clickcast.llm.tokenizers import read_tokenizer

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Each id is packed into two bytes. The highest id marks the end of a text and also serves as the
# context before its first token.
TOKEN_ID_DTYPE = np.dtype("<u2")
END_TOKEN_ID = 0xFFFF

# BPE runs on each word with its leading space. Only very long words are split, to bound the cost.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,256}"


def unpack_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the concatenated ``ids`` of a partition's texts in arrays of bounded size."""
    for batch in batches:
        for texts in iter_chunks(batch["ids"]):
            yield np.frombuffer(b"".join(texts.to_pylist()), TOKEN_ID_DTYPE)


def hash_packed_words(
    packed: pa.Array, begins_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each word and ``END_TOKEN_ID``, and each text's offset into them."""
    texts = packed.to_pylist()
    data = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
    starts = (
        np.flatnonzero(begins_word.take(data[:-8].view(TOKEN_ID_DTYPE)))
        * TOKEN_ID_DTYPE.itemsize
    )
    hashes = hash_spans(data, starts, np.diff(starts, append=len(data) - 8))
    return hashes.view(np.int64), np.searchsorted(
        starts, lengths_to_offsets(list(map(len, texts)))
    )


def _encode(
    texts: pa.Array, encoding: WorkerLocal[tiktoken.Encoding], begins_word: np.ndarray
) -> pa.Array:
    """Encode each distinct word in a batch once, then assemble the token ids of each text."""
    words = DictionaryEncodedWords.in_lower_case(texts)
    distinct_words = pa.ListArray.from_arrays([0, len(words.distinct)], words.distinct)
    joined_words = " " + pc.binary_join(distinct_words, " ")[0].as_py()
    ids = (
        encoding.get()
        .encode_to_numpy(joined_words, disallowed_special=())
        .astype(TOKEN_ID_DTYPE)
    )
    starts = np.append(np.flatnonzero(begins_word[ids]), len(ids))
    has_ids = pc.binary_length(words.distinct).to_numpy() > 0
    ids_by_text = words.spelt_with(
        pa.ListArray.from_arrays(starts[lengths_to_offsets(has_ids)], ids)
    )
    id_arrays = np.split(
        ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()[1:-1]
    )
    return pa.array(
        [
            text_ids.tobytes() + END_TOKEN_ID.to_bytes(TOKEN_ID_DTYPE.itemsize)
            for text_ids in id_arrays
        ]
    )


class SubwordTokenizer:
    """Byte-level BPE tokenizer loaded from a tiktoken file with fewer than 65,536 tokens."""

    def __init__(self, ranks_path: str | None = None):
        lines = map(bytes.split, read_tokenizer(ranks_path, DEFAULT_RANKS).splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if max(self._ranks.values()) >= END_TOKEN_ID:
            raise ValueError(f"The tokenizer has more than {END_TOKEN_ID} tokens")
        word_start_ids = [
            rank for token, rank in self._ranks.items() if token.startswith(b" ")
        ]
        self.begins_word = np.isin(
            np.arange(END_TOKEN_ID + 1), [*word_start_ids, END_TOKEN_ID]
        )

    def ids(self, text: Column | str) -> Column:
        """Encode ``text`` as packed binary token ids, terminated by ``END_TOKEN_ID``.

        Words are split on ASCII whitespace and A to Z are lowercased. Null is treated as empty.
        """
        settings = {
            "pat_str": _PRETOKENIZE_PATTERN,
            "mergeable_ranks": self._ranks,
            "special_tokens": {},
        }
        encoding = WorkerLocal(partial(tiktoken.Encoding, "words", **settings))
        encode = partial(_encode, encoding=encoding, begins_word=self.begins_word)
        return map_chunks(encode, to_utf8_bytes(F.make_valid_utf8(text)), "binary")
