"""Helpers for running NumPy and Arrow code over a partition in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

Value = TypeVar("Value")

# Large chunks amortise work done once per distinct word; small chunks fit in the CPU cache.
CHUNK_BYTES = 16 << 20
SMALL_CHUNK_BYTES = 1 << 20


def iter_chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array into slices of at most ``max_bytes``. A larger value gets its own slice."""
    if values.nbytes > max_bytes and len(values) > 1:
        yield from iter_chunks(values[: len(values) // 2], max_bytes)
        yield from iter_chunks(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, splitting input with :func:`iter_chunks`."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in iter_chunks(array, max_bytes):
                yield from iter_chunks(func(chunk), SMALL_CHUNK_BYTES)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it wherever its result is used.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_to_struct_arrays(
    func: Callable[[list], Iterable], column: Column, schema: str
) -> Column:
    """Map each value of ``column`` to an array of structs.

    ``func`` takes a list of values and yields, for each value, one array per field of ``schema``.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def convert(values: pa.Array) -> pa.Array:
        columns = list(zip(*func(values.to_pylist()), strict=True))
        arrays = [
            pa.array(np.concatenate(parts), f.type) for parts, f in zip(columns, fields)
        ]
        structs = pa.StructArray.from_arrays(arrays, fields=fields)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, columns[0]))), structs
        )

    return map_chunks(
        convert, column, ArrayType(struct_type).simpleString(), SMALL_CHUNK_BYTES
    )


class WorkerLocal(Generic[Value]):
    """A value initialised lazily once per Python worker and cached for the job's later tasks."""

    def __init__(self, factory: Callable[[], Value]):
        self._make = factory
        # Workers cache their copy of a broadcast variable for as long as their tasks use it.
        self._holder = SparkSession.active().sparkContext.broadcast([])

    def get(self) -> Value:
        """Return this worker's value, creating it on first use."""
        if not self._holder.value:
            self._holder.value.append(self._make())
        return self._holder.value[0]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 40_000
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start and sum(map(len, buffer)) + last_key_start >= min_rows:
            yield pa.concat_batches([*buffer, batch.slice(0, last_key_start)])
            buffer, batch = [], batch.slice(last_key_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the last run's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


class DictionaryEncodedWords(NamedTuple):
    """The words in a batch of texts, encoded as indices into a dictionary of ``distinct`` words."""

    distinct: pa.Array
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> DictionaryEncodedWords:
        """Dictionary-encode an array containing one list of words per text."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(list_lengths(word_lists)),
        )

    @classmethod
    def in_lower_case(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Encode UTF-8 texts after lowercasing ASCII letters and splitting on ASCII whitespace."""
        words = cls.of(
            pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string(), False)))
        )
        empty_indices = np.flatnonzero(
            words.positions == pc.index(words.distinct, "").as_py()
        )
        offsets = words.offsets - np.searchsorted(empty_indices, words.offsets)
        return cls(words.distinct, np.delete(words.positions, empty_indices), offsets)

    def spelt_with(self, ids: pa.ListArray) -> pa.ListArray:
        """Return one flat list of IDs per text, given the ``ids`` of each distinct word."""
        ids_by_word = ids.take(self.positions)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(self.offsets), ids_by_word.values
        )
