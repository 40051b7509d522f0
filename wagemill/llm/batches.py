"""Working on texts inside tasks, in Arrow chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_CHUNK_BYTES = 2 * 1024 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(batches: Iterable[Rows]) -> Iterator[Rows]:
    """The same rows in slices of about two megabytes. A larger row is a slice of its own."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _CHUNK_BYTES:
            half = len(batch) // 2
            yield from iter_chunks([batch.slice(0, half), batch.slice(half)])
        elif len(batch):
            yield batch


def map_chunks(
    values: Column, compute: Callable[[pa.Array], pa.Array], result: str
) -> Column:
    """A column of type ``result`` that ``compute`` derives from ``values``, chunk by chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute, iter_chunks(batches))

    return arrow_udf(apply, result)(values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long columns as one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the bounds of each string among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of the given ranges: the number of the range, and the member itself."""
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which lets every input bit affect every output bit."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a chunk of texts, end to end. Text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            lists.flatten(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``length`` words within one text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``windows``, with their ends. The words of a shorter text are one shingle."""
        counts = self.counts
        texts, starts = expand_ranges(
            self.bounds[:-1], np.maximum(counts - length + 1, counts > 0)
        )
        return texts, starts, starts + np.minimum(counts, length)[texts]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The words of each range, joined by single spaces."""
        space, nothing = (pa.scalar(text, self.values.type) for text in (" ", ""))
        data, places = flatten_bytes(
            pc.binary_join_element_wise(self.values, nothing, space)
        )
        spans = map(slice, places[starts].data, (places[ends] - 1).data)
        return map(data.tobytes().__getitem__, spans)


class PhraseHasher:
    """Hashes any range of words in constant time, from prefix sums of a polynomial."""

    def __init__(self, words: Words) -> None:
        coded = words.values.cast(pa.large_binary()).dictionary_encode()
        distinct = map(
            xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(distinct, np.uint64)[coded.indices.to_numpy()]
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _compute_powers(_HASH_BASE, len(hashes)), out=self._sums[1:])
        self._to_origin = _compute_powers(pow(_HASH_BASE, -1, 2**64), len(hashes))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._to_origin[starts])


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
