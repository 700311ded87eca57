"""Helpers for slicing Arrow text batches by size and splitting them into words within a task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 4 * 1024**2

_MEMO_BYTES = 32 * 1024**2

ArrayFunction = Callable[[pa.Array], pa.Array]


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose size exceeds `limit` by at most their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    length_fn = pc.list_value_length if is_list else pc.binary_length
    return length_fn(values).fill_null(0).to_numpy()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches to bound the amount of `text` in each."""
    for batch in batches:
        yield from (
            batch[span] for span in spans(get_lengths(batch["text"]), SLICE_BYTES)
        )


class _DeferredCall:
    """Defers a call until unpickling, when the object is replaced by the call's result."""

    def __init__(self, func: Callable, *args):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def make_batch_udf(
    spark: SparkSession, start: Callable[[], ArrayFunction], result_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies the function returned by `start`.

    `start` is broadcast along with the model it references and is called when a worker first reads
    the broadcast, so any state it builds or caches is shared by all tasks on that worker.
    """
    # Broadcasts use standard pickle, which would serialize our classes by reference, not by value.
    payload = _DeferredCall(pickle.loads, cloudpickle.dumps(_DeferredCall(start)))
    broadcast_fn = spark.sparkContext.broadcast(payload)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for span in spans(get_lengths(values), SLICE_BYTES):
                yield broadcast_fn.value(values[span]).cast(arrow_type)

    return arrow_udf(apply, data_type)


class WordCache:
    """Memory-bounded cache that applies `compute` only to distinct words not already cached."""

    def __init__(self, compute: ArrayFunction):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        distinct_words = distinct_words.cast(pa.string())
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        words = pa.concat_arrays([self._words, misses])
        values = pa.concat_arrays([self._values, self._compute(misses)])
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(words) // 2
            if words.nbytes + values.nbytes > _MEMO_BYTES
            else len(words)
        )
        self._words, self._values = words[:n_retained], values[:n_retained]
        return values.take(cache_indices)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of 31-bit integers, in ascending order."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad words with a space on each side and return the code points with their word indices."""
    text = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), word_indices


class WordOccurrences(NamedTuple):
    """Dictionary-encoded words in text order: `vocabulary[ids[i]]` occurs in text `owners[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> WordOccurrences:
        """Build occurrences from one word list per text, dropping empty strings."""
        words = word_lists.flatten()
        text_indices = np.repeat(np.arange(len(word_lists)), get_lengths(word_lists))
        is_non_empty = get_lengths(words) > 0
        if not is_non_empty.all():
            words = words.filter(is_non_empty)
            text_indices = text_indices[is_non_empty]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices)

    @classmethod
    def from_texts(cls, texts: pa.Array) -> WordOccurrences:
        """Build occurrences by splitting each text on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    def replaced_by(self, parts: pa.Array) -> WordOccurrences:
        """Expand each word into its parts, given one list of parts per vocabulary entry."""
        subwords = WordOccurrences.from_lists(parts)
        part_counts = np.bincount(subwords.owners, minlength=len(parts))
        sizes = part_counts[self.ids]
        indices = concat_ranges(sizes_to_offsets(part_counts)[self.ids], sizes)
        return WordOccurrences(
            subwords.vocabulary, subwords.ids[indices], np.repeat(self.owners, sizes)
        )

    def totals(self, word_weights: np.ndarray, n_texts: int) -> np.ndarray:
        """Sum the weights of each text's word occurrences, given one weight per distinct word."""
        return np.bincount(self.owners, word_weights[self.ids], n_texts).astype(
            np.float64
        )
