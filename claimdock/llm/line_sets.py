"""Encode each line's word set, ordered rarest first, as a compact signature for the set join.

Corpus-wide word counts are stored in a fixed-size frequency sketch indexed by word hash. Words that
collide share a count, so frequencies can only be overestimated. The join is exact under any word
ordering, as long as every task uses the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimdock.llm.batches import (
    WordOccurrences,
    distinct_pairs,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    get_lengths,
    spans,
    slice_text_batches,
)
from claimdock.llm.documents import DOC_KEY_SQL
from claimdock.llm.set_join import PARITY_COLUMNS, pack_prefixes, prefix_sizes

# 192-bit digest that identifies a line's word set, assuming no collisions.
SET_DIGEST_COLUMNS = ("hash_sum", *PARITY_COLUMNS)

_LINE_SCHEMA = (
    "doc_key struct<doc_id: bigint, text_hash: bigint>, line_no int, size int, prefix binary, "
    + ", ".join(f"{name} bigint" for name in SET_DIGEST_COLUMNS)
)
_BLOCK_CELLS = 4096
_HASH_CHUNK_BYTES = 128 * 1024
_STEPS_PER_DOUBLING = 5

# Text is processed as raw bytes here, so it does not need to be valid UTF-8.
_TEXT_SQL = "coalesce(text, '') as text"

# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values ^= values >> 31
        values *= np.uint64(multiplier)
    return values ^ values >> 31


def _hash_byte_ranges(data: bytes, offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in `data`, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    n_remaining = (ends - offsets).view(np.uint64)
    hashes = n_remaining * np.uint64(_HASH_MULTIPLIERS[0])
    active = np.arange(len(offsets))
    while len(active):
        chunks = uint64_view[offsets] << 64 - 8 * np.minimum(n_remaining, 8)
        hashes[active] = _mix_bits(hashes[active] ^ chunks)
        pending = np.flatnonzero(n_remaining > 8)
        active = active[pending]
        offsets = offsets[pending] + 8
        n_remaining = n_remaining[pending] - 8
    return hashes


def _hash_words(texts: pa.Array) -> np.ndarray:
    """Hash every word in `texts` after lowercasing A-Z."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    joined = b" ".join([*encoded, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return _hash_byte_ranges(
        joined, *np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )


def _hash_vocabulary(words: pa.Array) -> np.ndarray:
    """Hash tokenized, lowercased words from their Arrow buffer, consistent with `_hash_words`."""
    data = pa.concat_arrays([words]).buffers()[2].to_pybytes()
    offsets = sizes_to_offsets(get_lengths(words))
    return _hash_byte_ranges(data, offsets[:-1], offsets[1:])


def _hashes_to_cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return ((hashes & 0xFFFFFFFF) * n_cells >> 32).view(np.int64)


def _count_cells(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Count the words in a partition and emit one row of nonzero cells per sketch block."""
    counts = np.zeros(n_cells, np.int64)
    for batch in batches:
        for span in spans(get_lengths(batch["text"]), _HASH_CHUNK_BYTES):
            np.add.at(
                counts, _hashes_to_cells(_hash_words(batch["text"][span]), n_cells), 1
            )
    nonzero_cells = np.flatnonzero(counts)
    blocks, cells = np.divmod(nonzero_cells, _BLOCK_CELLS)
    starts = find_run_starts(blocks)
    offsets = np.append(starts, len(nonzero_cells)).astype(np.int32)
    yield pa.record_batch(
        {
            "block": blocks[starts],
            "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int16)),
            "counts": pa.ListArray.from_arrays(offsets, counts[nonzero_cells]),
        }
    )


def _quantize_block_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts for each block and quantize each cell to one byte on a log scale."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        blocks = batch["block"].to_pylist()
        for block, cells, counts in zip(blocks, batch["cells"], batch["counts"]):
            if block not in totals:
                totals[block] = np.zeros(_BLOCK_CELLS, np.int64)
            totals[block][cells.values.to_numpy()] += counts.values.to_numpy()
    log_counts = (
        _STEPS_PER_DOUBLING * np.log2(total.clip(1)) for total in totals.values()
    )
    yield pa.record_batch(
        {
            "block": pa.array(list(totals), pa.int64()),
            "grades": pa.array(
                [values.astype(np.uint8).tobytes() for values in log_counts],
                pa.binary(),
            ),
        }
    )


def build_frequency_sketch(docs: DataFrame, n_cells: int) -> np.ndarray:
    """Build a word frequency sketch with one log-scaled byte per cell. Counts of 0 or 1 map to 0."""
    blocks = (
        docs.selectExpr(_TEXT_SQL)
        .mapInArrow(
            lambda batches: _count_cells(batches, n_cells),
            "block bigint, cells array<smallint>, counts array<bigint>",
        )
        .repartition("block")
        .mapInArrow(_quantize_block_counts, "block bigint, grades binary")
    )
    sketch = np.zeros((n_cells // _BLOCK_CELLS + 1, _BLOCK_CELLS), np.uint8)
    for row in blocks.collect():
        sketch[row.block] = np.frombuffer(row.grades, np.uint8)
    return sketch.ravel()[:n_cells]


def _compute_line_signatures(
    batch: pa.RecordBatch, sketch: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"], "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    words = WordOccurrences.from_texts(pc.ascii_lower(lines.flatten()))

    hashes = _hash_vocabulary(words.vocabulary)
    log_counts = sketch[_hashes_to_cells(hashes, len(sketch))]
    frequency_order = np.argsort(log_counts.astype(np.uint64) << 56 | hashes >> 8)
    rank = np.empty_like(frequency_order)
    rank[frequency_order] = np.arange(len(rank))
    hashes = hashes[frequency_order]
    n_singletons = np.count_nonzero(log_counts == 0)

    word_line_indices, word_ranks = distinct_pairs(words.owners, rank[words.ids])
    starts = find_run_starts(word_line_indices)
    sizes = np.diff(starts, append=len(word_ranks))
    line_indices = word_line_indices[starts]
    # Skip words that occur only once in the corpus, since they cannot match another line.
    n_skipped = np.add.reduceat(word_ranks < n_singletons, starts)
    prefix_lengths = (prefix_sizes(sizes, threshold) - n_skipped).clip(0)
    prefixes = (hashes >> 32).astype(np.int32)[
        word_ranks[concat_ranges(starts + n_skipped, prefix_lengths)]
    ]

    part, bit = np.divmod((hashes >> 24) % (64 * len(PARITY_COLUMNS)), 64)
    parities = (
        ((part == i).astype(np.uint64) << bit)[word_ranks]
        for i in range(len(PARITY_COLUMNS))
    )
    digest = [
        np.add.reduceat(hashes[word_ranks], starts),
        *(np.bitwise_xor.reduceat(bits, starts) for bits in parities),
    ]
    doc_indices = np.repeat(np.arange(len(lines)), n_lines)[line_indices]
    return pa.record_batch(
        {
            "doc_key": batch["doc_key"].take(doc_indices),
            "line_no": (line_indices - sizes_to_offsets(n_lines)[doc_indices]).astype(
                np.int32
            ),
            "size": sizes.astype(np.int32),
            "prefix": pack_prefixes(prefixes, prefix_lengths),
            **{
                name: part.view(np.int64)
                for name, part in zip(SET_DIGEST_COLUMNS, digest)
            },
        }
    )


def build_line_sets(docs: DataFrame, threshold: Fraction, n_cells: int) -> DataFrame:
    """Return `doc_key`, 0-based `line_no`, `size`, `prefix` and the digest of each non-blank line."""
    broadcast_sketch = docs.sparkSession.sparkContext.broadcast(
        build_frequency_sketch(docs, n_cells)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _compute_line_signatures(batch, broadcast_sketch.value, threshold)
            for batch in slice_text_batches(batches)
        )

    keyed_docs = docs.selectExpr(f"{DOC_KEY_SQL} as doc_key", _TEXT_SQL)
    return keyed_docs.mapInArrow(compute_signatures, _LINE_SCHEMA)
