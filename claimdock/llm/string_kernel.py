"""The gap-weighted subsequence kernel of Lodhi et al. (2002) between words and landmark words.

Two words are similar if they share short character subsequences, with a decay factor applied for
each skipped character. An inserted or doubled letter therefore weakens a match without breaking it.
Words are padded with a space on both sides so that subsequences capture word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimdock.llm.batches import to_padded_code_points, concat_ranges, find_run_starts

# The subsequence hash, word index within the chunk and gap count are packed into one sort key.
_WORD_BITS, _GAP_BITS = 11, 4
MAX_LANDMARKS = _CHUNK_WORDS = 2**_WORD_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spectrum(NamedTuple):
    """Sparse unit vectors of words: one entry per word and subsequence, sorted by subsequence."""

    subsequences: np.ndarray
    words: np.ndarray
    weights: np.ndarray


class SubsequenceKernel(NamedTuple):
    """Cosine similarity over subsequences of `length` with up to `max_gaps` gaps, raised to `degree`."""

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.8
    degree: int = 3

    def spectrum(self, words: pa.Array) -> Spectrum:
        code_points, word_ids = to_padded_code_points(words)
        code_points, keys = code_points.astype(np.uint64), []
        for n_gaps in range(self.max_gaps + 1):
            last_offset = self.length + n_gaps - 1
            starts = np.flatnonzero(word_ids[:-last_offset] == word_ids[last_offset:])
            low_bits = (word_ids[starts] << _GAP_BITS | n_gaps).astype(np.uint64)
            window = [code_points[starts + offset] for offset in range(last_offset + 1)]
            for inner_offsets in combinations(range(1, last_offset), self.length - 2):
                hashes = window[0] * _HASH_MULTIPLIER
                for offset in (*inner_offsets, last_offset):
                    hashes = (hashes + window[offset]) * _HASH_MULTIPLIER
                keys.append(
                    hashes >> _WORD_BITS + _GAP_BITS << _WORD_BITS + _GAP_BITS
                    | low_bits
                )
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        run_starts = find_run_starts(keys >> _GAP_BITS)
        decay_factors = self.decay ** np.arange(self.max_gaps + 1)
        weights = np.add.reduceat(decay_factors[keys & 2**_GAP_BITS - 1], run_starts)
        keys = keys[run_starts]
        word_ids = keys >> _GAP_BITS & _CHUNK_WORDS - 1
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        subsequences = keys.view(np.uint64) >> _WORD_BITS + _GAP_BITS
        return Spectrum(subsequences, word_ids, weights / norms[word_ids])

    def blocks(self, words: pa.Array, landmarks: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks with a bounded number of rows."""
        landmark_spectrum = self.spectrum(landmarks)
        n_landmarks = len(landmarks)
        for chunk_start in range(0, len(words), _CHUNK_WORDS):
            chunk = words[chunk_start : chunk_start + _CHUNK_WORDS]
            chunk_spectrum = self.spectrum(chunk)
            starts = np.searchsorted(
                chunk_spectrum.subsequences, landmark_spectrum.subsequences, "left"
            )
            sizes = (
                np.searchsorted(
                    chunk_spectrum.subsequences, landmark_spectrum.subsequences, "right"
                )
                - starts
            )
            match_indices = concat_ranges(starts, sizes)
            flat_indices = chunk_spectrum.words[
                match_indices
            ] * n_landmarks + np.repeat(landmark_spectrum.words, sizes)
            products = chunk_spectrum.weights[match_indices] * np.repeat(
                landmark_spectrum.weights, sizes
            )
            cosines = np.bincount(
                flat_indices, products, len(chunk) * n_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(1, self.degree):
                kernel_values *= cosines
            yield kernel_values.reshape(len(chunk), n_landmarks)
