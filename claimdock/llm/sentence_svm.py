"""A sentence-level support vector machine (SVM) trained on document-level labels.

The kernel of two sentences is the subsequence kernel summed over their pairs of distinct words,
approximated with landmark words using the Nyström method. A sentence's margin is then a sum of
per-word weights, so scoring evaluates the kernel once per distinct word rather than per sentence.

All sentences in a clean text are clean, but only some sentences in a toxic text are toxic. As in
Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002), training alternates
between labelling those sentences and fitting the SVM to the labels.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimdock.llm.batches import (
    WordOccurrences,
    distinct_pairs,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from claimdock.llm.string_kernel import SubsequenceKernel

# Longer sentences and words are split so text without punctuation or spaces is scored normally.
SENTENCE_WORDS = 24
WORD_CHARS = 32

_SPELLED_OUT_PATTERN = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_](?!\w)")

_N_ROUNDS = 3
_COST = 2.0
_BIAS_SCALE = 10
_SENTENCES_PER_CLASS = 4000
_CANDIDATES_PER_LANDMARK = 16
_MIN_TOXIC_PURITY = 0.8
_STEM_CHARS = 5
_DENSITY_WORDS = 50
_BATCH_ROWS = 4096

# Probabilities are calibrated to this toxic class prior, regardless of the sample's class balance.
_CALIBRATED_TOXIC_SHARE = 0.25


def _join_spelled_out(texts: pa.Array) -> pa.Array:
    has_spaced_chars = pc.match_substring_regex(texts, r"\S \S \S \S")
    joined = (
        _SPELLED_OUT_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(has_spaced_chars).to_pylist()
    )
    return pc.replace_with_mask(texts, has_spaced_chars, pa.array(joined, texts.type))


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase each token, strip non-letters and split it into a list of bounded-length words."""
    lowercased = pc.utf8_lower(pc.ascii_rtrim(tokens, ".,"))
    needs_cleanup = pc.or_(
        pc.invert(pc.utf8_is_alpha(lowercased)),
        pc.greater(pc.binary_length(lowercased), WORD_CHARS),
    )
    letters = pc.replace_substring_regex(lowercased.filter(needs_cleanup), r"\PL+", "")
    chunks = pc.replace_substring_regex(letters, f"(.{{{WORD_CHARS}}})", r"\1 ")
    return pc.split_pattern(
        pc.replace_with_mask(lowercased, needs_cleanup, chunks), " "
    )


class Sentences(NamedTuple):
    """The distinct words of each sentence and the index of its source text."""

    words: WordOccurrences
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        tokens = WordOccurrences.from_texts(_join_spelled_out(texts))
        no_terminator = pc.equal(
            pc.ascii_rtrim(tokens.vocabulary, ".!?"), tokens.vocabulary
        )
        is_start = ~np.roll(no_terminator.to_numpy(zero_copy_only=False)[tokens.ids], 1)
        is_start[find_run_starts(tokens.owners)] = True
        starts = np.flatnonzero(is_start)
        n_splits = (np.diff(starts, append=len(is_start)) - 1) // SENTENCE_WORDS
        is_start[
            np.repeat(starts, n_splits) + SENTENCE_WORDS * concat_ranges(1, n_splits)
        ] = True
        sentence_tokens = tokens._replace(owners=is_start.cumsum() - 1)
        words = sentence_tokens.replaced_by(_normalize_tokens(tokens.vocabulary))
        sentence_ids, word_ids = distinct_pairs(words.owners, words.ids)
        return cls(
            WordOccurrences(words.vocabulary, word_ids, sentence_ids),
            tokens.owners[is_start],
        )

    def margins(self, word_weights: np.ndarray, bias: float) -> np.ndarray:
        return self.words.totals(word_weights, len(self.texts)) + bias

    def evidence(self, margins: np.ndarray, n_texts: int) -> np.ndarray:
        """Return calibration features per text: intercept, and toxic sentence count and density."""
        soft_counts = np.bincount(self.texts, (margins + 0.5).clip(0, 1), n_texts)
        n_words = np.bincount(self.texts[self.words.owners], minlength=n_texts)
        density = soft_counts * _DENSITY_WORDS / (n_words + _DENSITY_WORDS)
        return np.column_stack(
            [np.ones(n_texts), np.log1p(soft_counts), np.sqrt(density)]
        )


class SentenceSvm(NamedTuple):
    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_weights(self, words: pa.Array) -> np.ndarray:
        blocks = self.kernel.blocks(words, pa.array(self.landmarks, pa.string()))
        weights = (np.einsum("ij,j->i", block, self.coefficients) for block in blocks)
        return np.concatenate([np.zeros(0), *weights])

    def probabilities(
        self, sentences: Sentences, weights: np.ndarray, n_texts: int
    ) -> np.ndarray:
        features = sentences.evidence(sentences.margins(weights, self.bias), n_texts)
        return _sigmoid((features * self.calibration).sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _choose_landmarks(
    sentences: Sentences,
    is_toxic: np.ndarray,
    n_landmarks: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return landmark word ids and per-word toxic purity (zero for words not selected as toxic).

    Most landmarks are words that occur mainly in toxic texts, selected greedily. Texts already
    covered are downweighted so that no single language or duplicated text dominates the selection.
    The remaining landmarks are sampled at random.
    """
    n_words = len(sentences.words.vocabulary)
    word_ids, text_ids = distinct_pairs(
        sentences.words.ids, sentences.texts[sentences.words.owners]
    )
    toxic_freq = np.bincount(word_ids, is_toxic[text_ids], n_words)
    clean_freq = (
        np.bincount(word_ids, ~is_toxic[text_ids], n_words)
        * is_toxic.sum()
        / (~is_toxic).sum()
    )
    # Rare word forms back off to the statistics of all words with the same prefix.
    stems = pc.utf8_slice_codeunits(
        sentences.words.vocabulary, 0, _STEM_CHARS
    ).dictionary_encode()
    stem_ids = stems.indices.to_numpy()
    stem_purity = np.bincount(stem_ids, toxic_freq) / (
        np.bincount(stem_ids, toxic_freq + clean_freq) + 2
    )
    purity = np.maximum(
        toxic_freq / (toxic_freq + clean_freq + 1), stem_purity[stem_ids]
    )

    candidates = np.argsort(-toxic_freq * purity**8, kind="stable")
    candidates = np.sort(candidates[: _CANDIDATES_PER_LANDMARK * n_landmarks])
    candidate_mask = np.isin(word_ids, candidates) & is_toxic[text_ids]
    word_ids = np.searchsorted(candidates, word_ids[candidate_mask])
    text_ids = text_ids[candidate_mask]
    scores = purity[candidates] ** 8
    text_weights = is_toxic.astype(float)
    selected_ids = []
    for _ in range(min(n_landmarks * 3 // 4, len(candidates))):
        best = np.argmax(
            scores
            * (np.bincount(word_ids, text_weights[text_ids], len(candidates)) + 1e-9)
        )
        text_weights[text_ids[word_ids == best]] *= 0.7
        scores[best] = -1
        selected_ids.append(candidates[best])
    random_ids = rng.choice(sentences.words.ids, n_landmarks - len(selected_ids))
    return np.unique([*selected_ids, *random_ids]), purity * np.isin(
        np.arange(n_words), selected_ids
    )


def _label_sentences(
    sentences: Sentences,
    is_toxic: np.ndarray,
    margins: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of positive (toxic) and negative (clean) training sentences.

    Positives are sampled from each toxic text's top-scoring sentence and any others with a positive
    margin. Negatives combine a random sample of clean sentences with hard negatives.
    """
    order = np.lexsort([-margins, sentences.texts])
    is_positive = margins > 0
    is_positive[order[find_run_starts(sentences.texts[order])]] = True
    positives = rng.permutation(np.flatnonzero(is_positive & is_toxic[sentences.texts]))
    negatives = rng.permutation(np.flatnonzero(~is_toxic[sentences.texts]))
    hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    sample_size = _SENTENCES_PER_CLASS // 2
    return positives[:_SENTENCES_PER_CLASS], np.union1d(
        negatives[:sample_size], hard_negatives[:sample_size]
    )


def _compute_kernel_rows(
    sentences: Sentences, sentence_ids: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Compute the kernel between each given sentence and each landmark."""
    sizes = np.bincount(sentences.words.owners, minlength=len(sentences.texts))
    starts = sizes_to_offsets(sizes)[sentence_ids]
    sizes = sizes[sentence_ids]
    kernel_rows = np.zeros((len(sentence_ids), gram.shape[1]), np.float32)
    for offset in range(sizes.max(initial=0)):
        active_rows = np.flatnonzero(sizes > offset)
        kernel_rows[active_rows] += gram[
            sentences.words.ids[starts[active_rows] + offset]
        ]
    return kernel_rows


def _get_top_weighted_words(
    sentences: Sentences, sentence_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the id of each given sentence's highest-weighted word (arbitrary if it is empty)."""
    words = sentences.words
    top_word_ids = np.zeros(len(sentences.texts), np.int64)
    indices = np.flatnonzero(np.isin(words.owners, sentence_ids))
    indices = indices[np.lexsort([-weights[words.ids[indices]], words.owners[indices]])]
    indices = indices[find_run_starts(words.owners[indices])]
    top_word_ids[words.owners[indices]] = words.ids[indices]
    return top_word_ids[sentence_ids]


def _perturb_word(word: str, rng: np.random.Generator) -> str:
    """Duplicate a letter or insert an underscore at a random position in the word."""
    position = rng.integers(1, max(len(word), 2))
    return (
        word[:position]
        + (word[position - 1] if rng.random() < 0.5 else "_")
        + word[position:]
    )


def _fit_linear_svm(
    kernel_rows: np.ndarray, labels: np.ndarray, whitening: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the landmark coefficients and bias using Newton's method on the squared hinge loss."""
    features = np.column_stack(
        [kernel_rows @ whitening, np.full(len(kernel_rows), _BIAS_SCALE, np.float32)]
    )
    active = np.ones(len(kernel_rows), dtype=bool)
    for _ in range(30):
        support_vectors = features[active].astype(np.float64)
        hessian = (
            np.eye(features.shape[1]) + 2 * _COST * support_vectors.T @ support_vectors
        )
        weights = np.linalg.solve(
            hessian, 2 * _COST * support_vectors.T @ labels[active]
        )
        active, prev_active = (
            labels * (features @ weights.astype(np.float32)) < 1,
            active,
        )
        if np.array_equal(active, prev_active) or not active.any():
            break
    return (whitening @ weights[:-1]).astype(np.float32), _BIAS_SCALE * float(
        weights[-1]
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, with an L2 penalty to keep weights finite if the classes are separable."""
    prior = _CALIBRATED_TOXIC_SHARE
    sample_weights = np.where(
        is_toxic, prior / is_toxic.mean(), (1 - prior) / (1 - is_toxic.mean())
    )
    l2_penalty = np.diag([1e-3, 1, 0.1])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - is_toxic))
            + l2_penalty @ weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _nystroem_map(landmark_gram: np.ndarray) -> np.ndarray:
    """Return the inverse square root of the landmark kernel matrix, excluding its null space."""
    eigvals, eigvecs = np.linalg.eigh(landmark_gram.astype(np.float64))
    return (eigvecs[:, eigvals > 1e-2] / np.sqrt(eigvals[eigvals > 1e-2])).astype(
        np.float32
    )


def fit_sentence_svm(
    texts: pa.Array,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    n_landmarks: int,
    seed: int,
) -> SentenceSvm:
    """Fit and calibrate the SVM. If either class has no words, predict the smoothed toxic rate."""
    sentences = Sentences.of(texts)
    rng = np.random.default_rng(seed)
    if len(np.unique(is_toxic[sentences.texts[sentences.words.owners]])) < 2:
        log_odds = np.log((is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9))
        return SentenceSvm(
            kernel, [], np.zeros(0, np.float32), -1.0, np.array([log_odds, 0, 0])
        )

    vocabulary = sentences.words.vocabulary
    landmark_ids, purity = _choose_landmarks(sentences, is_toxic, n_landmarks, rng)
    landmarks = vocabulary.take(landmark_ids)

    def compute_gram(words: pa.Array) -> np.ndarray:
        rows = (row for block in kernel.blocks(words, landmarks) for row in block)
        return np.fromiter(rows, (np.float16, len(landmarks)), len(words))

    gram = compute_gram(vocabulary)
    whitening = _nystroem_map(gram[landmark_ids])
    weights = purity**16
    bias = -(_MIN_TOXIC_PURITY**16)
    negatives = np.zeros(0, np.int64)
    for _ in range(_N_ROUNDS):
        margins = sentences.margins(weights, bias)
        positives, new_negatives = _label_sentences(sentences, is_toxic, margins, rng)
        negatives = np.union1d(negatives, new_negatives)
        # Data augmentation: add a copy of each toxic sentence with its top-weighted word perturbed.
        positive_rows = _compute_kernel_rows(sentences, positives, gram)
        top_word_ids = _get_top_weighted_words(sentences, positives, weights)
        perturbed_words = [
            _perturb_word(word, rng)
            for word in vocabulary.take(top_word_ids).to_pylist()
        ]
        augmented_rows = (
            positive_rows - gram[top_word_ids] + compute_gram(pa.array(perturbed_words))
        )
        kernel_rows = np.concatenate(
            [
                positive_rows,
                augmented_rows,
                _compute_kernel_rows(sentences, negatives, gram),
            ]
        )
        labels = np.repeat([1.0, -1.0], [2 * len(positives), len(negatives)])
        coefficients, bias = _fit_linear_svm(kernel_rows, labels, whitening)
        batches = np.array_split(gram, len(gram) // _BATCH_ROWS + 1)
        weights = np.concatenate(
            [batch.astype(np.float32) @ coefficients for batch in batches]
        )
    features = sentences.evidence(sentences.margins(weights, bias), len(texts))
    calibration = _calibrate(features, is_toxic)
    return SentenceSvm(kernel, landmarks.to_pylist(), coefficients, bias, calibration)
