"""Word-based language identification with character n-gram backoff.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, using the longest n-gram length
with a match. A feature missing from a language incurs a fixed penalty, and each text is assigned
the language with the highest total score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from claimdock.llm.batches import (
    WordOccurrences,
    make_batch_udf,
    to_padded_code_points,
    make_struct_array,
    slice_text_batches,
)
from claimdock.llm.documents import TEXT_SQL, with_struct_fields
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.scratch import (
    releasing_shuffles,
    scratch_scope,
    stage,
    stage_with_counts,
)

UNDETERMINED = "und"

# Sentinel n-gram length that marks whole-word features in the model.
_WHOLE_WORD = 0


def _extract_letter_words(texts: pa.Array) -> WordOccurrences:
    """Tokenize texts into lowercase runs of letters and their combining marks."""
    tokens = WordOccurrences.from_texts(texts)
    lowercased = pc.utf8_lower(pc.ascii_rtrim(tokens.vocabulary, ".,"))
    non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(non_alpha), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    return tokens.replaced_by(
        pc.split_pattern(pc.replace_with_mask(lowercased, non_alpha, cleaned), " ")
    )


class LanguageModel(NamedTuple):
    """`features[n]` lists n-grams, and `scores[n]` has a row of log frequencies per language."""

    languages: list[str]
    features: dict[int, pa.Array]
    scores: dict[int, np.ndarray]

    def _find(self, length: int, features: pa.Array) -> np.ndarray:
        vocabulary = self.features[length].cast(features.type)
        return pc.index_in(features, vocabulary).fill_null(-1).to_numpy()

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Score each word per language. Words with only unknown characters score zero in all."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        feature_ids = self._find(_WHOLE_WORD, words)
        scores[:, feature_ids >= 0] = self.scores[_WHOLE_WORD][
            :, feature_ids[feature_ids >= 0]
        ]
        unscored = np.flatnonzero(feature_ids < 0)
        for length in range(max(self.features), 0, -1):
            code_points, word_ids = to_padded_code_points(words.take(unscored))
            if len(code_points) < length:
                continue
            valid_starts = np.flatnonzero(
                word_ids[: len(word_ids) - length + 1] == word_ids[length - 1 :]
            )
            ngrams = sliding_window_view(code_points, length)[valid_starts].view(
                f"<U{length}"
            )
            feature_ids = self._find(length, pa.array(ngrams.ravel(), pa.string()))
            word_ids = word_ids[valid_starts][feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            n_matches = np.bincount(word_ids, minlength=len(unscored))
            for row, ngram_scores in zip(scores, self.scores[length]):
                sums = np.bincount(word_ids, ngram_scores[feature_ids], len(unscored))
                row[unscored] = sums / n_matches.clip(1)
            unscored = unscored[n_matches == 0]
        return scores

    def identify(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        predicted_ids = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            words = _extract_letter_words(texts)
            n_words = np.bincount(words.owners, minlength=len(texts))
            has_words = n_words > 0
            scores = self._word_scores(words.vocabulary)
            totals = np.array(
                [words.totals(row, len(texts))[has_words] for row in scores]
            )
            predicted_ids[has_words] = totals.argmax(axis=0)
            # Words are strongly correlated, so let evidence grow with sqrt(n_words), not linearly.
            logits = (totals - totals.max(axis=0)) / np.sqrt(n_words[has_words])
            confidence[has_words] = 1 / np.exp(logits).sum(axis=0)
        return make_struct_array(lang_pred=labels.take(predicted_ids), score=confidence)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _extract_letter_words(batch["text"])
        languages = batch["lang"].dictionary_encode()
        language_ids = languages.indices.to_numpy().astype(np.int64)[words.owners]
        pairs, counts = np.unique(language_ids << 32 | words.ids, return_counts=True)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(pairs >> 32),
                "feature": words.vocabulary.take(pairs & 0xFFFFFFFF),
                "n": counts,
            }
        )


def _count_features(docs: DataFrame, max_ngram_length: int) -> DataFrame:
    """Return `(lang, length, feature, n)` counts, extracting n-grams once per distinct word."""
    partial_counts = (
        docs.filter("lang is not null")
        .selectExpr("string(lang) as lang", f"{TEXT_SQL} as text")
        .mapInArrow(_count_words, "lang string, feature string, n bigint")
    )
    words = stage(aggregate(partial_counts, ["lang", "feature"], "sum(n) as n"))
    ngrams = (
        words.selectExpr("lang", "n", "' ' || feature || ' ' as word")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_ngram_length}, length(word)))) as length",
        )
        .selectExpr("*", "explode(sequence(1, length(word) - length + 1)) as start")
        .selectExpr("lang", "length", "substr(word, start, length) as feature", "n")
    )
    ngrams = stage(aggregate(ngrams, ["lang", "length", "feature"], "sum(n) as n"))
    return ngrams.filter("feature != ' '").unionByName(
        words.withColumn("length", lit(_WHOLE_WORD))
    )


def _build_model(
    table: pa.Table, max_ngram_length: int, penalty: float
) -> LanguageModel:
    languages = sorted(table["lang"].unique().to_pylist())
    model = LanguageModel(languages, {}, {})
    for length in range(max_ngram_length + 1):
        rows = table.filter(pc.field("length") == length)
        features = rows["feature"].combine_chunks().dictionary_encode()
        language_ids = pc.index_in(
            rows["lang"], pa.array(languages, rows["lang"].type)
        ).to_numpy()
        scores = np.full(
            (len(languages), len(features.dictionary)), penalty, np.float32
        )
        scores[language_ids, features.indices.to_numpy()] = np.log(
            rows["share"].to_numpy()
        )
        model.features[length], model.scores[length] = features.dictionary, scores
    return model


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 4,
    min_share: float = 2e-6,
    max_scores: int = 8_000_000,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with a null `lang`.

    Each language keeps the features with a relative frequency of at least `min_share` among its
    words, or among its n-grams of the same length. Rarer words back off to n-grams. The threshold
    is doubled until the number of features times the number of languages is at most `max_scores`,
    which bounds the data collected to the driver and broadcast.
    """
    spark = docs.sparkSession
    with scratch_scope(spark), releasing_shuffles(spark):
        counts = _count_features(docs, max_ngram_length)
        totals, n_languages = stage_with_counts(
            aggregate(counts, ["lang", "length"], "sum(n) as total"),
            f"length = {_WHOLE_WORD}",
        )
        frequencies = salted_join(
            counts, totals, ["lang", "length"], "inner", ["feature"]
        ).selectExpr("lang", "length", "feature", "n / total as share")
        while True:
            frequencies, n_features = stage_with_counts(
                frequencies.filter(f"share >= {min_share}")
            )
            if n_features * n_languages <= max_scores:
                return _build_model(
                    frequencies.toArrow(), max_ngram_length, math.log(min_share / 10)
                )
            min_share *= 2


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its confidence `score`, from 0 to 1.

    Only `text` is read. Texts that are null or contain no letters get 'und' with score 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first. Texts are not
    truncated, all rows are preserved, including duplicates, and result columns overwrite input
    columns of the same name.
    """
    result_type = "struct<lang_pred: string, score: double>"
    identify_udf = make_batch_udf(
        docs.sparkSession, lambda: model.identify, result_type
    )
    return with_struct_fields(docs, identify_udf(expr(TEXT_SQL)))
