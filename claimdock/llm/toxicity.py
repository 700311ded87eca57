"""Score documents for toxicity with a string-kernel SVM trained on a sample.

The model is a few hundred landmark words, each with a coefficient. Scoring requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from claimdock.llm.batches import (
    ArrayFunction,
    WordCache,
    make_batch_udf,
    make_struct_array,
)
from claimdock.llm.documents import TEXT_SQL, with_struct_fields
from claimdock.llm.sentence_svm import Sentences, SentenceSvm, fit_sentence_svm
from claimdock.llm.string_kernel import MAX_LANDMARKS, SubsequenceKernel
from claimdock.operators.grouping import aggregate, union_all
from claimdock.scratch import scratch_scope, stage


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample distinct full texts with `toxic` labels, up to `max_texts` and `max_bytes` per class."""
    valid_labels = labels.filter("doc_id is not null and toxic is not null")
    doc_labels = stage(
        aggregate(valid_labels, ["doc_id"], "bool_or(boolean(toxic)) as toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    sampled_labels = union_all(
        doc_labels.filter(class_filter)
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_texts)
        for class_filter in ("toxic", "not toxic")
    )
    texts = stage(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .selectExpr("toxic", f"{TEXT_SQL} as text", f"xxhash64(text, {seed}) as lot")
        .filter(f"octet_length(text) <= {max_bytes}")
        .dropDuplicates(["toxic", "lot"])
    )
    # Sort large texts last so they cannot exhaust the byte budget ahead of smaller ones.
    sizes = texts.selectExpr("toxic", "lot", "octet_length(text) as size")
    running_bytes = f"sum(size) over (partition by toxic order by size div {max_bytes // 100 + 1}, lot)"
    within_budget = sizes.selectExpr(
        "toxic", "lot", f"{running_bytes} as spent"
    ).filter(f"spent <= {max_bytes}")
    sample = texts.join(
        broadcast(within_budget), ["toxic", "lot"], "left_semi"
    ).toArrow()
    return sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 256,
    max_texts: int = 2_000,
    max_bytes: int = 3 * 1024**2,
    seed: int = 0,
) -> SentenceSvm:
    """Train on a random sample of labelled documents. `labels` must have `doc_id` and `toxic`.

    Each class contributes at most `max_texts` untruncated texts, totalling at most `max_bytes`.
    Null labels and null IDs are ignored. A document with conflicting labels is treated as toxic.
    """
    if not 2 <= n_landmarks <= MAX_LANDMARKS:
        raise ValueError(f"n_landmarks must be between 2 and {MAX_LANDMARKS}")
    with scratch_scope(docs.sparkSession):
        sample = _sample_labelled_texts(docs, labels, max_texts, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    return fit_sentence_svm(texts, is_toxic, kernel, n_landmarks, seed)


def make_scorer(model: SentenceSvm) -> ArrayFunction:
    """Return a function that computes `score` and `predicted` for a batch of texts."""
    weight_cache = WordCache(lambda words: pa.array(model.word_weights(words)))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        sentences = Sentences.of(texts)
        weights = weight_cache(sentences.words.vocabulary).to_numpy()
        scores = model.probabilities(sentences, weights, len(texts))
        return make_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32)
        )

    return score_batch


def score_toxicity(docs: DataFrame, model: SentenceSvm) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5). Only `text` is read.

    The score increases with the highest sentence score and the density of toxic sentences. Null
    texts and texts without letters score the same as texts with only non-toxic sentences. Texts are
    not truncated. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten.
    """
    result_type = "struct<score: double, predicted: int>"
    score_udf = make_batch_udf(
        docs.sparkSession, lambda: make_scorer(model), result_type
    )
    return with_struct_fields(docs, score_udf(expr(TEXT_SQL)))
