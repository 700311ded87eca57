import random
from collections import Counter

import pytest

from claimdock.llm import jobs
from claimdock.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from claimdock.llm.quality import drop_low_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    make_documents_df,
    generate_text,
    split_words,
)

CLEAN_DOCUMENTS = [(n, generate_text(n, 30 + n)) for n in range(120)]
# Synthetic examples of low-quality text.
LOW_QUALITY_DOCUMENTS = [
    *(
        (200 + n, " ".join(word + "###" for word in generate_text(n, 50).split()))
        for n in range(6)
    ),
    *(
        (
            210 + n,
            " ".join(word + "!!" for word in generate_text(n, 50).upper().split()),
        )
        for n in range(6)
    ),
    *(
        (220 + n, " | ".join(w for w in generate_text(n, 60).split() if len(w) > 4))
        for n in range(6)
    ),
    (230, "spam " * 80),
    (231, "a b c d e f a b c d e g h\n\na b c d e f a b c d e g h\n \n \n"),
]
SINGLE_VIOLATION_DOCUMENTS = [
    (300, generate_text(300, 90).replace(".\n", "\n").rstrip("."))
]
DOCUMENTS = (
    CLEAN_DOCUMENTS
    + LOW_QUALITY_DOCUMENTS
    + SINGLE_VIOLATION_DOCUMENTS
    + EDGE_CASE_DOCUMENTS
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def scores(shuffling):
    return score_quality(
        make_documents_df(shuffling, DOCUMENTS, "n_words", "kept")
    ).scores.collect()


def test_counts_match_reference(scores):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = Counter(
        (row.doc_id, *(row[column] for column in columns)) for row in scores
    )
    assert actual == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in DOCUMENTS
    )


def test_keeps_clean_and_rejects_low_quality_documents(scores):
    kept_ids = {row.doc_id for row in scores if row.kept}
    assert kept_ids >= {doc_id for doc_id, _ in CLEAN_DOCUMENTS}
    assert kept_ids.isdisjoint(
        [*(doc_id for doc_id, _ in LOW_QUALITY_DOCUMENTS), 900, 901, 902]
    )


def test_single_bad_vote_does_not_reject_document(scores):
    (row,) = (row for row in scores if row.doc_id == 300)
    assert BAD in row.votes and row.kept


def test_filter_returns_passing_rows_unchanged(session):
    rows = drop_low_quality(make_documents_df(session, EDGE_CASE_DOCUMENTS)).collect()
    assert_passed_through(
        rows, [row for row in EDGE_CASE_DOCUMENTS if not reference_counts(row[1])[-1]]
    )


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(0)
    accuracies = [(0.99, 0.9), (0.95, 0.6), (0.7, 0.8), (0.9, 0.9)]
    pattern_counts = Counter()
    for _ in range(40_000):
        label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            label if rng.random() < pair[label == BAD] else -label
            for pair in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(
        [good for good, _ in accuracies], abs=0.02
    )
    assert model.accuracy_on_bad == pytest.approx(
        [bad for _, bad in accuracies], abs=0.02
    )


def test_label_model_estimates_high_good_prior_for_clean_corpus():
    model = fit_label_model(
        {(GOOD, GOOD, GOOD): 10**9, (GOOD, ABSTAIN, ABSTAIN): 10**9}, 3
    )
    assert model.good_share > 0.8


def test_predictions_match_sample_labels(session, samples):
    data_dir = str(samples / "sf0.01")
    labels_df = jobs.read_corpus_table(session, data_dir, "labels")
    rows = jobs.quality_report(session, data_dir).join(labels_df, "doc_id").collect()
    assert all(row.kept == (row.quality == 1) for row in rows if not row.base_failed)
