import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimdock.llm import jobs
from claimdock.llm.string_kernel import SubsequenceKernel
from claimdock.llm.toxicity import score_toxicity, make_scorer, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    make_documents_df,
    generate_text,
)

# The toxic texts in this file are synthetic test data.
INSULTS = ("idiot", "stupid", "worthless", "pathetic")


def generate_text_with_words(seed: int, *inserted_words: str) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split(" ")
    for word in inserted_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(session):
    texts = [
        generate_text_with_words(n, *random.Random(n).sample(INSULTS, 2 * (n % 4 == 0)))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (900, 1),
        (907, 0),
        (908, 0),
        (5000, 1),
    ]
    return train_toxicity_model(
        make_documents_df(session, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], "toxic"),
        session.createDataFrame(labels + edge_case_labels, "doc_id bigint, toxic int"),
    )


def test_subsequence_kernel_matches_reference():
    kernel = SubsequenceKernel(length=3, max_gaps=2, decay=0.5, degree=2)
    words = ["idiot", "idxiot", "a", "banana", "ananas", "été"]

    def vectorize(word: str) -> dict[str, float]:
        padded, weights = f" {word} ", {}
        for indices in combinations(range(len(padded)), 3):
            if (n_gaps := indices[-1] - indices[0] - 2) <= 2:
                key = "".join(padded[index] for index in indices)
                weights[key] = weights.get(key, 0) + 0.5**n_gaps
        norm = np.linalg.norm([*weights.values()])
        return {key: weight / norm for key, weight in weights.items()}

    vectors = [vectorize(word) for word in words]
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) ** 2 for b in vectors]
        for a in vectors
    ]
    (block,) = kernel.blocks(pa.array(words), pa.array(words))
    assert block == pytest.approx(np.array(expected), abs=1e-6)


@pytest.mark.parametrize(
    ("inserted", "predicted"),
    [
        (("idiot", "STUPID!"), 1),
        (("idxiot", "stuupid"), 1),
        (("w.o.r.t.h.l.e.s.s", "path*etic"), 1),
        (("i d i o t", "s t u p i d"), 1),
        (("radio", "studio"), 0),
        ((), 0),
    ],
)
def test_detects_obfuscated_insults_in_unseen_texts(model, inserted, predicted):
    texts = pa.array(
        generate_text_with_words(seed, *inserted) for seed in range(1000, 1020)
    )
    assert set(make_scorer(model)(texts).field("predicted").to_pylist()) == {predicted}


def test_edge_case_rows_score_low_and_long_texts_are_not_truncated(session, model):
    toxic_suffix_doc = (
        1,
        generate_text(1, 3000)
        + " "
        + " ".join(generate_text_with_words(n, *INSULTS) for n in range(30)),
    )
    rows = score_toxicity(
        make_documents_df(session, [*EDGE_CASE_DOCUMENTS, toxic_suffix_doc], "score"),
        model,
    ).collect()
    assert_passed_through(rows, [*EDGE_CASE_DOCUMENTS, toxic_suffix_doc])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 1) for row in rows
    )


def test_empty_training_set_predicts_non_toxic(session):
    empty_df = make_documents_df(session, [])
    untrained = train_toxicity_model(
        empty_df, empty_df.selectExpr("doc_id", "0 as toxic")
    )
    assert make_scorer(untrained)(pa.array(["idiot", ""])).field(
        "predicted"
    ).to_pylist() == [0, 0]
    assert score_toxicity(empty_df, untrained).collect() == []


def test_held_out_precision_and_recall_on_sample(session, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = jobs.read_corpus_table(session, data_dir, "labels")
    held_out_df = jobs.toxicity_scores(session, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    n_true_positives = sum(row.predicted * row.toxic for row in rows)
    assert n_true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert n_true_positives >= 0.9 * sum(row.predicted for row in rows)
