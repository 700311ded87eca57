import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from claimdock.llm import jobs
from claimdock.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    make_documents_df,
)

TRAINING = [
    (
        "en",
        "The weather is nothing to write home about, though the thinking goes otherwise.",
    ),
    (
        "de",
        "Die Schwierigkeit der Rechnung übersteigt die Geschicklichkeit des Schülers.",
    ),
    ("ru", "Погода сегодня хорошая, и мы идём гулять."),
    ("xx", "twin words"),
    ("xy", "twin words"),
    (None, "Ignored, for it has no language."),
    ("zz", None),
]
MIN_SHARE = 1e-4


def words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def features(word: str, length: int) -> list[str]:
    ngrams = (f" {word} "[n : n + length] for n in range(len(word) + 3 - length))
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def reference_language(text: str) -> tuple[str, float]:
    corpora = {lang: words(sample) for lang, sample in TRAINING if lang and sample}
    totals = dict.fromkeys(sorted(corpora), 0.0)
    for word in words(text):
        for n in (0, 4, 3, 2, 1):
            counts = {
                k: Counter(f for w in corpora[k] for f in features(w, n))
                for k in corpora
            }
            if known := [
                f for f in features(word, n) if any(f in c for c in counts.values())
            ]:
                for lang, count in counts.items():
                    frequencies = (
                        count[f] / count.total() or MIN_SHARE / 10 for f in known
                    )
                    totals[lang] += sum(map(math.log, frequencies)) / len(known)
                break
    best = max(totals, key=totals.get)
    scale = math.sqrt(len(words(text)))
    return best, 1 / sum(
        math.exp((total - totals[best]) / scale) for total in totals.values()
    )


@pytest.fixture(scope="module")
def training(shuffling):
    return shuffling.createDataFrame(TRAINING, "lang string, text string")


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, min_share=MIN_SHARE)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("THE home!", "en"),
        ("Freundlichkeit", "de"),
        ("something, 42 (whether)", "en"),
        ("щя", "ru"),
        ("die погода хорошая", "ru"),
        ("twin", "xx"),
        ("漢字", "de"),
    ],
)
def test_backoff_matches_reference(model, text, expected):
    (actual,) = model.identify(pa.array([text])).to_pylist()
    assert (
        actual["lang_pred"],
        pytest.approx(actual["score"], abs=1e-4),
    ) == reference_language(text)
    assert actual["lang_pred"] == expected


def test_only_texts_without_letters_are_undetermined(session, model):
    rows = identify_languages(
        make_documents_df(session, EDGE_CASE_DOCUMENTS, "score"), model
    ).collect()
    assert_passed_through(rows, EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert (row.lang_pred == "und") == (not words(row.text)) == (row.score == 0)
    assert model.identify(pa.array(["", "1"])).field("lang_pred").to_pylist() == [
        "und",
        "und",
    ]


def test_model_is_pruned_to_max_scores(training):
    pruned_model = train_language_model(training, min_share=0.02, max_scores=700)
    assert 0 < sum(scores.size for scores in pruned_model.scores.values()) <= 700


def test_empty_training_set_predicts_undetermined(session):
    untrained = train_language_model(make_documents_df(session, [], "lang"))
    assert untrained.identify(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert identify_languages(make_documents_df(session, []), untrained).collect() == []


def test_held_out_accuracy_on_sample(session, samples):
    data_dir = str(samples / "sf0.01")
    labels_df = jobs.read_corpus_table(session, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        jobs.language_predictions(session, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
