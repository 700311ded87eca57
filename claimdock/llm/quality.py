"""Quality filtering with weak supervision, in pure Spark SQL.

Each rule is a labelling function that votes good, votes bad, or abstains. No single rule can reject
a document: a label model weights the votes, and the document is kept if it is more likely good than
bad. Scoring reads the texts once and never shuffles them. The model is fitted only on the count of
each vote pattern, and there are at most 3 ** len(rules) patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimdock.llm.documents import (
    DOC_KEY_SQL,
    TEXT_SQL,
    filter_by_doc_keys,
    unpack_columns,
    split_words,
)
from claimdock.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from claimdock.operators.grouping import aggregate
from claimdock.scratch import stage

PHRASE_WORDS = 5

# Documents that are too short to score or too repetitive are dropped regardless of the votes.
BASE_FAILED_SQL = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


class QualityRule(NamedTuple):
    """A rule that votes on a `measure` of the signals and abstains if neither condition holds."""

    name: str
    measure: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        return (
            f"case when {self.measure} {self.bad} then {BAD} "
            f"when {self.measure} {self.good} then {GOOD} else {ABSTAIN} end"
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    QualityRule(
        "symbol_lines", "try_divide(n_symbol_lines, n_lines)", "<= 0.2", "> 0.5"
    ),
    QualityRule("letters", "try_divide(n_letters, word_chars)", ">= 0.9", "< 0.75"),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        "<= 0.05",
        "> 0.2",
    ),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", "<= 0.15", "> 0.5"),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", "<= 0.03", "> 0.25"
    ),
    QualityRule(
        "word_size",
        "try_divide(word_chars, n_words)",
        "between 3 and 7",
        "not between 2 and 12",
    ),
    QualityRule(
        "short_words",
        "if(n_words >= 20, n_short_words / n_words, null)",
        ">= 0.15",
        "< 0.05",
    ),
    QualityRule("line_ends", "try_divide(n_closed_lines, n_lines)", ">= 0.7", "< 0.3"),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.3"
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", "<= 0.05", "> 0.2"
    ),
)


def _sorted_phrases() -> str:
    """Return SQL for the sorted word n-grams and their offsets; empty if all hashes are unique."""
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(PHRASE_WORDS))
    starts = f"sequence(0, size(words) - {PHRASE_WORDS})"
    n_distinct = (
        f"size(array_distinct(transform({starts}, i -> xxhash64({ngram_words}))))"
    )
    phrases = f"transform({starts}, i -> struct(concat_ws(' ', {ngram_words}) as phrase, i as start))"
    return (
        f"case when size(words) <= {PHRASE_WORDS} then array() "
        f"when {n_distinct} > size(words) - {PHRASE_WORDS} then array() "
        f"else sort_array({phrases}) end"
    )


def _count_marks(character_class: str) -> str:
    return f"length(regexp_replace(marks, r'[^{character_class}]+', ''))"


_REPEAT_STARTS_SQL = """sort_array(transform(
    filter(phrases, (p, i) -> p.phrase in (get(phrases, i - 1).phrase, get(phrases, i + 1).phrase)),
    p -> p.start))"""

_SYMBOLS = "#*$%&|<>"
_SENTENCE_END_PATTERN = r"r'[.!?…。！？।؟][\x22\x27»”)]*\s*$'"

_SIGNALS = {
    "n_words": "size(words)",
    "word_chars": "word_chars",
    "n_symbols": _count_marks(_SYMBOLS),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": (
        f"aggregate(transform(repeats, (s, i) -> least({PHRASE_WORDS}, s - get(repeats, i - 1))), "
        "0, (total, n) -> total + n)"
    ),
    "n_lines": "size(lines)",
    "n_closed_lines": f"size(filter(lines, line -> right(rtrim(line), 4) rlike {_SENTENCE_END_PATTERN}))",
    "n_symbol_lines": (
        f"if(marks rlike '[{_SYMBOLS}]', size(filter(lines, l -> l rlike '[{_SYMBOLS}]')), 0)"
    ),
    "n_letters": "word_chars - " + _count_marks(r"\P{L}"),
    "n_capitals": _count_marks(r"\p{Lu}"),
    "n_exclamations": _count_marks("!"),
    "n_letterless_words": r"regexp_count(' ' || text, r'\s[^a-z\s\p{L}]++(?!\S)')",
    "n_short_words": "size(filter(words, word -> length(word) in (2, 3)))",
}


def compute_text_signals(docs_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return `doc_key` and the signal counts available to rules, one row per input row.

    Words are split on ASCII whitespace, and blank lines are ignored.
    `n_repeat_words` is the number of words covered by 5-grams that occur more than once in the text.
    Any columns listed in `carry` are passed through in the `carried` struct.
    """
    key_exprs = {"doc_key": DOC_KEY_SQL} | (
        {"carried": f"struct({', '.join(carry)})"} if carry else {}
    )
    keyed_df = docs_df.selectExpr(
        *(f"{expr} as {name}" for name, expr in key_exprs.items()),
        f"{TEXT_SQL} as text",
    )
    tokenized_df = keyed_df.selectExpr(
        "*",
        f"{split_words('text')} as words",
        r"filter(split(text, r'\n'), line -> line rlike r'\S') as lines",
        # Keep only the few characters that are not whitespace or lowercase/uncased letters.
        r"regexp_replace(text, r'[a-z\s\p{Ll}\p{Lo}\p{M}]+', '') as marks",
    )
    return (
        tokenized_df.selectExpr("*", f"{_sorted_phrases()} as phrases")
        .selectExpr(
            "*",
            f"{_REPEAT_STARTS_SQL} as repeats",
            "length(array_join(words, '')) word_chars",
        )
        .selectExpr(
            *key_exprs,
            *(f"bigint({expr}) as {name}" for name, expr in _SIGNALS.items()),
        )
    )


class QualityScores(NamedTuple):
    scores: DataFrame
    model: LabelModel


def score_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] = (),
) -> QualityScores:
    """Fit a label model on the rule votes and score each document.

    Scores contain `doc_id`, `doc_key`, the signals, `votes`, `probability`, `base_failed` and `kept`.

    Null or empty texts have no words and fail the base check. Duplicate texts count once when
    estimating rule accuracies, so a large duplicate group is not mistaken for a class of its own.
    Duplicate rows are each scored, empty input gives empty output, and `min_probability` is
    inclusive. Texts are not truncated, and unused columns are not read.
    """
    votes_sql = f"array({', '.join(rule.vote for rule in rules)}) as votes"
    votes_df = stage(compute_text_signals(docs_df, carry)).selectExpr(
        "doc_key.doc_id", "*", votes_sql
    )
    pattern_counts = aggregate(
        votes_df, ["votes"], "count(distinct doc_key.text_hash) as n"
    ).collect()
    model = fit_label_model(
        {tuple(row.votes): row.n for row in pattern_counts}, len(rules)
    )
    scores_df = votes_df.selectExpr(
        "*",
        f"{model.probability_sql('votes')} as probability",
        f"{BASE_FAILED_SQL} as base_failed",
    ).selectExpr("*", f"not base_failed and probability >= {min_probability} as kept")
    return QualityScores(scores_df, model)


def drop_low_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs_df` that `score_quality` marks as `kept`."""
    return unpack_columns(
        filter_by_doc_keys(
            docs_df,
            score_quality(docs_df, rules, min_probability).scores.filter("kept"),
        )
    )
