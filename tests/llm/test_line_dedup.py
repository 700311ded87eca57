import random
from collections import Counter
from fractions import Fraction

import pytest

from claimdock.llm.line_dedup import remove_duplicate_lines
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    split_words,
)


def generate_near_duplicate_lines(seed: int) -> list[tuple[int, str]]:
    """Generate documents of variable-length lines, mostly copies with words added or removed."""
    rng, lines = random.Random(seed), []

    def sample_word() -> str:
        return f"w{int(rng.paretovariate(0.3)) % 5000}"

    for _ in range(900):
        if lines and rng.random() < 0.7:
            source_line = rng.choice([lines[0], *rng.choices(lines, k=2)])
            line = [w for w in source_line if rng.random() < 0.93]
            line += [sample_word() for _ in range(rng.randint(0, 1 + len(line) // 8))]
        else:
            n_words = rng.choice([1, 2, 4, 5, 9, 20, 60, 700]) if lines else 50
            line = [sample_word() for _ in range(n_words)]
        lines.append(line)
    rng.shuffle(lines)
    return [(n, "\n".join(map(" ".join, lines[n::150]))) for n in range(150)]


def is_similar(left: frozenset, right: frozenset, threshold: Fraction) -> bool:
    n_shared = len(left & right)
    n_union = len(left) + len(right) - n_shared
    return (
        n_shared > 0
        and n_shared * threshold.denominator >= threshold.numerator * n_union
    )


@pytest.mark.parametrize(
    ("fixture", "threshold", "n_cells"),
    [("session", "0.8", 2**16), ("shuffling", "0.55", 7)],
)
def test_removed_lines_match_all_pairs_comparison(request, fixture, threshold, n_cells):
    documents = generate_near_duplicate_lines(n_cells)
    exact_threshold = Fraction(threshold)
    word_sets = {
        (doc_id, line_no): frozenset(split_words(ascii_lower(line)))
        for doc_id, text in documents
        for line_no, line in enumerate(text.split("\n"))
    }
    expected = {
        key
        for key, words in word_sets.items()
        if any(
            other < key and is_similar(words, word_sets[other], exact_threshold)
            for other in word_sets
        )
    }
    docs_df = make_documents_df(request.getfixturevalue(fixture), documents)
    rows = remove_duplicate_lines(docs_df, float(threshold), n_cells=n_cells).collect()
    duplicate_of = {
        (row.doc_id, line[0]): line[1:] for row in rows for line in row.removed
    }
    assert duplicate_of.keys() == expected
    assert all(
        src < dup and is_similar(word_sets[dup], word_sets[src], exact_threshold)
        for dup, src in duplicate_of.items()
    )
    for row in rows:
        lines = enumerate(documents[row.doc_id][1].split("\n"))
        assert row.text == "\n".join(
            line for n, line in lines if (row.doc_id, n) not in expected
        )


def test_corpus_without_words_is_unchanged(session):
    documents = [(1, None), (2, ""), (3, " \n\n")]
    rows = remove_duplicate_lines(
        make_documents_df(session, documents), n_cells=64
    ).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == documents


def test_removes_duplicate_lines_and_preserves_edge_case_rows(session):
    before = [
        (1, "a b c d e\n\nx\n \nE  D c b a a\n"),
        (2, "a b c d\nb c d"),
        *[(3, "X")] * 2,
    ]
    after = [(1, "a b c d e\n\nx\n \n"), (2, "b c d"), (3, ""), (3, "")]
    before += [(None, "null comes first"), (-9, "null comes first\nlast")]
    after += [(None, "null comes first"), (-9, "last")]
    rows = remove_duplicate_lines(
        make_documents_df(session, EDGE_CASE_DOCUMENTS + before, "removed")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS + after
    )
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
