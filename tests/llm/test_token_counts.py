import random

import pytest
from tokenizers.models import Unigram

from claimdock.llm import jobs, token_counts
from claimdock.llm.token_counts import (
    WORD_MARK,
    PrefixTrie,
    count_tokens,
    read_unigram_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    make_documents_df,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def scores():
    return read_unigram_scores(jobs.get_tokenizer_path(jobs.UNIGRAM_PIECES))


def enumerate_segmentations(word: str, scores: dict[str, float]):
    """Yield (log probability, token count) for every segmentation of the word."""
    if not word:
        yield 0.0, 0
    for n in range(1, len(word) + 1):
        if word[:n] in scores or n == 1:
            score = scores.get(word[:n], min(scores.values()) - 10)
            n_tokens = 1 if word[:n] in scores else len(word[0].encode())
            yield from (
                (score + s, n_tokens + k)
                for s, k in enumerate_segmentations(word[n:], scores)
            )


def test_finds_best_segmentation_even_when_trie_reaches_node_limit(monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_NODES", 200)
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abé", k=rng.randint(2, 4))) for _ in range(30)} | {
        "a",
        "b",
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    trie = PrefixTrie(scores)
    for _ in range(500):
        word = "".join(rng.choices("aabbé漢", k=rng.randint(1, 10)))
        score, n_tokens = max(enumerate_segmentations(word, scores))
        assert trie.insert(word) == (n_tokens, pytest.approx(score))


def test_trie_reuses_shared_prefixes_and_prefers_longer_piece_on_ties():
    trie = PrefixTrie({"a": -1.0, "b": -1.0, "ab": -2.0})
    assert [trie.insert(word)[0] for word in ("abab", "aba", "abb")] == [2, 2, 2]
    assert trie.n_nodes == 1 + 5


def test_counts_match_reference_unigram_tokenizer(session, scores):
    byte_fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_fallback, *scores.items()], 0, True)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, "Tokenization of unbelievably ordinary words, 𓀀 included."),
    ]
    documents += [(n, generate_text(n, 100)) for n in range(2, 20)]
    rows = count_tokens(
        make_documents_df(session, documents, "n_tokens"), scores
    ).collect()
    assert_passed_through(rows, documents)
    for row in rows:
        words = split_words(row.text)
        assert row.n_words == len(words)
        assert row.n_tokens == sum(
            len(model.tokenize(WORD_MARK + word)) for word in words
        )
        assert (row.log_probability < 0) == bool(words)


def test_empty_or_null_input_has_no_tokens(session, scores):
    assert count_tokens(make_documents_df(session, []), scores).collect() == []
    assert count_tokens(make_documents_df(session, [(1, None)]), scores).first()[
        -3:
    ] == (0, 0, 0.0)
