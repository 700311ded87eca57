"""Count tokens under a unigram model without materializing the tokens.

Text is pre-tokenized on ASCII whitespace, and each word is prefixed with the model's word boundary
marker. The best segmentation of a prefix is independent of the rest of the word, so each partition
inserts its distinct words into a trie. Each node computes its Viterbi score and token count once
for all words sharing that prefix. A word's token count is read from its terminal node.
"""

from __future__ import annotations

import math
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimdock.llm.batches import (
    WordCache,
    WordOccurrences,
    make_batch_udf,
    make_struct_array,
)
from claimdock.llm.documents import TEXT_SQL, with_struct_fields

WORD_MARK = "▁"

# Out-of-vocabulary characters get the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_MAX_NODES = 340_000
_MAX_SUFFIX_TRANSITIONS = 100_000


def read_unigram_scores(path: str | Path) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities directly. BPE models only store integer scores that rank
    the pieces, so their probabilities are estimated from rank using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
    return {piece: -math.log(rank * normalizer) for rank, piece in ranked}


class _SuffixState(NamedTuple):
    """A text's longest suffix that is a prefix of some piece, and all pieces matching a suffix."""

    tail: str
    pieces: tuple[tuple[int, float, int], ...]


class _SuffixTransitions(dict):
    """Cache of states keyed by suffix plus next character. Pieces are (-length, score, tokens)."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores
        self._beginnings = {
            piece[:n] for piece in scores for n in range(len(piece) + 1)
        } | {""}
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, text: str) -> _SuffixState:
        if len(self) > _MAX_SUFFIX_TRANSITIONS:
            self.clear()
        suffixes = [text[n:] for n in range(len(text) + 1)]
        pieces = [
            (-len(suffix), self._scores[suffix], 1)
            for suffix in suffixes[:-1]
            if suffix in self._scores
        ]
        if text[-1] not in self._scores:
            pieces.append((-1, self._unknown_score, len(text[-1].encode())))
        tail = next(suffix for suffix in suffixes if suffix in self._beginnings)
        return self.setdefault(text, _SuffixState(tail, tuple(pieces)))


class PrefixTrie:
    """Trie that shares Viterbi segmentation results between words with a common prefix.

    The trie is reset when it exceeds its size limit. Per-word results are cached separately.
    """

    def __init__(self, scores: dict[str, float]):
        self._endings = _SuffixTransitions(scores)
        self._clear()
        self._terminals = WordCache(self._insert_all)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts, self._tails = array("d", [0]), array("q", [0]), [""]

    @property
    def n_nodes(self) -> int:
        return len(self._tails)

    def insert(self, word: str) -> tuple[int, float]:
        """Insert a word and return the token count and log probability of its best segmentation."""
        if self.n_nodes > _MAX_NODES:
            self._clear()
        children = self._children
        scores = self._scores
        counts = self._counts
        tails = self._tails
        node, path = 0, []
        for character in word:
            path.append(node)
            node = children.setdefault(node << 21 | ord(character), len(tails))
            if node == len(tails):
                tail, pieces = self._endings[tails[path[-1]] + character]
                best_score, best_count = -math.inf, 0
                for offset, piece_score, n_tokens in pieces:
                    if (score := scores[path[offset]] + piece_score) > best_score:
                        best_score = score
                        best_count = counts[path[offset]] + n_tokens
                scores.append(best_score)
                counts.append(best_count)
                tails.append(tail)
        return counts[node], scores[node]

    def _insert_all(self, words: pa.Array) -> pa.StructArray:
        order = pc.sort_indices(words).to_numpy()
        sorted_results = (
            self.insert(WORD_MARK + word) for word in words.take(order).to_pylist()
        )
        results = np.empty((len(words), 2))
        results[order] = np.fromiter(sorted_results, (np.float64, 2))
        return make_struct_array(count=results[:, 0], score=results[:, 1])

    def count(self, texts: pa.Array) -> pa.StructArray:
        words = WordOccurrences.from_texts(texts)
        counts, scores = (
            field.to_numpy() for field in self._terminals(words.vocabulary).flatten()
        )
        return make_struct_array(
            n_words=np.bincount(words.owners, minlength=len(texts)),
            n_tokens=words.totals(counts, len(texts)).astype(np.int64),
            log_probability=words.totals(scores, len(texts)),
        )


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `log_probability` for the most likely segmentation of `text`.

    Ties go to the segmentation with the longer last piece. An out-of-vocabulary character counts as
    one token per UTF-8 byte. Null texts and texts without words get zeros. There is no limit on
    text or word length. All rows are preserved, including duplicates, and existing columns with
    the same names are overwritten.
    """
    result_type = "struct<n_words: bigint, n_tokens: bigint, log_probability: double>"
    count_udf = make_batch_udf(
        docs.sparkSession, lambda: PrefixTrie(scores).count, result_type
    )
    return with_struct_fields(docs, count_udf(expr(TEXT_SQL)))
