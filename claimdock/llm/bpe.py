"""Linear-time byte-level BPE that produces exactly the same tokens as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). At each
position, the encoder therefore picks the longest token compatible with the previous one, and
backtracks if there is none. Only one valid sequence reaches any position, so no position is visited
twice. No shuffle is required.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Hashable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimdock.llm.batches import (
    ArrayFunction,
    WordCache,
    WordOccurrences,
    make_batch_udf,
    sizes_to_offsets,
    get_lengths,
    make_struct_array,
)
from claimdock.llm.documents import TEXT_SQL, with_struct_fields

# Pre-tokenization pattern used to build the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 400_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, where each line holds a base64 token and its rank (also its ID)."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class _BoundedCache(dict):
    """Cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(key, self._compute(key))


def _split_into_chunks(texts: pa.Array) -> pa.Array:
    """Split texts at guaranteed pattern boundaries, so duplicate chunks are pre-tokenized once.

    No match extends from a visible character into whitespace, or into a space that precedes a
    visible character.
    """
    data = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_pylist()) + b"\0", np.uint8
    )
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_boundary = np.roll(is_visible, 1) & ((data == ord(" ")) | (data == ord("\n")))
    is_boundary |= np.roll(is_visible, -1) & (data == ord(" "))
    text_offsets = sizes_to_offsets(get_lengths(texts))
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets), chunks
    )


class Encoder:
    """BPE encoder. Stores each byte as a Latin-1 character, as the automaton searches strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._max_length = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._longest_first = _BoundedCache(self._leading_tokens)
        self._compatible = _BoundedCache(self._stay_apart)
        self._ids_of = WordCache(self._encode_pieces)

    def _leading_tokens(self, prefix: str) -> tuple[str, ...]:
        return tuple(
            prefix[:n]
            for n in range(len(prefix), 0, -1)
            if prefix[:n] in self._automaton
        )

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE on a token pair's bytes yields the same pair. The first may be ''."""
        get_rank = self._ranks.get
        parts = list("".join(pair))
        merge_ranks = [
            get_rank(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(merge_ranks, default=math.inf)) < math.inf:
            index = merge_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del merge_ranks[index]
            if index < len(merge_ranks):
                merge_ranks[index] = get_rank(parts[index] + parts[index + 1], math.inf)
            if index:
                merge_ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], math.inf
                )
        return parts == [token for token in pair if token]

    def _backtrack(self, data: str) -> list[str]:
        longest_prefix = self._automaton.longest_prefix
        compatible = self._compatible
        tokens, candidate_stack, position = [""], [], 0
        while lookahead := data[position : position + self._max_length]:
            if len(candidate_stack) < len(tokens):
                candidate_stack.append(
                    iter(self._longest_first[lookahead[: longest_prefix(lookahead)]])
                )
            for token in candidate_stack[-1]:
                if compatible[tokens[-1], token]:
                    tokens.append(token)
                    position += len(token)
                    break
            else:
                candidate_stack.pop()
                position -= len(tokens.pop())
        return tokens[1:]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        tokens, offsets = [], [0]
        for piece in pieces.cast(pa.binary()).to_numpy(zero_copy_only=False):
            data = piece.decode("latin-1")
            tokens += [data] if data in self._ranks else self._backtrack(data)
            offsets.append(len(tokens))
        ids = np.fromiter(map(self._ranks.get, tokens), np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        pieces, offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            pieces += (
                [chunk]
                if chunk.removeprefix(" ").isalpha()
                else self._pattern.findall(chunk)
            )
            offsets.append(len(pieces))
        return pa.ListArray.from_arrays(offsets, pa.array(pieces, pa.string()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = WordOccurrences.from_lists(_split_into_chunks(texts))
        pieces = chunks.replaced_by(self._split(chunks.vocabulary))
        ids = self._ids_of(pieces.vocabulary).take(pieces.ids)
        piece_offsets = np.searchsorted(pieces.owners, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)


class Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The entry after the highest ID is a null sentinel for all unknown IDs.
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(get_lengths(id_lists))
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")


def encode_texts(
    docs_df: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Add a `token_ids` column and, if `round_trip` is set, a `decoded` column with their bytes.

    Each `SPLIT_PATTERN` match is encoded independently, with no special tokens. Null or empty text
    produces no tokens, and there is no limit on text or match length. Merge ties are broken left to
    right. All rows are preserved, and output columns overwrite columns of the same name.
    """

    def make_encode_fn() -> ArrayFunction:
        encoder, decoder = Encoder(ranks), Decoder(ranks)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            if round_trip:
                return make_struct_array(token_ids=ids, decoded=decoder.decode(ids))
            return make_struct_array(token_ids=ids)

        return encode_batch

    fields = "token_ids: array<int>" + (", decoded: binary" if round_trip else "")
    encode_udf = make_batch_udf(
        docs_df.sparkSession, make_encode_fn, f"struct<{fields}>"
    )
    return with_struct_fields(docs_df, encode_udf(expr(TEXT_SQL)))


def decode_ids(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a `decoded` column: empty for a null list, null if any ID is unknown.

    The column is binary because a slice of a token sequence may end in the middle of a character.
    """
    decode_udf = make_batch_udf(
        df.sparkSession, lambda: Decoder(ranks).decode, "binary"
    )
    return df.withColumn("decoded", decode_udf(col("token_ids")))
