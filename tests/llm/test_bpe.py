import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from claimdock.llm import batches, jobs
from claimdock.llm.bpe import (
    SPLIT_PATTERN,
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    make_documents_df,
)

RANKS = read_ranks(jobs.get_tokenizer_path(jobs.BPE_RANKS))


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


ENCODER = Encoder(RANKS)
BY_MERGING = make_reference_encoder(RANKS)
EDGE_CASE_CHARS = "  \n\r\t\0\x1c\x7f\xa0\u2003'sdltre1٣.,é漢🙂\u0301"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text(EDGE_CASE_CHARS), max_size=4))
def test_encoding_matches_tiktoken_on_edge_case_texts(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(BY_MERGING, texts)
    )


@pytest.mark.parametrize("seed", range(10))
def test_encoding_handles_random_ranks_with_unreachable_tokens(seed, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 2000)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *tokens])
    }
    encoder = Encoder(ranks)
    reference_encode = make_reference_encoder(ranks)
    for _ in range(5):
        texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(60)]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )


def test_edge_case_rows_round_trip(session):
    encoded_df = encode_texts(
        make_documents_df(session, EDGE_CASE_DOCUMENTS, "token_ids", "decoded"), RANKS
    )
    rows = decode_ids(encoded_df, RANKS).collect()
    assert_passed_through(rows, EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert row.token_ids == BY_MERGING(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_empty_input_returns_no_rows(session):
    assert (
        encode_texts(make_documents_df(session, []), RANKS, round_trip=True).collect()
        == []
    )


def test_unknown_ids_decode_to_null():
    token_ids = pa.array(
        [None, [], [RANKS[b"a"]], [-1], [10**6], [None]], pa.list_(pa.int32())
    )
    assert Decoder(RANKS).decode(token_ids).to_pylist() == [
        b"",
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_round_trip_digests_match_reference_on_sample(session, samples):
    expected = []
    for row in pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist():
        token_ids = BY_MERGING(row["text"])
        parts = (",".join(map(str, token_ids)), row["text"])
        digests = (hashlib.sha256(part.encode()).hexdigest() for part in parts)
        expected.append((row["doc_id"], len(token_ids), *digests))
    rows = jobs.bpe_round_trip(session, str(samples / "sf0.001")).collect()
    assert sorted(rows) == sorted(expected)
