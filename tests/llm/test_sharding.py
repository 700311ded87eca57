import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimdock.llm import jobs
from claimdock.llm.sharding import (
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    make_documents_df,
)

DOCUMENTS = (
    EDGE_CASE_DOCUMENTS
    + [(1, "the same row")] * 300
    + [(n, f"text {n}") for n in range(2, 600)]
)


def assert_exact_shards(positions: list[tuple[int, int]], n_shards: int) -> None:
    assert sorted(positions) == sorted(
        (n % n_shards, n // n_shards) for n in range(len(positions))
    )


def test_shuffle_assigns_unique_slots_determined_by_seed(shuffling):
    docs_df = make_documents_df(shuffling, DOCUMENTS, "shard").sortWithinPartitions(
        "doc_id", "text"
    )
    rows, same_seed_rows, other_seed_rows = (
        sorted(
            shuffle_into_shards(docs_df, 7, seed, block_rows=20).collect(),
            key=lambda r: r[-2:],
        )
        for seed in (1, 1, 2)
    )
    assert_passed_through(rows, DOCUMENTS)
    assert_exact_shards([(row.shard, row.slot) for row in rows], 7)
    assert rows == same_seed_rows != other_seed_rows
    assert len({row.shard for row in rows if row.doc_id == 1}) == 7
    assignments = np.array(
        [(r.doc_id, r.shard, r.slot) for r in rows if 1 < (r.doc_id or 0) < 600]
    )
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.15


def test_empty_input_produces_no_shards(session):
    assert shuffle_into_shards(make_documents_df(session, []), 3).collect() == []


def test_separately_sampled_transfer_counts_preserve_totals_for_trillion_rows():
    sources = np.array([4 * 10**11, 0, 5, 3 * 10**11, 3 * 10**11 - 5])
    targets = np.full(40, 10**12 // 40)
    matrix = np.array(
        [
            sample_transfer_counts(sources, targets, source, 9)
            for source in range(len(sources))
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == sources).all() and (
        matrix.sum(axis=0) == targets
    ).all()


def test_transfer_counts_follow_hypergeometric_distribution():
    sources = np.array([3, 4, 5])
    targets = np.array([6, 6])
    n_draws = 4000
    observed = Counter(
        sample_transfer_counts(sources, targets, 1, seed)[0] for seed in range(n_draws)
    )
    for k in range(5):
        expected = math.comb(6, k) * math.comb(6, 4 - k) / math.comb(12, 4)
        assert observed[k] / n_draws == pytest.approx(expected, abs=0.025)


def test_writes_one_row_per_shard_when_fewer_rows_than_shards(session, tmp_path):
    write_shards(session.range(3), str(tmp_path / "shards"), 5)
    rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert sorted(row["id"] for row in rows) == [0, 1, 2]
    assert_exact_shards([(row["shard"], row["slot"]) for row in rows], 5)


def test_manifest_matches_sample_documents(session, samples):
    rows = jobs.shard_manifest(session, str(samples / "sf0.001")).collect()
    documents = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    encoded = {row["doc_id"]: row["text"].encode() for row in documents}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_exact_shards([(row.shard, row.slot) for row in rows], 40)
