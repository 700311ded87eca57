"""Tests that jobs which fit or load a model handle empty and all-null input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimdock.llm import jobs

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
}


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.toxicity_scores, {"held_out": False, "predicted": 0}),
        (
            jobs.language_predictions,
            {"held_out": False, "lang_pred": "und", "score": 0},
        ),
        (jobs.unigram_token_counts, {"n_words": 0, "n_tokens": 0}),
        (jobs.quality_report, {"n_words": 0, "base_failed": True, "kept": False}),
    ],
)
def test_jobs_handle_empty_or_all_null_tables(session, tmp_path, job, expected, n_rows):
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist([{}] * n_rows, pa.schema(columns))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    rows = job(session, str(tmp_path)).select(*expected).collect()
    assert [row.asDict() for row in rows] == [expected] * n_rows
