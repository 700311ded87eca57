"""Test that compaction rewrites warehouse files without changing table contents."""

import pytest
from claimdock.sinks.compaction import TableFileStats, write_compacted
from claimdock.sinks.warehouse import Warehouse
from claimdock.sources.tables import read_table
from tests.compare import assert_rows_equal

DETAILS = [(0, None), (0, None), (1, None), (1, None)]


def make_commit_tables(spark, record_id, status):
    details = spark.range(0, 2, 1, 1).selectExpr(
        f"{record_id}L as record_id", "string(null) note"
    )
    ledger_entry = spark.sql(f"select 7L as ledger_id, '{status}' as is_processed")
    return {"claim_details": details}, {"file_ledger": ledger_entry}


def assert_stored(spark, root, expected_details, expected_status):
    assert_rows_equal(read_table(spark, root, "claim_details"), expected_details)
    assert_rows_equal(
        read_table(spark, root, "file_ledger").select("is_processed"),
        [(expected_status,)],
    )


@pytest.fixture
def root(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for record_id, status in enumerate(["no", "failed"]):
        warehouse.commit(*make_commit_tables(spark, record_id, status))
    return warehouse.root


def test_file_count_uses_actual_size_when_compaction_shrinks_data(spark, tmp_path):
    path = str(tmp_path / "table")
    write_compacted(spark.range(0, 8, 1, 8), path, n_bytes=2**30)
    assert TableFileStats.of(spark, path).n_files == 1
    assert_rows_equal(spark.read.parquet(path), [(n,) for n in range(8)])
    assert [child.name for child in tmp_path.iterdir()] == ["table"]


def test_table_below_target_size_is_written_in_parallel(spark, tmp_path):
    path, n_rows = str(tmp_path / "table"), 3_000_000
    df = spark.range(0, n_rows, 1, 8).selectExpr("xxhash64(id) as noise")
    write_compacted(df, path, n_bytes=8 * n_rows)
    stats = TableFileStats.of(spark, path)
    assert (stats.n_files, stats.is_compact) == (2, True)
    checksum_exprs = "count(*)", "bit_xor(noise)"
    assert (
        spark.read.parquet(path).selectExpr(*checksum_exprs).first()
        == df.selectExpr(*checksum_exprs).first()
    )
