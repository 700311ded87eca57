"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from claimdock.plans import sql, streams
from claimdock.sinks.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_table, run_sql

STREAMED_TABLES = {
    "stream_ingest": ["landing_files"],
    "stream_reject_rates": ["landing_files"],
    "stream_ledger_status": ["status_updates"],
    "stream_failure_windows": ["status_updates"],
    "stream_current_claims": ["claim_details"],
    "stream_load_completion": ["claim_headers", "claim_details", "claim_trailers"],
}


def run_in_waves(spark, job, folder, n_waves=3, run=lambda start_job: start_job()):
    """Run the job `n_waves` times, appending a slice of each streamed table before each run."""
    tables = dict(made_up.odd_tables())
    streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir = made_up.write_tables(folder / "data", tables)
    for run_index in range(n_waves):
        new_rows = {
            name: rows[run_index::n_waves] for name, rows in streamed_tables.items()
        }
        made_up.write_tables(data_dir, new_rows)
        result = run(
            lambda: getattr(streams, job)(spark, str(data_dir), str(folder / "out"))
        )
    return result


@pytest.fixture(scope="module")
def after_waves(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_in_waves, spark, job, tmp_path_factory.mktemp(job))
            for job in STREAMED_TABLES
        }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_incremental_runs_match_batch_result(job, after_waves, odd_dir):
    assert_same_table(
        after_waves[job].result(), run_sql(sql.load_statement(job), odd_dir)
    )


@pytest.mark.parametrize("job", ["stream_ledger_status", "stream_current_claims"])
def test_batch_replay_after_crash_is_idempotent(
    spark, job, odd_dir, tmp_path, monkeypatch
):
    original_commit = Warehouse.commit

    def commit_and_crash(warehouse, *args, **kwargs):
        original_commit(warehouse, *args, **kwargs)
        if warehouse.root.startswith(str(tmp_path)):
            raise RuntimeError("made-up crash")

    def crash_then_restart(start_job):
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_job()
        return start_job()

    result = run_in_waves(spark, job, tmp_path, 2, crash_then_restart)
    assert_same_table(result, run_sql(sql.load_statement(job), odd_dir))


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, odd_dir, tmp_path):
    session = spark.newSession()
    conf_before = session.conf.getAll
    streams.stream_load_completion(session, str(odd_dir), str(tmp_path))
    assert list((tmp_path / "_checkpoint" / "state").rglob("*.sst"))
    assert session.conf.getAll == conf_before
