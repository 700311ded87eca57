"""Test that sink writes are atomic regardless of where a failure occurs."""

import os
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from claimdock import filesystem, settings
from claimdock.scratch import scratch_scope, stage
from claimdock.sinks.folders import publish, overwrite_partition, write_partitioned
from claimdock.sinks.warehouse import Warehouse
from tests.compare import assert_rows_equal


def make_labeled_df(spark, *values):
    values_sql = ", ".join(map(str, values))
    return spark.sql(f"select bigint(id), label from values {values_sql} t(id, label)")


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "id", "string(raise_error('made-up failure')) as label"
    )


def test_interrupted_commit_is_recovered_on_reopen(spark, tmp_path, monkeypatch):
    original_rename = filesystem.rename

    def crash_after_first_table(session, source, target):
        original_rename(session, source, target)
        if target.startswith(str(tmp_path)) and ".parquet" in target:
            raise KeyboardInterrupt

    df = make_labeled_df(spark, (1, "x"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "rename", crash_after_first_table)
        Warehouse(spark, str(tmp_path)).commit({"rows": df}, {"ledger": df})
    assert sorted(os.listdir(tmp_path)) == ["_commits", "rows.parquet"]
    reopened = Warehouse(spark, str(tmp_path))
    assert_rows_equal(
        reopened.read("rows").union(reopened.read("ledger")), [(1, "x")] * 2
    )


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.commit({"log": make_labeled_df(spark, (1, "one"))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"log": make_labeled_df(spark, (1, "other"))})
    assert_rows_equal(first_writer.read("log"), [(1, "one")])


def test_compaction_bounds_read_amplification_from_upserts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.MAX_VERSIONS.key, "2")
    warehouse = Warehouse(session, str(tmp_path))
    for n in range(7):
        warehouse.commit(
            upserts={
                "state": make_labeled_df(session, (0, f"v{n}"), (1 + n % 2, f"v{n}"))
            }
        )
        assert pq.read_table(tmp_path / "state.parquet").num_rows <= 3 + 2
    assert_rows_equal(
        warehouse.read_latest("state", ["id"]), [(0, "v6"), (1, "v6"), (2, "v5")]
    )


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark,
            out_dir,
            good=make_labeled_df(spark, (1, "x")),
            bad=make_failing_df(spark),
        )
    assert os.listdir(tmp_path) == []
    read_output = publish(spark, out_dir, good=make_labeled_df(spark, (1, "x")))
    with pytest.raises(FileExistsError):
        publish(spark, out_dir, good=make_labeled_df(spark, (2, "y")))
    assert_rows_equal(read_output("good"), [(1, "x")])


def test_overwrite_partition_leaves_other_partitions_unchanged(spark, tmp_path):
    path = tmp_path / "table"
    write_partitioned(make_labeled_df(spark, (1, "a"), (2, "b")), str(path), "label")
    files_before = sorted((path / "label=b").iterdir())
    overwrite_partition(
        make_labeled_df(spark, (3, "a"), (4, "b")), str(path), "label", "a"
    )
    assert_rows_equal(spark.read.parquet(str(path)), [(3, "a"), (2, "b")])
    assert sorted((path / "label=b").iterdir()) == files_before
    (backup_dir,) = (path / "_superseded").iterdir()
    assert_rows_equal(pq.read_table(backup_dir), [(1, "a")])


def test_stage_uses_session_checkpoint_dir_and_scratch_scope_cleans_up(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    staged_df = stage(session.range(3))
    with scratch_scope(session):
        assert stage(staged_df).count() == 3
        assert len(os.listdir(tmp_path)) == 2
    assert len(os.listdir(tmp_path)) == 1
    assert staged_df.count() == 3


def test_rename_raises_when_target_is_created_concurrently(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "draft").mkdir()
    target = tmp_path / "target"
    original_exists = filesystem.exists

    def create_target_after_check(session, location):
        path_exists = original_exists(session, location)
        if location == str(target):
            (target / "theirs").mkdir(parents=True)
        return path_exists

    monkeypatch.setattr(filesystem, "exists", create_target_after_check)
    with pytest.raises(FileExistsError):
        filesystem.rename(spark, str(tmp_path / "draft"), str(target))
    assert (target / "theirs").is_dir()
