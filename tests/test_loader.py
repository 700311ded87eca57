"""End-to-end loader tests on a real directory, from the CLI to the files on disk."""

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from claimdock import cli
from claimdock.plans.ledger import silent_loss_audit
from claimdock.plans.streams import stream_load_completion
from claimdock.streaming.ingest import now
from tests.made_up import (
    LAYOUT,
    LAYOUT_ROWS,
    EDGE_CASE_FILES,
    detail,
    header,
    lines,
    odd_tables,
    trailer,
    write_tables,
)

FAILING_FILES = {
    "undecodable.txt",
    "tiny undecodable.txt",
    "orphan.txt",
    "no header.txt",
}
SINGLE_CLAIM_FILE = lines(header(), detail(1), trailer(1))


def test_cli_runs_and_lists_jobs(spark, odd_dir, tmp_path, capsys):
    result_path = str(tmp_path / "result")
    job_args = ["job", "audit_sample", str(odd_dir)]
    assert (
        cli.main([*job_args, "--set", "n_rows=2", "--result", result_path], spark) == 0
    )
    assert set(pq.read_table(result_path)["place"].to_pylist()) == {1, 2}
    assert cli.main([*job_args, "--set", "size=2"], spark) == 2
    assert cli.main(["jobs"], spark) == 0
    assert "for a check by hand" in capsys.readouterr().out
