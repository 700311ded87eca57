"""Test physical plan properties that matter at scale but are not visible in query results."""

import re
import threading

from claimdock.layout import DETAIL
from claimdock.operators.fields import build_target_rows
from claimdock.operators.flaws import sound
from claimdock.operators.ordering import assign_quantile_blocks
from claimdock.plans import reports
from claimdock.plans.inputs import read_checked_records
from claimdock.scratch import stage
from claimdock.sources import lines
from claimdock.sources.folder import FolderScan, list_folder
from claimdock.sources.tables import read_table
from tests import made_up


def capture_explain(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_parsing_small_files_uses_one_shuffle_and_no_python_udfs(
    spark, odd_dir, capsys
):
    checked_df, layout = read_checked_records(spark, str(odd_dir))
    valid_df = sound(checked_df).selectExpr("*", "'a' as file_name")
    plan = capture_explain(
        build_target_rows(valid_df, layout, DETAIL, made_up.day(7, 1), ["rec_no"]),
        capsys,
    )
    assert len(shuffled_columns(plan)) == 1
    assert not re.search("Python|Arrow|Window|Join", plan)


def test_large_files_are_assembled_once_with_file_filter_pushdown(
    cramped, odd_dir, capsys, monkeypatch
):
    staged_plans = []

    def capture_plan_and_stage(df):
        if threading.current_thread() is threading.main_thread():
            staged_plans.append(capture_explain(df, capsys))
        return stage(df)

    monkeypatch.setattr(lines, "stage", capture_plan_and_stage)
    listing_df = read_table(cramped, odd_dir, "landing_files").filter(
        "file_name = 'structure.txt'"
    )
    scan = lines.LineScan(read_table(cramped, odd_dir, "file_lines"), listing_df)
    downstream_plan = capture_explain(
        scan.records(made_up.LAYOUT.record_length), capsys
    )
    (assembly_plan,) = staged_plans
    pushed_filters = re.findall(r"PushedFilters: \[(.*)\]", assembly_plan)
    assert pushed_filters and all(
        f"EqualTo(file_id,{listing_df.first().file_id})" in filters
        for filters in pushed_filters
    )
    assert sum("piece" in columns for columns in shuffled_columns(assembly_plan)) == 1
    assert "piece" not in downstream_plan


def test_quantile_blocks_are_few_and_balanced_for_sparse_line_numbers(spark):
    lines_df = spark.range(100_000).selectExpr("id * id * 10000 as line_no")
    block_sizes = [
        row[1]
        for row in assign_quantile_blocks(lines_df, "line_no")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert 8 <= len(block_sizes) <= 64
    assert max(block_sizes) < 2 * sum(block_sizes) / len(block_sizes)


def test_quantile_blocks_are_monotonic_and_avoid_lambda_in_join_key(cramped, capsys):
    blocks_df = assign_quantile_blocks(
        cramped.range(200).selectExpr("id * id as line_no"), "line_no"
    )
    block_ids = [row.block for row in blocks_df.orderBy("line_no").collect()]
    assert block_ids == sorted(block_ids)
    assert set(block_ids) == set(range(16))
    assert "lambda" not in capture_explain(blocks_df, capsys)


def test_folder_scan_does_not_shuffle_file_contents(cramped, tmp_path, capsys):
    (tmp_path / "large").write_bytes(made_up.EDGE_CASE_FILES["structure.txt"])
    records_df = FolderScan(list_folder(cramped, str(tmp_path))).records(
        made_up.LAYOUT.record_length
    )
    shuffles = shuffled_columns(capture_explain(records_df, capsys))
    assert shuffles
    assert not set.union(*shuffles) & {"text", "record", "records", "batch"}


def test_report_prunes_columns_and_limits_before_shuffle(spark, odd_dir, capsys):
    plan = capture_explain(reports.late_claims(spark, str(odd_dir)), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {"record_id", "transaction_id", "date_of_service", "load_date"}
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
    assert "IsNotNull(load_date)" in plan
    assert "row_number(), 1, Partial" in plan
