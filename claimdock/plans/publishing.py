"""Jobs that reshape and publish the stored claims for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock import filesystem
from claimdock.functions.dates import parse_date
from claimdock.layout import DETAIL
from claimdock.operators.export import render_records
from claimdock.operators.grouping import aggregate
from claimdock.operators.sizing import repartition_if_small
from claimdock.plans.inputs import claim_layout
from claimdock.scratch import stage
from claimdock.sinks.folders import (
    new_folder,
    resolve_output_folder,
    publish,
    read_back,
    overwrite_partition,
    write_partitioned,
    write_tables,
)
from claimdock.sources.tables import read_table, table_path

# Number of numbered columns in each repeating group of a detail record.
_REPEATING_GROUPS = {
    "reject_code": 5,
    "claim_override_code": 3,
    "diagnosis_code": 5,
    "professional_service_code": 9,
    "reason_for_service_code": 9,
    "result_of_service_code": 9,
}
_QUALIFIED_GROUP = "diagnosis_code"

_PROCESSOR_FIELDS = (
    "processor_name",
    "processor_address",
    "processor_city",
    "processor_state",
    "processor_zip",
)


def detail_folder_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write detail records partitioned by service month, the unit for reads and backfills.

    The full table is written if it does not exist. The `month` partition (default: the earliest) is
    then overwritten without touching the others, which is how corrections are published. Rows
    without a valid date go to 'unknown'. Returns per-partition statistics for the resulting table.
    """
    service_month = (
        f"coalesce(left(string({parse_date('date_of_service')}), 7), 'unknown')"
    )
    details = read_table(spark, data_dir, DETAIL.table)
    details_with_month = details.selectExpr("*", f"{service_month} as service_month")
    folder = resolve_output_folder(spark, out_dir)
    path = table_path(folder, "details_by_month")
    if not filesystem.exists(spark, path):
        write_partitioned(details_with_month, path, "service_month")
    if month := month or details_with_month.selectExpr("min(service_month)").first()[0]:
        overwrite_partition(details_with_month, path, "service_month", month)
    return aggregate(
        read_back(folder, "details_by_month", details_with_month),
        ["service_month"],
        "count(*) as n_rows",
        "count(distinct source_file_name) as n_source_files",
        "min(record_id) as min_record_id",
        "max(record_id) as max_record_id",
    )


def repeating_group_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the numbered code columns into `claim_codes` so codes can be queried in one column.

    Empty slots are dropped, and diagnosis codes keep their qualifier.
    """
    slot_exprs = [
        f"'{group}', {slot}, {group}_{slot}, "
        + (f"{group}_qualifier_{slot}" if group == _QUALIFIED_GROUP else "string(null)")
        for group, n_slots in _REPEATING_GROUPS.items()
        for slot in range(1, n_slots + 1)
    ]
    stack_expr = f"stack({len(slot_exprs)}, {', '.join(slot_exprs)}) as (group_name, slot, code, qualifier)"
    codes = read_table(spark, data_dir, DETAIL.table).selectExpr(
        "record_id", stack_expr
    )
    return publish(spark, out_dir, claim_codes=codes.filter("code != ''"))(
        "claim_codes"
    )


def processor_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each processor's name and address.

    Only the last header per day is used, which bounds each processor's window to one row per day.
    `valid_to` is the next version's start date, or null for the current version.
    """
    headers = read_table(spark, data_dir, "claim_headers").filter(
        "processor_number != ''"
    )
    daily_snapshots = aggregate(
        headers,
        ["processor_number", f"{parse_date('run_date')} as day"],
        f"max_by(struct({', '.join(_PROCESSOR_FIELDS)}), record_id) as stated",
    ).filter("day is not null")
    window = "over (partition by processor_number order by day)"
    versioned_snapshots = daily_snapshots.selectExpr(
        "*",
        f"stated is distinct from lag(stated) {window} as changed",
        f"lead(day) {window} as next",
    ).selectExpr("*", f"max(if(changed, day, null)) {window} as valid_from")
    versions = aggregate(
        versioned_snapshots,
        ["processor_number", "valid_from", "stated"],
        "max_by(next, day) as valid_to",
        "count(*) as n_days",
    ).select("processor_number", "valid_from", "valid_to", "stated.*", "n_days")
    return publish(spark, out_dir, processor_history=versions)("processor_history")


def fixed_width_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored detail records as fixed-width text, one record per line.

    Values are never truncated: a row with an oversized, non-finite or non-ASCII value is listed in
    `unfit_details` with the first invalid field. Signed tables are re-encoded with overpunch signs.
    """
    details = read_table(spark, data_dir, DETAIL.table)
    layout = claim_layout(spark, data_dir).as_stored({DETAIL: details.dtypes})
    rendered = stage(
        render_records(
            repartition_if_small(details, "record_id"), layout, DETAIL, "record_id"
        )
    )
    with new_folder(spark, resolve_output_folder(spark, out_dir)) as staging_dir:
        rendered.filter("bad_field is null").select("record").write.text(
            f"{staging_dir}/detail_records"
        )
        write_tables(
            staging_dir,
            {"unfit_details": rendered.filter("record is null").drop("record")},
        )
    return rendered
