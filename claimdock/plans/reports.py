"""Data quality and analytics reports on the stored claim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions.dates import trunc_to_month, to_utc_date, parse_date
from claimdock.functions.numbers import is_finite
from claimdock.operators.claims import current_claims
from claimdock.operators.grouping import (
    aggregate,
    top_n_per_key,
    rollup_counts,
    union_all,
)
from claimdock.operators.joins import salted_join
from claimdock.sources.tables import read_table

_DATE_FIELDS = (
    "date_prescription_written",
    "direct_claim_payment_release_date",
    "claim_received_date",
    "adjudication_date",
    "date_of_service",
    "invoice_date",
    "cardholder_date_of_birth",
    "patient_date_of_birth",
    "original_claim_received_date",
    "check_date",
)
_BATCH_KEY = ("source_file_name", "load_date", "processor_number")


def details_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each detail record with the processor name, receiver and run date from its header.

    The only available join key is the load and processor number. If several headers match, the
    first is used and `n_headers` gives the match count. Unmatched details are kept.
    """
    # Struct equality is null-safe, so rows with a null load date still match.
    join_key = f"struct({', '.join(_BATCH_KEY)}) as batch"
    header_struct = (
        "struct(record_id as header_record_id, processor_name, receiver_id, run_date)"
    )
    headers = aggregate(
        read_table(spark, data_dir, "claim_headers").filter(
            "processor_number is not null"
        ),
        [join_key],
        "count(*) as n_headers",
        f"min({header_struct}) as header",
    )
    detail_columns = ("record_id", "transaction_id", "processor_number")
    details = read_table(spark, data_dir, "claim_details").selectExpr(
        *detail_columns, join_key
    )
    return salted_join(details, headers, ["batch"], "left", ["record_id"]).selectExpr(
        *detail_columns, "coalesce(n_headers, 0) as n_headers", "header.*"
    )


def loaded_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile detail row counts against trailer counts for each load and processor.

    'short' suggests rejected or missing rows, and 'surplus' suggests duplicate writes.
    """
    details = read_table(spark, data_dir, "claim_details").select(*_BATCH_KEY)
    trailers = read_table(spark, data_dir, "claim_trailers").selectExpr(
        *_BATCH_KEY, "transaction_count", "true as is_trailer"
    )
    batch_counts = aggregate(
        union_all([details, trailers]),
        _BATCH_KEY,
        "count_if(is_trailer is null) as n_details",
        "count(is_trailer) as n_trailers",
        "sum(transaction_count) as declared",
    )
    return batch_counts.selectExpr(
        "*",
        "declared - n_details as n_missing",
        """case when n_trailers = 0 then 'no_trailer'
                when declared is null then 'no_count'
                when declared > n_details then 'short'
                when declared < n_details then 'surplus'
                else 'ok' end as verdict""",
    )


def date_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each processor's date fields, which are stored as unvalidated strings.

    Valid values are yyyyMMdd calendar dates from 1900 to 2099. The min and max help spot outliers.
    """
    details = read_table(spark, data_dir, "claim_details")
    dates = details.unpivot("processor_number", list(_DATE_FIELDS), "field", "text")
    value_counts = aggregate(
        dates, ["processor_number", "field", "text"], "count(*) as n"
    )
    return aggregate(
        value_counts.selectExpr("*", f"{parse_date('text')} as day"),
        ["processor_number", "field"],
        "sum(if(text != '', 0, n)) as n_blank",
        "sum(if(day is null, 0, n)) as n_valid",
        "sum(if(text != '' and day is null, n, 0)) as n_invalid",
        "min(day) as min_date",
        "max(day) as max_date",
    )


def load_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up load volume by processor and UTC day, with subtotals and a grand total.

    `level` identifies the aggregation level. File and transaction counts are distinct per group.
    """
    details = read_table(spark, data_dir, "claim_details")
    return rollup_counts(
        details.selectExpr("*", f"{to_utc_date('load_date')} as load_day"),
        {"processor_number": "processor", "load_day": "day"},
        n_rows="count(*)",
        n_files="count(distinct source_file_name)",
        n_transactions="count(distinct transaction_id)",
        n_rejected="count_if(transaction_status = 'R')",
        n_reversed="count_if(transaction_status = 'X')",
    )


def delivery_gaps(spark: SparkSession, data_dir: str, max_days: int = 3) -> DataFrame:
    """Find gaps over `max_days` between a processor's run dates, which may indicate missing files.

    An ongoing gap has a null `next_day` and is measured up to the latest run date across all
    processors.
    """
    run_dates = (
        read_table(spark, data_dir, "claim_headers")
        .selectExpr("processor_number", f"{parse_date('run_date')} as last_day")
        .filter("processor_number != '' and last_day is not null")
        .distinct()
    )
    next_day = "lead(last_day) over (partition by processor_number order by last_day) as next_day"
    return (
        run_dates.selectExpr("*", next_day)
        .withColumn("latest", run_dates.selectExpr("max(last_day)").scalar())
        .selectExpr("*", "datediff(coalesce(next_day, latest), last_day) as gap_days")
        .drop("latest")
        .filter(f"gap_days > {max_days}")
    )


def late_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a development triangle of claim counts by service month and load month.

    Each transaction is counted at its first load. `share_so_far` is the cumulative share of claims,
    which shows how long a service month takes to become complete.
    """
    details = read_table(spark, data_dir, "claim_details")
    valid_details = details.filter(
        "transaction_id is not null and load_date is not null"
    )
    first_loads = top_n_per_key(
        valid_details, ["transaction_id"], "load_date, record_id"
    ).selectExpr(
        f"{parse_date('date_of_service')} as served",
        f"{to_utc_date('load_date')} as loaded",
    )
    monthly_counts = aggregate(
        first_loads.filter("served is not null"),
        [
            f"{trunc_to_month('served')} as service_month",
            f"{trunc_to_month('loaded')} as load_month",
        ],
        "count(*) as n_claims",
        "max(datediff(loaded, served)) as max_lag_days",
    )
    running_total = (
        "sum(n_claims) over (partition by service_month order by load_month)"
    )
    return monthly_counts.selectExpr(
        "*",
        f"{running_total} as n_so_far",
        f"{running_total} / sum(n_claims) over (partition by service_month) as share_so_far",
    )


def net_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net dispensed quantities and patient counts by drug and service month.

    A claim is included if its latest row is paid or an adjustment, and no other claim reverses or
    replaces it.
    """
    claims = current_claims(read_table(spark, data_dir, "claim_details"))
    superseded_ids = (
        claims.filter("transaction_id_cross_reference not in (0, transaction_id)")
        .selectExpr("transaction_id_cross_reference as transaction_id")
        .distinct()
    )
    paid_claims = claims.filter("transaction_status in ('P', 'A')")
    return aggregate(
        paid_claims.join(superseded_ids, "transaction_id", "anti"),
        [
            "product_service_id",
            f"{trunc_to_month(parse_date('date_of_service'))} as service_month",
        ],
        "count(*) as n_claims",
        "count(distinct nullif(patient_id, '')) as n_patients",
        f"sum(if({is_finite('quantity_dispensed')}, quantity_dispensed, null)) as quantity",
    )


def audit_sample(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Pick `n_rows` details of each processor for a check by hand, the same ones every time.

    Rows are drawn in order of the SHA-256 of their id, so anyone can verify the choice.
    """
    details = read_table(spark, data_dir, "claim_details").selectExpr(
        "struct(processor_number) as sender",
        "record_id",
        "transaction_id",
        "source_file_name",
        "sha2(string(record_id), 256) as lot",
    )
    sample = top_n_per_key(details, ["sender"], "lot, record_id", n_rows)
    return sample.join(
        aggregate(details, ["sender"], "count(*) as n_population"), "sender"
    ).select(
        "sender.processor_number",
        "place",
        "record_id",
        "transaction_id",
        "source_file_name",
        "n_population",
    )
