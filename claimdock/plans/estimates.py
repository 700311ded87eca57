"""Data profiling jobs for the wide detail table, using single-pass, mergeable aggregates."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions import text
from claimdock.functions.dates import trunc_to_month, to_utc_date
from claimdock.functions.numbers import is_finite
from claimdock.layout import LOADER_COLUMNS
from claimdock.operators.fields import columns_by_type
from claimdock.operators.grouping import aggregate, rollup_counts, union_all
from claimdock.sinks.folders import publish
from claimdock.sources.tables import read_table

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_KEY_FIELDS = (
    "processor_number",
    "product_service_id",
    "service_provider_id",
    "prescriber_id",
)

# Each scan reads a subset of the columns. With hundreds at once, Spark would disable whole-stage
# codegen and fall back from hash aggregation to sort-based aggregation.
_COLUMNS_PER_SCAN = 45


def _field_indexes(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one index row per field, so fields with no values are still reported."""
    return spark.range(0, len(columns), 1, 1).selectExpr("int(id) as place")


def _field_name_expr(columns: Sequence[str]) -> str:
    return f"array({', '.join(map(text.literal, columns))})[place] as field"


def _estimate_cardinalities(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Estimate cardinalities for columns of one type, hashing values since HLL rejects floats."""
    values = df.selectExpr(f"posexplode({text.array_of(columns)}) as (place, value)")
    summaries = aggregate(
        values.filter("value != ''" if data_type == "string" else "value is not null"),
        ["place"],
        "count(*) as n_filled",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_SKETCH_BITS})) as n_distinct",
    )
    return summaries.selectExpr(_field_name_expr(columns), "n_filled", "n_distinct")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile detail fields' completeness and cardinality to find unused columns and candidate keys.

    `n_filled` is exact; `n_distinct` is a HyperLogLog estimate accurate to about one percent.
    """
    details = read_table(spark, data_dir, "claim_details").drop(*LOADER_COLUMNS)
    estimates = (
        _estimate_cardinalities(details, column_batch, data_type)
        for data_type, columns in columns_by_type(details).items()
        for column_batch in itertools.batched(columns, _COLUMNS_PER_SCAN)
    )
    all_fields = _field_indexes(spark, details.columns).selectExpr(
        _field_name_expr(details.columns)
    )
    return aggregate(
        union_all([all_fields, *estimates]),
        ["field"],
        "coalesce(max(n_filled), 0) as n_filled",
        "coalesce(max(least(n_distinct, n_filled)), 0) as n_distinct",
    )


def patient_summaries(details: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient IDs for each processor and load month."""
    return aggregate(
        details.filter("patient_id != ''"),
        [
            "processor_number",
            f"{trunc_to_month(to_utc_date('load_date'))} as load_month",
        ],
        "count(*) as n_details",
        f"hll_sketch_agg(patient_id, {_SKETCH_BITS}) as patients",
    )


def patient_totals(summaries: DataFrame) -> DataFrame:
    """Roll up patient summaries. A month may have several, since later loads append their own."""
    return rollup_counts(
        summaries,
        {"processor_number": "processor", "load_month": "month"},
        n_rows="sum(n_details)",
        n_patients="hll_sketch_estimate(hll_union_agg(patients, true))",
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per processor, by load month and in total.

    Distinct counts are not additive, so monthly sketches are stored in `patient_summaries` and
    merged to compute the totals.
    """
    summaries = patient_summaries(read_table(spark, data_dir, "claim_details"))
    read_published = publish(spark, out_dir, patient_summaries=summaries)
    return patient_totals(read_published("patient_summaries"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and quantiles of each amount column.

    A wrong implied decimal point shows up as values off by a power of ten. Zeros and non-finite
    values are excluded. Quantiles are approximate; the other statistics are exact.
    """
    details = read_table(spark, data_dir, "claim_details")
    amount_cols = [
        name for name, dtype in details.dtypes if dtype.startswith(("float", "decimal"))
    ]
    amounts = details.selectExpr(
        f"posexplode({text.array_of(amount_cols)}) as (place, amount)"
    )
    all_fields = _field_indexes(spark, amount_cols)
    summaries = aggregate(
        union_all(
            [amounts.filter(f"amount != 0 and {is_finite('amount')}"), all_fields]
        ),
        ["place"],
        "count(amount) as n_values",
        "min(amount) as min_value",
        "max(amount) as max_value",
        f"percentile_approx(amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) as quantiles",
    )
    return summaries.selectExpr(
        _field_name_expr(amount_cols),
        "* except (place, quantiles)",
        *(f"quantiles[{i}] as {name}" for i, name in enumerate(("p50", "p90", "p99"))),
    )


def frequent_key_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys that each account for at least `min_share` of detail rows and would skew a join.

    Processor, drug, pharmacy and prescriber IDs repeat so often that exact counts with map-side
    aggregation cost no more than a sketch would.
    """
    details = read_table(spark, data_dir, "claim_details")
    values = details.unpivot([], list(_KEY_FIELDS), "field", "field_value")
    counts = aggregate(
        values.filter("field_value != ''"),
        ["field", "field_value"],
        "count(*) as n_rows",
    )
    with_total = counts.selectExpr("*", f"{details.count()}L as n_total")
    return with_total.filter(f"n_rows >= {min_share} * n_total")
