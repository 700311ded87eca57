"""Field-level data quality jobs that show senders what to fix in incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions import numbers, text
from claimdock.functions.labels import case_by_kind, is_kind
from claimdock.layout import DETAIL, Layout
from claimdock.operators.fields import (
    explode_fields,
    field_array,
    field_table,
    field_value,
)
from claimdock.operators.flaws import (
    filter_loadable_records,
    filter_routable_records,
    filter_aligned_records,
    sound,
)
from claimdock.operators.grouping import aggregate, union_all
from claimdock.plans.inputs import read_all_records, read_checked_records, claim_layout

_PREVIEW_COLUMNS = ("quantity_intended_to_be_dispensed", "quantity_dispensed")
_DIGITS_ONLY = r"r'\A[0-9]+\z'"

# Plain and signed decoding agree on digit-only values of the expected length (nearly all values).
_IS_SIMPLE_NUMBER = f"""field_text rlike {_DIGITS_ONLY} and if(whole_digits is null,
    length(field_text) <= {numbers.MAX_SAFE_DIGITS},
    fraction_digits > 0 and length(field_text) = whole_digits + fraction_digits)"""

_PLAIN_VALUE = numbers.normalize_number(
    numbers.decode_plain_number("field_text", "whole_digits", "fraction_digits")
)
_SIGNED_VALUE = numbers.normalize_number(
    numbers.decode_signed_number("field_text", "coalesce(fraction_digits, 0)")
)


def detail_preview(spark: SparkSession, data_dir: str, n_rows: int = 30) -> DataFrame:
    """Preview the quantities of the first valid detail records, excluding patient data.

    An incorrect width or implied decimal point in the layout is easy to spot in these values.
    """
    validated, layout = read_checked_records(spark, data_dir)
    value_exprs = (
        f"{field_value(layout, DETAIL, name)} as {name}" for name in _PREVIEW_COLUMNS
    )
    details = (
        sound(validated)
        .filter(is_kind(DETAIL))
        .selectExpr("file_id", "rec_no", *value_exprs)
    )
    preview = details.orderBy("file_id", "rec_no").limit(n_rows)
    return preview.selectExpr(
        "row_number() over (order by file_id, rec_no) as place", "*"
    )


def number_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable numbers by field and pattern so similar errors are reported together.

    In `shape`, a run of digits is '9' and a letter is 'A', so '9A' indicates an overpunched sign.
    """
    validated, layout = read_checked_records(spark, data_dir)
    records = filter_loadable_records(validated).filter("flaw = 'bad_number'")
    is_valid = numbers.is_valid_plain_number(
        "field_text", "whole_digits", "fraction_digits"
    )
    return aggregate(
        explode_fields(records, layout.numbers_of, "file_id").filter(f"not {is_valid}"),
        ["sheet", "name as field", f"{text.shape('field_text')} as shape"],
        "count(*) as n_values",
        "count(distinct file_id) as n_files",
        "min(field_text) as example",
    )


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-ASCII characters by field, since a single one causes a record to be rejected.

    Returns one row per field and code point, with occurrence, record and file counts.
    """
    layout = claim_layout(spark, data_dir)
    records = filter_routable_records(read_all_records(spark, data_dir)).filter(
        f"not {text.is_ascii('record')}"
    )
    fields = case_by_kind(lambda kind: field_array(layout.fields_of(kind)))
    characters = (
        records.selectExpr("file_id", "record", f"inline({fields})")
        .selectExpr(
            "*",
            f"{text.extract_non_ascii('substring(record, start_pos, width)')} as found",
        )
        .selectExpr("*", "explode(array_distinct(found)) as letter")
        .selectExpr(
            "*", "ascii(letter) as code_point", "octet_length(letter) as n_bytes"
        )
    )
    return aggregate(
        characters,
        ["sheet", "name as field", "code_point", "n_bytes"],
        "sum(size(found) - size(array_remove(found, letter))) as n_found",
        "count(*) as n_records",
        "count(distinct file_id) as n_files",
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the incoming data for each layout field without exposing any values.

    Fields are profiled as trimmed text, including those from records with invalid numbers. Distinct
    counts are exact.
    """
    layout = claim_layout(spark, data_dir)
    records = filter_aligned_records(
        read_all_records(spark, data_dir), layout.record_length
    )
    field_keys = ["sheet", "ord", "name"]
    value_counts = aggregate(
        explode_fields(records, layout.fields_of),
        [*field_keys, "field_text"],
        "count(*) as n",
    )
    return aggregate(
        union_all(
            [
                value_counts,
                field_table(spark, layout.fields).selectExpr(*field_keys, "0L as n"),
            ]
        ),
        ["sheet", "ord", "name as field"],
        "sum(n) as n_records",
        "sum(if(field_text = '', n, 0)) as n_blank",
        "count_if(field_text != '') as n_distinct",
        f"sum(if(field_text rlike {_DIGITS_ONLY}, n, 0)) as n_digits",
        "min(nullif(length(field_text), 0)) as min_length",
        "max(nullif(length(field_text), 0)) as max_length",
    )


def _explode_nonblank_numbers(
    records: DataFrame, layout: Layout, *keep_cols: str
) -> DataFrame:
    details = filter_aligned_records(
        records.filter(is_kind(DETAIL)), layout.record_length
    )
    return explode_fields(details, layout.numbers_of, *keep_cols).filter(
        "field_text != ''"
    )


def conversion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost to plain decoding for each numeric field.

    Each non-blank value is decoded both as the loader does and as a signed zoned decimal, then
    counted by which decodings succeed and whether they agree. `n_sign_lost` counts negative values
    stored as positive.
    """
    layout = claim_layout(spark, data_dir)
    nonblank = _explode_nonblank_numbers(read_all_records(spark, data_dir), layout)
    value_key = f"if({_IS_SIMPLE_NUMBER}, '0', field_text) as field_text"
    value_counts = aggregate(
        nonblank,
        ["name", "whole_digits", "fraction_digits", value_key],
        "count(*) as n",
    )
    decoded = value_counts.selectExpr(
        "name", "n", f"{_PLAIN_VALUE} as plain", f"{_SIGNED_VALUE} as signed"
    )
    conditions = {
        "n_same": "plain = signed",
        "n_differs": "plain != signed",
        "n_plain_only": "plain is not null and signed is null",
        "n_signed_only": "plain is null and signed is not null",
        "n_neither": "plain is null and signed is null",
        "n_sign_lost": "signed like '-%' and plain != '0' and plain not like '-%'",
    }
    all_fields = field_table(spark, layout.numbers_of(DETAIL)).selectExpr(
        "name", "0L as n"
    )
    return aggregate(
        union_all([decoded, all_fields]),
        ["name as field"],
        *(
            f"sum(if({condition}, n, 0)) as {name}"
            for name, condition in conditions.items()
        ),
    )


def signed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrections for the numeric detail values that the loader misreads or rejects.

    `plain_value` is the loader's value, or null if it causes the record to be rejected.
    `signed_value` is the exact zoned decimal value, including the overpunched sign and last digit.
    Both are strings because the fields differ in scale.
    """
    layout = claim_layout(spark, data_dir)
    nonblank = _explode_nonblank_numbers(
        read_all_records(spark, data_dir), layout, "file_id", "rec_no"
    )
    decoded = nonblank.filter(f"not ({_IS_SIMPLE_NUMBER})").selectExpr(
        "file_id",
        "rec_no",
        "name as field",
        "field_text",
        f"{_PLAIN_VALUE} as plain_value",
        f"{_SIGNED_VALUE} as signed_value",
    )
    return decoded.filter(
        "signed_value is not null and signed_value is distinct from plain_value"
    )
