"""Validate records and summarize the results per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimdock.functions import numbers, text
from claimdock.functions.labels import case_by_kind, is_kind
from claimdock.layout import DETAIL, RECORD_KINDS, UNKNOWN, Field, RecordKind, Layout
from claimdock.operators.fields import (
    field_array,
    slice_fields,
    full_record,
    record_bytes,
)
from claimdock.operators.grouping import aggregate

VALIDATION_ERRORS = ("unknown_kind", "bad_length", "bad_number")


def first_invalid_field(record: str, numeric_fields: str, signed: bool = False) -> str:
    """Build SQL for the `(name, field_text)` of the first numeric field that cannot be parsed."""
    if signed:
        is_valid = numbers.is_valid_zoned_number("t", "f.whole_digits")
    else:
        is_valid = numbers.is_valid_plain_number(
            "t", "f.whole_digits", "f.fraction_digits"
        )
    errors = (
        f"zip_with({slice_fields(record, numeric_fields)}, {numeric_fields}, "
        f"(t, f) -> if({is_valid}, null, struct(f.name as name, t as field_text)))"
    )
    return f"get(filter({errors}, finding -> finding is not null), 0)"


def _common_number_patterns(field: Field, signed: bool) -> list[str]:
    """Return regex patterns for common formats of a numeric field that are guaranteed to parse."""
    width = field.width
    patterns = [f" {{{width}}}"]
    if not 0 < width <= numbers.MAX_SAFE_DIGITS:
        return patterns
    if signed:
        return [*patterns, rf"\d{{{width - 1}}}[\d{{}}A-R]"]
    patterns.append(rf"\d{{{width}}}")
    allows_leading_sign = field.target_type == "bigint" or (
        field.whole_digits > 1 and 0 < field.fraction_digits < width
    )
    if width > 2 and allows_leading_sign:
        patterns.append(rf"[-\d]\d{{{width - 2}}}[\d{{}}]")
    return patterns


def _build_fast_path_pattern(fields: Sequence[Field], signed: bool) -> str:
    pattern, offset = r"(?s)\A", 0
    for field in fields:
        alternatives = "|".join(_common_number_patterns(field, signed))
        pattern += f".{{{field.start_pos - 1 - offset}}}(?>{alternatives})"
        offset = field.start_pos - 1 + field.width
    return pattern


def _find_invalid_field(layout: Layout, kind: RecordKind) -> str:
    """Build SQL for the first invalid field; a fast-path regex skips most per-field checks."""
    fields = layout.numbers_of(kind)
    signed = layout.signed_numbers
    matches_fast_path = (
        f"{full_record(kind)} rlike r'{_build_fast_path_pattern(fields, signed)}'"
    )
    return f"if({matches_fast_path}, null, {first_invalid_field(record_bytes(kind), field_array(fields), signed)})"


def _has_full_length(record_length: int | str) -> str:
    """Build a SQL length check. Widths are in bytes, so the record and any suffix must be ASCII."""
    return (
        f"(octet_length(record) = {record_length} and {text.is_ascii('record')} "
        f"and (not {is_kind(DETAIL)} or {text.is_ascii('header_number')}))"
    )


def with_validation_errors(
    records: DataFrame, record_length: int | str, bad_field: str
) -> DataFrame:
    """Add the error code `flaw` (null for valid records) and, for 'bad_number', `bad_field`."""
    return (
        records.selectExpr("*", f"{_has_full_length(record_length)} as full_length")
        .selectExpr("*", f"if(full_length, {bad_field}, null) as bad_field")
        .selectExpr(
            "* except (full_length)",
            f"""case when kind = '{UNKNOWN}' then 'unknown_kind'
                     when not full_length then 'bad_length'
                     when bad_field is not null then 'bad_number' end as flaw""",
        )
    )


def validate_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Apply `with_validation_errors` to linked records that share a single layout."""
    return with_validation_errors(
        records,
        layout.record_length,
        case_by_kind(lambda kind: _find_invalid_field(layout, kind)),
    )


def filter_loadable_records(records: DataFrame) -> DataFrame:
    """Drop all records from files that have an orphan detail (one before any header)."""
    return records.filter("first_orphan is null")


def filter_routable_records(records: DataFrame) -> DataFrame:
    """Return the header, detail and trailer records of loadable files."""
    return filter_loadable_records(records).filter(f"kind != '{UNKNOWN}'")


def filter_aligned_records(records: DataFrame, record_length: int | str) -> DataFrame:
    """Return records whose field positions match the layout, even if their numbers are invalid."""
    return filter_routable_records(records).filter(_has_full_length(record_length))


def sound(validated: DataFrame) -> DataFrame:
    """Return the valid records of loadable files."""
    return filter_loadable_records(validated).filter("flaw is null")


def get_quarantined_records(validated: DataFrame, *keep: str) -> DataFrame:
    """Return rejected records with the columns needed to diagnose or replay them."""
    rejected = filter_loadable_records(validated).filter("flaw is not null")
    return rejected.selectExpr(
        *keep,
        "rec_no",
        "kind",
        "flaw as reason",
        "bad_field.name as field",
        "bad_field.field_text",
        "record",
        "header_number",
    )


def with_recoverable(quarantine: DataFrame, layout: Layout) -> DataFrame:
    """Flag quarantined details that are valid if widths count characters instead of bytes."""
    numeric_fields = field_array(layout.numbers_of(DETAIL))
    bad_field = first_invalid_field(
        full_record(DETAIL), numeric_fields, layout.signed_numbers
    )
    is_complete = f"{is_kind(DETAIL)} and length(record) = {layout.record_length}"
    return quarantine.selectExpr(
        "*",
        f"reason = 'bad_length' and {is_complete} and {bad_field} is null as recoverable",
    )


def with_failures(files: DataFrame, records: DataFrame, *aggregates: str) -> DataFrame:
    """Add `failure` and per-file `aggregates` of the linked records to scanned files.

    `failure` is the scan's `read_failure` if set, else 'orphan', or null for a loadable file.
    """
    file_stats = aggregate(
        records, ["file_id"], "min(first_orphan) as first_orphan", *aggregates
    )
    failure = (
        "coalesce(read_failure, if(first_orphan is null, null, 'orphan')) as failure"
    )
    return files.join(file_stats, "file_id", "left").selectExpr("*", failure)


def with_validation_summary(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Add `failure`, the first invalid record, and counts by kind and error to scanned files.

    Counts by kind include valid records only. All counts are 0 for a failed file.
    """
    conditions = {
        f"n_{kind.name}": f"{is_kind(kind)} and flaw is null" for kind in RECORD_KINDS
    }
    conditions |= {f"n_{error}": f"flaw = '{error}'" for error in VALIDATION_ERRORS}
    summary = with_failures(
        files,
        validated,
        "min(if(flaw is null, null, rec_no)) as first_flawed",
        *(
            f"count_if(first_orphan is null and {condition}) as {name}"
            for name, condition in conditions.items()
        ),
    )
    return summary.fillna(0, list(conditions)).selectExpr(
        "*",
        " + ".join(f"n_{kind.name}" for kind in RECORD_KINDS) + " as n_sound",
        " + ".join(f"n_{error}" for error in VALIDATION_ERRORS) + " as n_rejected",
    )
