"""Parse fixed-width records into typed fields according to a layout."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions import numbers, text
from claimdock.functions.dates import timestamp_literal
from claimdock.functions.labels import case_by_kind, is_kind, part_file_name
from claimdock.layout import (
    DETAIL,
    FIELD_TYPES,
    LINEAGE_COLUMNS,
    Field,
    RecordKind,
    Layout,
)

_FIELD_STRUCT = (
    "struct<sheet: string, ord: int, name: string, start_pos: int, width: int, "
    "target_type: string, whole_digits: int, fraction_digits: int>"
)


def full_record(kind: RecordKind) -> str:
    """Build SQL for the record to parse, appending the header's processor number to details."""
    return "concat(record, header_number)" if kind == DETAIL else "record"


def record_bytes(kind: RecordKind) -> str:
    """Build SQL that casts `full_record` to binary for fast slicing. Only correct for ASCII."""
    return f"cast({full_record(kind)} as binary)"


def field_array(fields: Sequence[Field]) -> str:
    """Build SQL for a constant array of field structs, for use in higher-order functions."""
    fields_json = json.dumps(
        [field._asdict() for field in fields], separators=(",", ":")
    )
    return f"from_json({text.literal(fields_json)}, 'array<{_FIELD_STRUCT}>')"


def field_table(spark: SparkSession, fields: Sequence[Field]) -> DataFrame:
    """Return one row per field definition, so reports can include fields that have no values."""
    return spark.range(0, 1, 1, 1).selectExpr(f"inline({field_array(fields)})")


def slice_fields(record: str, fields: str) -> str:
    """Build SQL that slices a record into an array of strings, one per field."""
    field_text = text.field_text("source", "f.start_pos", "f.width")
    # The outer transform binds the record so it is evaluated once rather than per field.
    return f"transform(array({record}), source -> transform({fields}, f -> {field_text}))[0]"


def plain_value(
    target_type: str,
    field_text: str,
    whole_digits: int | str,
    fraction_digits: int | str,
) -> str:
    """Build SQL that parses plain-format field text, which must be blank or valid."""
    if target_type == "bigint":
        return numbers.parse_plain_integer(field_text)
    if target_type == "float":
        return numbers.parse_plain_float(field_text, whole_digits, fraction_digits)
    return field_text


def field_value(layout: Layout, kind: RecordKind, name: str) -> str:
    """Build SQL that parses the named field from a valid record."""
    field = layout.field(kind, name)
    return _value(
        layout, field, text.field_text(record_bytes(kind), field.start_pos, field.width)
    )


def _value(layout: Layout, field: Field, field_text: str) -> str:
    if layout.signed_numbers and field.target_type == "bigint":
        return numbers.parse_zoned_integer(field_text)
    if layout.signed_numbers and field.target_type == "float":
        return numbers.parse_zoned_decimal(
            field_text, field.fraction_digits, layout.column_type(field)
        )
    return plain_value(
        field.target_type, field_text, field.whole_digits, field.fraction_digits
    )


def by_type(fields: Sequence[Field]) -> dict[str, list[Field]]:
    """Group fields by target type, preserving layout order and omitting empty groups."""
    groups = {
        name: [f for f in fields if f.target_type == name] for name in FIELD_TYPES
    }
    return {name: group for name, group in groups.items() if group}


def columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    """Group column names by data type, preserving schema order."""
    groups: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        groups.setdefault(data_type, []).append(name)
    return groups


def parse_field_values(
    record: str, fields: Sequence[Field], signed: bool = False
) -> str:
    """Build SQL that parses fields of one type into an array; `signed` decimals are exact strings.

    Iterating with a higher-order function keeps the query plan small.
    """
    target_type = fields[0].target_type
    fields_sql = field_array(fields)
    raw_values = slice_fields(record, fields_sql)
    if target_type == "string":
        return raw_values
    if not signed:
        value = plain_value(target_type, "t", "f.whole_digits", "f.fraction_digits")
    elif target_type == "bigint":
        value = numbers.parse_signed_integer("t")
    else:
        value = numbers.decode_signed_number("t", "f.fraction_digits")
    return f"zip_with({raw_values}, {fields_sql}, (t, f) -> {value})"


def _normalize_padding(record: str, fields: Sequence[Field], slice_type: str) -> str:
    """Build SQL that re-pads each field with spaces only, slicing the record as `slice_type`.

    Each field then needs only a slice and a `trim`, which is small enough for codegen to handle
    hundreds of fields. Spark interprets higher-order functions, so only records with characters
    outside printable ASCII are rebuilt.
    """
    fields_sql = field_array(fields)
    raw_values = slice_fields(f"cast({record} as {slice_type})", fields_sql)
    rebuilt = f"array_join(zip_with({raw_values}, {fields_sql}, (t, f) -> rpad(t, f.width)), '')"
    return f"if(not {text.is_printable_ascii(record)}, {rebuilt}, {record})"


def build_target_rows(
    records: DataFrame,
    layout: Layout,
    kind: RecordKind,
    run_time: datetime,
    keep: Sequence[str] = LINEAGE_COLUMNS,
    ascii_only: bool = True,
) -> DataFrame:
    """Parse records of one kind into target rows: `keep` columns, all fields, then audit columns.

    `records` must include `file_name`. If `ascii_only` is false, records are sliced by character
    rather than by byte, which is slower.
    """
    fields = layout.fields_of(kind)
    slice_type = "binary" if ascii_only else "string"
    padded = f"{_normalize_padding(full_record(kind), fields, slice_type)} as _padded"
    # Spark reuses this cast across fields, whereas it would copy a binary column for each one.
    source = f"cast(_padded as {slice_type})"
    raw_values = {
        f: f"trim({text.slice_field(source, f.start_pos, f.width)})" for f in fields
    }
    load_date = timestamp_literal(run_time.replace(second=0, microsecond=0))
    audit_values = ("file_name", part_file_name(kind, "file_name", run_time), load_date)
    prepared = records.filter(is_kind(kind)).selectExpr(*keep, "file_name", padded)
    return prepared.selectExpr(
        *keep,
        *(
            f"{_value(layout, f, raw_values[f])} as {text.quoted(f.name)}"
            for f in fields
        ),
        *(
            f"{value} as {name}"
            for value, name in zip(audit_values, kind.audit_columns, strict=True)
        ),
    )


def explode_fields(
    records: DataFrame,
    get_fields: Callable[[RecordKind], Sequence[Field]] | None,
    *keep: str,
) -> DataFrame:
    """Explode ASCII records into one row per field: `keep` columns, field metadata, `field_text`.

    If `get_fields` is None, field definitions are read from each record's `fields` column.
    """
    fields = (
        case_by_kind(lambda kind: field_array(get_fields(kind)))
        if get_fields
        else "fields"
    )
    field_text = text.field_text("bytes", "start_pos", "width")
    return (
        records.selectExpr("*", f"{case_by_kind(record_bytes)} as bytes")
        .selectExpr(*keep, "bytes", f"inline({fields})")
        .selectExpr("* except (bytes)", f"{field_text} as field_text")
    )
