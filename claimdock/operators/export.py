"""Serialize typed rows to fixed-width records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimdock.functions import numbers, text
from claimdock.layout import Field, RecordKind, Layout
from claimdock.operators.fields import by_type, field_array

# Replaces a value that does not fit. Newlines are invalid in records, so one check finds them all.
_INVALID_VALUE_SENTINEL = r"'\n'"

_RENDER_SQL_BY_TYPE = {
    "string": "if(length(v) <= f.width, rpad(v, f.width), null)",
    "bigint": numbers.zero_pad("v", "f.width"),
    "float": numbers.zero_pad(
        numbers.scale_to_integer("v", "f.fraction_digits"), "f.width"
    ),
}


def _render_fields(fields: Sequence[Field], signed: bool) -> str:
    """Build SQL that renders fields of one type as an array of fixed-width strings."""
    values = text.array_of(f.name for f in fields)
    rendered = _RENDER_SQL_BY_TYPE[fields[0].target_type]
    if signed and fields[0].is_number:
        unscaled = (
            f"{text.quoted(f.name)} * {10 ** (f.fraction_digits or 0)}bd"
            for f in fields
        )
        values = f"cast(array({', '.join(unscaled)}) as array<decimal(38, 0)>)"
        rendered = numbers.encode_overpunch("v", "f.width")
    return f"""zip_with({values}, {field_array(fields)},
        (v, f) -> if(v is null, space(f.width), coalesce({rendered}, {_INVALID_VALUE_SENTINEL})))"""


def _is_single_line_ascii(expr: str) -> str:
    return f"({text.is_ascii(expr)} and not {text.has_line_breaks(expr)})"


def render_records(
    df: DataFrame, layout: Layout, kind: RecordKind, *keep: str
) -> DataFrame:
    """Render each row as a fixed-width `record`, passing through the `keep` columns.

    If a value does not fit, `record` is null and `bad_field` names the first invalid field.
    Fields that the loader appended beyond the record length are omitted.
    """
    fields = [
        field
        for field in layout.fields_of(kind)
        if field.start_pos <= layout.record_length
    ]
    groups = by_type(fields)
    rendered = (
        _render_fields(group, layout.signed_numbers) for group in groups.values()
    )
    grouped_fields = [field for group in groups.values() for field in group]
    indices = ", ".join(str(grouped_fields.index(field)) for field in fields)
    first_invalid_pos = f"array_position(transform(pieces, piece -> {_is_single_line_ascii('piece')}), false)"
    ordered_values = f"""transform(array(concat({", ".join(rendered)})),
                             by_type -> transform(array({indices}), place -> by_type[place]))"""
    # Exploding the one-element array keeps later filters from rendering the row a second time.
    return (
        df.selectExpr(*keep, f"explode({ordered_values}) as pieces")
        .selectExpr("*", "array_join(pieces, '') as joined")
        .selectExpr("*", f"{_is_single_line_ascii('joined')} as fits")
        .selectExpr(
            *keep,
            "if(fits, joined, null) as record",
            f"if(fits, null, {field_array(fields)}[{first_invalid_pos} - 1].name) as bad_field",
        )
    )
