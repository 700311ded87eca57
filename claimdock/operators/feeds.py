"""Process multiple feeds in one job. Each file is a row, joined to its layout definition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.functions import text
from claimdock.functions.labels import case_by_kind
from claimdock.layout import RECORD_KINDS
from claimdock.operators.fields import explode_fields, plain_value, record_bytes
from claimdock.operators.flaws import first_invalid_field, with_validation_errors
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.operators.records import split_texts
from claimdock.scratch import stage

_FIELD_SQL = """struct(sheet, ord, column_name as name, int(start_pos) as start_pos, width, target_type,
                   whole_digits, fraction_digits)"""
_VALUE_COLUMNS = {
    "string": "text_value",
    "bigint": "long_value",
    "float": "float_value",
}


def pack_layouts(valid_fields: DataFrame) -> DataFrame:
    """Return one row per valid layout, with an array of fields for each record kind."""
    field_arrays = (
        f"sort_array(collect_list(if(sheet = '{kind.sheet}', {_FIELD_SQL}, null))) as {kind.name}s"
        for kind in RECORD_KINDS
    )
    keys = ["layout_id", "feed_name", "version_no", "record_length"]
    return stage(aggregate(valid_fields, keys, *field_arrays))


def parse_feed_records(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split files with a matching layout into linked records, each with its kind's `fields`."""
    file_contents = salted_join(
        files, layouts, ["layout_id"], "inner", ["feed_file_id"]
    ).selectExpr(
        "* except (file_text)", f"{text.remove_line_breaks('file_text')} as text"
    )
    return split_texts(file_contents, "record_length").selectExpr(
        f"* except ({', '.join(f'{kind.name}s' for kind in RECORD_KINDS)})",
        f"{case_by_kind(lambda kind: f'{kind.name}s')} as fields",
    )


def with_layout_fields(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join staged records to their layouts to restore the `fields` for each record's kind."""
    joined = salted_join(
        records, layouts, ["layout_id"], "inner", ["feed_file_id", "rec_no"]
    )
    return joined.selectExpr(
        "*", f"{case_by_kind(lambda kind: f'{kind.name}s')} as fields"
    )


def validate_feed_records(records: DataFrame) -> DataFrame:
    numeric_fields = "filter(fields, f -> f.target_type != 'string') as numbers"
    bad_field = first_invalid_field(case_by_kind(record_bytes), "numbers")
    return with_validation_errors(
        records.selectExpr("*", numeric_fields), "record_length", bad_field
    ).drop("numbers")


def extract_feed_values(records: DataFrame) -> DataFrame:
    """Return one row per field of each valid record, with the value in the column for its type."""
    values = (f"""if(target_type = '{target_type}',
               {plain_value(target_type, "field_text", "whole_digits", "fraction_digits")},
               null) as {column}""" for target_type, column in _VALUE_COLUMNS.items())
    return explode_fields(records, None, "feed_file_id", "rec_no").selectExpr(
        "feed_file_id", "rec_no", "sheet", "ord", "name as column_name", *values
    )


def find_rejected_files(
    files: DataFrame, configs: DataFrame, layouts: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the files that cannot be loaded, with the rejection reason."""
    catalogue = configs.select("layout_id").join(layouts, "layout_id", "left")
    layout_validity = catalogue.selectExpr(
        "layout_id", "record_length is not null as valid"
    )
    first_orphans = aggregate(
        records, ["feed_file_id"], "min(first_orphan) as first_orphan"
    )
    joined = salted_join(
        files, layout_validity, ["layout_id"], "left", ["feed_file_id"]
    )
    return (
        joined.join(first_orphans, "feed_file_id", "left")
        .selectExpr(
            "feed_file_id",
            "file_name",
            "layout_id",
            """case when layout_id is null then 'no_layout'
                    when valid is null then 'unknown_layout'
                    when not valid then 'invalid_layout'
                    when first_orphan is not null then 'orphan' end as reason""",
        )
        .filter("reason is not null")
    )
