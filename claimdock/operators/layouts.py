"""Compile, validate and compare layouts across an entire catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.functions import text
from claimdock.layout import (
    DETAIL,
    RECORD_PREFIX_WIDTH,
    LOADER_COLUMNS,
    PROCESSOR_NUMBER_WIDTH,
    SHEETS,
    Field,
    Layout,
    LayoutError,
)
from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.operators.ordering import (
    with_running_aggregates,
    max_aggregate,
    assign_blocks,
)

COMPILED_COLUMNS = (
    "layout_id",
    "sheet",
    "ord",
    "column_name",
    "start_pos",
    "width",
    "target_type",
    "whole_digits",
    "fraction_digits",
)

_IS_RECORD_SHEET = f"sheet in {SHEETS}"
_PARTITION_BY_SHEET = "partition by layout_id, sheet"
_WIDTH_PATTERN = r"r'\A *([0-9]{1,6})s *\z'"
_SIZE_PATTERN = r"r'\A *([0-9]{1,6}) *, *([0-9]{1,6}) *\z'"

_N_COMMAS = "coalesce(regexp_count(size, ','), 0)"
_TARGET_TYPE = f"""
    case when lower(conversion) in ('numeric', 'number') and {_N_COMMAS} = 0 then 'bigint'
         when lower(conversion) in ('numeric', 'decimal') and {_N_COMMAS} = 1 then 'float'
         else 'string' end"""

_FIELD_CHECKS = {
    "bad_name": "column_name is null",
    "bad_width": "width is null",
    "no_conversion": "conversion is null",
    "bad_size": "target_type = 'float' and whole_digits is null",
    "name_clash": "n_namesakes > 1",
}


def _extract_int(column: str, pattern: str, group: int) -> str:
    return f"cast(nullif(regexp_extract({column}, {pattern}, {group}), '') as int)"


def compile_fields(fields: DataFrame) -> DataFrame:
    """Add the `COMPILED_COLUMNS` to workbook rows: name, position and type of each field.

    Each window is limited to one worksheet, which defines the fields of a single record kind.
    """
    preceding_window = f"{_PARTITION_BY_SHEET} order by ord rows between unbounded preceding and 1 preceding"
    name_window = f"{_PARTITION_BY_SHEET}, clean_name order by ord"
    unbounded_frame = "rows between unbounded preceding and unbounded following"
    parsed = fields.selectExpr(
        "*",
        f"{text.clean_name('field_name')} as clean_name",
        f"{_extract_int('field_length', _WIDTH_PATTERN, 1)} as width",
        f"{_TARGET_TYPE} as target_type",
    )
    with_positions = parsed.selectExpr(
        "*",
        f"""if(bool_or(width is null) over ({preceding_window}), null,
               1 + coalesce(sum(width) over ({preceding_window}), 0)) as start_pos""",
        f"if(target_type = 'float', {_extract_int('size', _SIZE_PATTERN, 1)}, null) as whole_digits",
        f"if(target_type = 'float', {_extract_int('size', _SIZE_PATTERN, 2)}, null) as fraction_digits",
    )
    return with_positions.selectExpr(
        "*",
        f"""if(count(*) over ({name_window} {unbounded_frame}) = 1, clean_name,
               concat(clean_name, '_', row_number() over ({name_window}))) as column_name""",
    )


def find_duplicate_names(fields: DataFrame) -> DataFrame:
    """Return normalized field names that are duplicated within a sheet and get a numeric suffix."""
    name_counts = aggregate(
        fields,
        ["layout_id", "sheet", f"{text.clean_name('field_name')} as clean_name"],
        "count(*) as n_fields",
        "count(distinct field_name) as n_spellings",
        "min(ord) as first_ord",
        "max(ord) as last_ord",
    )
    return name_counts.filter("n_fields > 1 and clean_name is not null")


def _validate_fields(fields: DataFrame) -> DataFrame:
    """Compile fields and add `problems` and `length_mismatch`. Requires `record_length`."""
    error_exprs = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in _FIELD_CHECKS.items()
    )
    appended_width = f"if(sheet = '{DETAIL.sheet}', {PROCESSOR_NUMBER_WIDTH}, 0)"
    with_stats = compile_fields(fields).selectExpr(
        "*",
        f"count(column_name) over ({_PARTITION_BY_SHEET}, lower(column_name)) as n_namesakes",
        f"bool_and(width is not null) over ({_PARTITION_BY_SHEET}) as has_all_widths",
        f"sum(width) over ({_PARTITION_BY_SHEET}) - {appended_width} as sheet_length",
    )
    return with_stats.selectExpr(
        "* except (n_namesakes, has_all_widths, sheet_length)",
        f"array_compact(array({error_exprs})) as problems",
        f"""has_all_widths and not (record_length <=> sheet_length and sheet_length >= {RECORD_PREFIX_WIDTH})
            as length_mismatch""",
    )


def _validate_catalogue(configs: DataFrame, fields: DataFrame) -> DataFrame:
    """Validate all layouts, reusing one shuffle by `layout_id` for the join and every window."""
    record_fields = fields.filter(_IS_RECORD_SHEET).repartition("layout_id")
    return _validate_fields(
        record_fields.join(configs.hint("shuffle_hash"), "layout_id")
    )


def find_layout_errors(configs: DataFrame, fields: DataFrame) -> DataFrame:
    """Return `(layout_id, feed_name, sheet, ord, problem)`; sheet-level errors have null `ord`."""
    sheet_keys = ("layout_id", "feed_name", "sheet")
    errors = (
        _validate_catalogue(configs, fields)
        .selectExpr(
            "*",
            f"length_mismatch and ord = min(ord) over ({_PARTITION_BY_SHEET}) as reports_length",
        )
        .selectExpr(
            *sheet_keys,
            """inline(concat(
                transform(problems, problem -> struct(ord, problem as problem)),
                array_repeat(struct(int(null) as ord, 'length_mismatch' as problem),
                             int(reports_length))))""",
        )
    )
    missing_sheets = (
        configs.selectExpr("*", f"explode(array{SHEETS}) as sheet")
        .join(
            fields.select("layout_id", "sheet").distinct(),
            ["layout_id", "sheet"],
            "anti",
        )
        .selectExpr(*sheet_keys, "'missing_sheet' as problem")
    )
    return union_all([errors, missing_sheets])


def get_valid_fields(configs: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the compiled fields of each valid layout's three record sheets, with its config."""
    layout_window = "over (partition by layout_id)"
    is_valid = f"""bool_and(size(problems) = 0 and not length_mismatch) {layout_window}
                and size(collect_set(sheet) {layout_window}) = {len(SHEETS)} as valid"""
    return (
        _validate_catalogue(configs, fields)
        .selectExpr("*", is_valid)
        .filter("valid")
        .select(*COMPILED_COLUMNS, "feed_name", "version_no", "record_length")
    )


def build_layout(fields: DataFrame, record_length: int) -> Layout:
    """Compile the workbook rows of one layout for a load, or raise `LayoutError`.

    The rows are only field definitions; they are collected to the driver as each becomes a column.
    """
    record_fields = fields.filter(_IS_RECORD_SHEET).coalesce(1)
    rows = (
        _validate_fields(
            record_fields.selectExpr(
                "*", "0 as layout_id", f"{record_length} as record_length"
            )
        )
        .selectExpr("*", "lower(column_name) as name")
        .collect()
    )
    errors = {
        f"{row.sheet} field {row.ord}: {name}" for row in rows for name in row.problems
    }
    errors |= {f"{row.sheet}: length_mismatch" for row in rows if row.length_mismatch}
    errors |= {
        f"{sheet}: missing_sheet" for sheet in set(SHEETS) - {row.sheet for row in rows}
    }
    errors |= {
        f"{row.name} is a loader's column" for row in rows if row.name in LOADER_COLUMNS
    }
    if errors:
        raise LayoutError(f"invalid layout: {'; '.join(sorted(errors))}")
    compiled = (Field(*(row[name] for name in Field._fields)) for row in rows)
    return Layout(
        record_length, tuple(sorted(compiled, key=lambda f: (f.sheet, f.ord)))
    )


def diff_layout_versions(valid_fields: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive layout versions of a feed."""
    versions = valid_fields.select("feed_name", "version_no", "layout_id").distinct()
    aggregates = {"previous": max_aggregate("struct(version_no, layout_id)")}
    version_pairs = (
        with_running_aggregates(
            assign_blocks(versions, "version_no"),
            ["feed_name"],
            ["version_no"],
            aggregates,
        )
        .selectExpr("layout_id", "previous.layout_id as old_layout_id")
        .filter("old_layout_id is not null")
    )
    exploded_pairs = version_pairs.selectExpr(
        "*", "explode(array(layout_id, old_layout_id)) as side"
    )
    field_specs = valid_fields.selectExpr(
        "layout_id as side",
        "sheet",
        "column_name",
        "struct(start_pos, width, struct(target_type, whole_digits, fraction_digits) as type) as f",
    )
    keys = ["layout_id", "old_layout_id", "sheet", "column_name"]
    field_pairs = aggregate(
        field_specs.join(exploded_pairs, "side"),
        keys,
        "max(if(side = old_layout_id, f, null)) as old",
        "max(if(side = layout_id, f, null)) as new",
    )
    return field_pairs.selectExpr(
        *keys,
        """case when old is null then 'added'
                when new is null then 'dropped'
                when old.type != new.type then 'retyped'
                when old.width != new.width then 'resized'
                when old.start_pos != new.start_pos then 'moved' end as change""",
        "old.start_pos as old_start",
        "new.start_pos as new_start",
        "old.width as old_width",
        "new.width as new_width",
        "old.type.target_type as old_type",
        "new.type.target_type as new_type",
    ).filter("change is not null")


def merge_version_schemas(valid_fields: DataFrame) -> DataFrame:
    """Merge the schemas of all versions of a feed; conflicting types fall back to string."""
    latest_versions = aggregate(
        valid_fields, ["feed_name"], "max(version_no) as latest"
    )
    return aggregate(
        salted_join(
            valid_fields, latest_versions, ["feed_name"], "inner", ["layout_id", "ord"]
        ),
        ["feed_name", "sheet", "column_name"],
        "if(min(target_type) = max(target_type), min(target_type), 'string') as target_type",
        "max(width) as max_width",
        "min(version_no) as first_version",
        "max(version_no) as last_version",
        "count(*) as n_versions",
        "bool_or(version_no = latest) as in_latest",
    )
