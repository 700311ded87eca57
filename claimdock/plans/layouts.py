"""Jobs for the layout catalogue, which holds versioned layouts for multiple feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions import text
from claimdock.layout import RECORD_PREFIX_WIDTH
from claimdock.models.boundaries import propose_fields
from claimdock.models.matching import match_layouts
from claimdock.operators import layouts
from claimdock.operators.feeds import pack_layouts
from claimdock.operators.flaws import filter_aligned_records
from claimdock.operators.joins import salted_join
from claimdock.operators.records import split_texts
from claimdock.plans.inputs import read_valid_layouts, feed_files
from claimdock.scratch import stage
from claimdock.sinks.folders import publish
from claimdock.sources.tables import read_table


def layout_compile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compile the workbook rows of all layouts into field specs: name, start, width and type.

    Invalid layouts are compiled on a best-effort basis, with nulls for undetermined values.
    """
    compiled = layouts.compile_fields(read_table(spark, data_dir, "layout_fields"))
    read_output = publish(
        spark, out_dir, compiled_layouts=compiled.select(*layouts.COMPILED_COLUMNS)
    )
    return read_output("compiled_layouts")


def repeated_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field names that collide within a sheet after normalization and so get numbered.

    Numbering follows field order, so inserting another duplicate renames the ones after it.
    """
    return layouts.find_duplicate_names(read_table(spark, data_dir, "layout_fields"))


def layout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all errors in every configured layout so a workbook can be fixed in one pass.

    Valid layouts produce no rows. `ord` identifies the invalid field and is null for sheet-level
    errors.
    """
    configs = read_table(spark, data_dir, "layout_configs")
    return layouts.find_layout_errors(
        configs, read_table(spark, data_dir, "layout_fields")
    )


def layout_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each valid layout against the previous valid version for the same feed.

    Fields are matched by column name, and `change` reports the most significant difference.
    """
    return layouts.diff_layout_versions(stage(read_valid_layouts(spark, data_dir)))


def feed_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid layout versions of each feed into a single table schema.

    Columns whose type changed are widened to string. `in_latest` is false for columns that are no
    longer in the latest version.
    """
    return layouts.merge_version_schemas(stage(read_valid_layouts(spark, data_dir)))


def layout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a layout, based on content, for each feed file with a missing or unknown layout ID.

    `fit` is the fraction of non-blank fields that are well-formed under that layout. An equally
    high `next_best_fit` means the match is ambiguous. `layout_id` is null if no valid layout fits.
    """
    files = read_table(spark, data_dir, "feed_files")
    known_ids = read_table(spark, data_dir, "layout_configs").select("layout_id")
    unmatched_files = stage(
        salted_join(files, known_ids, ["layout_id"], "anti", ["feed_file_id"])
    )
    return match_layouts(
        unmatched_files, pack_layouts(read_valid_layouts(spark, data_dir))
    )


def layout_boundary_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each layout's fields from its files alone, as a starting point if the workbook is lost.

    Each proposed field has `evidence` for its start position and a `confidence`. Always-blank
    fields and adjacent numeric fields with no distinguishing pattern end up merged.
    """
    files = feed_files(spark, data_dir)
    configs = read_table(spark, data_dir, "layout_configs").filter(
        f"record_length >= {RECORD_PREFIX_WIDTH}"
    )
    texts = salted_join(
        files, configs, ["layout_id"], "inner", ["feed_file_id"]
    ).selectExpr(
        "layout_id", "record_length", f"{text.remove_line_breaks('file_text')} as text"
    )
    return propose_fields(
        filter_aligned_records(split_texts(texts, "record_length"), "record_length")
    )
