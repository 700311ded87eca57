"""Pre-load jobs that check files for physical format, batch structure and corruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions import text
from claimdock.layout import CLAIM_RECORD_LENGTH
from claimdock.operators import batches, resync
from claimdock.operators.flaws import (
    VALIDATION_ERRORS,
    validate_records,
    with_validation_summary,
)
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.operators.ordering import (
    with_running_aggregates,
    max_aggregate,
    assign_quantile_blocks,
    lowest,
    total,
)
from claimdock.operators.records import decode_lines, locate_records, compute_line_spans
from claimdock.plans.inputs import (
    read_all_records,
    read_checked_records,
    claim_layout,
    scan_landing,
)
from claimdock.scratch import stage
from claimdock.sources.tables import read_table


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and line format of each landing file, without requiring a layout.

    A nonzero `tail_chars` means the last record is incomplete. Character counts exclude line
    breaks and are null for files that are not valid UTF-8.
    """
    line_ending = text.line_ending("cast(line_bytes as string)")
    lines = decode_lines(read_table(spark, data_dir, "file_lines"))
    file_stats = aggregate(
        lines.selectExpr("*", f"{line_ending} as ending"),
        ["file_id"],
        "sum(length(line_bytes)) as size_bytes",
        "count(*) as n_lines",
        "sum(n_chars) as n_decoded",
        "min(bad_line) as first_bad_line",
        *(f"bool_or(ending <=> '{name}') as {name}" for name in ("crlf", "lf", "cr")),
    )
    files = read_table(spark, data_dir, "landing_files").join(
        file_stats, "file_id", "left"
    )
    return files.selectExpr(
        "file_id",
        "file_name",
        "coalesce(size_bytes, 0) as size_bytes",
        "coalesce(n_lines, 0) as n_lines",
        """case when int(crlf) + int(lf) + int(cr) > 1 then 'mixed'
                when crlf then 'crlf' when lf then 'lf' when cr then 'cr'
                else 'none' end as line_ends""",
        "if(first_bad_line is null, coalesce(n_decoded, 0), null) as n_chars",
        f"(n_chars + {CLAIM_RECORD_LENGTH - 1}) div {CLAIM_RECORD_LENGTH} as n_records",
        f"int(n_chars % {CLAIM_RECORD_LENGTH}) as tail_chars",
    )


def record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from decodable files, with their positions as shown in a text editor.

    Records can start mid-line and span lines, so a sender cannot locate one by its number alone.
    """
    spans = compute_line_spans(read_table(spark, data_dir, "file_lines"))
    return locate_records(spans, CLAIM_RECORD_LENGTH)


def detail_header_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each detail record to its header and number it within that header's batch.

    The link is purely positional: the nearest preceding header is used, even if it is invalid.
    Details with no preceding header are assigned to batch 0.
    """
    return batches.number_details(read_all_records(spark, data_dir))


def batch_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches with a missing trailer, a missing header or a trailer from another processor.

    The loader accepts these files unless a detail precedes every header, so the errors are reported
    here instead.
    """
    return batches.find_sequence_errors(read_all_records(spark, data_dir))


def trailer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count in each batch's first trailer with its detail records.

    A `verdict` of 'count_differs' indicates a sender or transfer problem. 'rows_rejected' means the
    batch is complete but some of its details would be quarantined.
    """
    return batches.reconcile_trailers(*read_checked_records(spark, data_dir))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader and return each landing file's `verdict` and first error location.

    Loadable files also include a count of valid records and a count for each validation error.
    """
    layout = claim_layout(spark, data_dir)
    scan = scan_landing(spark, data_dir)
    summary = with_validation_summary(
        scan.files, validate_records(scan.records(layout.record_length), layout)
    )
    return summary.selectExpr(
        "file_id",
        "file_name",
        """case when failure is not null then failure
                when n_rejected > 0 then 'flawed'
                when n_sound > 0 then 'clean'
                else 'empty' end as verdict""",
        "first_bad_line",
        "coalesce(first_orphan, first_flawed) as first_flaw_rec_no",
        *(
            f"if(failure is null, n_{name}, null) as n_{name}"
            for name in ("sound", *VALIDATION_ERRORS)
        ),
    )


def misaligned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with full-length lines that are misaligned with the loader's record boundaries.

    One line of the wrong length shifts everything after it. `suspect_line` is the last such line
    before the first misaligned one. Use `record_resync` to recover the records.
    """
    line_lengths = decode_lines(read_table(spark, data_dir, "file_lines")).selectExpr(
        "file_id",
        "line_no",
        "bad_line",
        "n_chars",
        f"n_chars = {CLAIM_RECORD_LENGTH} as is_full",
    )
    last_irregular_line = max_aggregate("if(is_full or n_chars = 0, null, line_no)")
    line_offsets = with_running_aggregates(
        assign_quantile_blocks(stage(line_lengths), "line_no"),
        ["file_id"],
        ["line_no"],
        before={"start": total("n_chars"), "odd_line": last_irregular_line},
        overall={"first_bad_line": lowest("bad_line")},
    )
    full_lines = line_offsets.filter("is_full and first_bad_line is null").selectExpr(
        "*",
        f"int(start % {CLAIM_RECORD_LENGTH}) as shift",
        "if(shift = 0, null, line_no) as off_line",
    )
    files = aggregate(
        full_lines,
        ["file_id"],
        "min(off_line) as first_off_line",
        "min_by(shift, off_line) as shift",
        "min_by(odd_line, off_line) as suspect_line",
        "count(off_line) as n_off",
        "count(*) as n_full",
    )
    return files.filter("n_off > 0")


def record_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split misaligned files where the layout matches, to recover records after the corruption.

    Every character of such a file appears in exactly one row. `outcome` is one of 'recovered',
    'padded', 'in_place', 'doubtful' or 'remnant'.
    """
    return resync.resync_records(
        read_all_records(spark, data_dir), claim_layout(spark, data_dir)
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landing files, ignoring line breaks, and identify the earliest in each group.

    A file's fingerprint is the XOR of the SHA-256 of each record prefixed with its number, so large
    files are hashed in parallel while the result stays sensitive to record order.
    """
    records = scan_landing(spark, data_dir).records(CLAIM_RECORD_LENGTH)
    digests = records.selectExpr(
        "*", "sha2(concat(rec_no, ':', record), 256) as digest"
    )
    # Use chunks of 15 hex digits so that each fits in a bigint.
    xor_exprs = (
        f"bit_xor(bigint(conv(substr(digest, {pos}, 15), 16, 10)))"
        for pos in range(1, 61, 15)
    )
    fingerprints = stage(
        aggregate(
            digests,
            ["file_id", "modified_at"],
            "sum(length(record)) as n_chars",
            f"array({', '.join(xor_exprs)}) as fingerprint",
        )
    )
    groups = aggregate(
        fingerprints,
        ["fingerprint"],
        "min(struct(modified_at, file_id)).file_id as original_file_id",
        "count(*) as n_files",
    )
    duplicates = salted_join(
        fingerprints,
        groups.filter("n_files > 1"),
        ["fingerprint"],
        "inner",
        ["file_id"],
    )
    return duplicates.select("file_id", "original_file_id", "n_files", "n_chars")
