"""Number and validate a file's batches, which start with a header and should end with a trailer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.functions import text
from claimdock.functions.labels import processor_number
from claimdock.layout import TRAILER, UNKNOWN, Layout
from claimdock.operators.fields import field_value
from claimdock.operators.flaws import filter_loadable_records
from claimdock.operators.grouping import aggregate
from claimdock.operators.ordering import (
    with_running_aggregates,
    max_aggregate,
    assign_blocks,
    total,
)
from claimdock.scratch import stage


def _stage_record_metadata(linked_records: DataFrame) -> DataFrame:
    """Stage records of known kinds without their text, as running aggregates scan the input twice."""
    metadata = linked_records.filter(f"kind != '{UNKNOWN}'").selectExpr(
        "file_id",
        "rec_no",
        "kind",
        "header_rec_no",
        "header_number",
        f"{processor_number('record')} = header_number as has_header_number",
    )
    return assign_blocks(stage(metadata), "rec_no")


def number_details(linked_records: DataFrame) -> DataFrame:
    """Return each detail record with its header, batch number and sequence number in the batch."""
    count_aggs = {
        "batch_no": total("int(kind = 'header')"),
        "n_before": total("int(kind = 'detail')"),
    }
    running_counts = with_running_aggregates(
        _stage_record_metadata(linked_records), ["file_id"], ["rec_no"], count_aggs
    )
    offset_aggs = {
        "n_before_batch": max_aggregate("if(kind = 'header', n_before, null)")
    }
    details = with_running_aggregates(
        running_counts, ["file_id"], ["rec_no"], offset_aggs
    ).filter("kind = 'detail'")
    return details.selectExpr(
        "file_id",
        "rec_no",
        "header_rec_no",
        "header_number as processor_number",
        "batch_no",
        "n_before - coalesce(n_before_batch, 0) + 1 as detail_no",
    )


def find_sequence_errors(linked_records: DataFrame) -> DataFrame:
    """Return the records that violate the header, details, trailer sequence.

    Each record is checked against the preceding batch boundary (`mark`), a header or trailer. An
    unclosed header is detected at the next header, or on its own row if it is the file's last
    boundary.
    """
    boundary_agg = max_aggregate(
        "if(kind = 'detail', null, struct(rec_no, kind = 'header' as opens))"
    )
    records_with_boundaries = with_running_aggregates(
        _stage_record_metadata(linked_records),
        ["file_id"],
        ["rec_no"],
        {"mark": boundary_agg},
        {"last_mark": boundary_agg},
    )
    current_record_error = """
        case when kind = 'header' then if(rec_no = last_mark.rec_no, 'header_unclosed', null)
             when mark.opens is not true then concat(kind, '_outside')
             when kind = 'trailer' and not has_header_number then 'processor_differs' end"""
    previous_header_error = (
        "if(kind = 'header' and mark.opens, 'header_unclosed', null)"
    )
    return records_with_boundaries.selectExpr(
        "file_id",
        f"""stack(2, rec_no, {current_record_error}, header_rec_no, mark.rec_no, {previous_header_error}, mark.rec_no)
            as (rec_no, fault, header_rec_no)""",
    ).filter("fault is not null")


def reconcile_trailers(validated_records: DataFrame, layout: Layout) -> DataFrame:
    """Reconcile each batch's trailer count with its total and valid detail record counts."""
    declared_count = field_value(layout, TRAILER, "transaction_count")
    trailer_expr = f"if(kind = 'trailer', struct(rec_no, if(flaw is null, {declared_count}, null) as n), null)"
    batch_records = filter_loadable_records(validated_records).filter(
        "header_rec_no is not null"
    )
    batches = aggregate(
        batch_records.selectExpr("*", f"{trailer_expr} as trailer"),
        [
            "file_id",
            "header_rec_no",
            f"{text.trim_whitespace('header_number')} as processor_number",
        ],
        "count_if(kind = 'detail') as n_details",
        "count_if(kind = 'detail' and flaw is null) as n_sound",
        "count(trailer) as n_trailers",
        "min_by(trailer.n, trailer.rec_no) as declared",
    )
    return batches.selectExpr(
        "*",
        """case when n_trailers = 0 then 'no_trailer'
                when declared is null then 'no_count'
                when declared != n_details then 'count_differs'
                when n_sound < n_details then 'rows_rejected'
                else 'ok' end as verdict""",
    )
