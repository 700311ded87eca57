"""Recover record boundaries in files with missing or extra characters.

An *anchor* is an offset where the text matches one of the layout's record patterns; the start and
end of the file are also anchors. The text from each anchor to the next is split into *segments* by
record length. The search runs on the loader's fixed-width chunks, called *cells*, each paired with
its two neighbours, so no task needs the whole file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimdock.functions.labels import processor_number, record_kind
from claimdock.layout import RECORD_KINDS, Field, RecordKind, Layout
from claimdock.operators.joins import salted_join
from claimdock.operators.ordering import (
    with_running_aggregates,
    max_aggregate,
    assign_blocks,
    total,
)
from claimdock.scratch import stage
from claimdock.settings import BLOCK_ROWS


def _field_pattern(field: Field) -> str:
    """Build a field's regex: an optionally signed number, a blank filler or left-aligned text."""
    if field.is_number:
        return rf"[ \d+-]{{{field.width - 1}}}[ \d{{}}A-R]"
    if field.name.startswith("filler"):
        return f" {{{field.width}}}"
    return f"(?> {{{field.width}}}|[^ ].{{{field.width - 1}}})"


def _record_pattern(layout: Layout, kind: RecordKind) -> str:
    fields = [
        f
        for f in layout.fields_of(kind)
        if f.width and f.start_pos <= layout.record_length
    ]
    return f"(?={kind.code})" + "".join(map(_field_pattern, fields))


def _anchor_pattern(layout: Layout, kind: RecordKind) -> str:
    """Build a record regex requiring a non-blank first field and number, as blanks match any field."""
    numeric_fields = [field for field in layout.numbers_of(kind) if field.start_pos > 1]
    non_blank = (
        f"(?!.{{{field.start_pos - 1}}} {{{field.width}}})"
        for field in numeric_fields[:1]
    )
    return f"(?={kind.code}[^ ]){''.join(non_blank)}{_record_pattern(layout, kind)}"


def _any_kind_pattern(
    build_pattern: Callable[[Layout, RecordKind], str], layout: Layout
) -> str:
    return f"(?:{'|'.join(build_pattern(layout, kind) for kind in RECORD_KINDS)})"


def _with_adjacent_cells(cells: DataFrame, record_length: int) -> DataFrame:
    """Pair each cell's text with the previous and next cell's, appending an empty cell per file.

    Only cells at a block boundary are replicated to a second block.
    """
    block_rows = BLOCK_ROWS.of(cells.sparkSession)
    block_expr = f"explode(sequence((rec_no - 1) div {block_rows}, (rec_no + 1) div {block_rows})) as block"
    window = "over (partition by file_id, block order by rec_no)"
    with_neighbours = cells.selectExpr(
        "file_id", "rec_no", "record", block_expr
    ).selectExpr(
        "*", f"lag(record) {window} as before", f"lead(record) {window} as after"
    )
    with_sentinel = with_neighbours.filter(
        f"block = rec_no div {block_rows}"
    ).selectExpr(
        "*", "explode(if(after is null, array(false, true), array(false))) as is_end"
    )
    return with_sentinel.selectExpr(
        "file_id",
        "rec_no + int(is_end) as cell",
        f"if(is_end, record, coalesce(before, space({record_length}))) as earlier",
        "if(is_end, '', record) as own",
        "coalesce(after, '') as later",
    )


def _find_anchors(cells: DataFrame, pattern: str, record_length: int) -> DataFrame:
    """Return each cell's offset `base`, its `text` prefixed by the previous cell, and its `anchors`."""
    search_text = f"concat(own, left(later, {record_length - 1}))"
    first_match = f"nullif(regexp_instr({search_text}, r'(?s){pattern}'), 0) - 1"
    last_match = rf"nullif(length(regexp_extract({search_text}, r'(?s)\A.*(?={pattern}).', 0)), 0) - 1"
    file_end = f"nullif(length(own), {record_length})"
    anchor_offsets = (
        f"array_distinct(array_compact(array({first_match}, {last_match}, {file_end})))"
    )
    is_aligned = (
        rf"forall(array(own, later), cell_text -> cell_text rlike r'(?s)\A{pattern}')"
    )
    return (
        _with_adjacent_cells(cells, record_length)
        .filter(f"length(earlier) = {record_length}")
        .selectExpr(
            "file_id",
            "cell",
            f"(cell - 1) * {record_length} as base",
            "concat(earlier, own) as text",
            f"if({is_aligned}, array(0), {anchor_offsets}) as anchors",
        )
    )


def _filter_misaligned_candidates(anchored: DataFrame, record_length: int) -> DataFrame:
    """Keep files with a misaligned anchor before EOF, since only they can have misaligned segments."""
    is_misaligned = f"exists(anchors, anchor -> anchor > 0 and {record_length} + anchor < length(text))"
    candidate_files = stage(anchored.filter(is_misaligned).select("file_id").distinct())
    return salted_join(anchored, candidate_files, ["file_id"], "semi", ["cell"])


def _split_segments(anchored: DataFrame, record_length: int) -> DataFrame:
    """Split the text at the recovered boundaries; each cell emits the segments that end within it."""
    last_anchor = {"last_anchor": max_aggregate("base + array_max(anchors)")}
    cells = with_running_aggregates(
        assign_blocks(anchored, "cell"), ["file_id"], ["cell"], last_anchor
    )
    with_boundaries = cells.selectExpr(
        "*",
        f"int(coalesce(last_anchor, 0) % {record_length}) as expected",
        f"""concat(array(expected - {record_length}),
                   if(expected >= array_min(anchors), array(), array(expected)),
                   anchors) as cuts""",
    )
    return (
        with_boundaries.selectExpr(
            "*", "posexplode(slice(cuts, 2, size(cuts))) as (i, next_cut)"
        )
        .selectExpr(
            "file_id",
            "block",
            "base + cuts[i] as start",
            f"substring(text, {record_length} + cuts[i] + 1, next_cut - cuts[i]) as stretch",
        )
        .filter("start >= 0")
    )


def resync_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Return all segments of the files that contain a record misaligned with the loader's cells.

    `outcome` is 'in_place' for an aligned well-formed record, 'recovered' for a misaligned one,
    'padded' for one whose trailing blanks were restored, 'doubtful' for a malformed full-length
    record, and 'remnant' for characters that belong to no record and get no `rec_no`.
    """
    record_length = layout.record_length
    anchored = stage(
        _find_anchors(cells, _any_kind_pattern(_anchor_pattern, layout), record_length)
    )
    is_well_formed = rf"rpad(stretch, {record_length}) rlike r'(?s)\A{_any_kind_pattern(_record_pattern, layout)}'"
    segments = _split_segments(
        _filter_misaligned_candidates(anchored, record_length), record_length
    ).selectExpr(
        "*",
        f"{record_kind('stretch')} as kind",
        "length(stretch) as n_chars",
        f"int(start % {record_length}) as shift",
        f"{is_well_formed} as well_shaped",
    )
    is_record = f"(well_shaped or n_chars = {record_length})"
    header_struct = f"struct(start, {processor_number('stretch')} as number)"
    current_header = f"if(kind = 'header' and {is_record}, {header_struct}, null)"
    linked = with_running_aggregates(
        stage(segments),
        ["file_id"],
        ["start"],
        before={
            "n_before": total(f"int({is_record})"),
            "header": max_aggregate(current_header),
        },
        overall={
            "shifted": max_aggregate("well_shaped and shift != 0"),
            "last_start": max_aggregate("start"),
        },
    )
    # A short final record may have been truncated in transit, so it is marked 'doubtful'.
    return linked.filter("shifted").selectExpr(
        "file_id",
        "start + 1 as first_char",
        f"if({is_record}, n_before + 1, null) as rec_no",
        "shift",
        "n_chars",
        "kind",
        f"""case when not {is_record} then 'remnant'
                 when not well_shaped or (n_chars < {record_length} and start = last_start) then 'doubtful'
                 when n_chars < {record_length} then 'padded'
                 else if(shift = 0, 'in_place', 'recovered') end as outcome""",
        f"coalesce({current_header}, header).number as processor_number",
        f"if(outcome = 'padded', rpad(stretch, {record_length}), stretch) as record",
    )
