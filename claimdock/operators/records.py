"""Split text into numbered fixed-width records and link each record to its header.

Line breaks are not record delimiters: a record may span lines and a line may hold many records.
`split_texts` splits text that fits in one row without a shuffle. The lines of a larger file are
first converted to *spans* `(file_id, line_no, start, text, n_chars)`, where `start` is the span's
zero-based character offset, and then regrouped by record.

Both paths produce *linked records*: `rec_no`, `record`, `kind`, the position `header_rec_no` and
processor number `header_number` of the nearest header at or before the record, even if malformed,
and `first_orphan`, the position of the file's first detail record if no header precedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.functions import text
from claimdock.functions.labels import is_kind, processor_number, record_kind
from claimdock.layout import DETAIL, HEADER
from claimdock.operators.grouping import aggregate
from claimdock.operators.ordering import (
    aggregate_across_blocks,
    aggregate_within_blocks,
    max_aggregate,
    assign_blocks,
    assign_quantile_blocks,
    lowest,
    total,
)

_HEADER_STRUCT = f"if({is_kind(HEADER)}, struct(rec_no, {processor_number('record')} as number), null)"
_LAST_HEADER = {"header": max_aggregate(_HEADER_STRUCT)}


def _with_kind(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", f"{record_kind('record')} as kind")


def split_texts(texts: DataFrame, record_length: int | str) -> DataFrame:
    """Split the `text` column, which must have no line breaks, into linked records without a shuffle.

    Other columns are preserved. `record_length` is an integer or a column name.
    """
    other_cols = [text.quoted(name) for name in texts.columns if name != "text"]
    chunked = texts.selectExpr(
        *other_cols, f"{text.split_into_chunks('text', record_length)} as records"
    )
    # The record type code is one byte, and `left` would count every character in the record.
    first_byte = text.slice_field("cast(record as binary)", 1, 1)
    with_codes = chunked.selectExpr(
        "*", f"transform(records, record -> {first_byte}) as codes"
    )
    # Records before the first header form a separate batch.
    with_boundaries = with_codes.selectExpr(
        "*",
        f"""filter(transform(codes, (code, i) -> if(i = 0 or code = '{HEADER.code}', i + 1, 0)),
                   place -> place > 0) as starts""",
        f"nullif(array_position(codes, '{HEADER.code}'), 0) as first_header",
        f"nullif(array_position(codes, '{DETAIL.code}'), 0) as first_detail",
    )
    # Selecting by index is linear in the batch size, whereas `slice` copies every record.
    indexes = "sequence(place, coalesce(get(starts, i + 1) - 1, size(records)))"
    batches = with_boundaries.selectExpr(
        *other_cols,
        f"""inline(transform(starts, (place, i) -> struct(
            cast(place as bigint) as batch_start,
            transform({indexes}, index -> records[index - 1]) as batch,
            if(first_header < first_detail, null, first_detail) as first_orphan)))""",
    )
    has_header = f"startswith(batch[0], '{HEADER.code}')"
    with_headers = batches.selectExpr(
        "*",
        f"if({has_header}, batch_start, null) as header_rec_no",
        f"if({has_header}, {processor_number('batch[0]')}, null) as header_number",
    )
    records = with_headers.selectExpr(
        "* except (batch)", "posexplode(batch) as (in_batch, record)"
    )
    return _with_kind(
        records.selectExpr(
            "* except (batch_start, in_batch)", "batch_start + in_batch as rec_no"
        )
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each line and remove CR and LF; `bad_line` is the line number if it is invalid UTF-8."""
    stripped = lines.selectExpr(
        "*",
        f"{text.strip_line_ending('line_bytes')} as body",
        f"if({text.is_utf8('line_bytes')}, null, line_no) as bad_line",
    )
    decoded = stripped.selectExpr(
        "* except (body)", f"{text.remove_line_breaks('body')} as text"
    )
    return decoded.selectExpr("*", "length(text) as n_chars")


def concat_lines(lines: DataFrame, validated: bool = False) -> DataFrame:
    """Concatenate the lines of each valid UTF-8 file into one `(file_id, text)` row.

    The caller must ensure each file fits in one row. Set `validated` to skip the UTF-8 check when
    all files have already passed it.
    """
    is_decodable = "true" if validated else text.is_utf8("body")
    stripped = lines.selectExpr(
        "file_id", "line_no", f"{text.strip_line_ending('line_bytes')} as body"
    )
    concatenated = aggregate(
        stripped.repartition("file_id"),
        ["file_id"],
        "concat_ws('', sort_array(collect_list(struct(line_no, body))).body) as joined",
        f"bool_and({is_decodable}) as decodable",
    )
    return concatenated.filter("decodable").selectExpr(
        "file_id", f"{text.remove_line_breaks('joined')} as text"
    )


def compute_line_spans(lines: DataFrame) -> DataFrame:
    """Return a span for each non-empty line of the valid UTF-8 files."""
    decoded = decode_lines(assign_quantile_blocks(lines, "line_no"))
    offset_agg = {"start": total("n_chars")}
    block_aggs = aggregate_across_blocks(
        decoded, ["file_id"], offset_agg, {"first_bad": lowest("bad_line")}
    )
    with_offsets = aggregate_within_blocks(
        decoded,
        block_aggs.filter("first_bad is null"),
        ["file_id"],
        ["line_no"],
        offset_agg,
    )
    return with_offsets.filter("n_chars > 0").select(
        "file_id", "line_no", "start", "text", "n_chars"
    )


def _split_spans(spans: DataFrame, record_length: int) -> DataFrame:
    """Split spans at record boundaries, returning one row per fragment."""
    remaining = f"cast({record_length} - start % {record_length} as int)"
    overflow = text.split_into_chunks(
        f"substring(text, {remaining} + 1)", record_length
    )
    fragments = f"if(n_chars <= {remaining}, array(text), concat(array(left(text, {remaining})), {overflow}))"
    return spans.selectExpr(
        "file_id", "line_no", "start", f"posexplode({fragments}) as (piece_no, piece)"
    ).selectExpr("*", f"start div {record_length} + piece_no + 1 as rec_no")


def _concat_fragments(fragments: DataFrame, *extra_aggs: str) -> DataFrame:
    """Concatenate each record's fragments, partitioning by block so later windows need no shuffle."""
    return aggregate(
        assign_blocks(fragments, "rec_no").repartition("file_id", "block"),
        ["file_id", "block", "rec_no"],
        "concat_ws('', sort_array(collect_list(struct(start, piece))).piece) as record",
        *extra_aggs,
    )


def locate_records(spans: DataFrame, record_length: int) -> DataFrame:
    """Return numbered records with their source line range and starting column."""
    return _concat_fragments(
        _split_spans(spans, record_length),
        "min(line_no) as first_line",
        "max(line_no) as last_line",
        f"(rec_no - 1) * {record_length} - min(start) + 1 as first_column",
    ).drop("block")


def propagate_headers(records: DataFrame) -> DataFrame:
    """Return the last preceding `header` and the file's `first_orphan` for each block of records."""
    first_record = lowest(
        f"if({is_kind(HEADER)} or {is_kind(DETAIL)}, struct(rec_no, kind), null)"
    )
    return aggregate_across_blocks(
        records, ["file_id"], _LAST_HEADER, {"opening": first_record}
    ).selectExpr(
        "* except (opening)",
        f"if(opening.kind = '{DETAIL.name}', opening.rec_no, null) as first_orphan",
    )


def assemble_records(spans: DataFrame, record_length: int) -> DataFrame:
    """Assemble spans into numbered records with `kind` and `block`, not yet linked to headers."""
    return _with_kind(_concat_fragments(_split_spans(spans, record_length)))


def link_records(records: DataFrame, files: DataFrame | None) -> DataFrame:
    """Link staged records to their headers, inner-joining `files` on `file_id` if given.

    The join with `files` runs on one row per block, so a very large file does not skew it.
    """
    block_headers = propagate_headers(records)
    if files is not None:
        block_headers = block_headers.join(files, "file_id")
    linked = aggregate_within_blocks(
        records, block_headers, ["file_id"], ["rec_no"], _LAST_HEADER
    )
    return linked.selectExpr(
        "* except (block, header)",
        f"coalesce({_HEADER_STRUCT}, header).rec_no as header_rec_no",
        f"coalesce({_HEADER_STRUCT}, header).number as header_number",
    )
