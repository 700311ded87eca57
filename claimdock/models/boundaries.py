"""Infer a feed's field boundaries from character class changes between adjacent positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.functions.labels import case_by_kind
from claimdock.layout import DETAIL, RECORD_PREFIX_WIDTH
from claimdock.operators.grouping import aggregate
from claimdock.operators.ordering import assign_blocks
from claimdock.scratch import stage_with_metrics
from claimdock.settings import TASK_CHARS

MIN_CONFIDENCE = 0.5

_DATE_PATTERN = r"r'(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])'"

# Character class predicates. '<', '=' and '>' mark the first, middle and last digits of a date.
_CHARACTER_CLASSES = {
    "blank": "this = ' '",
    "digit": "this in ('0', '1', '9', '<', '=', '>')",
    "zero": "this = '0'",
    "one": "this = '1'",
    "letter": "this = 'A'",
    "punch": "this = '{'",
    "date_start": "this = '<'",
    "date_end": "this = '>'",
    "rise": "previous = ' ' and this != ' '",
    "fall": "previous != ' ' and this = ' '",
}


def _smoothed_class_ratio(position: str, *classes: str) -> str:
    """Return SQL for the fraction of non-blank characters in `classes`, smoothed towards 0.5."""
    count_expr = " + ".join(f"{position}.{name}" for name in classes)
    return f"(({count_expr} + 0.25d) / ({position}.filled + 0.5d))"


# Signals that a field starts at a position, each scored from 0 to 1. `here` and `before` hold the
# counts for the current and previous positions, and `n` is the record count.
_BOUNDARY_SIGNALS = {
    "format": f"int(position <= 2 or (sheet != '{DETAIL.sheet}' and position = {RECORD_PREFIX_WIDTH + 1}))",
    "after_padding": "1.3d * here.rise / (least(before.blank, here.filled) + 0.02d * n)",
    "after_sign": "if(before.punch > here.punch, 50 * before.punch / before.filled, 0)",
    "date": "greatest(here.date_start, before.date_end) / (0.8d * n)",
    "class_change": f"abs({_smoothed_class_ratio('here', 'letter')} - {_smoothed_class_ratio('before', 'letter')}) - 0.2d",
    "leading_zeros": f"""if({_smoothed_class_ratio("here", "zero")} < 0.8d, 0,
        {_smoothed_class_ratio("here", "zero")} - {_smoothed_class_ratio("before", "zero", "one")} + 0.2d)""",
    "common_prefix": f"{_smoothed_class_ratio('here', 'one')} - {_smoothed_class_ratio('before', 'zero', 'one')}",
    "left_blank": """if(here.digit > 0.6d * n and before.letter + here.letter = 0,
        try_divide(here.fall, here.blank), 0)""",
    "filler": "if(here.filled = 0 and before.letter = 0, before.filled / n, 0)",
}


def _count_by_position(records: DataFrame) -> DataFrame:
    """Count character classes at each position, per layout and sheet.

    Records are exploded to one row per character, so tasks are sized by character count rather than
    stored bytes. Counts are pre-aggregated per block to spread large layouts across many tasks.
    """
    spark = records.sparkSession
    masked_record = f"regexp_replace(regexp_replace(record, '[^ 0-9{{}}]', 'A'), {_DATE_PATTERN}, '<======>')"
    classified_records = records.selectExpr(
        "layout_id",
        f"{case_by_kind(lambda kind: repr(kind.sheet))} as sheet",
        f"translate({masked_record}, '2345678}}', '9999999{{') as classes",
    )
    blocks, n_chars = stage_with_metrics(
        assign_blocks(classified_records, "monotonically_increasing_id()"),
        "coalesce(sum(length(classes)), 0)",
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_chars // TASK_CHARS.of(spark)
    )
    keys = ["layout_id", "sheet"]
    char_pairs = (
        blocks.repartition(n_partitions, *keys, "block")
        .selectExpr(*keys, "block", "cast(classes as binary) as classes")
        .selectExpr("*", "explode(sequence(1, length(classes))) as position")
        .selectExpr(
            "* except (classes)",
            "string(substring(classes, position, 1)) as this",
            "if(position > 1, string(substring(classes, position - 1, 1)), null) as previous",
        )
    )
    predicates = _CHARACTER_CLASSES | {"filled": "this != ' '"}
    count_exprs = (
        f"sum(if({predicate}, 1, 0)) as {name}"
        for name, predicate in predicates.items()
    )
    block_counts = aggregate(
        char_pairs, [*keys, "block", "position"], "count(*) as n", *count_exprs
    )
    return aggregate(
        block_counts.repartition(n_partitions, *keys),
        [*keys, "position"],
        "sum(n) as n",
        f"struct({', '.join(f'sum({name}) as {name}' for name in predicates)}) as here",
    )


def propose_fields(records: DataFrame) -> DataFrame:
    """Propose contiguous fields covering each sheet, given full-length records with a `layout_id`.

    Records are first aggregated by position, so window partitions are bounded by the record length.
    """
    sheet_window = "over (partition by layout_id, sheet order by position)"
    signal_exprs = ", ".join(
        f"struct(least(coalesce(double({strength}), 0), 1) as strength, '{name}' as name)"
        for name, strength in _BOUNDARY_SIGNALS.items()
    )
    in_processor_number = (
        f"sheet != '{DETAIL.sheet}' and position between 3 and {RECORD_PREFIX_WIDTH}"
    )
    is_field_start = (
        f"sign.strength >= {MIN_CONFIDENCE} and not ({in_processor_number})"
    )
    positions = (
        _count_by_position(records)
        .selectExpr("*", f"lag(here) {sheet_window} as before")
        .selectExpr("*", f"greatest({signal_exprs}) as sign")
        .selectExpr(
            "*",
            f"max(if({is_field_start}, position, null)) {sheet_window} as start_pos",
        )
    )
    return aggregate(
        positions,
        ["layout_id", "sheet", "start_pos"],
        "int(count(*)) as width",
        """case when sum(here.filled) = 0 then 'blank'
                when 2 * max(here.date_start) > max(here.filled) then 'date'
                when sum(here.digit + here.punch) >= 0.95 * sum(here.filled) then 'digits'
                else 'text' end as content""",
        "min_by(sign.name, position) as evidence",
        "min_by(sign.strength, position) as confidence",
        "max(n) as n_records",
    )
