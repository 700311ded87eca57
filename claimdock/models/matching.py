"""Detect the layout of a file that arrived without one.

The result is equivalent to scoring every layout against every file, but much cheaper to compute.
Layouts with the same field structure are deduplicated into one *shape*. For each record length, the
number of non-blank characters in a file's usable records is an upper bound on the evidence score of
any layout of that length. The length with the highest bound is evaluated first, and lengths whose
bound is below the best score found are pruned.

A *slot* is a field position, width and type used by at least one layout. The number of slots is
bounded by the record length, regardless of the number of layouts. Each file is validated once per
slot, and a layout's score is the sum of its slot scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from claimdock.functions import numbers, text
from claimdock.functions.labels import case_by_kind, record_kind
from claimdock.layout import RECORD_KINDS
from claimdock.operators.fields import explode_fields
from claimdock.operators.grouping import aggregate, top_n_per_key
from claimdock.operators.joins import salted_join
from claimdock.operators.sizing import repartition_if_small
from claimdock.scratch import stage, stage_with_counts, stage_with_metrics

# Minimum fraction of non-blank fields that must be well-formed for a layout to be proposed.
MIN_FIT = 0.8

# Penalty per character in a malformed field, relative to a character in a well-formed field.
MALFORMED_WEIGHT = 4

# Batch shapes into arrays so the join copies a file's scores once per batch, not once per shape.
_SHAPES_PER_ROW = 512
_BUCKETS_PER_CORE = 4

_SLOT_SQL = (
    "struct(sheet, start_pos, width, target_type, whole_digits, fraction_digits)"
)
_CODES = tuple(kind.code for kind in RECORD_KINDS)
_SHEETS = tuple(f"{kind.name}s" for kind in RECORD_KINDS)

_USABLE_RECORDS_SQL = f"""filter({text.split_into_chunks("text", "record_length")}, record -> left(record, 1) in {_CODES}
    and length(record) = record_length and {text.is_ascii("record")})"""
_IS_WELL_FORMED = f"""if(target_type = 'string',
    substring(record, start_pos, 1) != ' ' and not contains(field_text, '  ')
        and not field_text rlike '[{{}}].|[0-9]{{2}}[A-Z]{{2}}|[A-Z]{{2}}[0-9]{{2}}',
    substring(record, start_pos + width - 1, 1) != ' '
        and {numbers.is_valid_plain_number("field_text", "whole_digits", "fraction_digits")})"""
_IS_NUMBER_LIKE = r"field_text rlike r'\A0[0-9]{3,}\z|[{}]\z'"


def _with_shape(layouts: DataFrame) -> DataFrame:
    """Add `shape`, a structural hash shared by layouts that differ only in names."""
    field_exprs = ", ".join(
        f"transform({sheet}, f -> (f.width, f.target_type, f.whole_digits, f.fraction_digits))"
        for sheet in _SHEETS
    )
    return layouts.selectExpr(
        "*", f"sha2(to_json(struct(record_length, {field_exprs})), 256) as shape"
    )


def _compute_score_upper_bounds(
    texts: DataFrame, record_lengths: list[int]
) -> DataFrame:
    """Return the evidence upper bound for each file and record length with a usable record."""
    length_col = explode(lit(record_lengths).cast("array<int>")).alias("record_length")
    bound_expr = f"length(replace(array_join({_USABLE_RECORDS_SQL}, ''), ' ')) as bound"
    candidates = texts.select("*", length_col).filter(
        "record_length <= octet_length(text)"
    )
    return stage(
        candidates.selectExpr("feed_file_id", "record_length", bound_expr)
    ).filter("bound > 0")


def _build_slots_and_shapes(
    layouts: DataFrame,
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return numbered slots per record length, shapes as slot number lists, and record lengths."""
    fields = layouts.dropDuplicates(["shape"]).selectExpr(
        "shape", "record_length", f"inline(concat({', '.join(_SHEETS)}))"
    )
    data_fields = fields.filter("start_pos between 2 and record_length")
    shape_slots, record_lengths = stage_with_metrics(
        data_fields.selectExpr("shape", "record_length", f"{_SLOT_SQL} as slot"),
        "collect_set(record_length)",
    )
    slot_no_expr = (
        "row_number() over (partition by record_length order by slot) - 1 as slot_no"
    )
    numbered_slots = stage(
        shape_slots.drop("shape").distinct().selectExpr("*", slot_no_expr)
    )
    slot_array_exprs = (
        f"collect_list(if(slot.sheet = '{kind.sheet}', struct(slot_no, slot.*), null)) as {name}"
        for kind, name in zip(RECORD_KINDS, _SHEETS)
    )
    shapes = aggregate(
        shape_slots.join(numbered_slots, ["record_length", "slot"]),
        ["record_length", "shape"],
        "collect_list(slot_no) as slot_nos",
    )
    batch_expr = f"monotonically_increasing_id() div {_SHAPES_PER_ROW} as bundle"
    shape_batches = aggregate(
        stage(shapes.sortWithinPartitions("record_length").selectExpr("*", batch_expr)),
        ["record_length", "bundle"],
        "collect_list(struct(shape, slot_nos)) as shapes",
    )
    return (
        aggregate(numbered_slots, ["record_length"], *slot_array_exprs),
        shape_batches,
        sorted(record_lengths),
    )


def _score_slots(file_records: DataFrame) -> DataFrame:
    """Return slot score arrays, indexed by `slot_no`, for each file and record length.

    `typical` is only a tie-breaker between versions of a feed. It is lower when a string field
    contains what looks like a zero-padded or signed number.
    """
    # Add a code-only placeholder record per kind so every slot gets an entry, even if the file has
    # no records of that kind. Placeholders score zero.
    explode_expr = f"explode(concat(records, array{_CODES})) as record"
    records = (
        file_records.selectExpr(
            "* except (records)", explode_expr, "'' as header_number"
        )
        .selectExpr("*", f"{record_kind('record')} as kind")
        .selectExpr("*", f"{case_by_kind(lambda kind: f'{kind.name}s')} as fields")
    )
    keys = ["record_length", "lane", "feed_file_id"]
    validated_fields = explode_fields(records, None, *keys, "record").selectExpr(
        "*", f"field_text != '' and {_IS_WELL_FORMED} as well_formed"
    )
    weight = f"if(well_formed, 1, -{MALFORMED_WEIGHT})"
    score_exprs = {
        "n_filled": "count_if(field_text != '')",
        "n_well_formed": "count_if(well_formed)",
        "evidence": f"sum({weight} * length(replace(field_text, ' ')))",
        "typical": f"count_if(well_formed and (target_type != 'string' or not {_IS_NUMBER_LIKE}))",
    }
    slot_scores = aggregate(
        validated_fields,
        [*keys, "slot_no"],
        *(f"{v} as {k}" for k, v in score_exprs.items()),
    )
    sorted_slots_expr = (
        f"sort_array(collect_list(struct(slot_no, {', '.join(score_exprs)}))) as slots"
    )
    return aggregate(slot_scores, keys, sorted_slots_expr).select(
        *keys, *(f"slots.{name}" for name in score_exprs)
    )


def _evaluate_shapes(
    texts: DataFrame, lengths: DataFrame, slots: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Score all shapes of the given record lengths and keep the top two matches per file and length.

    Ties are retained. This step is CPU-heavy for its input size, so the files for each length are
    hashed into buckets (`lane`), and that length's slots and shapes are replicated to each bucket.
    """
    n_buckets = _BUCKETS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    join_keys = ["record_length", "lane"]
    bucket_expr = f"pmod(xxhash64(feed_file_id), {n_buckets}) as lane"
    candidates, n_candidates = stage_with_counts(
        lengths.selectExpr("feed_file_id", "record_length", bucket_expr)
    )
    buckets = candidates.select(*join_keys).distinct()

    def repartition_for_join(df: DataFrame) -> DataFrame:
        return df.repartition(max(1, min(n_buckets, n_candidates)), *join_keys).hint(
            "merge"
        )

    file_records = repartition_for_join(
        texts.join(candidates, "feed_file_id")
    ).selectExpr("* except (text)", f"{_USABLE_RECORDS_SQL} as records")
    scores = _score_slots(
        file_records.join(
            repartition_for_join(slots.join(buckets, "record_length")), join_keys
        )
    )

    def sum_over_slots(column: str) -> str:
        return f"aggregate(s.slot_nos, 0L, (so_far, slot_no) -> so_far + {column}[slot_no])"

    fit_expr = (
        f"try_divide({sum_over_slots('n_well_formed')}, {sum_over_slots('n_filled')})"
    )
    result_expr = f"""struct(s.shape as shape, {fit_expr} as fit,
                       {sum_over_slots("evidence")} as evidence, {sum_over_slots("typical")} as typical)"""
    matches = scores.join(
        repartition_for_join(shapes.join(buckets, "record_length")), join_keys
    ).selectExpr(
        *join_keys,
        "feed_file_id",
        f"inline(transform(filter(shapes, s -> {fit_expr} >= {MIN_FIT}), s -> {result_expr}))",
    )
    rank_expr = """rank() over (partition by record_length, lane, feed_file_id
                           order by evidence desc, typical desc) as rank"""
    return stage(
        matches.selectExpr("*", rank_expr).filter("rank <= 2").drop("rank", *join_keys)
    )


def _find_matching_shapes(files: DataFrame, layouts: DataFrame) -> DataFrame:
    slots, shapes, record_lengths = _build_slots_and_shapes(layouts)
    texts = files.selectExpr(
        "feed_file_id", f"{text.remove_line_breaks('file_text')} as text"
    )
    rank_expr = "row_number() over (partition by feed_file_id order by bound desc, record_length)"
    bounds = _compute_score_upper_bounds(
        repartition_if_small(texts, "feed_file_id"), record_lengths
    )
    ranked_lengths = bounds.selectExpr("*", f"{rank_expr} as place")
    initial_matches = _evaluate_shapes(
        texts, ranked_lengths.filter("place = 1"), slots, shapes
    )
    best_scores = aggregate(
        initial_matches, ["feed_file_id"], "max(evidence) as to_reach"
    )
    remaining_lengths = ranked_lengths.filter("place > 1").join(
        best_scores, "feed_file_id", "left"
    )
    candidate_lengths = remaining_lengths.filter("(bound < to_reach) is not true")
    return initial_matches.union(
        _evaluate_shapes(texts, candidate_lengths, slots, shapes)
    )


def match_layouts(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each file with its highest-scoring match among the packed `layouts`, if any.

    `next_best_fit` is the fit of the runner-up with the same record length. Ties go to the layout
    whose feed name prefixes the file name, then to the latest version.
    """
    layouts = _with_shape(layouts)
    shape_matches = _find_matching_shapes(files, layouts)
    layout_matches = salted_join(
        shape_matches, layouts.drop(*_SHEETS), ["shape"], "inner", ["feed_file_id"]
    )
    candidates = layout_matches.join(
        files.select("feed_file_id", "file_name"), "feed_file_id"
    )
    order_by = """evidence desc, typical desc, startswith(file_name, concat(feed_name, '_')) desc,
                    version_no desc, layout_id"""
    next_best_fit = (
        f"lead(fit) over (partition by feed_file_id, record_length order by {order_by})"
    )
    ranked_candidates = candidates.selectExpr("*", f"{next_best_fit} as next_best_fit")
    best_matches = top_n_per_key(ranked_candidates, ["feed_file_id"], order_by).select(
        "feed_file_id",
        "layout_id",
        "feed_name",
        "version_no",
        "record_length",
        "fit",
        "next_best_fit",
    )
    input_files = files.selectExpr(
        "feed_file_id", "file_name", "layout_id as given_layout_id"
    )
    return input_files.join(best_matches, "feed_file_id", "left")
