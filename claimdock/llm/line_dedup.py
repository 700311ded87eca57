"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus.

Lines with identical word sets are deduplicated first, so boilerplate enters the similarity join
only once. The join uses compact set signatures; the words are fetched only to verify candidates.
"""

from __future__ import annotations

from contextlib import ExitStack
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from claimdock.llm.documents import (
    DOC_KEY_SQL,
    let,
    skew_safe_left_join,
    pack_columns,
    unpack_columns,
)
from claimdock.llm.line_sets import SET_DIGEST_COLUMNS, build_line_sets
from claimdock.llm.set_join import find_earlier_matches
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.scratch import releasing_shuffles, stage, staged_briefly

# Use a shuffled hash join with line numbers on the build side to avoid sorting document text.
_SHUFFLE_HASH_HINT = "shuffle_hash"

# Candidate pairs for the same line tend to be adjacent, so a small cache is enough.
_LINE_CACHE_SIZE = 8


def _deduplicate_word_sets(lines: DataFrame) -> DataFrame:
    """Return each distinct word set with its first line, assigning `set_id` in line order."""
    distinct_sets = aggregate(
        lines,
        SET_DIGEST_COLUMNS,
        "min(struct(doc_key.doc_id, doc_key.text_hash, line_no, size, prefix)) as first",
        "count(*) as n_lines",
    )
    return (
        distinct_sets.select(*SET_DIGEST_COLUMNS, "n_lines", "first.*")
        .orderBy("doc_id", "text_hash", "line_no")
        .selectExpr(
            "monotonically_increasing_id() as set_id",
            "struct(doc_id, text_hash) as doc_key",
            "* except (doc_id, text_hash)",
        )
    )


def _find_exact_duplicates(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the lines that have the same word set as an earlier line."""
    first_lines = sets.filter("n_lines > 1").selectExpr(
        *SET_DIGEST_COLUMNS, "struct(doc_key, line_no) as origin"
    )
    line_digests = lines.select(*SET_DIGEST_COLUMNS, "doc_key", "line_no")
    return (
        salted_join(
            line_digests,
            first_lines,
            SET_DIGEST_COLUMNS,
            "inner",
            ["doc_key", "line_no"],
        )
        .filter("struct(doc_key, line_no) != origin")
        .select("doc_key", "line_no", "origin")
    )


def _get_first_lines(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Fetch each set's first line, returning `set_id` and a `line` struct of `place` and `bytes`."""
    line_refs = aggregate(
        sets, ["doc_key"], "collect_list(struct(set_id, line_no)) as wanted"
    )
    line_sql = "struct(struct(doc_key, line_no) as place, binary(lines[line_no]) as bytes) as line"
    return (
        docs.selectExpr(f"{DOC_KEY_SQL} as doc_key", "text")
        .join(line_refs.hint(_SHUFFLE_HASH_HINT), "doc_key")
        .selectExpr("doc_key", "wanted", "split(text, chr(10)) as lines")
        .selectExpr("doc_key", "lines", "inline(wanted)")
        .selectExpr("set_id", line_sql)
        .distinct()
    )


def _is_similar(left_column: str, right_column: str, threshold: Fraction) -> Column:
    def meets_jaccard_threshold(
        left_lines: pa.Array, right_lines: pa.Array
    ) -> pa.Array:
        to_word_set = lru_cache(_LINE_CACHE_SIZE)(
            lambda line: set(line.lower().split())
        )
        sets = (
            map(to_word_set, side.to_pylist()) for side in (left_lines, right_lines)
        )
        counts = ((len(a & b), len(a) + len(b)) for a, b in zip(*sets))
        intersection_size, total_size = np.fromiter(counts, (np.int64, 2)).T
        union_size = total_size - intersection_size
        return pa.array(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    return arrow_udf(meets_jaccard_threshold, "boolean")(left_column, right_column)


def _verify_candidate_pairs(
    docs: DataFrame, sets: DataFrame, threshold: Fraction, pairs: DataFrame
) -> DataFrame:
    """Return the first line of each `later` set verified as similar to an `earlier` set."""
    candidate_ids = pairs.selectExpr(
        "explode(array(later, earlier)) as set_id"
    ).distinct()
    with staged_briefly(
        _get_first_lines(docs, sets.join(candidate_ids, "set_id", "left_semi"))
    ) as lines:
        verified_pairs = (
            skew_safe_left_join(
                pairs.distinct(), lines.toDF("earlier", "theirs"), "earlier", "later"
            )
            .join(lines.toDF("later", "own"), "later")
            .filter(_is_similar("own.bytes", "theirs.bytes", threshold))
        )
        group_keys = [
            "later",
            "own.place.doc_key as doc_key",
            "own.place.line_no as line_no",
        ]
        return stage(
            aggregate(verified_pairs, group_keys, "min(theirs.place) as origin")
        )


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, n_cells: int = 2**22, n_waves: int = 2
) -> DataFrame:
    """Return duplicate lines as `doc_key`, 0-based `line_no` and `origin`, an earlier match.

    `n_cells` sets the size of the word frequency sketch, and `n_waves` splits the join into passes
    to reduce peak disk usage. Neither affects which lines are flagged.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with releasing_shuffles(docs.sparkSession), ExitStack() as stack:
        with staged_briefly(build_line_sets(docs, exact_threshold, n_cells)) as lines:
            sets = stack.enter_context(staged_briefly(_deduplicate_word_sets(lines)))
            exact_duplicates = stage(_find_exact_duplicates(lines, sets))
        near_duplicates = find_earlier_matches(
            sets,
            partial(_verify_candidate_pairs, docs, sets, exact_threshold),
            exact_threshold,
            n_waves,
        )
    return exact_duplicates.unionByName(near_duplicates.drop("later"))


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Remove near-duplicate lines from `text` and record them in a `removed` array.

    Each entry in `removed` has `line_no`, `origin_doc_id` and `origin_line_no`.

    Text is split on line feeds, and lines are compared as sets of words delimited by ASCII
    whitespace, with A-Z lowercased. A line is removed if its Jaccard similarity with any earlier
    line, removed or not, is at least `threshold`. Lines are ordered by `doc_id` (nulls first), text
    hash and line number. Lines with no words are kept, and a null text stays null.

    There is no limit on line or text length. Rows with the same id and text are treated as one
    document and get the same result. Other columns pass through, and empty input gives empty output.
    """
    removed_line_sql = "struct(line_no, origin.doc_key.doc_id as origin_doc_id, origin.line_no as origin_line_no)"
    removed = aggregate(
        find_duplicate_lines(docs, threshold, **options),
        ["doc_key"],
        f"sort_array(collect_list({removed_line_sql})) as removed",
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), n -> lines[n])"
    deduplicated_sql = let(
        "lines",
        "split(row.text, chr(10))",
        f"array_join({retained_lines_sql}, chr(10))",
    )
    return unpack_columns(
        pack_columns(docs, doc_key=DOC_KEY_SQL).join(
            removed.hint(_SHUFFLE_HASH_HINT), "doc_key", "left"
        ),
        text=f"if(removed is null, row.text, {deduplicated_sql})",
        removed="coalesce(removed, array())",
    )
