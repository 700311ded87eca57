"""Detect benchmark contamination in a corpus with a prefix-filtered set join in pure Spark SQL.

Each sliding window of a benchmark item is represented as a set of shingles with their offsets. A
document span of the same length contains the window if a given fraction of those shingles match at
the same offsets. If `r` of `n` shingles are required, any subset of `n - r + 1` must include a
match, so only the `n - r + 1` rarest in the corpus are looked up. Each occurrence determines the
start of a candidate span. Candidates that fit within the document are verified word by word, so
hash collisions cannot affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from claimdock.llm.documents import (
    TEXT_SQL,
    ascii_lower,
    let,
    pack_columns,
    unpack_columns,
)
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage, stage_with_metrics

# Matches runs of digits, letters and non-ASCII characters.
WORD_PATTERN = r"r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"

_WORDS_SQL = f"regexp_extract_all({ascii_lower('text')}, {WORD_PATTERN}, 0)"

# Only used to join candidates to documents. Collisions are safe because candidates are verified.
_DOC_HASH_SQL = "xxhash64(doc_id, text)"


def _explode_start_positions(words: str, width: str) -> str:
    """Return SQL that emits the 1-based start of every `width`-word slice of `words` as a row."""
    last_start = f"size({words}) - {width} + 1"
    return f"explode(if({width} > 0 and {last_start} > 0, sequence(1, {last_start}), null))"


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return distinct windows with their item ids, shingle `width` and `required` match count."""
    items = benchmark.selectExpr("item_id", f"{TEXT_SQL} as text").selectExpr(
        "item_id", f"{_WORDS_SQL} as words"
    )
    windows = items.selectExpr(
        "*",
        f"{_explode_start_positions('words', f'least(size(words), {window_words})')} as start",
    ).selectExpr("item_id", f"slice(words, start, {window_words}) as window")
    width = f"least(size(window), {shingle_words})"
    return aggregate(
        windows, ["window"], "collect_set(item_id) as item_ids"
    ).selectExpr(
        "*",
        f"{width} as width",
        f"int(ceil({min_containment:.6f}bd * (size(window) - {width} + 1))) as required",
    )


def _find_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return every position in the corpus whose shingle hash is in `shingles`."""
    return (
        docs.selectExpr(f"{_DOC_HASH_SQL} as doc_hash", f"{TEXT_SQL} as text")
        .selectExpr("doc_hash", f"{_WORDS_SQL} as words")
        .withColumn("width", explode(lit(widths).cast("array<int>")))
        .selectExpr("*", f"{_explode_start_positions('words', 'width')} as position")
        .selectExpr(
            "doc_hash",
            "position",
            "size(words) as n_words",
            "xxhash64(slice(words, position, width)) as shingle",
        )
        .join(shingles, "shingle", "left_semi")
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select enough of each window's rarest shingles that any matching span must include one."""
    frequencies = aggregate(occurrences, ["shingle"], "count(*) as frequency")
    rank_sql = "row_number() over (partition by window order by frequency nulls first, offset) place"
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .selectExpr("*", rank_sql)
        .filter(
            "place <= size(window) - width + 2 - required and frequency is not null"
        )
    )


def _find_candidate_windows(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the candidate windows and their start positions for each document."""
    aligned_windows = (
        salted_join(occurrences, prefixes, ["shingle"], "inner", ["doc_hash"])
        .selectExpr("*", "position - offset + 1 as start")
        .filter(
            "size(window) <= n_words and start between 1 and n_words - size(window) + 1"
        )
    )
    candidate_sql = "struct(start, window, width, required, item_ids)"
    return aggregate(
        aligned_windows, ["doc_hash"], f"collect_set({candidate_sql}) as candidates"
    )


_CONTAINED_WINDOWS_SQL = """filter(candidates, c -> c.required <= size(filter(
    sequence(0, size(c.window) - c.width),
    i -> forall(sequence(i, i + c.width - 1), j -> get(words, c.start - 1 + j) <=> c.window[j])
)))"""
_HITS_SQL = f"if(size(candidates) = 0, candidates, {let('words', _WORDS_SQL, _CONTAINED_WINDOWS_SQL)})"
_HIT_POSITIONS_SQL = (
    "flatten(transform(hits, h -> sequence(h.start, h.start + size(h.window) - 1)))"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
    broadcast_shingles: int = 4_000_000,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` to `docs`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. Each item is split into sliding windows of
    `window_words` words; a shorter item yields one window, and an item with no words yields none.
    By default a window must match in full. `spans` holds the 1-based start word and length of each
    match, and `n_hit` counts the words covered by at least one span.

    A null text has no words and is never contaminated. An empty benchmark matches nothing. Items
    with a null id count toward `n_hit` but are omitted from `item_ids`, and duplicate items are
    listed once. All rows of `docs` are preserved, including duplicates, and result columns
    overwrite input columns of the same name.

    If the benchmark has at most `broadcast_shingles` shingles, their hashes are broadcast and only
    matching occurrences are shuffled. Larger benchmarks use a shuffle join, with the same result.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "sizes must be positive, and min_containment above 0 and at most 1"
        )
    window_shingles, n_shingles, widths = stage_with_metrics(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        )
        .selectExpr("*", f"{_explode_start_positions('window', 'width')} as offset")
        .selectExpr("*", "xxhash64(slice(window, offset, width)) as shingle"),
        "count(*)",
        "collect_set(width)",
    )
    shingles = window_shingles.select("shingle").distinct()
    shingles = shingles.hint(
        "broadcast" if n_shingles <= broadcast_shingles else "merge"
    )
    occurrences = stage(_find_shingle_occurrences(docs, shingles, sorted(widths)))
    candidates = stage(
        _find_candidate_windows(
            occurrences, stage(_select_prefix_shingles(window_shingles, occurrences))
        )
    )

    docs_with_hits = (
        pack_columns(docs, doc_hash=_DOC_HASH_SQL)
        .join(candidates, "doc_hash", "left")
        .selectExpr("row", "candidates", "row.text")
        .selectExpr(
            "row", "coalesce(candidates, array()) as candidates", f"{TEXT_SQL} as text"
        )
        .selectExpr(
            "row",
            f"regexp_count(text, {WORD_PATTERN}) as n_words",
            f"{_HITS_SQL} as hits",
        )
    )
    return unpack_columns(
        docs_with_hits,
        n_words="bigint(n_words)",
        n_hit=f"bigint(size(array_distinct({_HIT_POSITIONS_SQL})))",
        item_ids="sort_array(array_distinct(flatten(hits.item_ids)))",
        spans="sort_array(transform(hits, h -> struct(h.start, size(h.window) as length)))",
        contaminated="size(hits) > 0",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags with the given options."""
    annotated = find_contamination(
        pack_columns(docs, doc_id="doc_id", text="text"), benchmark, **options
    )
    return unpack_columns(annotated.filter("not contaminated"))
