"""Filter URLs with explicit rules and learned path templates, using only Spark SQL.

Each host's paths form a tree that is generalised top-down. Numbers and hashes in a segment are
first replaced with a wildcard. Each branch is then compared with its siblings: branches whose
bad-page rate does not differ significantly are merged into `*`, along with their subtrees. Each
node's rate is smoothed towards its parent's, so a template with few labels mostly inherits its
host's rate, and a host with few labels mostly inherits the crawl-wide rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit, when

from claimdock.llm.documents import ascii_lower, pack_columns, unpack_columns
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"

# Segments beyond this depth are combined into the last segment, which is generalised as usual.
TREE_DEPTH = 8

_HOST_AND_PATH_PATTERN = r"r'://([^/?#]*)([^?#]*)'"
_PATH_VARIABLE_PATTERN = (
    r"r'\b(?=[a-fA-F-]{0,35}\d)\p{XDigit}[\p{XDigit}-]{14,126}\p{XDigit}\b|\d+'"
)
_LABEL_AGGREGATES = ("sum(n_labelled) as {0}_labelled", "sum(n_bad) as {0}_bad")


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Pack each row and add `host`, `path` and `shape` (the path with variable parts as '#')."""
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, {group}), '')"
        for group in (1, 2)
    )
    return pack_columns(pages, host=host, path=path).selectExpr(
        "row",
        f"{ascii_lower('host')} as host",
        "path",
        f"regexp_replace(path, {_PATH_VARIABLE_PATTERN}, '#') as shape",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return `(name, verdict)` of the longest match. Ties prefer longer hosts, then block rules."""
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    match_exprs = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return coalesce(*match_exprs, lit(None).cast("array<string>"))


def _aggregate_label_counts(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return aggregate(
        df, keys, *(agg_expr.format(prefix) for agg_expr in _LABEL_AGGREGATES)
    )


def _smoothed_rate(prefix: str, prior: str, smoothing: float) -> str:
    return (
        f"({prefix}_bad + {smoothing}d * {prior}) / ({prefix}_labelled + {smoothing}d)"
    )


def _extend_templates(
    shapes: DataFrame, depth: int, min_labelled: int, min_z: float, smoothing: float
) -> DataFrame:
    """Append the segment at `depth` to `template` for each path shape that has one."""
    node_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", expr(f"get(segments, {depth})"))
    branches = stage(
        aggregate(
            shapes.filter("segment is not null"),
            [*node_keys, "segment"],
            "sum(n_labelled) as n_labelled",
            "sum(n_bad) as n_bad",
        )
    )
    parents = aggregate(
        branches,
        node_keys,
        *(s.format("all") for s in _LABEL_AGGREGATES),
        "count(*) as n_branches",
    )
    # Two-proportion z-test of each branch against its pooled siblings.
    pooled_rate = "(all_bad / all_labelled)"
    variance = f"n_labelled * {pooled_rate} * (1 - {pooled_rate}) * (1 - n_labelled / all_labelled)"
    is_significant = (
        f"power(n_bad - n_labelled * {pooled_rate}, 2) > {min_z**2}d * {variance}"
    )
    name_expr = (
        f"case when n_labelled < {max(min_labelled, 1)} then '*' "
        f"when n_branches = 1 or {is_significant} then segment else '*' end as name"
    )
    named_branches = stage(
        salted_join(branches, parents, node_keys, "inner", ["segment"]).selectExpr(
            "*", name_expr
        )
    )
    children = salted_join(
        named_branches,
        _aggregate_label_counts(named_branches, [*node_keys, "name"], "child"),
        [*node_keys, "name"],
        "inner",
        ["segment"],
    ).select(*node_keys, "segment", "name", "child_labelled", "child_bad")
    return stage(
        salted_join(
            shapes, children, [*node_keys, "segment"], "left", ["shape"]
        ).selectExpr(
            "host",
            "shape",
            "segments",
            "n_labelled",
            "n_bad",
            "concat_ws('/', template, name) as template",
            f"coalesce({_smoothed_rate('child', 'bad_share', smoothing)}, bad_share) as bad_share",
        )
    )


def learn_templates(
    pages: DataFrame, min_labelled: int = 5, min_z: float = 3.0, smoothing: float = 5.0
) -> DataFrame:
    """Learn `(host, shape, template, bad_share)` from `url` and boolean `bad` (null if unlabelled).

    A branch keeps its segment name if it has at least `min_labelled` labels and either has no
    siblings or differs from them by more than `min_z` standard errors. `smoothing` is the
    pseudo-count given to the parent's rate. Duplicate rows are counted individually.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    shapes, n_levels, n_labelled, n_bad = stage_with_metrics(
        aggregate(
            _parse_urls(pages.select("url", "bad")),
            ["host", "shape"],
            "count(row.bad) as n_labelled",
            "count_if(row.bad) as n_bad",
        ).selectExpr(
            "*", f"split(trim(both '/' from shape), '/', {TREE_DEPTH}) as segments"
        ),
        "coalesce(max(size(segments)), 0)",
        "coalesce(sum(n_labelled), 0)",
        "coalesce(sum(n_bad), 0)",
    )
    overall_rate = f"{n_bad / (n_labelled + smoothing)}d"
    shapes = stage(
        salted_join(
            shapes,
            _aggregate_label_counts(shapes, ["host"], "host"),
            ["host"],
            "inner",
            ["shape"],
        ).selectExpr(
            "*",
            "'' as template",
            f"{_smoothed_rate('host', overall_rate, smoothing)} as bad_share",
        )
    )
    for depth in range(n_levels):
        shapes = _extend_templates(shapes, depth, min_labelled, min_z, smoothing)
    return shapes.select("host", "shape", "template", "bad_share")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    **options,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `bad_share`, based on `url` and `bad`.

    The host runs from the first '://' to the next '/', '?' or '#', with ASCII letters lowercased.
    The path runs from there to the next '?' or '#'. Both are empty if the URL is null or has no
    '://'. The longest matching rule determines the verdict. If none matches, the URL is blocked when
    its template's smoothed bad-page rate exceeds `max_bad_share`; with no labels at all, only rules
    block URLs. `options` are passed to `learn_templates`. All rows are preserved, including
    duplicates and URLs of any length, and existing columns with the same names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be '{ALLOW}' or '{BLOCK}'")
    parsed_urls = _parse_urls(pages).withColumn("rule", _match_longest_rule(rules))
    templates = learn_templates(pages, **options)
    return unpack_columns(
        salted_join(parsed_urls, templates, ["host", "shape"], "left", ["row.url"]),
        host="host",
        path="path",
        rule="rule[0]",
        verdict=f"coalesce(rule[1], if(bad_share > {max_bad_share}d, '{BLOCK}', '{ALLOW}'))",
        template="template",
        bad_share="bad_share",
    )
