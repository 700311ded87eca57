"""Predict claim rejection probability with an additive log-odds model.

The model is a human-readable table of `(term, value, weight)`. A claim's log-odds are the sum of
the weights of its values; values unseen in training have zero weight. All sums use integers or
decimals, so scores are deterministic regardless of partitioning, which an iterative solver's
floating-point sums cannot guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.functions.text import array_of
from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage

# Modelled as one interaction term: prior authorization, for example, mainly affects specialty drugs.
COVERAGE_FLAGS = (
    "specialty_claim_indicator",
    "formulary_flag",
    "in_network_indicator",
    "prior_authorization_indicator",
)
_MINOR_FIELDS = ("days_supply", "product_service_id", "service_provider_id")
PREDICTORS = (*COVERAGE_FLAGS, *_MINOR_FIELDS)

# Encode values as JSON to get null-safe join keys that distinguish null from blank.
_TERMS = {
    "overall": "''",
    "coverage": f"to_json({array_of(COVERAGE_FLAGS)})",
    **{field: f"to_json({array_of([field])})" for field in _MINOR_FIELDS},
}

# Pseudo-counts, in claims, that shrink a value's rejection rate towards its expected rate. This
# keeps the effect of a rare drug or pharmacy close to zero.
_COVERAGE_PRIOR = 3
_MINOR_PRIOR = 200


def _to_decimal(expr: str) -> str:
    return f"cast({expr} as decimal(22, 19))"


def _log_odds(probability: str) -> str:
    clipped = f"least(greatest({probability}, 1e-12), 1 - 1e-12)"
    return f"ln({clipped} / (1 - {clipped}))"


def _smoothed_rate(expected_rate: str, prior_count: int) -> str:
    return f"(count_if(rejected) + {prior_count} * {expected_rate}) / (count(*) + {prior_count})"


def _unpivot_terms(claims: DataFrame, *terms: str) -> DataFrame:
    pairs = ", ".join(f"'{term}', {_TERMS[term]}" for term in terms)
    return claims.selectExpr("*", f"stack({len(terms)}, {pairs}) as (term, value)")


def train(claims: DataFrame) -> DataFrame:
    """Train on claims with `transaction_id`, `rejected` and the `PREDICTORS` columns.

    The coverage term is based on a smoothed rejection rate. Each minor field value is weighted by
    how far its rejection rate differs from the rate expected from its claims' coverage.
    """
    n_claims, n_rejected = claims.selectExpr("count(*)", "count_if(rejected)").first()
    overall_rate = f"{(n_rejected + 1) / (n_claims + 2)}d"
    smoothed_rate = _smoothed_rate(overall_rate, _COVERAGE_PRIOR)
    keyed_claims = claims.selectExpr("*", f"{_TERMS['coverage']} as coverage")
    coverage_rates = stage(
        aggregate(keyed_claims, ["coverage"], f"{smoothed_rate} as rate")
    )
    claims_with_rates = salted_join(
        keyed_claims, coverage_rates, ["coverage"], "inner", ["transaction_id"]
    )
    expected_rate = f"double(avg({_to_decimal('rate')}))"
    log_odds_ratio = f"{_log_odds(_smoothed_rate(expected_rate, _MINOR_PRIOR))} - {_log_odds(expected_rate)}"
    minor_weights = aggregate(
        _unpivot_terms(claims_with_rates, *_MINOR_FIELDS),
        ["term", "value"],
        f"{log_odds_ratio} as weight",
    )
    intercept = _log_odds(overall_rate)
    coverage_weights = coverage_rates.selectExpr(
        "'coverage'", "coverage", f"{_log_odds('rate')} - {intercept}"
    )
    baseline = claims.sparkSession.sql(f"select 'overall', '', {intercept}")
    return minor_weights.union(coverage_weights).union(baseline)


def score(model: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claims with `score`, the rejection probability, in place of the predictors."""
    terms = _unpivot_terms(claims, *_TERMS).drop(*PREDICTORS)
    return aggregate(
        salted_join(terms, model, ["term", "value"], "inner", ["transaction_id"]),
        claims.drop(*PREDICTORS).columns,
        f"1 / (1 + exp(-sum({_to_decimal('weight')}))) as score",
    )
