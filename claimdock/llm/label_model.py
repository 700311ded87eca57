"""Estimate the accuracy of labeling rules from their agreement, without ground-truth labels.

Implements the two-class Dawid-Skene (1979) model. Each rule has separate accuracies on good and bad
documents, so a rule that votes "bad" rarely but with high precision gets a large weight for "bad"
votes and a small weight for "good" votes. Abstentions have zero weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]

# Priors and their strength, expressed as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_WEIGHT = 20

_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero."""
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def probability_sql(self, votes: str) -> str:
        """Return SQL for the posterior probability of "good", given the array `votes`."""
        terms = (
            f"case {votes}[{i}] when {GOOD} then {weight[GOOD]}d when {BAD} then {weight[BAD]}d "
            "else 0d end"
            for i, weight in enumerate(self.vote_weights())
        )
        return f"1 / (1 + exp(-({' + '.join([f'{self.prior_log_odds}d', *terms])})))"


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _estimate_accuracy(
    class_counts: Mapping[Votes, float], rule: int, label: int, prior: float
) -> float:
    n_correct = sum(n for votes, n in class_counts.items() if votes[rule] == label)
    n_incorrect = sum(n for votes, n in class_counts.items() if votes[rule] == -label)
    return _smoothed_rate(n_correct, n_correct + n_incorrect, prior)


def _run_em_step(model: LabelModel, pattern_counts: Mapping[Votes, int]) -> LabelModel:
    weights = model.vote_weights()
    rules = range(len(model.accuracy_on_good))
    good_counts, bad_counts = {}, {}
    for votes, n in pattern_counts.items():
        log_odds = model.prior_log_odds + sum(map(dict.get, weights, votes))
        good_counts[votes] = n * (1 + math.tanh(log_odds / 2)) / 2
        bad_counts[votes] = n - good_counts[votes]
    return LabelModel(
        _smoothed_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), _PRIOR_GOOD_SHARE
        ),
        tuple(
            _estimate_accuracy(good_counts, rule, GOOD, _PRIOR_ACCURACY_ON_GOOD)
            for rule in rules
        ),
        tuple(
            _estimate_accuracy(bad_counts, rule, BAD, _PRIOR_ACCURACY_ON_BAD)
            for rule in rules
        ),
    )


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def fit_label_model(pattern_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit the model by expectation-maximization, given the document count per vote pattern."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (_PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    for _ in range(_MAX_STEPS):
        model, previous_model = _run_em_step(model, pattern_counts), model
        if (
            math.dist(_flatten_parameters(model), _flatten_parameters(previous_model))
            < _TOLERANCE
        ):
            break
    return model
