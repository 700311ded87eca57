"""Infer field types from their widths and values to draft the schema of a new layout."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimdock.layout import FIELD_TYPES
from claimdock.operators.grouping import aggregate

_MAX_DEPTH = 7
_MIN_FIELDS_PER_LEAF = 5

# Format predicates for non-blank values. Fields are profiled by the fraction matching each one.
_VALUE_FORMATS = {
    "number": r"field_text rlike r'\A[+-]?[0-9]+[{}]?\z'",
    "signed": r"field_text rlike r'\A[+-]|[0-9][{}A-R]\z'",
    "full": "length(field_text) = width",
    "zero_first": "startswith(field_text, '0')",
    "zeros_first": "startswith(field_text, '000')",
    "small": r"field_text rlike r'\A0*[0-9]{0,2}\z'",
    "zero": r"field_text rlike r'\A0+\z'",
    "ends_even": r"field_text rlike r'[1-9][0-9]*[05]\z'",
    "ends_uneven": r"field_text rlike r'[1-46-9]\z'",
    "date": r"field_text rlike r'\A(19|20)[0-9]{2}[01][0-9][0-3][0-9]\z'",
}
_RATIO_THRESHOLDS = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99)
_WIDTH_THRESHOLDS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 18)

# All features are binary, so Spark does not need to estimate split thresholds from a sample and
# training is deterministic regardless of partitioning.
_FEATURE_PREDICATES = (
    *(
        f"n_{name} > {threshold} * n_filled"
        for name in _VALUE_FORMATS
        for threshold in _RATIO_THRESHOLDS
    ),
    *(f"n_filled > {threshold} * n_values" for threshold in _RATIO_THRESHOLDS),
    *(f"width > {threshold}" for threshold in _WIDTH_THRESHOLDS),
)


def profile_fields(field_values: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `field_text` to one row per field, with `n_values` and features in `answers`."""
    counts = aggregate(
        field_values,
        [*keys, "width"],
        "count(*) as n_values",
        "count_if(field_text != '') as n_filled",
        *(
            f"count_if(field_text != '' and {predicate}) as n_{name}"
            for name, predicate in _VALUE_FORMATS.items()
        ),
    )
    features_expr = (
        f"cast(array({', '.join(_FEATURE_PREDICATES)}) as array<double>) as answers"
    )
    return counts.selectExpr(*keys, "n_values", features_expr)


def _with_features(profiles: DataFrame) -> DataFrame:
    binary_attrs = [
        {"idx": i, "name": predicate} for i, predicate in enumerate(_FEATURE_PREDICATES)
    ]
    metadata = {
        "ml_attr": {"attrs": {"binary": binary_attrs}, "num_attrs": len(binary_attrs)}
    }
    features = array_to_vector(col("answers")).alias("features", metadata=metadata)
    return profiles.select("*", features)


def train(profiles: DataFrame) -> DecisionTreeClassificationModel:
    """Train on field profiles labelled with `true_type`, using a blank string field as the prior."""
    labelled_profiles = profiles.selectExpr(
        "answers", f"double(array_position(array{FIELD_TYPES}, true_type) - 1) as label"
    )
    prior = profiles.sparkSession.sql(
        f"select array_repeat(0d, {len(_FEATURE_PREDICATES)}), double({FIELD_TYPES.index('string')})"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(FIELD_TYPES)}}
    tree = DecisionTreeClassifier(
        maxDepth=_MAX_DEPTH, minInstancesPerNode=_MIN_FIELDS_PER_LEAF, maxBins=2, seed=0
    )
    # Add the prior twice: Spark requires at least as many examples as a feature has categories.
    examples = labelled_profiles.union(prior).union(prior)
    return tree.fit(_with_features(examples).withMetadata("label", label_metadata))


def predict(model: DecisionTreeClassificationModel, profiles: DataFrame) -> DataFrame:
    """Return the field profiles with `predicted_type` in place of `answers`."""
    return model.transform(_with_features(profiles)).selectExpr(
        *profiles.drop("answers").columns,
        f"array{FIELD_TYPES}[int(prediction)] as predicted_type",
    )
