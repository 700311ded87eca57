"""Estimate each processor's expected detail record count per load and flag anomalies.

Medians prevent the outliers being detected from skewing the baseline. Estimates for processors with
little history are shrunk towards the overall median on a log scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join

ANOMALY_FACTOR = 4

# Pseudo-count, in loads, given to the overall median in each processor's estimate.
_PRIOR_LOADS = 0.25


def train(loads: DataFrame) -> DataFrame:
    """Return a model table with one row per processor and an `is_overall` fallback for unseen ones.

    Spark's exact median stores a count per distinct value, which is cheap here because load sizes
    have low cardinality.
    """
    n_loads, overall_median = loads.selectExpr(
        "count(*)", "coalesce(median(n_details), 1)"
    ).first()
    medians = aggregate(
        loads, ["processor_number"], "count(*) as n", "median(n_details) as own"
    )
    processor_baselines = medians.selectExpr(
        "false as is_overall",
        "processor_number",
        "n as n_loads",
        f"own * pow({overall_median}d / own, {_PRIOR_LOADS}d / (n + {_PRIOR_LOADS}d)) as expected",
    )
    return processor_baselines.union(
        loads.sparkSession.sql(f"select true, null, {n_loads}L, {overall_median}d")
    )


def predict(model: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the `expected` detail record count and the `unusual` anomaly flag to each load."""
    overall_median = model.filter("is_overall").first().expected
    join_key_expr = "struct(processor_number) as sender"
    processor_baselines = model.filter("not is_overall").selectExpr(
        join_key_expr, "expected"
    )
    keyed_loads = loads.selectExpr("*", join_key_expr)
    return (
        salted_join(
            keyed_loads,
            processor_baselines,
            ["sender"],
            "left",
            ["source_file_name", "load_date"],
        )
        .fillna({"expected": overall_median})
        .selectExpr(
            *loads.columns,
            "expected",
            f"""n_details not between expected / {ANOMALY_FACTOR} and expected * {ANOMALY_FACTOR}
                as unusual""",
        )
    )
