"""Test that estimates are exact on small edge-case data and within tolerance on a large sample."""

import bisect
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from claimdock.layout import LOADER_COLUMNS
from claimdock.plans.estimates import patient_summaries, patient_totals
from claimdock.sources.tables import read_table
from tests.compare import assert_rows_equal, to_dicts, to_tuples


@pytest.fixture(params=["on_odd", "on_large_sample"])
def runs(request):
    runs = request.getfixturevalue(request.param)
    runs.start(
        "approx_column_cardinality",
        "approx_distinct_patients",
        "approx_amount_quantiles",
    )
    return runs


def read_details(runs, columns=None):
    return pq.read_table(runs.data_dir / "claim_details.parquet", columns=columns)


def test_column_cardinalities(runs):
    details = read_details(runs)
    estimates = to_tuples(runs.result("approx_column_cardinality"))
    assert sorted(row[0] for row in estimates) == sorted(
        set(details.column_names) - LOADER_COLUMNS
    )
    for field, n_filled, n_distinct in estimates:
        values = [
            value for value in details[field].to_pylist() if value not in (None, "")
        ]
        assert n_filled == len(values)
        distinct = {value if value == value else "nan" for value in values}
        assert n_distinct == pytest.approx(len(distinct), rel=0.03)


def test_distinct_patients(runs):
    patients_by_group = defaultdict(list)
    details = read_details(runs, ["processor_number", "load_date", "patient_id"])
    for processor, load_date, patient_id in to_tuples(details):
        month = load_date and load_date.date().replace(day=1)
        for key in (
            ("month", processor, month),
            ("processor", processor, None),
            ("all", None, None),
        ):
            if patient_id:
                patients_by_group[key].append(patient_id)
    estimates = {
        row[:3]: row[3:] for row in to_tuples(runs.result("approx_distinct_patients"))
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in patients_by_group.items()
    }


def test_patient_summaries_merge_across_incremental_loads(spark, on_odd):
    details = read_table(spark, on_odd.data_dir, "claim_details")
    initial = patient_summaries(details.filter("record_id < 100"))
    combined = initial.union(patient_summaries(details.filter("record_id >= 100")))
    assert_rows_equal(
        patient_totals(combined), to_tuples(on_odd.result("approx_distinct_patients"))
    )


def test_amount_quantiles(runs):
    details = read_details(runs)
    estimates = to_dicts(runs.result("approx_amount_quantiles"))
    float_columns = [field.name for field in details.schema if field.type == "float"]
    assert sorted(row["field"] for row in estimates) == sorted(float_columns)
    for row in estimates:
        values = sorted(
            v for v in details[row["field"]].to_pylist() if v and math.isfinite(v)
        )
        if not values:
            assert list(row.values())[1:] == [0, None, None, None, None, None]
            continue
        assert row["n_values"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        for percentile in (50, 90, 99):
            lower_rank = bisect.bisect_left(values, row[f"p{percentile}"]) / len(values)
            upper_rank = bisect.bisect_right(values, row[f"p{percentile}"]) / len(
                values
            )
            assert lower_rank < upper_rank
            assert lower_rank - 0.002 <= percentile / 100 <= upper_rank + 0.002
