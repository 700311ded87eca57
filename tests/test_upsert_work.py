"""Test that an upsert selects the rows to retain without shuffling the wide table."""

import pytest

from claimdock.operators import joins
from claimdock.plans import maintenance
from tests.compare import assert_rows_equal
from tests.plans import capture_write_plans
from tests.test_physical_plans import shuffled_columns


def test_upsert_does_not_shuffle_typed_rows(cramped, odd_dir):
    plan = capture_write_plans(maintenance.claim_upsert, cramped, odd_dir)[
        "claim_details"
    ]
    assert "quantity_dispensed" in plan
    assert not any(
        "quantity_dispensed" in columns for columns in shuffled_columns(plan)
    )


@pytest.mark.parametrize("n_words", [0, 100])
def test_bitmap_semi_join_matches_standard_semi_join(spark, n_words):
    session = spark.newSession()
    session.conf.set("spark.claimdock.bitmapWords", n_words)
    matching_ids = [-(2**63) + 1, -65, -1, 0, 63, 63, 64, 2**63 - 1]

    def make_ids_df(ids):
        return session.sql(
            f"select explode(array(null, {', '.join(map(str, ids))})) as id"
        )

    df = make_ids_df([*matching_ids, -64, 1, 31, 62, 127, 2**40])
    assert_rows_equal(
        joins.bitmap_semi_join(df, make_ids_df([*matching_ids, 5]), "id"),
        [(n,) for n in matching_ids],
    )
