"""Test that boundary inference scales task count, not task size, with the input."""

from claimdock.models.boundaries import propose_fields
from tests.compare import assert_rows_equal


def test_partition_count_scales_with_character_count(spark):
    session = spark.newSession()
    session.conf.set("spark.claimdock.taskChars", "100")
    session.conf.set("spark.claimdock.blockRows", "7")
    # Synthetic records containing a name and a date.
    records = session.range(60).selectExpr(
        "id % 2 as layout_id", "'detail' as kind", "'4ANN   20240105' as record"
    )
    proposed_fields = propose_fields(records).select(
        "layout_id", "start_pos", "width", "n_records"
    )
    assert proposed_fields.rdd.getNumPartitions() == 9
    assert_rows_equal(
        proposed_fields,
        [(i, *field, 30) for i in (0, 1) for field in ((1, 1), (2, 6), (8, 8))],
    )
