"""Test that wide records are parsed and stored without expensive per-field operations."""

from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimdock.layout import DETAIL
from claimdock.operators.fields import build_target_rows
from claimdock.scratch import stage
from claimdock.sinks.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_rows_equal


def typed(spark, details, signed=False, ascii_only=True):
    records_df = stage(spark.createDataFrame(pa.table({"record": details}))).selectExpr(
        "record",
        "'detail' as kind",
        "'a.txt' as file_name",
        "'0000000001' as header_number",
    )
    layout = replace(made_up.LAYOUT, signed_numbers=signed)
    return build_target_rows(
        records_df, layout, DETAIL, made_up.day(7, 1), [], ascii_only
    )


def get_field_expressions(df) -> list[str]:
    """Return the SQL expression for each layout field in the optimized plan's final projection."""
    columns = df._jdf.queryExecution().optimizedPlan().projectList()
    return [
        columns.apply(n).sql().lower()
        for n in range(len(made_up.LAYOUT.fields_of(DETAIL)))
    ]


def test_fields_are_sliced_from_shared_bytes_without_higher_order_functions(spark):
    for expression in get_field_expressions(typed(spark, [made_up.detail(1)])):
        assert "cast(_padded as binary)" in expression
        assert "lambda" not in expression


@pytest.mark.parametrize("ascii_only", [True, False])
def test_trims_only_leading_and_trailing_ascii_whitespace(spark, ascii_only):
    # These malformed names are synthetic test data.
    name_template = "A{}B\x00" if ascii_only else "É{}😀\xa0"
    whitespace = "\t\x0b\x0c\x1c\x1d\x1e\x1f "
    details = [
        made_up.detail(
            f"{char} 7{char}",
            pharmacy_name=f"{char} {name_template.format(char)} {char}",
        )
        for char in whitespace
    ]
    typed_df = typed(spark, details, ascii_only=ascii_only)
    actual_df = typed_df.select(
        "transaction_id", "pharmacy_name", "quantity_dispensed", "processor_number"
    )
    assert_rows_equal(
        actual_df,
        [(7, name_template.format(char), 12.5, "0000000001") for char in whitespace],
    )


def test_dictionary_encoding_is_disabled_only_for_wide_tables(spark, tmp_path):
    wide_df = spark.range(0, 50, 1, 1).selectExpr(
        *(f"string(id % 2) as c{n}" for n in range(120))
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.commit({"wide": wide_df, "narrow": wide_df.select("c0")})
    for table, has_dictionary in {"wide": False, "narrow": True}.items():
        (part_file,) = (tmp_path / f"{table}.parquet").glob("*/part-*")
        encodings = pq.read_metadata(part_file).row_group(0).column(0).encodings
        assert any("DICTIONARY" in encoding for encoding in encodings) == has_dictionary
    assert_rows_equal(warehouse.read("wide"), [(str(n % 2),) * 120 for n in range(50)])


def test_signed_numbers_in_valid_records_are_parsed_without_revalidation(spark):
    unscaled_values = {
        "123{": 1230,
        "123}": -1230,
        "12I": 129,
        "J": -1,
        "}": 0,
        "+5": 5,
        "-0000050": -50,
    }
    unscaled_values["9" * 8] = 10**8 - 1
    typed_df = typed(
        spark,
        [made_up.detail(text, text) for text in [*unscaled_values, ""]],
        signed=True,
    )
    expected = [
        (None, None),
        *((n, Decimal(n).scaleb(-2)) for n in unscaled_values.values()),
    ]
    assert_rows_equal(typed_df.select("transaction_id", "quantity_dispensed"), expected)
    for expression in get_field_expressions(typed_df):
        assert "_padded" in expression
        assert "rlike" not in expression
