"""Test the SQL expression builders against Python reference implementations."""

import itertools
import random
import re
import unicodedata
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest

from claimdock.functions import dates, labels, numbers, text
from claimdock.layout import DETAIL, HEADER, TRAILER
from claimdock.operators.fields import build_target_rows
from claimdock.operators.flaws import validate_records, sound
from claimdock.operators.records import split_texts
from tests import by_hand, made_up
from tests.compare import assert_rows_equal, to_tuples


def evaluate_expressions(spark, values, *expressions):
    """Evaluate SQL expressions over a string column `x` containing the given values."""
    table = pa.table({"x": pa.array(values, pa.string())})
    return to_tuples(spark.createDataFrame(table).selectExpr(*expressions))


def generate_numeric_strings(width: int) -> list[str]:
    rng = random.Random(width)
    alphabets = ["0123456789", "0000019{}", "0019-+ {}", "019 .eED-\t\x1f_NaInf"]
    samples = {
        "".join(
            rng.choices(alphabet, k=rng.choice([width, width, rng.randint(0, width)]))
        )
        for alphabet in alphabets
        for _ in range(300)
    }
    return sorted(
        samples | {"-" + "1" * (width - 1), "9" * width, "-" + "0" * (width - 2) + "}"}
    )


PLAIN_SPECS = "2:i 8:i 19:i 8:6,2 4:4,0 3:1,2 5:0,5 4:6,2 7:3,4 22:20,2".split()
SIGNED_SPECS = "2:i 19:i 8:6,2 4:4,0 3:0,5 22:20,2".split()


@pytest.mark.parametrize(
    ("spec", "signed"),
    [
        *((spec, False) for spec in PLAIN_SPECS),
        *((spec, True) for spec in SIGNED_SPECS),
    ],
)
def test_numeric_parsing_and_validation_match_reference(spark, spec, signed):
    width = int(spec.split(":")[0])
    filler_spec = f"code:1 rest:{10 + width}"
    sheets = {
        HEADER: f"code:1 sender:10 x:{spec}",
        DETAIL: f"{filler_spec} sender:10",
        TRAILER: filler_spec,
    }
    layout = replace(made_up.parse_layout(sheets, 11 + width)[0], signed_numbers=signed)
    content = "".join(
        "0" * 11 + number.ljust(width) for number in generate_numeric_strings(width)
    )
    file_df = spark.createDataFrame(pa.table({"file_name": ["f"], "text": [content]}))
    validated_df = validate_records(split_texts(file_df, layout.record_length), layout)
    target_df = build_target_rows(
        sound(validated_df), layout, HEADER, made_up.day(7, 1), keep=["rec_no"]
    )
    expected = by_hand.reference_valid_rows(content.encode(), layout, "header")
    assert 0 < len(expected) < len(generate_numeric_strings(width))
    assert_rows_equal(
        target_df.select("rec_no", "x"), ((n, row["x"]) for n, row in expected.items())
    )


def test_decodes_signed_overpunch(spark):
    expected = {
        "0000123{": "12.3",
        "0000123}": "-12.3",
        "12C": "1.23",
        "12R": "-1.29",
        "J": "-0.01",
        "}": "0",
        "-000": "0",
        "+100": "1",
        "1000": "10",
        "1" * 45: "1" * 43 + ".11",
        "-12C": None,
        "1{2": None,
        "12S": None,
        "1.5": None,
    }
    actual = evaluate_expressions(
        spark,
        list(expected),
        "x",
        numbers.normalize_number(numbers.decode_signed_number("x", 2)),
    )
    assert dict(actual) == expected


def test_normalizes_numbers_to_canonical_form(spark):
    parts = itertools.product(
        ["", "+", "-"], ["", "0", "00", "10", "010"], ["", ".", ".0", ".050"]
    )
    values = [number for number in map("".join, parts) if re.search("[0-9]", number)]
    for value, canonical in evaluate_expressions(
        spark, values, "x", numbers.normalize_number("x")
    ):
        assert canonical == format(Decimal(value).normalize() + 0, "f")


def test_cleans_names_across_unicode_scripts(spark):
    def reference_clean_name(name):
        words = name.translate(dict.fromkeys(map(ord, r":()-?/\.$%"), " ")).split()
        return "_".join(word.capitalize() for word in words) or None

    unicode_3_2 = unicodedata.ucd_3_2_0
    assigned_chars = [
        c
        for c in map(chr, range(0x10500))
        if unicode_3_2.category(c) not in ("Cn", "Cs")
    ]
    test_chars = [
        c
        for c in assigned_chars
        if c.isascii() or c.isspace() or c.lower() != c.upper()
    ]
    names = [f"{c}A b{c}c" for c in test_chars] + [
        "",
        "(-)",
        "ΟΔΟΣ ΣΑΣ",
        "a_b A_B",
        "o'neil 1st",
    ]
    actual = dict(evaluate_expressions(spark, names, "x", text.clean_name("x")))
    assert {
        name: cleaned
        for name, cleaned in actual.items()
        if cleaned != reference_clean_name(name)
    } == {}


def test_trims_only_ascii_whitespace(spark):
    padded = [" \t\x1c a b\x0b \x1f", "\xa0a\x85", "\x00a\x1a", " \t "]
    actual = evaluate_expressions(spark, padded, text.trim_whitespace("x"))
    assert actual == [("a b",), ("\xa0a\x85",), ("\x00a\x1a",), ("",)]


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    value = "it's \\ `here`"
    row = spark.sql(f"select {text.literal(value)} as {text.quoted(value)}").first()
    assert row.asDict() == {value: value}


def test_parse_date_accepts_only_valid_yyyymmdd(spark):
    valid = {
        day: date.fromisoformat(day) for day in ("19000101", "20240229", "20991231")
    }
    invalid = [
        "19000229",
        "20241301",
        "20240100",
        "21000101",
        "20240101\n",
        " 2024011",
        "",
        None,
    ]
    actual = dict(
        evaluate_expressions(spark, [*valid, *invalid], "x", dates.parse_date("x"))
    )
    assert actual == valid | dict.fromkeys(invalid)


def test_dates_and_part_file_names_use_utc(spark):
    timestamp = datetime(
        1970, 1, 1, 1, 59, 59, 999_999, tzinfo=timezone(timedelta(hours=2))
    )
    file_name_expr = labels.part_file_name(DETAIL, "x", timestamp)
    actual = evaluate_expressions(
        spark,
        ["a.txt.txt", "b.TXT"],
        dates.to_utc_date(dates.timestamp_literal(timestamp)),
        file_name_expr,
    )
    assert actual == [
        (date(1969, 12, 31), "Detail_a1969_12_31_23591969_12_31_2359.txt"),
        (date(1969, 12, 31), "Detail_b.TXT.txt"),
    ]
    assert evaluate_expressions(spark, [""], dates.timestamp_literal(timestamp)) == [
        (timestamp.astimezone(UTC),)
    ]
