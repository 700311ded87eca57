"""Test jobs on synthetic layout, sender and claim histories against hand-computed results."""

from datetime import date

import pyarrow.compute as pc
import pytest

from claimdock.layout import DETAIL, HEADER, TRAILER
from tests import made_up
from tests.compare import assert_rows_equal
from tests.conftest import CachedJobRunner
from tests.made_up import day, detail, header, lines, make_stored_row

HEADER_TRAILER_LAYOUTS = {
    HEADER: "code:1:i sender:10 filler:9",
    TRAILER: "code:1:i sender:10 count:9:i",
}
LAYOUT_VERSIONS = {
    1: HEADER_TRAILER_LAYOUTS
    | {DETAIL: "code:1:i name:6 amount:5:3,2 spare*2:4 sender:10"},
    2: HEADER_TRAILER_LAYOUTS | {DETAIL: "code:1:i name:7 amount:5:i flag:7 sender:10"},
    3: {HEADER: HEADER_TRAILER_LAYOUTS[HEADER], DETAIL: "code:1:i name:6 sender:10"},
}

# (processor_number, run_date, processor_name)
HEADERS = [
    ("A", "20240101", "X"),
    ("A", "20240102", "X"),
    ("A", "20240102", "Y"),
    ("A", "20240110", "X"),
    ("A", "20240111", "X"),
    ("A", "20240230", "Z"),
    ("B", "20240103", "W"),
]

TRANSACTIONS = {
    1: {"check_date": "20240229"},
    2: {"transaction_id_cross_reference": 1, "check_date": "20230229"},
    3: {"transaction_id_cross_reference": 2, "check_date": ""},
    4: {"transaction_id_cross_reference": 99},
    5: {"transaction_id_cross_reference": 6},
    6: {"transaction_id_cross_reference": 5, "check_date": "19000101"},
    7: {"transaction_id_cross_reference": 4, "check_date": "18991231"}
    | {"reject_code_1": "70", "reject_code_2": "", "reject_code_3": "70"}
    | {"diagnosis_code_2": "J4", "diagnosis_code_qualifier_2": "02"},
}
STORED_FILES = {"a": [1, 2, 3, 4, 5], "b": [1, 2, 3, 4], "c": [5, 6], "d": [7]}
STORED_TRANSACTIONS = [
    (name, txn_id) for name, txn_ids in STORED_FILES.items() for txn_id in txn_ids
]

QUANTITIES = ["00001250", "00001250", "0000123}", "0000125J", "12X", ""]
LANDING_FILES = {
    "a": lines(header(), *(detail(1, text) for text in QUANTITIES)),
    "b": b"",
    "c": b"",
}
LEDGER_STATUSES = [
    ("a", "yes"),
    ("b", "no"),
    ("b", "YES "),
    ("d", "yes"),
    ("e", "failed"),
    ("f", None),
]

TABLES = made_up.make_landing_tables(LANDING_FILES) | {
    "claim_layout": made_up.LAYOUT_ROWS,
    "file_ledger": [
        {"ledger_id": n, "file_name": name, "is_processed": status}
        for n, (name, status) in enumerate(LEDGER_STATUSES)
    ],
    "archived_files": [{"file_name": name, "archived_at": day(3, 1)} for name in "ade"],
    "layout_configs": [
        {"layout_id": n, "feed_name": "feed", "version_no": n, "record_length": 20}
        for n in LAYOUT_VERSIONS
    ],
    "layout_fields": [
        {"layout_id": n} | row
        for n, sheets in LAYOUT_VERSIONS.items()
        for row in made_up.parse_layout(sheets, 20)[1]
    ],
    "claim_headers": [
        make_stored_row(HEADER, n, "a", day(3, 1))
        | {"processor_number": number, "run_date": run_date, "processor_name": name}
        for n, (number, run_date, name) in enumerate(HEADERS, start=1)
    ],
    "claim_details": [
        make_stored_row(
            DETAIL, n, name, day(3, 1), transaction_id=txn_id, **TRANSACTIONS[txn_id]
        )
        for n, (name, txn_id) in enumerate(STORED_TRANSACTIONS, start=1)
    ],
}


def make_january_date(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


# These jobs return one row per field; the expected results cover only the filtered rows.
RESULT_ROW_FILTERS = {
    "feed_schema_merge": pc.field("sheet") == "Details",
    "date_field_check": pc.field("field") == "check_date",
    "field_profile": pc.field("field").isin(["quantity_dispensed", "patient_id"]),
    "conversion_drift": pc.field("field").isin(
        ["quantity_dispensed", "transaction_id"]
    ),
}

EXPECTED = {
    "layout_validation": (
        "layout_id sheet ord problem",
        [
            (3, "Details", None, "length_mismatch"),
            (3, "Trailer", None, "missing_sheet"),
        ],
    ),
    "layout_version_diff": (
        "layout_id column_name change old_start new_start",
        [(2, "Name", "resized", 2, 2), (2, "Amount", "retyped", 8, 9)]
        + [(2, "Spare_1", "dropped", 13, None), (2, "Spare_2", "dropped", 17, None)]
        + [(2, "Flag", "added", None, 14)],
    ),
    "repeated_field_names": (
        "layout_id sheet clean_name n_fields n_spellings first_ord last_ord",
        [(1, "Details", "Spare", 2, 1, 4, 5)],
    ),
    "feed_schema_merge": (
        "column_name target_type max_width first_version last_version in_latest",
        [("Code", "bigint", 1, 1, 2, True), ("Name", "string", 7, 1, 2, True)]
        + [("Amount", "string", 5, 1, 2, True), ("Sender", "string", 10, 1, 2, True)]
        + [("Spare_1", "string", 4, 1, 1, False), ("Spare_2", "string", 4, 1, 1, False)]
        + [("Flag", "string", 7, 2, 2, True)],
    ),
    "processor_history": (
        "processor_number valid_from valid_to processor_name n_days",
        [
            ("A", make_january_date(1), make_january_date(2), "X", 1),
            ("A", make_january_date(2), make_january_date(10), "Y", 1),
        ]
        + [
            ("A", make_january_date(10), None, "X", 2),
            ("B", make_january_date(3), None, "W", 1),
        ],
    ),
    "delivery_gaps": (
        "processor_number last_day next_day gap_days",
        [
            ("A", make_january_date(2), make_january_date(10), 8),
            ("B", make_january_date(3), None, 8),
        ],
    ),
    "adjustment_chains": (
        "transaction_id ending root_id depth chain_size",
        [(1, "origin", 1, 0, 3), (2, "origin", 1, 1, 3), (3, "origin", 1, 2, 3)]
        + [(4, "missing", 4, 0, 2), (7, "missing", 4, 1, 2)]
        + [(5, "loop", None, None, None), (6, "loop", None, None, None)],
    ),
    "near_duplicate_files": (
        "file_a file_b n_a n_b similarity",
        [("a", "b", 5, 4, 0.8)],
    ),
    "resend_groups": (
        "source_file_name group_name n_files n_transactions",
        [("a", "a", 3, 6), ("b", "a", 3, 6), ("c", "a", 3, 6), ("d", "d", 1, 1)],
    ),
    "repeating_group_rows": (
        "record_id group_name slot code qualifier",
        [(12, "reject_code", 1, "70", None), (12, "reject_code", 3, "70", None)]
        + [(12, "diagnosis_code", 2, "J4", "02")],
    ),
    "date_field_check": (
        "n_blank n_valid n_invalid min_date max_date",
        [(6, 3, 3, date(1900, 1, 1), date(2024, 2, 29))],
    ),
    "field_profile": (
        "field n_records n_blank n_distinct n_digits min_length max_length",
        [
            ("quantity_dispensed", 6, 1, 4, 2, 3, 8),
            ("patient_id", 6, 6, 0, 0, None, None),
        ],
    ),
    "conversion_drift": (
        "field n_same n_differs n_plain_only n_signed_only n_neither n_sign_lost",
        [
            ("quantity_dispensed", 2, 1, 0, 1, 1, 1),
            ("transaction_id", 6, 0, 0, 0, 0, 0),
        ],
    ),
    "signed_corrections": (
        "rec_no field field_text",
        [(4, "quantity_dispensed", "0000123}"), (5, "quantity_dispensed", "0000125J")],
    ),
    "file_whereabouts": (
        "file_name n_registered n_done finding",
        [
            ("a", 1, 1, "in_both"),
            ("b", 2, 1, "done_not_archived"),
            ("c", 0, 0, "waiting"),
        ]
        + [
            ("d", 1, 1, "archived"),
            ("e", 1, 0, "archived_not_done"),
            ("f", 1, 0, "gone"),
        ],
    ),
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("histories"), TABLES)
    runner = CachedJobRunner(spark, data_dir, tmp_path_factory.mktemp("out"))
    runner.start(*EXPECTED)
    yield runner
    runner.pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(runs, name):
    columns, expected_rows = EXPECTED[name]
    result = runs.result(name).filter(RESULT_ROW_FILTERS.get(name, pc.scalar(True)))
    assert_rows_equal(result.select(columns.split()), expected_rows)
