"""Test that resync recovers synthetic records from deliberately corrupted files."""

import pytest

from claimdock.plans.files import record_resync
from tests import made_up
from tests.compare import to_dicts
from tests.made_up import detail, header, trailer
from tests.work import rows_written

RECORDS = [
    header("FIRST", copyright_notice="(C)"),
    *(
        detail(4040 + i, transaction_status="P", pharmacy_name="NO 48")
        for i in range(5)
    ),
    trailer(5, "FIRST"),
    header("SECOND", copyright_notice="(C)"),
    detail(8, "0000123}", patient_last_name="Ñúñez"),
    detail(9, "NO NUMBR"),
    detail(10),
    trailer(3, "SECOND"),
]


def changed(replacements):
    return [replacements.get(i, record) for i, record in enumerate(RECORDS)]


FILES = {
    "gained a blank": made_up.lines(*changed({2: RECORDS[2] + " "})),
    "lost its padding": made_up.wrapped(80, *changed({6: RECORDS[6].rstrip()})),
    "marked": made_up.lines("\ufeff", *RECORDS, ending=""),
    "shifted and back": made_up.lines(
        *changed({1: RECORDS[1][:-3], 7: RECORDS[7] + "   "})
    ),
    # Detail records start with '40', so a one-character offset makes them all look like headers.
    "by one and back": made_up.lines(
        *changed({1: RECORDS[1][:-1], 4: RECORDS[4] + " "})
    ),
    "intact": made_up.lines(*RECORDS),
    "cut off": made_up.lines(*RECORDS[:3], RECORDS[3][:500]),
    "foreign record": made_up.lines(*changed({3: "X" * 2300})),
}


@pytest.fixture(scope="module")
def stretches(cramped, tmp_path_factory):
    tables = made_up.make_landing_tables(FILES, first_id=0) | {
        "claim_layout": made_up.LAYOUT_ROWS
    }
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("shifted"), tables)
    rows = to_dicts(record_resync(cramped, str(data_dir)).orderBy("first_char"))
    return {
        name: [row for row in rows if row["file_id"] == i]
        for i, name in enumerate(FILES)
    }


@pytest.mark.parametrize("name", list(FILES)[:5])
def test_recovers_all_records_from_misaligned_file(stretches, name):
    records = [row for row in stretches[name] if row["outcome"] != "remnant"]
    assert [row["record"] for row in records] == RECORDS
    assert [row["rec_no"] for row in records] == list(range(1, len(RECORDS) + 1))
    assert [row["processor_number"].strip() for row in records] == ["FIRST"] * 7 + [
        "SECOND"
    ] * 5
    assert [row["rec_no"] for row in records if row["outcome"] == "doubtful"] == [10]
    n_chars = len(FILES[name].decode().replace("\n", ""))
    assert sum(row["n_chars"] for row in stretches[name]) == n_chars


@pytest.mark.parametrize("name", list(FILES)[5:])
def test_returns_no_rows_for_aligned_file(stretches, name):
    assert stretches[name] == []


def test_intact_file_records_are_staged_only_once(spark, tmp_path):
    files = {"intact": made_up.lines(*RECORDS * 20), "shifted": FILES["gained a blank"]}
    tables = made_up.make_landing_tables(files) | {"claim_layout": made_up.LAYOUT_ROWS}
    data_dir = made_up.write_tables(tmp_path, tables)
    with rows_written(spark) as row_counts:
        rows = to_dicts(record_resync(spark, str(data_dir)))
    assert [row["file_id"] for row in rows] == [2] * (len(RECORDS) + 1)
    assert sum(count > 20 * len(RECORDS) for count in row_counts) == 1
