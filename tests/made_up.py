"""Small edge-case tables for tests. All names, claims and corrupt bytes are synthetic."""

from __future__ import annotations

import functools
import math
import random
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimdock.layout import (
    CLAIM_RECORD_LENGTH,
    DETAIL,
    HEADER,
    RECORD_KINDS,
    TRAILER,
    Field,
    RecordKind,
    Layout,
)
from claimdock.sources.tables import SCHEMAS

# Field specs are name:width, plus :i for an integer or :d,f for a float; name*n repeats n times.
_SHEETS = {
    HEADER: """record_code:1:i processor_number:10 processor_name:20 processor_address:9
        processor_city:9 processor_state:2 processor_zip:5 processor_phone:4 receiver_id:4
        run_date:8 run_time:6 file_content_type:1 version_number:2
        filler:2209 copyright_notice:10""",
    DETAIL: """record_code:1:i transaction_id:20:i transaction_id_cross_reference:6:i
        transaction_status:1 quantity_intended_to_be_dispensed:4:4,0 quantity_dispensed:8:6,2
        date_of_service:8 date_prescription_written:8 direct_claim_payment_release_date:8
        claim_received_date:8 adjudication_date:8 invoice_date:8 cardholder_date_of_birth:8
        patient_date_of_birth:8 original_claim_received_date:8 check_date:8 patient_id:4
        cardholder_first_name:8 patient_last_name:8 pharmacy_name:8 product_service_id:4
        service_provider_id:4 prescriber_id:4 days_supply:3 specialty_claim_indicator:1
        formulary_flag:1 in_network_indicator:1 prior_authorization_indicator:1 reject_code*5:2
        claim_override_code*3:2 diagnosis_code_qualifier*5:2 diagnosis_code*5:2
        professional_service_code*9:2 reason_for_service_code*9:2 result_of_service_code*9:2
        filler:2043 processor_number:10""",
    TRAILER: """record_code:1:i processor_number:10 transaction_count:9:i not_available*4:7:5,2
        filler:2252""",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_layout(
    sheets: Mapping[RecordKind, str], record_length: int
) -> tuple[Layout, list[dict]]:
    """Parse field specs in the `_SHEETS` format into a compiled layout and its workbook rows."""
    fields, rows = [], []
    for kind, specs in sheets.items():
        start, ordinal = 1, 0
        for spec in specs.split():
            name, repeats, width, size = re.match(
                r"(\w+)\*?(\d*):(\d+):?(.*)", spec
            ).groups()
            target_type = {"": "string", "i": "bigint"}.get(size, "float")
            digits = list(map(int, size.split(","))) if target_type == "float" else []
            for suffix in (
                [f"_{i + 1}" for i in range(int(repeats))] if repeats else [""]
            ):
                ordinal += 1
                fields.append(
                    Field(
                        kind.sheet,
                        ordinal,
                        name + suffix,
                        start,
                        int(width),
                        target_type,
                        *digits,
                    )
                )
                rows.append(
                    {
                        "sheet": kind.sheet,
                        "ord": ordinal,
                        "field_name": name.replace("_", " ").upper(),
                        "field_length": f"{width}s",
                        "conversion": "Numeric" if size else "text",
                        "size": size if digits else width,
                    }
                )
                start += int(width)
    return (
        Layout(record_length, tuple(sorted(fields, key=lambda f: (f.sheet, f.ord)))),
        rows,
    )


LAYOUT, LAYOUT_ROWS = parse_layout(_SHEETS, CLAIM_RECORD_LENGTH)


def day(month: int, day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, month, day_of_month, hour, minute, tzinfo=UTC)


def record(kind: RecordKind, **values: object) -> str:
    values["record_code"] = kind.code
    padded = (
        str(values.get(f.name, "")).ljust(f.width) for f in LAYOUT.fields_of(kind)
    )
    return "".join(padded)[:CLAIM_RECORD_LENGTH]


def header(processor_number: str = "0000000001", **values: object) -> str:
    return record(
        HEADER, processor_number=processor_number, processor_name="ACME", **values
    )


def detail(
    transaction_id: int | str, quantity: str = "00001250", **values: object
) -> str:
    formatted_id = (
        f"{transaction_id:020}" if isinstance(transaction_id, int) else transaction_id
    )
    return record(
        DETAIL, transaction_id=formatted_id, quantity_dispensed=quantity, **values
    )


def trailer(
    count: int | str, processor_number: str = "0000000001", **values: object
) -> str:
    formatted_count = f"{count:09}" if isinstance(count, int) else count
    return record(
        TRAILER,
        processor_number=processor_number,
        transaction_count=formatted_count,
        **values,
    )


def lines(*records: str, ending: str = "\n") -> bytes:
    return "".join(text + ending for text in records).encode()


def wrapped(width: int, *records: str, ending: str = "\n") -> bytes:
    text = "".join(records)
    return lines(
        *(text[i : i + width] for i in range(0, len(text), width)), ending=ending
    )


_BASE_RECORDS = (
    header(),
    detail(1),
    detail(2, "0000123{"),
    trailer(2, not_available_1="1234"),
)
_PARSEABLE_NUMBERS = ("", "0000123}", "1234", "-0001250", "{ 30", "\t12\x1f")
_UNPARSEABLE_NUMBERS = ("00012C", "12 5", "1.5", "{")

EDGE_CASE_FILES = {
    "plain.txt": lines(*_BASE_RECORDS),
    "no breaks.TXT": lines(*_BASE_RECORDS, ending=""),
    "wrapped.txt.txt": wrapped(997, *_BASE_RECORDS, ending="\r\n"),
    "reordered": lines(*(_BASE_RECORDS[i] for i in (0, 2, 1, 3)), ending="\r"),
    "_empty.txt": b"",
    ".only breaks.txt": b"\n\r\n\r",
    "split number.txt": wrapped(
        2305, header("A"), header("0123456789"), detail(3), trailer(1)
    ),
    "short tail.txt": lines(header(), detail(4), detail(5)[:100], ending="\r\n")
    + b"\n",
    "short header.txt": lines(trailer(0), "07"),
    "undecodable.txt": lines(*_BASE_RECORDS)
    + b"caf\xe9\n"
    + lines(*_BASE_RECORDS)
    + b"\xed\xa0\x80\n",
    "tiny undecodable.txt": b"0\xc3\n",
    "orphan.txt": lines(
        "5" * 2300, trailer(0), *[" " * 2300] * 4, detail(6), *_BASE_RECORDS
    ),
    "no header.txt": lines(detail(7)),
    "accents é 100%.dat": lines(
        header("000000000é"),
        detail(8),
        header(processor_city="Zürich"),
        detail(9, patient_last_name="Ñúñez", pharmacy_name="\xa0😀😀"),
        detail(10, "０００1"),
        detail(11),
        trailer(3, filler="€"),
    ),
    "numbers.txt": lines(
        header(" 7\t"),
        *(
            detail(20 + i, text)
            for i, text in enumerate(_PARSEABLE_NUMBERS + _UNPARSEABLE_NUMBERS)
        ),
        *(
            detail(text)
            for text in ("9223372036854775807", "9223372036854775808", "+5", "", "1e3")
        ),
        *(
            detail(30, quantity_intended_to_be_dispensed=text)
            for text in ("0012", "-012", "12")
        ),
        trailer("12X", " 7\t"),
    ),
    "structure.txt": lines(
        *(
            header("A"),
            header("B"),
            *[detail(1, "00000100")] * 7,
            trailer(7, "B"),
            detail(41),
        ),
        *(
            trailer(1, "B"),
            header("C"),
            "\x1a" * 2300,
            detail(42, "X"),
            trailer(1, "D"),
        ),
        *(header("E"), trailer("", "E"), header("F"), detail(2**53 + 1)),
    ),
    "shifted.txt": lines(
        header(), detail(50), "", detail(51) + " ", detail(52), trailer(3)
    ),
    "marked.txt": "\ufeff".encode() + lines(*_BASE_RECORDS),
}
UNLISTED_FILE = lines(header(), detail(1, pharmacy_name="é"), detail(3))


def make_landing_tables(
    files: Mapping[str, bytes], first_id: int = 1
) -> dict[str, list[dict]]:
    """Build the file and line tables, with gaps in line numbers and IDs out of arrival order."""
    listing, physical_lines = [], []
    for file_id, (name, content) in enumerate(files.items(), start=first_id):
        modified_at = day(5, 1 + file_id * 7 % 5, 23, 30)
        listing.append(
            {"file_id": file_id, "file_name": name, "file_path": f"/in/{name}"}
            | {"modified_at": modified_at}
        )
        for index, line in enumerate(content.splitlines(keepends=True)):
            line_no = index + index // 3 - 1
            physical_lines.append(
                {"file_id": file_id, "line_no": line_no, "line_bytes": line}
            )
    return {"landing_files": listing, "file_lines": physical_lines}


def _make_ledger_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [
        *list(EDGE_CASE_FILES)[:13],
        "plain.txt",
        "orphan.txt",
        "gone.txt",
        "a.txt",
        "b.txt",
        None,
    ]
    dates = [
        None,
        day(2, 29, 23, 59),
        day(3, 1),
        day(5, 3, 23, 30),
        day(5, 9),
        day(5, 9, 20),
    ]
    ledger = []
    for ledger_id in range(3, 150, 3):
        name = rng.choice(names)
        ledger.append(
            {
                "ledger_id": ledger_id,
                "file_name": name,
                "file_path": name and f"/in/{name}",
                "is_processed": rng.choice(
                    [None, None, "no", "NO  ", " no", "Yes ", "failed"]
                ),
                "file_date": rng.choice(dates),
            }
        )
    failed_entry = {
        "file_name": "shifted.txt",
        "file_path": "/in/shifted.txt",
        "is_processed": "failed",
    }
    ledger += [
        failed_entry | {"ledger_id": n, "file_date": day(5, 10 - n)} for n in (1, 2)
    ]
    timestamps = [
        None,
        *(day(5, 9) + timedelta(seconds=s) for s in (-5, 0, 0.9, 2, 3600, 90_000)),
    ]
    updates = [
        {
            "update_id": update_id,
            "ledger_id": rng.choice(
                [6, rng.randrange(0, 170, 3), rng.randrange(0, 170, 3)]
            ),
            "status": rng.choice(["yes", "yes", "failed", "no", "YES"]),
            "event_ts": rng.choice(timestamps),
        }
        for update_id in range(150)
    ]
    archive = [
        {"file_name": name, "archived_at": day(3, 2)}
        for name in ("plain.txt", "orphan.txt", "a.txt", "stray.txt")
    ]
    updates += updates[::4]
    return {"file_ledger": ledger, "status_updates": updates, "archived_files": archive}


def make_stored_row(
    kind: RecordKind, record_id: int, name: str, load_date: datetime | None, **values
) -> dict:
    audit = dict(
        zip(kind.audit_columns, (name, f"part of {name}", load_date), strict=True)
    )
    return {"record_id": record_id, **values, **audit}


def _make_claim_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [
        "a.txt",
        "a.txt",
        "A.txt",
        "b.txt",
        "plain.txt",
        "orphan.txt",
        "_empty.txt",
        "é",
        "😀",
    ]
    load_dates = [None, day(1, 31, 23, 30), day(2, 29, 20), day(3, 1)]
    dates = [
        None,
        "",
        "20240229",
        "20230229",
        "20231201",
        "18991231",
        "2024011",
        "20240105",
    ]
    run_dates = [
        *dates,
        "20240101",
        "20240102",
        "20240109",
        "20240110",
        "２０240101",
        "20240101\n",
    ]
    choices = {
        "processor_number": ["1", "1", "1", "2", "", None],
        "processor_name": ["ACME", "ACME", "", None],
        "run_date": run_dates,
        "transaction_count": [None, 0, 1, 2, 3],
        "transaction_id": [None, 0, 1, 1, 1, 2**53 + 1, *range(2, 45)],
        "transaction_id_cross_reference": [
            None,
            None,
            0,
            0,
            999,
            5,
            5,
            *range(1, 45, 4),
        ],
        "transaction_status": ["P", "P", "A", "R", "X", "p", None],
        "quantity_dispensed": [None, 0.0, -0.0, 12.5, -0.125, 1e7, math.inf, math.nan],
        "patient_id": [None, "", "p1", "P1", "p2"],
        "product_service_id": [None, "", "d1", "d1", "d2"],
        "pharmacy_name": [
            "",
            "",
            "CORNER",
            "CORNER",
            None,
            "Café",
            "A\rB",
            "MUCH TOO LONG",
        ],
        **dict.fromkeys(["date_of_service", "check_date"], dates),
        **dict.fromkeys(["reject_code_2", "diagnosis_code_1"], [None, "", "70", " "]),
        "diagnosis_code_qualifier_1": [None, "", "01"],
    }
    tables = {}
    for kind, n_rows in zip(RECORD_KINDS, (60, 120, 40), strict=True):
        randomized_fields = [
            field.name for field in LAYOUT.fields_of(kind) if field.name in choices
        ]
        tables[kind.table] = [
            make_stored_row(kind, 2 * i, rng.choice(names), rng.choice(load_dates))
            | {name: rng.choice(choices[name]) for name in randomized_fields}
            for i in range(n_rows)
        ]
    details = tables[DETAIL.table]
    details += [row | {"record_id": row["record_id"] + 1} for row in details[::3]]
    near_duplicates = [
        {"quantity_dispensed": 0.0},
        {"quantity_dispensed": -0.0},
        {"patient_id": ""},
        {"prescriber_id": ""},
        {"patient_id": "x"},
        {"prescriber_id": "x"},
    ]
    ids_by_file = {
        "c1": range(100, 110),
        "c2": range(100, 110),
        "c3": range(100, 108),
        "c4": [109],
    }
    overlapping_rows = [
        (name, {"transaction_id": t}) for name, ids in ids_by_file.items() for t in ids
    ]
    for i, (name, values) in enumerate(
        [*overlapping_rows, *(("lone", v) for v in near_duplicates)]
    ):
        details.append(make_stored_row(DETAIL, 1000 + i, name, None, **values))
    tables[HEADER.table].append(make_stored_row(HEADER, 999, "c4", None))
    tables[TRAILER.table].append(
        make_stored_row(TRAILER, 5000, "c4", None, transaction_count=1)
    )
    return tables


def _make_feed_tables() -> dict[str, list[dict]]:
    envelope_specs = {
        HEADER: "code:1:i sender:10 filler:9",
        TRAILER: "code:1:i sender:10 count:9:i",
    }
    detail_specs = {
        1: "code:1:i name:6 amount:5:3,2 spare*2:4 sender:10",
        2: "code:1:i amount:5:4,1 name:7 spare*2:3 flag:1 sender:10",
        3: "code:1:i name:6 amount:5:3,2 spare*2:4 sender:9",
        4: "code:1:i name:7 amount:5:i spare:7 sender:10",
        **dict.fromkeys([5, 6, 7, 9], "code:1:i rest:19 sender:10"),
    }
    fields = [
        {"layout_id": layout_id} | row
        for layout_id, spec in detail_specs.items()
        for row in parse_layout(envelope_specs | {DETAIL: spec}, 20)[1]
        if (layout_id, row["sheet"]) != (6, "Trailer")
    ]
    edge_case_fields = [
        (None, None, None, None),
        ("(-)", "10", "decimal", "a,2"),
        (" REST\xa0", " 3s ", "number", "1,2"),
        ("Rest_1", "1234567s", "DECIMAL", " 1 , 2 "),
        ("é\x1fT.é", "0s", " numeric", "1,2,3"),
    ]
    columns = ("field_name", "field_length", "conversion", "size")
    for layout_id, sheet in ((5, "Details"), (1, "details"), (6, "trailer")):
        for ordinal, values in enumerate(edge_case_fields, start=50):
            cells = dict(zip(columns, values, strict=True))
            fields.append(
                {"layout_id": layout_id, "sheet": sheet, "ord": ordinal, **cells}
            )
    versions = [
        ("a", 1, 20),
        ("a", 3, 20),
        ("a", 4, 20),
        ("a", 9, 20),
        ("b", 1, 20),
        ("b", 2, 20),
    ]
    configs = [
        {
            "layout_id": i,
            "feed_name": feed,
            "version_no": version,
            "record_length": length,
        }
        | {"mapper_file": f"{i}.xlsx"}
        for i, (feed, version, length) in enumerate(
            [*versions, ("c", 1, None), ("d", 1, 5)], 1
        )
    ]
    claims = ["4Ann   0012{ab  c", "4Zoë   00100", "401234", "4Bob   12X"]
    records = ["0sender", *claims, "5", "8sender"]
    text = "".join(record.ljust(20) for record in records)
    texts = [
        text,
        wrapped(7, text, "4cut", ending="\r\n").decode(),
        text[20:],
        "",
        None,
    ]
    pairs = [(1, t) for t in texts] + [
        (layout_id, text) for layout_id in (2, 3, 4, 9, None)
    ]
    files = [
        {
            "feed_file_id": i,
            "layout_id": layout_id,
            "file_name": f"f{i}",
            "file_text": file_text,
        }
        for i, (layout_id, file_text) in enumerate(pairs)
    ]
    return {"layout_configs": configs, "layout_fields": fields, "feed_files": files}


@functools.cache
def odd_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    tables = (
        make_landing_tables(EDGE_CASE_FILES)
        | _make_ledger_tables(rng)
        | _make_claim_tables(rng)
        | _make_feed_tables()
    )
    tables["file_lines"] += make_landing_tables(
        {"unlisted": UNLISTED_FILE}, first_id=-5
    )["file_lines"]
    tables["claim_layout"] = list(LAYOUT_ROWS)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def to_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    if name in SCHEMAS:
        columns = [column.split() for column in SCHEMAS[name].split(", ")]
    else:
        kind = next(kind for kind in RECORD_KINDS if kind.table == name)
        fields = ((field.name, field.target_type) for field in LAYOUT.fields_of(kind))
        audit = zip(kind.audit_columns, ("string", "string", "timestamp"), strict=True)
        columns = [("record_id", "bigint"), *fields, *audit]
    schema = pa.schema((column, _ARROW_TYPES[type_]) for column, type_ in columns)
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> Path:
    """Append one Parquet part file to each of the given tables under `folder`."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_files = len(list(table_dir.iterdir()))
        pq.write_table(to_arrow(name, rows), table_dir / f"part-{n_files}.parquet")
    return folder
