"""Test reading and validating layout files in each supported format."""

import csv
import json
import zipfile

import pytest

from claimdock.layout import CLAIM_RECORD_LENGTH, DETAIL, SHEETS, LayoutError
from claimdock.sources.layout_files import read_layout
from tests.made_up import LAYOUT, LAYOUT_ROWS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def write_json(path, rows):
    path.write_text("\n".join(map(json.dumps, rows)))


def write_csv(path, rows):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)


def write_xlsx(path, rows):
    """Write a workbook with shared and inline strings, numbers, a blank row and a Notes sheet."""
    headers = ["Size", "Field_Name", "Field_Length", "Conversion"]
    shared_strings = []

    def render_cell(cell_ref, value):
        if value.isdigit():
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if cell_ref.startswith("D"):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{value[:2]}</t></r><r><t>{value[2:]}</t></r></si>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_names = [*SHEETS, "Notes"]
    with zipfile.ZipFile(path, "w") as workbook:
        for name in sheet_names:
            fields = (
                [row[h.lower()] for h in headers]
                for row in rows
                if row["sheet"] == name
            )
            lines = (
                "".join(map(render_cell, (f"{letter}{n}" for letter in "BCDF"), line))
                for n, line in enumerate([headers, [], *fields], start=1)
            )
            data = "".join(f"<row>{line}</row>" for line in lines)
            sheet = (
                f"<worksheet {_MAIN_XMLNS}><sheetData>{data}</sheetData></worksheet>"
            )
            workbook.writestr(f"xl/worksheets/{name}.xml", sheet)
        sheets = "".join(
            f'<sheet name="{name}" sheetId="1" r:id="to{name}"/>'
            for name in sheet_names
        )
        relationships = "".join(
            f'<Relationship Id="to{n}" Target="worksheets/{n}.xml"/>'
            for n in sheet_names
        )
        workbook.writestr(
            "xl/workbook.xml",
            f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}>{sheets}</workbook>",
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        workbook.writestr(
            "xl/sharedStrings.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        )


@pytest.mark.parametrize(
    ("suffix", "write"),
    [("json", write_json), ("csv", write_csv), ("xlsx", write_xlsx)],
)
def test_reads_same_layout_from_every_format(spark, tmp_path, suffix, write):
    path = tmp_path / f"layout.{suffix}"
    write(path, LAYOUT_ROWS)
    assert read_layout(spark, str(path), CLAIM_RECORD_LENGTH) == LAYOUT


def test_reports_all_validation_errors_together(spark, tmp_path):
    overrides = {
        ("Header", 3): {"field_name": "?"},
        ("Header", 4): {"field_length": "10s", "conversion": None},
        ("Header", 5): {"field_name": "Load Date"},
        ("Details", 4): {"field_length": "1", "field_name": "reject code 1"},
        ("Details", 5): {"size": "4,x"},
    }
    rows = [row | overrides.get((row["sheet"], row["ord"]), {}) for row in LAYOUT_ROWS]
    write_json(
        tmp_path / "layout.json", [row for row in rows if row["sheet"] != "Trailer"]
    )
    with pytest.raises(LayoutError) as exc_info:
        read_layout(spark, str(tmp_path / "layout.json"), CLAIM_RECORD_LENGTH)
    assert set(str(exc_info.value).removeprefix("invalid layout: ").split("; ")) == {
        "Header field 3: bad_name",
        "Header field 4: no_conversion",
        "Header: length_mismatch",
        "load_date is a loader's column",
        "Details field 4: bad_width",
        "Details field 4: name_clash",
        "Details field 29: name_clash",
        "Details field 5: bad_size",
        "Trailer: missing_sheet",
    }


def test_rejects_unsupported_format(spark):
    with pytest.raises(LayoutError, match="is not an"):
        read_layout(spark, "layout.doc", CLAIM_RECORD_LENGTH)


def test_table_schema_must_match_layout():
    columns = [
        (field.name.title(), field.target_type) for field in LAYOUT.fields_of(DETAIL)
    ]
    columns += zip(DETAIL.audit_columns, ("string", "string", "timestamp"), strict=True)
    LAYOUT.check_fits(DETAIL, [("record_id", "bigint"), *columns])
    with pytest.raises(LayoutError, match="record_code"):
        LAYOUT.check_fits(DETAIL, [("record_code", "string"), *columns[1:]])
