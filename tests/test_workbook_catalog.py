"""Test building the layout catalogue from a folder of workbooks, including invalid ones."""

import zipfile

import pyarrow.parquet as pq

from claimdock.layout import SHEETS
from claimdock.plans.folders import workbook_catalog
from claimdock.plans.inputs import read_valid_layouts
from tests import made_up
from tests.compare import assert_rows_equal


def texts(*values):
    return "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)


IRREGULAR_SHEET_XML = f"""<worksheet><sheetData>
<row>{texts("A caption above the titles")}</row>
<row r="3">{texts("SIZE ", "Remark", "Field_Name", "Field_Length")}</row>
<row><c><v>18.0</v></c>{texts("", " Zoë_x000D_&#10;_x005F_x0041_ ", "007")}</row>
<row r="6"><c r="A6"><v>7.2999999999999998</v></c>
  <c r="C6" t="inlineStr"><is><r><t>名</t></r><r><t>前</t></r><rPh><t>なまえ</t></rPh></is></c>
  <c t="str"><f>A1</f><v>3s</v></c></row>
<row r="8"><c r="A8" s="1"/></row>
</sheetData></worksheet>"""


def make_valid_sheet_xml(sheet_name):
    headers = ["field_name", "field_length", "conversion", "size"]
    field_rows = (
        map(row.get, headers)
        for row in made_up.LAYOUT_ROWS
        if row["sheet"] == sheet_name
    )
    rows_xml = "".join(
        f"<row>{texts(*cells)}</row>" for cells in [headers, *field_rows]
    )
    return f"<worksheet><sheetData>{rows_xml}</sheetData></worksheet>"


def write_workbook(path, sheets):
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{n}"/>' for n, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="{n}" Target="/xl/{n}.xml"/>' for n in range(len(sheets))
    )
    with zipfile.ZipFile(path, "w") as workbook:
        workbook.writestr(
            "xl/workbook.xml", f'<book xmlns:r="r"><sheets>{sheets_xml}</sheets></book>'
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for n, content in enumerate(sheets.values()):
            workbook.writestr(f"xl/{n}.xml", content)


def test_reads_cells_as_strings_and_reports_all_problems(spark, tmp_path):
    (tmp_path / "books").mkdir()
    write_workbook(
        tmp_path / "books" / "_good [1].xlsx",
        {name: make_valid_sheet_xml(name) for name in SHEETS},
    )
    # The corrupt sheet and workbook are synthetic test data.
    write_workbook(
        tmp_path / "odd.xlsx",
        {"trailer": IRREGULAR_SHEET_XML, "Details": "<", "Header": IRREGULAR_SHEET_XML},
    )
    (tmp_path / "cut.xlsx").write_bytes(b"PK")
    workbook_paths = ["books/_good [1].xlsx", "odd.xlsx", "cut.xlsx", "lost.xlsx"]
    configs = [
        {
            "layout_id": n,
            "mapper_file": path,
            "record_length": made_up.LAYOUT.record_length,
        }
        for n, path in enumerate(workbook_paths)
    ]
    data_dir = made_up.write_tables(tmp_path, {"layout_configs": configs})
    out_dir = tmp_path / "out"

    fields_df = workbook_catalog(spark, str(data_dir), str(out_dir))

    assert_rows_equal(
        fields_df.filter("layout_id > 0"),
        [
            (1, "Header", 1, " Zoë\r\n_x0041_ ", "007", None, "18"),
            (1, "Header", 2, None, None, None, None),
            (1, "Header", 3, "名前", "3s", None, "7.3"),
        ],
    )
    problems = pq.read_table(out_dir / "workbook_problems.parquet")
    assert_rows_equal(
        problems.select(["mapper_file", "sheet", "problem"]),
        [
            ("odd.xlsx", "Header", "missing_title"),
            ("odd.xlsx", "Details", "unreadable_sheet"),
            ("odd.xlsx", "Trailer", "missing_sheet"),
            ("cut.xlsx", None, "unreadable_workbook"),
            ("lost.xlsx", None, "missing_workbook"),
        ],
    )
    valid_layouts_df = read_valid_layouts(spark, str(out_dir)).select("layout_id")
    assert_rows_equal(valid_layouts_df, [(0,)] * len(made_up.LAYOUT.fields))
