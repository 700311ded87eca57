"""Parse layout workbooks (.xlsx) in Spark tasks, so a whole catalogue can be read in parallel."""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from decimal import Decimal
from urllib.parse import urlsplit
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, pandas_udf

from claimdock.layout import SHEETS
from claimdock.scratch import stage
from claimdock.sources import file_tasks
from claimdock.sources.tables import LAYOUT_SCHEMA

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Expected worksheet column headers, matched case-insensitively and in any order.
_COLUMN_HEADERS = ("field_name", "field_length", "conversion", "size")

_FIELDS_TYPE = f"array<struct<{LAYOUT_SCHEMA}>>"
_PROBLEMS_TYPE = "array<struct<sheet string, problem string, detail string>>"

# Maximum number of rows per worksheet in the XLSX format.
_MAX_ROWS = 1_048_576

# XLSX escape sequence for characters that XML cannot preserve, such as a carriage return.
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Exceptions caused by a corrupt archive, malformed XML or an invalid cell.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _unescape(text: str) -> str:
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic hints."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(_unescape(run.text or "") for run in runs)


def _format_number(raw_value: str) -> str:
    """Format a number as it was entered: '18' for '18.0', and '7.3' for '7.2999999999999998'."""
    value = float(raw_value)
    return str(int(Decimal(raw_value))) if value.is_integer() else repr(value)


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (28 for 'AB7'), or 0 if it is empty."""
    letters = reversed(cell_ref.rstrip("0123456789").upper())
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power for power, letter in enumerate(letters)
    )


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = list(self._part("_rels/workbook.xml.rels"))
        targets = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}
        self.sheets = {
            sheet.get("name"): targets.get(rel_id, "")
            for sheet in self._part("workbook.xml").iterfind(".//{*}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        }
        names = (
            n for n in self._archive.namelist() if n.lower() == "xl/sharedstrings.xml"
        )
        items = (
            item for name in names for item in self._part(f"/{name}").iterfind("{*}si")
        )
        self._shared = [_extract_text(item) for item in items]

    def rows(self, sheet: str) -> dict[int, dict[int, str]]:
        """Return the non-empty cell values, keyed by row and column number.

        A row or cell without an explicit reference follows the previous one.
        """
        rows, row_no = {}, 0
        for row in self._part(self.sheets[sheet]).iterfind("{*}sheetData/{*}row"):
            row_no, column = int(row.get("r", row_no + 1)), 0
            if not 0 < row_no <= _MAX_ROWS:
                raise ValueError(f"a worksheet has no row {row_no}")
            for cell in row.iterfind("{*}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                if value := self._value(cell):
                    rows.setdefault(row_no, {})[column] = value
        return rows

    def _part(self, target: str) -> ElementTree.Element:
        name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        return ElementTree.fromstring(self._archive.read(name))

    def _value(self, cell: ElementTree.Element) -> str:
        raw_value = cell.findtext("{*}v")
        if not raw_value:
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        match cell.get("t", "n"):
            case "s":
                return self._shared[int(raw_value)]
            case "n":
                return _format_number(raw_value)
            case "b":
                return "TRUE" if raw_value == "1" else "FALSE"
        return _unescape(raw_value)


def _extract_data_rows(rows: dict[int, dict[int, str]]) -> tuple[list[dict], list[str]]:
    """Return the rows below the header through the last non-empty one, and any missing headers."""
    for header_row in sorted(rows):
        columns = {
            text.strip().lower(): column for column, text in rows[header_row].items()
        }
        if matched_columns := {
            columns[header] for header in _COLUMN_HEADERS if header in columns
        }:
            break
    else:
        return [], list(_COLUMN_HEADERS)
    last_row = max(
        row_no for row_no, cells in rows.items() if matched_columns & cells.keys()
    )
    fields = [
        {
            header: rows.get(row_no, {}).get(columns.get(header))
            for header in _COLUMN_HEADERS
        }
        for row_no in range(header_row + 1, last_row + 1)
    ]
    return fields, [header for header in _COLUMN_HEADERS if header not in columns]


def _number_rows(sheet: str, rows: list[dict]) -> list[dict]:
    return [
        {"sheet": sheet, "ord": ordinal, **row}
        for ordinal, row in enumerate(rows, start=1)
    ]


def _read_nonempty_rows(content: bytes) -> list[dict]:
    workbook, fields = _Workbook(content), []
    for sheet in filter(workbook.sheets.__contains__, SHEETS):
        rows, _ = _extract_data_rows(workbook.rows(sheet))
        fields += _number_rows(sheet, [row for row in rows if any(row.values())])
    return fields


def _inspect_workbook(location: str) -> dict[str, list]:
    """Return the `fields` that could be parsed from a workbook and any `problems` encountered."""
    try:
        workbook = _Workbook(file_tasks.read_file_bytes(location))
    except FileNotFoundError:
        return {"fields": [], "problems": [(None, "missing_workbook", None)]}
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return {"fields": [], "problems": [(None, "unreadable_workbook", str(error))]}
    fields, problems = [], []
    for sheet in SHEETS:
        if sheet not in workbook.sheets:
            problems.append((sheet, "missing_sheet", None))
            continue
        try:
            rows, missing_headers = _extract_data_rows(workbook.rows(sheet))
        except _CORRUPT_WORKBOOK_ERRORS as error:
            problems.append((sheet, "unreadable_sheet", str(error)))
            continue
        fields += _number_rows(sheet, rows)
        problems += [(sheet, "missing_title", header) for header in missing_headers]
    return {"fields": fields, "problems": problems}


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty layout rows of the workbooks at `path`, each with its `mapper_file`."""

    @pandas_udf(_FIELDS_TYPE)
    def parse_layout_rows(contents: pd.Series) -> pd.Series:
        return contents.map(_read_nonempty_rows)

    workbooks = spark.read.format("binaryFile").load(path)
    return workbooks.select(
        col("path").alias("mapper_file"), inline(parse_layout_rows("content"))
    )


def read_catalogue(configs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read each layout's workbook, and return the field rows and any read errors.

    A relative `mapper_file` is resolved against `folder`. Cells are returned as unmodified text.
    Empty rows between non-empty ones are preserved, so `ord` maps back to the worksheet row.
    """

    def inspect_mapper_file(config: dict) -> dict[str, list]:
        path = config["mapper_file"]
        return _inspect_workbook(
            path if urlsplit(path).scheme else posixpath.join(folder, path)
        )

    n_tasks = configs.sparkSession.sparkContext.defaultParallelism
    mapper_files = configs.select("layout_id", "mapper_file").repartition(
        n_tasks, "layout_id"
    )
    result_type = f"struct<fields {_FIELDS_TYPE}, problems {_PROBLEMS_TYPE}>"
    workbooks = stage(
        file_tasks.with_task_result(
            mapper_files, "book", result_type, inspect_mapper_file
        )
    )
    return (
        workbooks.selectExpr("layout_id", "inline(book.fields)"),
        workbooks.selectExpr("layout_id", "mapper_file", "inline(book.problems)"),
    )
