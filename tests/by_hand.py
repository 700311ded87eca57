"""Plain Python reference implementation of the file format, used to verify Spark results."""

from __future__ import annotations

import re
from decimal import Decimal
from typing import NamedTuple

import numpy as np

from claimdock.layout import RECORD_KINDS, Field, Layout

_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
_KIND_BY_CODE = {kind.code: kind for kind in RECORD_KINDS}


class Record(NamedTuple):
    rec_no: int
    record: str
    kind: str
    header_rec_no: int | None
    header_number: str | None
    first_orphan: int | None


def reference_records(content: bytes, record_length: int) -> list[Record] | None:
    """Split a file into records linked to their headers, or return None if it is not UTF-8."""
    try:
        text = content.decode().replace("\r", "").replace("\n", "")
    except UnicodeDecodeError:
        return None
    rows, header, orphans = [], (None, None), []
    for rec_no, start in enumerate(range(0, len(text), record_length), start=1):
        record = text[start : start + record_length]
        kind = (
            _KIND_BY_CODE[record[0]].name if record[0] in _KIND_BY_CODE else "unknown"
        )
        if kind == "header":
            header = (rec_no, record[1:11])
        if kind == "detail" and header[0] is None:
            orphans.append(rec_no)
        rows.append((rec_no, record, kind, *header))
    return [Record(*row, min(orphans, default=None)) for row in rows]


def number_of(text: str, whole: int | None, fraction: int | None) -> int | float | None:
    """Parse a trimmed numeric field. Return None if empty and raise ValueError if invalid."""
    if not text:
        return None
    if whole is not None:
        text = f"{text[:whole]}.{text[-fraction:] if fraction else text}"
    cleaned = re.sub("[{}]", "", text).strip(_WHITESPACE)
    if not re.fullmatch("[-+.eE0-9]+", cleaned):
        raise ValueError(text)
    if whole is not None:
        with np.errstate(over="ignore"):
            return float(np.float32(float(cleaned)))
    if not -(2**63) <= int(cleaned) < 2**63:
        raise ValueError(text)
    return int(cleaned)


def zoned_number_of(
    text: str, whole: int | None, fraction: int | None
) -> int | Decimal | None:
    """Like `number_of`, but for a zoned decimal with an optional trailing overpunch sign."""
    if not text:
        return None
    for sign, overpunch_chars in (("+", "{ABCDEFGHI"), ("-", "}JKLMNOPQR")):
        if text[-1] in overpunch_chars:
            text = f"{sign}{text[:-1]}{overpunch_chars.index(text[-1])}"
    if not re.fullmatch("[-+]?[0-9]+", text):
        raise ValueError(text)
    return (
        number_of(text, None, None) if whole is None else Decimal(f"{text}e-{fraction}")
    )


def reference_value(
    field: Field, record: str, signed: bool
) -> str | int | float | Decimal | None:
    text = record[field.start_pos - 1 :][: field.width].strip(_WHITESPACE)
    parse = zoned_number_of if signed else number_of
    return (
        parse(text, field.whole_digits, field.fraction_digits)
        if field.is_number
        else text
    )


def reference_valid_rows(content: bytes, layout: Layout, kind: str) -> dict[int, dict]:
    """Return the field values a load should store for one record kind, keyed by `rec_no`."""
    rows = {}
    for rec in reference_records(content, layout.record_length) or []:
        if (
            rec.kind != kind
            or rec.first_orphan
            or len(rec.record) < layout.record_length
        ):
            continue
        text = rec.record + (rec.header_number if kind == "detail" else "")
        fields = layout.fields_of(_KIND_BY_CODE[text[0]])
        try:
            values = {
                f.name: reference_value(f, text, layout.signed_numbers) for f in fields
            }
        except ValueError:
            continue
        if text.isascii():
            rows[rec.rec_no] = values
    return rows
