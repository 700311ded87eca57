"""Record format definitions: the three record kinds and the fields a layout defines for each."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

CLAIM_RECORD_LENGTH = 2300

# A header starts with its one-character record code, followed by the processor number.
PROCESSOR_NUMBER_WIDTH = 10
RECORD_PREFIX_WIDTH = 1 + PROCESSOR_NUMBER_WIDTH

_MAX_DECIMAL_DIGITS = 38


class LayoutError(ValueError):
    """Raised when a layout is invalid or does not match the target table's schema."""


class RecordKind(NamedTuple):
    """A record kind: its name, its leading code character and the layout sheet that defines it."""

    name: str
    code: str
    sheet: str

    @property
    def table(self) -> str:
        """Default name of the table that stores records of this kind."""
        return f"claim_{self.name}s"

    @property
    def audit_columns(self) -> tuple[str, str, str]:
        """Columns that identify a stored row's source file and load run."""
        return "source_file_name", f"{self.name}_part_file", "load_date"


HEADER = RecordKind("header", "0", "Header")
DETAIL = RecordKind("detail", "4", "Details")
TRAILER = RecordKind("trailer", "8", "Trailer")
RECORD_KINDS = (HEADER, DETAIL, TRAILER)
SHEETS = tuple(kind.sheet for kind in RECORD_KINDS)
UNKNOWN = "unknown"
FIELD_TYPES = ("string", "bigint", "float")

# A stored row's ID, its source file and its position in that file.
LINEAGE_COLUMNS = ("record_id", "file_id", "rec_no")

# Partition column of the warehouse tables.
COMMIT_NO = "commit_no"

# Claim table columns that are added by the loader rather than defined by the layout.
LOADER_COLUMNS = frozenset(
    {*LINEAGE_COLUMNS, COMMIT_NO}.union(*(kind.audit_columns for kind in RECORD_KINDS))
)


class Field(NamedTuple):
    """A field of a compiled layout; `start_pos` is a 1-based character position."""

    sheet: str
    ord: int
    name: str
    start_pos: int
    width: int
    target_type: str
    whole_digits: int | None = None
    fraction_digits: int | None = None

    @property
    def is_number(self) -> bool:
        return self.target_type != "string"


@dataclass(frozen=True)
class Layout:
    """A validated layout, used to build the column expressions for a load.

    With `signed_numbers`, numbers are parsed as zoned decimals and amounts are stored exactly.
    """

    record_length: int
    fields: tuple[Field, ...]
    signed_numbers: bool = False

    def __post_init__(self) -> None:
        for field in self.fields:
            self.column_type(field)

    def column_type(self, field: Field) -> str:
        if field.target_type != "float" or not self.signed_numbers:
            return field.target_type
        precision = max(field.width, field.fraction_digits, 1)
        if precision > _MAX_DECIMAL_DIGITS:
            raise LayoutError(f"{field.name} has too many digits to be stored exactly")
        return f"decimal({precision},{field.fraction_digits})"

    def fields_of(self, kind: RecordKind) -> list[Field]:
        return [field for field in self.fields if field.sheet == kind.sheet]

    def numbers_of(self, kind: RecordKind) -> list[Field]:
        return [field for field in self.fields_of(kind) if field.is_number]

    def field(self, kind: RecordKind, name: str) -> Field:
        for field in self.fields_of(kind):
            if field.name == name:
                return field
        raise LayoutError(f"sheet {kind.sheet} has no field {name}")

    def as_stored(
        self, table_schemas: Mapping[RecordKind, list[tuple[str, str]]]
    ) -> Layout:
        """Return a copy with `signed_numbers` inferred from the schemas, which it must match."""
        data_types = (
            data_type for columns in table_schemas.values() for _, data_type in columns
        )
        layout = replace(
            self,
            signed_numbers=any(
                type_name.startswith("decimal") for type_name in data_types
            ),
        )
        for kind, columns in table_schemas.items():
            layout.check_fits(kind, columns)
        return layout

    def check_fits(
        self, kind: RecordKind, table_columns: list[tuple[str, str]]
    ) -> None:
        """Validate a table's `(name, type)` columns against the layout fields and audit columns."""
        if missing := set(kind.audit_columns) - {
            name.lower() for name, _ in table_columns
        }:
            raise LayoutError(
                f"the {kind.name} table lacks the audit columns {sorted(missing)}"
            )
        expected = {
            (field.name, self.column_type(field)) for field in self.fields_of(kind)
        }
        actual = {
            (name.lower(), data_type)
            for name, data_type in table_columns
            if name.lower() not in LOADER_COLUMNS
        }
        if expected != actual:
            raise LayoutError(
                f"sheet {kind.sheet} does not fit the {kind.name} table: "
                f"only in the layout {sorted(expected - actual)}, "
                f"only in the table {sorted(actual - expected)}"
            )
