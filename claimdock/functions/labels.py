"""SQL expressions for derived labels: record kinds, part-file names and ledger statuses."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from claimdock.layout import RECORD_KINDS, PROCESSOR_NUMBER_WIDTH, UNKNOWN, RecordKind

# A ledger row with a null status counts as pending. Case and trailing spaces are ignored.
IS_PENDING = "(coalesce(lower(rtrim(is_processed)), 'no') = 'no')"
IS_DONE = "(lower(rtrim(is_processed)) <=> 'yes')"


def record_kind(record: str) -> str:
    """Classify a record as 'header', 'detail', 'trailer' or 'unknown' by its first character."""
    cases = (
        f"when startswith({record}, '{kind.code}') then '{kind.name}'"
        for kind in RECORD_KINDS
    )
    return f"case {' '.join(cases)} else '{UNKNOWN}' end"


def processor_number(record: str) -> str:
    """Extract the untrimmed processor number from a header or trailer record."""
    return f"substring({record}, 2, {PROCESSOR_NUMBER_WIDTH})"


def is_kind(kind: RecordKind) -> str:
    return f"kind = '{kind.name}'"


def case_by_kind(build_expr: Callable[[RecordKind], str]) -> str:
    """Build a CASE expression on the `kind` column; unknown kinds evaluate to null."""
    cases = " ".join(
        f"when '{kind.name}' then {build_expr(kind)}" for kind in RECORD_KINDS
    )
    return f"case kind {cases} end"


def part_file_name(kind: RecordKind, file_name: str, run_time: datetime) -> str:
    """Build the part-file name for a kind, file and run, e.g. 'Detail_a2024_07_01_0230.txt'."""
    timestamp = run_time.astimezone(UTC).strftime("%Y_%m_%d_%H%M")
    return f"concat('{kind.name.title()}_', replace({file_name}, '.txt', '{timestamp}'), '.txt')"
