"""Generate surrogate keys that increase in file order and never collide with existing ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimdock.functions.labels import case_by_kind
from claimdock.layout import RecordKind
from claimdock.operators.ordering import total_before


def reserve_ids(files: DataFrame, record_length: int, last_id: int) -> DataFrame:
    """Reserve an id range after `last_id` for each scanned file, large enough for all its records.

    A record's id is its file's `id_base` plus its `rec_no`. This leaves gaps, as a database
    identity column can, but avoids shuffling the records.
    """
    max_records = f"(size_bytes + {record_length - 1}) div {record_length}"
    return total_before(files, [], ["file_id"], max_records).selectExpr(
        "* except (total_before)",
        f"{last_id} + total_before as id_base",
        f"id_base + {max_records} as last_id",
    )


def assign_consecutive_ids(
    records: DataFrame, last_ids: Mapping[RecordKind, int]
) -> DataFrame:
    """Add a gapless `record_id`, continuing from the last id of each record kind."""
    return total_before(records, ["kind"], ["file_id", "rec_no"]).selectExpr(
        "* except (total_before)",
        f"{case_by_kind(lambda kind: f'{last_ids[kind]}L')} + total_before + 1 as record_id",
    )
