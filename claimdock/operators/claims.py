"""Deduplication, upsert and change detection for stored claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimdock.functions import text
from claimdock.layout import DETAIL, Field, Layout
from claimdock.operators.fields import (
    by_type,
    columns_by_type,
    field_array,
    field_value,
    record_bytes,
    parse_field_values,
)
from claimdock.operators.grouping import aggregate, top_n_per_key, union_all
from claimdock.operators.joins import bitmap_semi_join, salted_join
from claimdock.scratch import stage

_NEWEST_FIRST = "load_date desc nulls last, record_id desc"
_CHANGE_TYPE = (
    "struct<field: string, old_text: string, new_text: string, "
    "old_number: double, new_number: double>"
)


def current_claims(details: DataFrame) -> DataFrame:
    """Return the latest row for each transaction, treating a null load date as the oldest."""
    keyed_details = details.filter("transaction_id is not null")
    return top_n_per_key(keyed_details, ["transaction_id"], _NEWEST_FIRST).drop("place")


def plan_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each transaction's `action`, surviving row id (`winner`) and final `record_id`.

    An incoming row supersedes all existing rows and inherits the id of the latest one. Incoming
    rows need `modified_at` and unused ids that increase in file order. Only the key and ordering
    columns are shuffled.
    """
    candidates = [
        existing.selectExpr("transaction_id", "struct(load_date, record_id) as old"),
        incoming.selectExpr("transaction_id", "struct(modified_at, record_id) as new"),
    ]
    latest_ids = aggregate(
        union_all(candidates).filter("transaction_id is not null"),
        ["transaction_id"],
        "max(old).record_id as old_id",
        "max(new).record_id as new_id",
    )
    return latest_ids.selectExpr(
        "transaction_id",
        "if(new_id is null, 'kept', if(old_id is null, 'inserted', 'updated')) as action",
        "coalesce(new_id, old_id) as winner",
        "coalesce(old_id, new_id) as record_id",
    )


def select_upsert_rows(
    existing: DataFrame, incoming: DataFrame, upsert_plan: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing and incoming rows selected by `plan_upsert`, with their final ids.

    Only incoming rows that inherit an existing id are joined to the plan. Pass them before parsing
    them into typed columns, which makes them several times larger in a shuffle.
    """

    def filter_by_action(df: DataFrame, action: str) -> DataFrame:
        selected_ids = upsert_plan.filter(f"action = '{action}'").selectExpr(
            "winner as record_id"
        )
        return bitmap_semi_join(df, selected_ids, "record_id")

    id_mapping = upsert_plan.filter("action = 'updated'").select("winner", "record_id")
    updates = filter_by_action(incoming, "updated").withColumnRenamed(
        "record_id", "winner"
    )
    updated = updates.join(id_mapping.hint("shuffle_hash"), "winner").drop("winner")
    return filter_by_action(existing, "kept"), filter_by_action(
        incoming, "inserted"
    ).unionByName(updated)


def _diff_fields(
    old_values: str, record: str, fields: Sequence[Field], signed: bool
) -> str:
    """Build SQL for an array of changes between stored values and a record, for one field type."""
    if fields[0].is_number:
        values = "string(null), string(null), double(pair.old), double(pair.new)"
    else:
        values = "pair.old, pair.new, double(null), double(null)"
    new_values = parse_field_values(record, fields, signed)
    if signed and fields[0].target_type == "float":
        scale = max(field.fraction_digits for field in fields)
        new_values = f"cast({new_values} as array<decimal(38, {scale})>)"
    pairs = f"""zip_with({old_values}, {new_values},
        (old, new) -> if(old <=> new, null, struct(old as old, new as new)))"""
    changes = f"""zip_with({pairs}, {field_array(fields)},
        (pair, f) -> if(pair is null, null, cast(struct(f.name, {values}) as {_CHANGE_TYPE})))"""
    return f"filter({changes}, change -> change is not null)"


def find_changed_fields(
    incoming: DataFrame, current: DataFrame, layout: Layout
) -> DataFrame:
    """Return one row per field that differs between a valid detail record and its current claim.

    Values are compared in their own type, since distinct large integers can be equal as doubles.
    """
    groups = by_type(layout.fields_of(DETAIL))
    current_values = current.selectExpr(
        "transaction_id",
        "record_id",
        *(
            f"{text.array_of(f.name for f in fields)} as {name}s"
            for name, fields in groups.items()
        ),
    )
    keyed_records = incoming.selectExpr(
        "file_id",
        "rec_no",
        f"{field_value(layout, DETAIL, 'transaction_id')} as transaction_id",
        f"{record_bytes(DETAIL)} as bytes",
    )
    joined = salted_join(
        stage(keyed_records),
        current_values,
        ["transaction_id"],
        "inner",
        spread_by=["file_id", "rec_no"],
        may_broadcast=False,
    )
    changes = ", ".join(
        _diff_fields(f"{name}s", "bytes", fields, layout.signed_numbers)
        for name, fields in groups.items()
    )
    return joined.selectExpr("*", f"inline(concat({changes}))").select(
        "file_id",
        "rec_no",
        "field",
        "transaction_id",
        "record_id",
        "old_text",
        "new_text",
        "old_number",
        "new_number",
    )


def _content_digest(df: DataFrame, *excluded_columns: str) -> str:
    """Build SQL for a 128-bit row hash. Spark's hash skips nulls, so null flags are hashed too."""
    flagged_arrays = (
        f"transform({text.array_of(names)}, value -> struct(value is null, value))"
        for names in columns_by_type(df.drop(*excluded_columns)).values()
    )
    values = f"array(struct({', '.join(flagged_arrays)}))"
    return f"transform({values}, row -> array(xxhash64(1, row), xxhash64(2, row)))[0]"


def find_duplicate_rows(details: DataFrame) -> DataFrame:
    """Return rows from each file's earlier loads and duplicates within its latest load.

    Rows are compared by digest, so the wide table is read but never shuffled.
    """
    digest = _content_digest(details, "record_id", "load_date")
    hashed = stage(
        details.selectExpr(
            "record_id", "source_file_name", "load_date", f"{digest} as digest"
        )
    )
    latest_loads = aggregate(hashed, ["source_file_name"], "max(load_date) as latest")
    first_ids = top_n_per_key(
        hashed, ["digest"], "load_date desc nulls last, record_id"
    ).selectExpr("digest", "record_id as first_id")
    with_first_id = stage(
        salted_join(hashed, first_ids, ["digest"], "inner", ["record_id"])
    )
    joined = salted_join(
        with_first_id, latest_loads, ["source_file_name"], "inner", ["record_id"]
    )
    return joined.filter(
        "load_date is distinct from latest or record_id != first_id"
    ).selectExpr(
        "record_id",
        "source_file_name",
        "load_date",
        "if(load_date <=> latest, 'repeat', 'older_load') as reason",
        "if(load_date <=> latest, first_id, null) as kept_record_id",
    )
