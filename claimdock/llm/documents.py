"""SQL expressions and join helpers shared by the document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from claimdock.operators.joins import salted_join

TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"

# Composite key that sorts by id and distinguishes documents with null or duplicate ids.
DOC_KEY_SQL = "struct(cast(doc_id as bigint) as doc_id, xxhash64(text) as text_hash)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only A-Z in `text`, using `lower` as a fast path for pure ASCII."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def split_words(text: str) -> str:
    """Return SQL that splits `text` into words on ASCII whitespace."""
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` in `body`.

    An intermediate column is not enough: when pushing down a later filter, Spark inlines the
    column's expression into every higher-order function that references it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def pack_columns(df: DataFrame, **temp_columns: str | Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add `temp_columns` without name collisions."""
    columns = (
        expr(value) if isinstance(value, str) else value
        for value in temp_columns.values()
    )
    aliased = (column.alias(name) for name, column in zip(temp_columns, columns))
    return df.select(struct("*").alias("row"), *aliased)


def unpack_columns(packed: DataFrame, **results: str) -> DataFrame:
    """Unpack the `row` struct and append `results`, replacing any columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(
        *(col("row").getField(name).alias(name) for name in names),
        *(expr(value).alias(name) for name, value in results.items()),
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as top-level columns."""
    packed = pack_columns(df, result=struct_column)
    names = packed.schema["result"].dataType.names
    return unpack_columns(packed, **{name: f"result.{name}" for name in names})


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the packed rows of `docs` whose `doc_key` is in `doc_keys`."""
    return pack_columns(docs, doc_key=DOC_KEY_SQL).join(
        doc_keys.select("doc_key"), "doc_key", "left_semi"
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Left-join `right` to the staged DataFrame `left`, using salting to handle skewed keys."""
    return salted_join(left, right, [join_key], "left", [salt_column])
