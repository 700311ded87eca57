"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "doc_key",
    "words",
    "lines",
    "result",
    "place",
    "host",
    "shape",
    "dotted.name",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STOP_WORDS = ("the", "of", "and", "to", "in", "is", "it", "on")
_SYLLABLES = (
    "ba",
    "ren",
    "ko",
    "lit",
    "ma",
    "sen",
    "ti",
    "vor",
    "al",
    "pe",
    "dun",
    "ri",
    "gal",
)


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate seeded text with eight words per sentence and three sentences per line."""
    rng, parts = random.Random(seed), []
    for n in range(n_words):
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        word = rng.choice(_STOP_WORDS) if n % 3 == 1 else pseudoword
        parts.append(word.capitalize() if n % 8 == 0 else word)
        parts.append(".\n" if n % 24 == 23 else ". " if n % 8 == 7 else " ")
    return "".join(parts[:-1]) + "."


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c "),
    (903, "one"),
    (904, "Two  Words"),
    (
        905,
        "ÉCOLE École İı ß\u00a0no\u2003break\x1csep\x85 \0nul 漢字かな 🙂 e\u0301\r\nend\n",
    ),
    (906, "12345 !!! ... 6.7"),
    (907, generate_text(907, 70_000)),
    (908, "ab" * 40_000),
    (909, generate_text(909, 60)),
    (909, generate_text(909, 60)),
    (910, generate_text(910, 40)),
    (910, generate_text(911, 40)),
    (None, generate_text(912, 50)),
    (None, None),
    (-3, generate_text(913, 30)),
]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], *stale_columns: str
) -> DataFrame:
    """Build a documents DataFrame with the colliding columns and `stale_columns` to overwrite."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    extra_columns = (
        lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *stale_columns)
    )
    return (
        spark.createDataFrame(table)
        .select("*", *extra_columns)
        .repartition(3, "doc_id")
    )


def assert_passed_through(rows: list[Row], documents: Iterable[Document]) -> None:
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    assert all(len(set(row.__fields__)) == len(row) for row in rows)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
