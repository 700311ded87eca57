import re

import duckdb
import pytest

from claimdock.llm import jobs
from claimdock.llm.decontamination import drop_contaminated, find_contamination
from claimdock.llm.sql import CONTAMINATION_REPORT
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_passed_through,
    make_documents_df,
    generate_text,
)

QUESTION = generate_text(50, 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (2, " ".join(QUESTION[18:]) + " and then some"),
    (10, "two, WORDS"),
    (11, "École İı"),
    (12, "ha " * 12),
    (13, "seven words that are all one window"),
    (14, "?!"),
    (15, None),
    (None, "an item that has no id"),
]
DOCUMENTS = EDGE_CASE_DOCUMENTS + [
    (
        1,
        generate_text(1, 40)
        + " "
        + "-".join(QUESTION).upper()
        + " "
        + generate_text(2, 40),
    ),
    (2, " ".join(QUESTION[3:13])),
    (3, " ".join(QUESTION[3:12])),
    (4, " ".join([*QUESTION[:9], "changed", *QUESTION[10:19]])),
    (5, " ".join(reversed(QUESTION))),
    (6, "ha " * 500),
    (7, generate_text(7, 20_000) + " Seven words that are all one window"),
    (8, "Here is an item that has no id."),
    (None, " ".join(QUESTION[:11])),
    *[(9, " ".join(QUESTION[20:]))] * 3,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text: str | None, min_containment: float) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = words(item)
        for window in (item[n : n + 10] for n in range(max(len(item) - 9, bool(item)))):
            width = min(5, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(doc_words) - len(window) + 1):
                if (
                    doc_words[start + width - 1] != window[width - 1]
                    and min_containment > 0.2
                ):
                    continue
                span = doc_words[start : start + len(window)]
                n_shared = sum(
                    span[n : n + width] == window[n : n + width] for n in offsets
                )
                if n_shared >= min_containment * len(offsets):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


def benchmark(session, items=BENCHMARK_ITEMS):
    return session.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(("share", "broadcast_shingles"), [(1.0, 10**6), (0.5, 0)])
def test_hits_match_brute_force_search(shuffling, share, broadcast_shingles):
    rows = find_contamination(
        make_documents_df(shuffling, DOCUMENTS, "n_hit"),
        benchmark(shuffling),
        min_containment=share,
        broadcast_shingles=broadcast_shingles,
    ).collect()
    assert_passed_through(rows, DOCUMENTS)
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_contamination(row.text, share)
    assert [row.contaminated for row in rows if row.doc_id == 4] == [share < 1]
    assert [row.spans for row in rows if row.doc_id == 2] == [[(1, 10)]]


def test_empty_benchmark_drops_no_rows(session):
    rows = drop_contaminated(
        make_documents_df(session, DOCUMENTS, "n_hit"), benchmark(session, [])
    ).collect()
    assert_passed_through(rows, DOCUMENTS)
    assert {row.n_hit for row in rows} == {"n_hit"}


def test_report_matches_reference_sql(session, samples):
    data_dir = samples / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(CONTAMINATION_REPORT).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(
        jobs.contamination_report(session, str(data_dir)).collect()
    ) == sorted(expected)
