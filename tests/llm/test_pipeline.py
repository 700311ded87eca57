import pytest

import corpus_pipeline
from claimdock.scratch import stage
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
)

QUESTION = generate_text(50, 20)
ESSAY = generate_text(1, 240)
BOILERPLATE = "All rights are reserved to the owner of it."
SEEDED_DOCUMENTS = [
    (1, f"{ESSAY}\n{BOILERPLATE}"),
    (2, f"{BOILERPLATE}\n{generate_text(2, 48)}"),
    (3, ESSAY),
    # Same words as document 1, but without the line breaks.
    (4, f"{ESSAY} {BOILERPLATE}".replace("\n", " ")),
    (5, f"{generate_text(5, 47)} {QUESTION}"),
    (6, "buy $$$ " * 30),
]


@pytest.fixture(scope="module")
def data_dir(session, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = [(1, QUESTION), (None, None)]
    benchmark_df = session.createDataFrame(items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    make_documents_df(session, []).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(session, data_dir):
    df = make_documents_df(
        session,
        SEEDED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
        "removed",
        "contaminated",
        "kept",
    )
    df = df.selectExpr("*", "string(null) as lang", "bigint(length(text)) as n_chars")
    input_dtypes, remaining_ids = df.dtypes, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        df = stage(transform(session, df, data_dir))
        rows = df.collect()
        assert df.dtypes == input_dtypes
        assert all(row.n_chars == len(row.text) for row in rows)
        assert all(
            row[column] == column
            for row in rows
            for column in (*COLLIDING_COLUMNS, "removed")
        )
        remaining_ids[name] = sorted(
            row.doc_id for row in rows if row.doc_id in (*range(7), 900, 907, 909)
        )
    assert remaining_ids == {
        "quality_rules": [1, 2, 3, 4, 5, 907, 909, 909],
        "line_dedup": [1, 2, 4, 5, 907, 909, 909],
        "simhash_near_dedup": [1, 2, 5, 907, 909],
        "decontamination": [1, 2, 907, 909],
    }
    assert [row.text for row in rows if row.doc_id == 2] == [generate_text(2, 48)]
    encoded_df = corpus_pipeline.tokenize(session, df, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert set(encoded_df.collect()) == set(
        df.selectExpr("doc_id", "sha2(text, 256)").collect()
    )


def test_empty_corpus_passes_through_all_stages(session, data_dir):
    result_df = corpus_pipeline.run(session, data_dir)
    assert result_df.columns[:3] == ["doc_id", "token_ids", "n_tokens"]
    assert result_df.collect() == []
