"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve the input columns. Each
result is written to Parquet before the next stage reads it, so losing an executor requires
recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from claimdock.llm.bpe import encode_texts, read_ranks
from claimdock.llm.decontamination import drop_contaminated
from claimdock.llm.documents import pack_columns, unpack_columns
from claimdock.llm.jobs import (
    BPE_RANKS,
    TOKEN_DIGESTS,
    read_corpus_table,
    get_tokenizer_path,
)
from claimdock.llm.line_dedup import remove_duplicate_lines
from claimdock.llm.quality import drop_low_quality
from claimdock.llm.simhash import drop_near_duplicates
from claimdock.operators.sizing import repartition_if_small
from claimdock.scratch import releasing_shuffles, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(repartition_if_small(docs, "doc_id"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars` and drop documents left blank by the removal."""
    texts = pack_columns(
        repartition_if_small(docs, "doc_id"), doc_id="doc_id", text="text"
    )
    deduplicated = remove_duplicate_lines(texts, threshold=0.8)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = size("removed") == 0
    retained_docs = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return unpack_columns(
        retained_docs.select(
            when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID from each group."""
    return drop_near_duplicates(
        repartition_if_small(docs, "doc_id"), shingle_words=3, distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any item in the `benchmark` table."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(repartition_if_small(docs, "doc_id"), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id` and `token_ids`, with digests of the token IDs and their decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(BPE_RANKS))
    encoded = encode_texts(repartition_if_small(docs, "doc_id"), ranks, round_trip=True)
    return encoded.selectExpr("doc_id", "token_ids", *TOKEN_DIGESTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
    return docs
