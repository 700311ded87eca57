"""Jobs that run each operator on the tables in a data directory, using production settings.

The input tables are `documents`, `labels`, `benchmark` and `pages`. Each job reports on every input
row and replaces large outputs, such as token ids, with digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimdock.llm.bpe import encode_texts, read_ranks
from claimdock.llm.decontamination import find_contamination
from claimdock.llm.language import identify_languages, train_language_model
from claimdock.llm.line_dedup import remove_duplicate_lines
from claimdock.llm.page_labels import label_by_content
from claimdock.llm.quality import score_quality
from claimdock.llm.sharding import shuffle_into_shards
from claimdock.llm.simhash import find_near_duplicate_groups
from claimdock.llm.token_counts import count_tokens, read_unigram_scores
from claimdock.llm.toxicity import score_toxicity, train_toxicity_model
from claimdock.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from claimdock.operators.sizing import repartition_if_small
from claimdock.sources.tables import table_path

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
UNIGRAM_PIECES = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

TOKEN_DIGESTS = (
    "bigint(size(token_ids)) as n_tokens",
    "sha2(array_join(cast(token_ids as array<string>), ','), 256) as ids_sha256",
    "sha2(decoded, 256) as decoded_sha256",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate that selects one hash-based fold. Null ids belong to no fold."""
    return f"crc32(string(doc_id)) % {n_folds} <=> {fold}"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and keep/drop decision."""
    return score_quality(_read_documents(spark, data_dir)).scores.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment, size and checksum after a uniform shuffle."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, N_SHARDS).selectExpr(
        "doc_id",
        f"octet_length(coalesce(text, '')) + {RECORD_OVERHEAD_BYTES}L as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, distance=2
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    held_out = _in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"not ({held_out})")
    model = train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.selectExpr("doc_id", f"{held_out} as held_out", "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the page quality of its URL template."""
    pages = label_by_content(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
    return classify_urls(pages, URL_RULES).drop("url", "bad")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    scores = read_unigram_scores(get_tokenizer_path(UNIGRAM_PIECES, tokenizer_dir))
    token_counts = count_tokens(_read_documents(spark, data_dir), scores)
    return token_counts.select("doc_id", "n_words", "n_tokens", "log_probability")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(BPE_RANKS, tokenizer_dir))
    encoded = encode_texts(_read_documents(spark, data_dir), ranks, round_trip=True)
    return encoded.selectExpr("doc_id", *TOKEN_DIGESTS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matched benchmark items in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = train_language_model(documents.filter(f"not ({held_out})"))
    predictions = identify_languages(documents, model)
    return predictions.selectExpr(
        "doc_id", f"{held_out} as held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and an earlier match for each removed line."""
    return remove_duplicate_lines(
        _read_documents(spark, data_dir), threshold=0.8
    ).selectExpr("doc_id", "text", "bigint(size(removed)) as n_removed", "removed")
