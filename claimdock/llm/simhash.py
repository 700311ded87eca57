"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is read once to compute a 64-bit fingerprint. Fingerprints are deduplicated before
comparison, so a group of exact duplicates costs the same as one document, regardless of its size.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimdock.llm.batches import make_batch_udf
from claimdock.llm.documents import (
    DOC_KEY_SQL,
    TEXT_SQL,
    skew_safe_left_join,
    filter_by_doc_keys,
    unpack_columns,
)
from claimdock.llm.hamming_join import N_BITS, find_pairs_within_distance
from claimdock.operators.graphs import connected_components
from claimdock.operators.grouping import aggregate, top_n_per_key
from claimdock.scratch import stage

HASH_SEED = 42

# Maximum number of hashes per chunk that cannot overflow a 16-bit counter.
_COUNT_CHUNK_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _COUNT_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _COUNT_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = make_batch_udf(
        docs_df.sparkSession, lambda: fingerprint_batch, "bigint"
    )(expr(TEXT_SQL))
    return docs_df.select(
        expr(DOC_KEY_SQL).alias("doc_key"), fingerprint_col.alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (hex), `component_id`, `is_first` and `doc_key` for each row.

    Fingerprints that differ in at most `distance` bits are linked, and `component_id` is the lowest
    document id in the connected component. Null texts and texts with no words share fingerprint
    zero. `is_first` flags the document with the lowest id in each group, with nulls last and ties
    broken by text hash. Texts are not truncated, duplicate rows each get a result, empty input
    gives empty output, and unused columns are not read.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints_df = stage(_compute_fingerprints(docs_df, shingle_words))
    earliest_sql = (
        "min(struct(doc_key.doc_id is null as nameless, doc_key)) as earliest"
    )
    distinct_df = stage(aggregate(fingerprints_df, ["fingerprint"], earliest_sql))

    components_df = connected_components(
        find_pairs_within_distance(distinct_df, distance)
    )
    grouped_df = stage(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).selectExpr(
            "fingerprint", "earliest", "coalesce(leader, fingerprint) as leader"
        )
    )
    canonical_df = aggregate(grouped_df, ["leader"], "min(earliest).doc_key as first")
    canonical_lookup_df = skew_safe_left_join(
        grouped_df, canonical_df, "leader", "fingerprint"
    ).select("fingerprint", "first")
    return skew_safe_left_join(
        fingerprints_df, canonical_lookup_df, "fingerprint", "doc_key"
    ).selectExpr(
        "doc_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "first.doc_id as component_id",
        "doc_key = first as is_first",
        "doc_key",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, even if its canonical row is duplicated."""
    canonical_df = find_near_duplicate_groups(docs_df, shingle_words, distance).filter(
        "is_first"
    )
    return unpack_columns(
        top_n_per_key(
            filter_by_doc_keys(docs_df, canonical_df), ["doc_key"], "doc_key.text_hash"
        )
    )
