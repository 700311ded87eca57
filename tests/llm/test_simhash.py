import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from claimdock.llm.hamming_join import find_pairs_within_distance
from claimdock.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from claimdock.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_passed_through,
    make_documents_df,
    generate_text,
    split_words,
)

ORIGINAL = generate_text(1, 400)
# Each text adds two words to the previous one, so the ends of the chain are far apart.
NEAR_DUPLICATE_CHAIN = [
    (100 - n, f"{ORIGINAL} {generate_text(2, 2 * n)}") for n in range(40)
]
DOCUMENTS = (
    EDGE_CASE_DOCUMENTS
    + NEAR_DUPLICATE_CHAIN
    + [(200, ORIGINAL.upper()), (None, ORIGINAL)]
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_all_pairs_comparison(session):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in DOCUMENTS]
    groups = {value: {value} for _, value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    assert any((a ^ b).bit_count() > 2 for a, group in groups.items() for b in group)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if v in groups[value] and n is not None),
            default=None,
        )

    rows = find_near_duplicate_groups(
        make_documents_df(session, DOCUMENTS, "fingerprint")
    ).collect()
    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert Counter(row[:3] for row in rows) == expected


@pytest.mark.parametrize(("distance", "bucket_rows"), [(1, 1024), (2, 40), (5, 1024)])
def test_hamming_join_finds_all_pairs_with_skewed_buckets(
    session, distance, bucket_rows
):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        bits = [0, 31, 32, 63, *rng.sample(range(32), 12)]
        for _ in range(200):
            values.add(
                centre ^ sum({1 << bit for bit in rng.sample(bits, rng.randint(0, 4))})
            )
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    fingerprints_df = stage(session.createDataFrame(signed_rows, ["fingerprint"]))
    pairs = (
        find_pairs_within_distance(fingerprints_df, distance, bucket_rows)
        .toArrow()
        .to_pylist()
    )
    actual = {frozenset(value % 2**64 for value in pair.values()) for pair in pairs}
    expected = (
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    )
    assert actual == set(map(frozenset, expected))


def test_deduplication_keeps_one_row_per_group(shuffling):
    other_text = generate_text(3, 50)
    documents = [(n, ORIGINAL) for n in (7, 5, 5, None, 9)] + [
        (5, other_text),
        (2, None),
        (1, ""),
    ]
    rows = drop_near_duplicates(make_documents_df(shuffling, documents)).collect()
    assert_passed_through(rows, [(5, ORIGINAL), (5, other_text), (1, "")])
