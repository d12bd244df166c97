"""Tests that SimHash groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kitsplit.llm.hamming import majority_bits
from kitsplit.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.made_up import (
    documents,
    create_small_block_session,
    reference_connected_components,
    generate_text,
    table,
    with_conflicting_columns,
)

UINT64_MASK = (1 << 64) - 1


def reference_bitwise_majority(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    return reference_bitwise_majority(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    )


def generate_near_duplicates(count: int) -> list[str]:
    words = generate_text(1, 600).split()
    return [
        " ".join([*words[: 9 * i], "changed", *words[9 * i + 1 :]])
        for i in range(count)
    ]


def test_majority_bits_matches_reference_across_group_sizes():
    sizes = [0, 1, 2, 255, 256, 0, 1000, 3, 0]
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=sum(sizes), dtype=np.uint64
    )
    hashes[600:1400] = UINT64_MASK - 5
    expected = [
        reference_bitwise_majority(group.tolist())
        for group in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    assert majority_bits(hashes, np.array(sizes)).view(np.uint64).tolist() == expected


def test_groups_match_pairwise_comparison(spark):
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "one Two",
        "Ä b\x1cc d e",
        "ä b\x1cc d e",
    ]
    texts = [
        *edge_cases,
        *generate_near_duplicates(40),
        *[generate_text(i % 15, 40) for i in range(20)],
        generate_text(2, 20_000),
    ]
    fingerprints = dict(enumerate(map(reference_simhash, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "fingerprint"
    )
    actual = simhash_groups(docs_df).collect()
    assert {row.doc_id: row.fingerprint & UINT64_MASK for row in actual} == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("distance, claimed_count", [(1, 100), (2, 10**12), (3, 100)])
def test_each_similar_pair_is_reported_once_with_skewed_buckets(
    spark, distance, claimed_count
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << 5 * bit + 3 for bit in rng.sample(range(13), i % 3))
        for i in range(120)
    ]
    fingerprints = sorted(
        {(rng.choice(centres) ^ mask) - (1 << 63) for mask in flip_masks}
    )
    pairs = combinations(fingerprints, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]
    fingerprints_df = table(
        create_small_block_session(spark), zip(fingerprints), "fingerprint long"
    )
    actual = find_similar_fingerprints(
        fingerprints_df, claimed_count, distance
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (9, None), (8, "")]), "doc", "rows", "copies"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, text_a), (7, text_b), (8, ""), (None, text_c)]
    actual = sorted(map(tuple, deduped_df.collect()), key=str)
    assert actual == [(*row, *["mine"] * 3) for row in expected]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_rejects_distance_too_large_to_guarantee_matching_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_similar_fingerprints(table(spark, [], "fingerprint long"), 0, 8)
