"""Test line deduplication against a brute-force, all-pairs reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitsplit.llm import hamming, line_dedup
from kitsplit.llm.edit_distance import (
    _myers_within_limit,
    _ukkonen_within_limit,
    within_edit_distance,
)
from kitsplit.llm.line_dedup import (
    dedup_lines,
    line_fingerprints,
    normalise,
    pigeonhole_masks,
)
from kitsplit.llm.line_sketch import plan_bands
from tests.llm.made_up import (
    documents,
    create_small_block_session,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.shop import create_large_input_session


def edit_distance(first: str, second: str) -> int:
    code_points = np.array([*map(ord, second)])
    offsets = np.arange(len(second) + 1)
    row = offsets
    for i, char in enumerate(first, 1):
        row = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def reference_dedup(texts: list[str]) -> list[str]:
    normalised = {
        (doc_id, line_no): " ".join(re.findall(r"[^\W_]+", line.lower()))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    edges = [
        (a, b)
        for a, b in combinations(
            [position for position in normalised if normalised[position]], 2
        )
        if 5 * edit_distance(normalised[a], normalised[b])
        <= max(len(normalised[a]), len(normalised[b]))
    ]
    canonical = reference_connected_components(normalised, edges)
    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if canonical[doc_id, i] == (doc_id, i)
        )
        for doc_id, text in enumerate(texts)
    ]


def generate_corpus() -> list[str]:
    """Generate texts with document-specific lines, shared lines, typos and swapped line halves."""
    rng = random.Random(0)
    prefix = generate_text(100, 30)
    suffix = generate_text(101, 30, "bb")

    def add_typo(line: str) -> str:
        i = rng.randrange(len(line))
        return f"{line[:i]}x{line[i + 1 :]}"

    shared_lines = [
        f"{prefix} {suffix}",
        f"{suffix} {prefix}",
        generate_text(102, 70, "cc"),
    ]
    footers = ["All rights reserved.", "ALL RIGHTS  RESERVED!", "---", ""]
    return [
        "\n".join(
            [
                generate_text(doc_id, 12),
                add_typo(shared_lines[doc_id % 3]),
                footers[doc_id % 4],
                generate_text(doc_id, 12),
            ]
        )
        for doc_id in range(36)
    ]


@settings(deadline=None, max_examples=400, database=None)
@given(st.text("abé ", max_size=14), st.text("abé ", max_size=14))
def test_within_edit_distance_is_exact(first, second):
    distance = edit_distance(first, second)
    assert within_edit_distance(first, second, distance)
    assert not within_edit_distance(first, second, distance - 1)


@pytest.mark.parametrize("check", [_myers_within_limit, _ukkonen_within_limit])
@settings(deadline=None, max_examples=400, database=None)
@given(st.text("abé ", max_size=70), st.text("abé ", max_size=70))
def test_myers_and_ukkonen_checks_are_exact(check, first, second):
    shorter, longer = sorted((first, second), key=len)
    distance = edit_distance(first, second)
    assert check(longer, shorter, distance)
    assert not check(longer, shorter, distance - 1)


def test_within_edit_distance_handles_very_long_lines():
    line = generate_text(0, 200_000)
    assert within_edit_distance(f"x{line}y", f"{line[:5000]}{line[5001:]}z", 3)
    assert not within_edit_distance(f"x{line}y", f"{line[:5000]}{line[5001:]}z", 2)


def test_normalise_keeps_only_words():
    lines = pa.array([" Über-ALL,  2 Mal!\r", "***", "", "日本語。"])
    assert normalise(lines).to_pylist() == ["über all 2 mal", "", "", "日本語"]


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text("aÉ1 ,_—\t\0", max_size=6), max_size=6))
def test_normalise_preserves_line_boundaries(lines):
    expected = [" ".join(re.findall(r"[^\W_]+", line.lower())) for line in lines]
    assert normalise(pa.array(lines, pa.string())).to_pylist() == expected


def test_fingerprint_is_independent_of_adjacent_lines():
    lines = ["a", "", generate_text(0, 400), "ab", generate_text(1, 5)]
    expected = [line_fingerprints(pa.array([line]))[0] for line in lines]
    assert line_fingerprints(pa.array(lines)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "least_share"), [(100, 0.6), (200, 0.85), (400, 0.95)]
)
def test_typo_usually_keeps_fingerprint_within_hamming_threshold(length, least_share):
    lines = [generate_text(seed, length, "bb")[:length] for seed in range(500)]
    typo_lines = [f"{line[: length // 2]}x{line[length // 2 + 1 :]}" for line in lines]
    before, after = (
        line_fingerprints(pa.array(batch)).view(np.uint64)
        for batch in (lines, typo_lines)
    )
    assert np.mean(np.bitwise_count(before ^ after) <= 3) >= least_share
    assert np.bitwise_count(before[1:] ^ before[:-1]).min() > 3


@pytest.mark.parametrize("count", [10, 10**6, 10**11])
def test_pigeonhole_masks_tolerate_any_three_bit_flips(count):
    masks = pigeonhole_masks(count, 3)
    for bits in combinations(range(0, 64, 3), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_fingerprint_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(600)]
    for fingerprint in fingerprints[:200] + [fingerprints[0]] * 400:
        fingerprints.append(
            fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = np.array([*dict.fromkeys(fingerprints)], np.uint64)
    has_neighbour = (np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= 3).sum(
        axis=1
    ) > 1
    fingerprints = fingerprints.view(np.int64)
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    candidates = hamming.drop_isolated_fingerprints(
        df, len(fingerprints), pigeonhole_masks(len(fingerprints), 3), 3
    )
    candidates = {row.fingerprint for row in candidates.collect()}
    assert (
        set(fingerprints[has_neighbour])
        <= candidates
        <= set(fingerprints) - set(fingerprints[200:600])
    )


def test_lines_with_isolated_fingerprints_are_not_joined(spark, monkeypatch):
    join_input_counts = []
    original_meet = line_dedup.meet

    def meet_spy(postings_df, *args):
        join_input_counts.append(postings_df.count())
        return original_meet(postings_df, *args)

    monkeypatch.setattr(line_dedup, "meet", meet_spy)
    result_df = dedup_lines(
        documents(
            spark, [(doc_id, generate_text(doc_id, 20, "bb")) for doc_id in range(60)]
        )
    )
    assert result_df.filter("removed_lines > 0").isEmpty()
    assert join_input_counts == [0]


@pytest.mark.parametrize(
    "session", [create_small_block_session, create_large_input_session]
)
def test_dedup_matches_brute_force(spark, session):
    texts = generate_corpus()
    expected = reference_dedup(texts)
    typo_lines = [
        line for text in expected for line in text.split("\n") if len(line) > 200
    ]
    assert 3 <= len(typo_lines) <= 4
    actual = (
        dedup_lines(documents(session(spark), enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected


@pytest.mark.parametrize(("bridges", "groups"), [([], 2), ([14], 1)])
def test_second_group_in_candidate_cluster_skips_pairwise_comparison(
    spark, monkeypatch, bridges, groups
):
    # Rotating the words keeps the fingerprint similar but increases the edit distance.
    words = generate_text(0, 200, "bb").split()
    shifts = [0] * 12 + [28] * 8 + bridges
    texts = [
        " ".join([*words[shift:], *words[:shift], str(doc_id)])
        for doc_id, shift in enumerate(shifts)
    ]
    expected = reference_dedup(texts)
    assert sum(map(bool, expected)) == groups

    unmatched_counts = []
    original_stray_links = line_dedup._stray_links

    def stray_links_spy(members_df, *args):
        unmatched_counts.append(members_df.filter("stray").count())
        return original_stray_links(members_df, *args)

    monkeypatch.setattr(line_dedup, "_stray_links", stray_links_spy)
    result_df = dedup_lines(
        documents(create_small_block_session(spark), enumerate(texts))
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == expected
    assert sum(unmatched_counts) <= 2


def generate_line_variant(seed: int, num_words: int, num_replaced: int) -> str:
    words = generate_text(seed, num_words, "bb").split()
    for i in random.Random(seed + num_replaced).sample(range(num_words), num_replaced):
        words[i] = generate_text(1000 * seed + i, 1, "cc")
    return " ".join(words)


def test_lines_with_replaced_words_match_brute_force(any_size, monkeypatch):
    monkeypatch.setattr("kitsplit.llm.line_sketch._KEYS_AT_ONCE", 16)
    texts = [
        generate_line_variant(seed, num_words, num_replaced)
        for seed, num_words in enumerate([8, 16, 24, 56] * 4)
        for num_replaced in (0, num_words // 8, num_words // 2)
    ]
    expected = reference_dedup(texts)
    assert 12 <= expected.count("") <= 20
    actual = (
        dedup_lines(documents(any_size, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == expected


def test_recall_just_above_similarity_threshold(spark):
    pairs = [
        (
            generate_line_variant(seed, num_words, 0),
            generate_line_variant(seed, num_words, num_words // 5),
        )
        for seed, num_words in enumerate([10, 20, 40, 80] * 100)
    ]
    similar_ids = {
        doc_id
        for doc_id, (a, b) in enumerate(pairs)
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    }
    assert 200 <= len(similar_ids) < len(pairs)
    result_df = dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))
    deduped_ids = {row.doc_id for row in result_df.collect() if row.removed_lines}
    assert deduped_ids <= similar_ids
    assert len(deduped_ids) >= 0.97 * len(similar_ids)


def test_very_short_lines_match_brute_force(spark):
    texts = [
        generate_text(seed, 1)[:6] + suffix
        for seed in range(60)
        for suffix in ("", "x", " ab", " ba cd")
    ]
    actual = dedup_lines(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.text for row in actual] == reference_dedup(texts)


def test_band_count_increases_as_similarity_threshold_decreases():
    band_counts = [
        len(plan_bands(1000, similarity)) for similarity in (1, 0.95, 0.9, 0.8, 0.7)
    ]
    assert band_counts == sorted(set(band_counts))
    assert plan_bands(1000, 0) == [[]]


def test_handles_edge_case_rows(spark):
    repeated_text = "\n".join(["again"] * 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b\n\nA, b"),
        (3, "a b\n\nA, b"),
        (4, "a b"),
        (5, repeated_text),
    ]
    docs_df = documents(spark, [*rows, (None, "own\na b")])
    docs_df = with_conflicting_columns(docs_df, "line", "place", "doc", "removed_lines")
    result_df = dedup_lines(docs_df)
    assert result_df.columns == docs_df.columns
    actual = result_df.select("doc_id", "text", "removed_lines").collect()
    assert sorted(map(tuple, actual), key=str) == [
        (1, None, 0),
        (2, "", 0),
        (3, "a b\n", 1),
        (3, "a b\n", 1),
        (4, "", 1),
        (5, "again", 49_999),
        (None, "own", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
