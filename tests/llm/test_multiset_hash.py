"""Tests that multiset fingerprints are additive over paragraph hashes."""

import hashlib
import struct

import pytest

from kitsplit.llm.multiset_hash import compare, fingerprint, likeness, updated
from tests.llm.made_up import generate_text, table

PARAGRAPHS = [generate_text(seed, 8) for seed in range(40)]


def reference_fingerprint(text: str | None) -> bytes:
    hash_sums, sign_sums = [0] * 32, [0] * 192
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(152)
        hash_sums = [
            (a + b) % 2**32
            for a, b in zip(hash_sums, struct.unpack("<32I", digest[:128]))
        ]
        bits = f"{int.from_bytes(digest[128:]):0192b}"
        sign_sums = [
            (total + 2 * int(bit) - 1) % 2**16 for total, bit in zip(sign_sums, bits)
        ]
    return struct.pack("<32I192H", *hash_sums, *sign_sums)


def fingerprints(spark, texts: list[str | None]) -> list[bytes]:
    rows = table(spark, zip(texts), "text string").select(fingerprint("text")).collect()
    return [bytes(row[0]) for row in rows]


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        "\n\n",
        "a",
        "a",
        "a\na",
        "é\r\n\nb",
        "\n".join(PARAGRAPHS * 110),
    ]
    assert fingerprints(spark, texts) == [*map(reference_fingerprint, texts)]
    assert fingerprints(spark, []) == []


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\na\n\nb", "a\nb\nc\nc", "a\nb\nc" + "\nd" * 2**16]
    original, reordered, *with_duplicates = fingerprints(spark, texts)
    assert original == reordered and original not in with_duplicates


def test_incremental_update_matches_full_recompute(spark):
    changes = [
        ("a\nb\nb", "c\nd", "b", "a\nb\nc\nd"),
        ("a", None, "a", ""),
        (None, "a", None, "a"),
        (
            "\n".join(PARAGRAPHS),
            "",
            "\n".join(PARAGRAPHS[5:]),
            "\n".join(PARAGRAPHS[:5]),
        ),
    ]
    df = table(
        spark, changes, "before string, inserted string, deleted string, after string"
    )
    update_matches = updated(
        fingerprint("before"), "inserted", "deleted"
    ) == fingerprint("after")
    assert [row[0] for row in df.select(update_matches).collect()] == [True] * 4


def test_similarity_approximates_paragraph_overlap(spark):
    text, half_overlap, disjoint = (
        "\n".join(PARAGRAPHS[start : start + 20]) for start in (0, 10, 20)
    )
    pairs = [
        (text, text),
        (None, ""),
        (text, ""),
        (text, half_overlap),
        (text, disjoint),
    ]
    df = table(spark, pairs, "a string, b string")
    scores = [
        row[0]
        for row in df.select(likeness(fingerprint("a"), fingerprint("b"))).collect()
    ]
    assert scores[:3] == [1, 1, 0]
    assert scores[3:] == pytest.approx([0.5, 0], abs=0.2)
    comparisons = [tuple(row[0]) for row in df.select(compare("a", "b")).collect()]
    assert comparisons == [
        (*map(reference_fingerprint, pair), score) for pair, score in zip(pairs, scores)
    ]


def test_null_fingerprint_is_treated_as_empty_text(spark):
    df = table(spark, [(None, "a", "")], "missing binary, text string, empty string")
    update_matches = updated("missing", "text", "empty") == fingerprint("text")
    assert tuple(
        df.select(update_matches, likeness("missing", fingerprint("empty"))).first()
    ) == (True, 1)
