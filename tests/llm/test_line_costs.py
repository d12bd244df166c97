"""Test that line deduplication optimizations skip unnecessary work without changing results."""

import random
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kitsplit.llm import edit_batches, edit_distance, hamming, line_dedup
from kitsplit.sources import scratch
from tests.llm.made_up import documents, generate_text, table
from tests.llm.test_line_dedup import edit_distance as distance_of
from tests.llm.test_line_pairs import apply_random_edits


def test_avoids_per_line_materialization_and_rereads_texts_once(
    spark, tmp_path, monkeypatch
):
    texts = [
        "\n".join(generate_text(50 * doc_id + i, 20, "bb") for i in range(50))
        for doc_id in range(40)
    ]
    scratch_dirs = (f"{tmp_path}/{step}" for step in count())
    call_counter = count()
    original_lines_at = line_dedup._lines_at

    def lines_at_spy(*args):
        next(call_counter)
        return original_lines_at(*args)

    monkeypatch.setattr(scratch, "scratch_folder", lambda *_: next(scratch_dirs))
    monkeypatch.setattr(line_dedup, "_lines_at", lines_at_spy)
    result_df = line_dedup.dedup_lines(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.text for row in result_df.collect()] == texts
    assert max(len(pq.read_table(step_dir)) for step_dir in tmp_path.iterdir()) < 1000
    assert next(call_counter) == 1


def test_preserves_line_positions_in_multi_chunk_document(any_size):
    lines = [generate_text(i, 20, "bb") if i % 7 else "" for i in range(700)]
    long_text = "\n".join([*lines, f"{lines[300]} x", lines[600].upper(), "---"])
    rows = [
        (None, f"{lines[699]} y\n{lines[1]}"),
        (2, long_text),
        (2, long_text),
        (1, f"z {lines[520]}"),
    ]
    expected_text = "\n".join([*lines[:520], *lines[521:], "---"])
    result_df = line_dedup.dedup_lines(documents(any_size, rows)).orderBy("doc_id")
    assert result_df.select("doc_id", "text", "removed_lines").collect() == [
        (None, "", 2),
        (1, f"z {lines[520]}", 0),
        (2, expected_text, 3),
        (2, expected_text, 3),
    ]


def test_prefilter_keeps_duplicate_fingerprints(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(63) for _ in range(50)]
    df = table(
        spark,
        zip(fingerprints + fingerprints[:5] + fingerprints[:1] * 300),
        "fingerprint long",
    )
    candidates_df = hamming.drop_isolated_fingerprints(
        df, 355, line_dedup.pigeonhole_masks(355, 3), 3
    )
    assert sorted(row.fingerprint for row in candidates_df.collect()) == sorted(
        fingerprints[:5]
    )


def test_near_duplicates_skip_edit_distance_matrix(monkeypatch):
    lines = [generate_text(seed, 120, "bb") for seed in range(60)]
    # Apply synthetic edits to each line.
    near_duplicates = [
        f"so {line[:100]}{line[108:300]} and more {line[300:]}!" for line in lines
    ]
    monkeypatch.setattr(
        edit_batches.EditSimilarityChecker,
        "_check",
        lambda *_: pytest.fail("made a table"),
    )
    checker = edit_batches.EditSimilarityChecker(pa.array(lines + near_duplicates), 0.8)
    assert checker.similar(*np.arange(120).reshape(2, -1)).all()


@pytest.mark.parametrize("letters", ["ab", "abcdefgh é日"])
@pytest.mark.parametrize("columns", [1, 7, 256])
def test_adaptive_banded_edit_distance_is_exact(letters, columns, monkeypatch):
    monkeypatch.setattr(edit_distance, "_COLUMNS_PER_MOVE", columns)
    monkeypatch.setattr(edit_distance, "_SHORT_TEXT", 200)
    monkeypatch.setattr(edit_distance, "_LETTERS_PER_EDIT", 100)
    # Synthetic input: random strings with random edits.
    rng = random.Random(columns)
    for size in range(1, 900, 9):
        text = "".join(rng.choices(letters, k=size))
        shorter, longer = sorted(
            (text, apply_random_edits(rng, text, letters)), key=len
        )
        distance = distance_of(longer, shorter)
        for check in (
            edit_distance._myers_within_limit,
            edit_distance.within_edit_distance,
        ):
            assert check(longer, shorter, distance)
            assert not check(longer, shorter, distance - 1)
