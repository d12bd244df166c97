"""Tests that batched line-pair comparison matches comparing each pair individually."""

import random
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kitsplit.llm import edit_batches, line_dedup, line_pairs, line_sketch
from kitsplit.sources import scratch
from tests.llm.made_up import (
    documents,
    create_small_block_session,
    reference_connected_components,
    generate_text,
    table,
)
from tests.llm.test_line_dedup import edit_distance, reference_dedup


def apply_random_edits(rng: random.Random, text: str, letters: str) -> str:
    for _ in range(rng.randint(0, len(text) // 4 + 1)):
        pos = rng.randint(0, len(text))
        inserted = "".join(rng.choices(letters, k=rng.randint(0, 2)))
        text = text[:pos] + inserted + text[pos + rng.randint(0, 2) :]
    rotation = rng.choice([0, 0, len(text) // 10])
    return text[rotation:] + text[:rotation]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh é\0😀日"])
def test_batched_similarity_matches_exact_edit_distance(letters, monkeypatch):
    # Synthetic data: random strings paired with randomly edited copies.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(letters, k=length)) for length in [*range(420), *range(40)]
    ]
    texts += [apply_random_edits(rng, text, letters) for text in texts]
    left, right = np.arange(len(texts)).reshape(2, -1)
    distances = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    max_lengths = np.array([*map(len, texts)]).reshape(2, -1).max(axis=0)
    for table_bytes in (1 << 24, 1 << 19):
        monkeypatch.setattr(edit_batches, "_TABLE_BYTES", table_bytes)
        for percent in (0, 50, 70, 75, 80, 85, 90, 100):
            actual = edit_batches.EditSimilarityChecker(
                pa.array(texts), percent / 100
            ).similar(left, right)
            assert (
                actual.tolist()
                == (100 * distances <= (100 - percent) * max_lengths).tolist()
            )


def test_lines_with_shared_passage_are_not_shuffled_per_pair(spark, monkeypatch):
    passage = generate_text(0, 14, "bb")
    texts = [
        f"{generate_text(doc_id, 3 + doc_id % 5)} {passage} {generate_text(doc_id, 2 + doc_id % 4, 'cc')}"
        for doc_id in range(90)
    ]
    expected = reference_dedup(texts)
    assert 5 <= expected.count("") <= 60
    line_count = spark.sparkContext.accumulator(0)
    normalise = line_dedup.normalise

    def count_and_normalise(lines):
        line_count.add(len(lines))
        return normalise(lines)

    monkeypatch.setattr(line_dedup, "normalise", count_and_normalise)
    monkeypatch.setattr(line_pairs, "_LEAST_TILE_PAIRS", 1 << 20)
    monkeypatch.setattr(line_pairs, "_TILE_BYTES", 10_000)
    deduped_df = line_dedup.dedup_lines(
        documents(create_small_block_session(spark), enumerate(texts))
    )
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == expected
    assert len(texts) < line_count.value <= 15 * len(texts)


def test_line_pairs_with_shared_passage_are_not_materialised(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(0, 24, "bb")
    texts = [f"{generate_text(doc_id, 12)} {passage}" for doc_id in range(1500)]
    scratch_dirs = (f"{tmp_path}/{step}" for step in count())
    monkeypatch.setattr(scratch, "scratch_folder", lambda *_: next(scratch_dirs))
    line_dedup.dedup_lines(documents(spark, enumerate(texts)))
    num_bucket_entries = len(texts) * len(line_sketch.plan_bands(len(texts), 0.8))
    assert (
        max(pq.read_table(step_dir).nbytes for step_dir in tmp_path.iterdir())
        <= 32 * num_bucket_entries
    )


@pytest.mark.parametrize("tile_pairs", [40, 1 << 21])
def test_tiles_link_only_clusters_with_similar_lines_in_same_bucket(
    spark, monkeypatch, tile_pairs
):
    monkeypatch.setattr(line_pairs, "_TILE_PAIRS", tile_pairs)
    rng, ids = random.Random(0), range(90)
    texts = [f"{generate_text(i % 9, 20, 'bb')} {i}" for i in ids]
    clusters = [i % 4 if i < 30 else i for i in ids]
    buckets = [set(rng.sample(range(24), rng.randint(1, 2))) for _ in ids]
    known_edges = [*enumerate(clusters)]
    similar_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if a % 9 == b % 9 and buckets[a] & buckets[b]
    ]
    entries = [(bucket, i, clusters[i]) for i in ids for bucket in buckets[i]]
    members_df = table(spark, entries, "list long, id long, cluster long")
    lines_df = table(spark, enumerate(texts), "id long, line string")
    edges_df = line_pairs.cluster_links(
        members_df,
        lambda ids_df: lines_df.join(ids_df, "id"),
        line_dedup.normalise,
        0.8,
    )
    expected = reference_connected_components(ids, known_edges + similar_pairs)
    assert 10 < len(set(expected.values())) < 50
    assert (
        reference_connected_components(ids, known_edges + edges_df.collect())
        == expected
    )


def test_bucket_filter_keeps_lines_with_candidate_matches(monkeypatch):
    texts = pa.array([generate_text(seed, 30, "bb") for seed in (0, 1, 2, 0, 3, 1)])
    entries = np.column_stack(
        [[7] * 6, range(10, 16), *line_sketch.line_signatures(texts)]
    )[::-1]
    filtered = (
        line_sketch._filter_buckets(entries, 0.8).drop_columns("list").to_pydict()
    )
    assert filtered == {
        "id": [11, 13, 15],
        "head": [None, 10, None],
        "mated": [True, False, True],
    }
    monkeypatch.setattr(line_sketch, "_SHORT_LIST", 5)
    assert line_sketch._filter_buckets(entries, 0.8)["mated"].to_pylist() == [True] * 5


@pytest.mark.parametrize("width", [0, 4, 5])
def test_band_buckets_preserve_ids_with_large_gaps(spark, width):
    ids = [7, 3, 1 << 40, 135, 40_000, 8, 9, 1 << 33]
    rows = [
        (line_id, random.Random(i % 5).randbytes(128)) for i, line_id in enumerate(ids)
    ]
    sketches_df = table(spark, rows, "id long, least binary").coalesce(1)
    buckets = {}
    for bucket, line_id in line_sketch._shared_keys(
        sketches_df, [[*range(width)]], 3
    ).collect():
        buckets.setdefault(bucket, []).append(line_id)
    expected = [[3, 9], [7, 8], [1 << 33, 1 << 40]] if width else [sorted(ids)]
    assert sorted(map(sorted, buckets.values())) == expected
