"""Test embedding deduplication edges and groups against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from kitsplit.llm.embedding_dedup import HashTables, embedding_groups
from tests.llm.made_up import (
    create_small_block_session,
    reference_connected_components,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to exactly the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_edges_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.standard_normal((60, 32)))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    tight_cluster, loose_cluster = (
        rotate_vectors(base_vectors[[i] * 25], c, rng)
        for i, c in ((1, 0.998), (2, 0.974))
    )
    below_threshold = rotate_vectors(base_vectors[10:30], 0.9499, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            tight_cluster,
            loose_cluster,
            below_threshold,
            7 * base_vectors[[3] * 5],
        ]
    )
    adjacency = (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    group_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = table(
        create_small_block_session(spark), enumerate(vectors.tolist()), SCHEMA
    )
    actual = embedding_groups(vectors_df, recall=0.999999).orderBy("vec_id").collect()
    expected = [
        (i, adjacency[i].sum(), group_ids[i], group_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert [tuple(row) for row in actual] == expected


def test_recall_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = units(rng.standard_normal((500, 64)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.9501, rng)])
    assert (vectors @ vectors.T >= 0.95).sum() == 2 * len(vectors)
    result_df = embedding_groups(table(spark, enumerate(vectors.tolist()), SCHEMA))
    assert 0.94 <= result_df.selectExpr("avg(n_links)").first()[0] <= 1


@pytest.mark.parametrize("count", [10**3, 10**9])
def test_lsh_tables_maintain_recall_across_input_sizes(count):
    rng = np.random.default_rng(2)
    originals = units(rng.standard_normal((600, 64)))
    index = HashTables.sized_for(count, 0.95, 0.97)
    original_buckets, rotated_buckets = (
        np.vstack([buckets for _, buckets in index.buckets(vectors)])
        for vectors in (originals, rotate_vectors(originals, 0.95, rng))
    )
    assert (original_buckets == rotated_buckets).any(axis=1).mean() >= 0.94


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1e-300, 1e-300]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (22, [1.0] * 3),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors), *rows, (None, [1.0, 1.0])], SCHEMA
    )
    actual = (
        embedding_groups(with_conflicting_columns(vectors_df, "cell", "n_links"))
        .orderBy("vec_id")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (None, 0, None, None),
        *[(i, 0, i, True) for i in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(table(spark, [], SCHEMA)).collect() == []
