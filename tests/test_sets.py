"""Tests comparing set similarity joins and frequent itemset mining with brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import size, spark_partition_id

from kitsplit.operators.itemsets import find_frequent_itemsets
from kitsplit.operators.pairs import pair_join
from kitsplit.operators.similarity import (
    find_best_matches,
    find_candidate_pairs,
    rank_tokens,
    find_similar_pairs,
)
from kitsplit.sources.scratch import materialize
from tests.shop import values


def generate_random_sets(
    seed: int, num_sets: int, sizes: range, vocab_size: int
) -> list[list[str]]:
    """Generate sorted sets of Zipf-distributed tokens; about half are variants of an earlier set."""
    rng = random.Random(seed)
    vocabulary = [f"w{index}" for index in range(vocab_size)]
    weights = [1 / (index + 1) for index in range(vocab_size)]
    sets = []
    for _ in range(num_sets):
        tokens = rng.choices(vocabulary, weights, k=rng.choice(sizes))
        if sets and rng.random() < 0.5:
            tokens = [
                token for token in rng.choice(sets) if rng.random() < 0.85
            ] + tokens[:2]
        sets.append(sorted(set(tokens)))
    return sets


def jaccard(left, right) -> Fraction:
    return Fraction(len({*left} & {*right}), len({*left, *right}) or 1)


@pytest.mark.parametrize("threshold", [Fraction("0.6"), Fraction("0.25")])
def test_similar_pairs_match_brute_force(any_size, threshold):
    sets = dict(enumerate(generate_random_sets(1, 80, range(1, 9), 25)))
    rows = [(set_id, token) for set_id, tokens in sets.items() for token in tokens]
    ranked_df = rank_tokens(
        materialize(any_size.createDataFrame(rows, "id long, token string"))
    )
    pairs = values(
        find_similar_pairs(ranked_df, ranked_df, threshold),
        "left_id",
        "right_id",
        "similarity",
    )
    assert sorted((min(a, b), max(a, b), similarity) for a, b, similarity in pairs) == [
        (a, b, float(jaccard(sets[a], sets[b])))
        for a, b in combinations(sets, 2)
        if jaccard(sets[a], sets[b]) >= threshold
    ]


def test_finds_best_matches_for_small_and_large_sets(spark):
    threshold = Fraction("0.7")
    sets = [[], *generate_random_sets(2, 400, range(1, 40), 60)]
    queries = sets[::3]
    candidates = [tokens for index, tokens in enumerate(sets) if index % 3]
    matches = find_best_matches(
        spark.createDataFrame(
            [(tokens,) for tokens in queries], "tokens array<string>"
        ),
        spark.createDataFrame(
            list(enumerate([*candidates, None])), "id long, tokens array<string>"
        ),
        threshold,
    ).collect()
    best_scores = {
        tuple(tokens): max(jaccard(tokens, other) for other in candidates)
        for tokens in queries
    }
    expected = {
        tokens: float(score)
        for tokens, score in best_scores.items()
        if score >= threshold
    }
    assert {len(tokens) > 13 for tokens in expected} == {True, False}
    assert {tuple(match.tokens): match.similarity for match in matches} == expected
    assert all(
        float(jaccard(m.tokens, candidates[m.id])) == m.similarity for m in matches
    )


@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_itemsets_match_brute_force(any_size, min_support):
    baskets = generate_random_sets(3, 60, range(1, 12), 20)
    rows = [(f"b{n}", item) for n, items in enumerate(baskets) for item in items]
    basket_items_df = any_size.createDataFrame(rows * 2, "basket string, item string")
    counts = Counter(
        s for items in baskets for n in (2, 3, 4) for s in combinations(items, n)
    )
    actual = {
        tuple(items): count
        for items, count in values(
            find_frequent_itemsets(basket_items_df, min_support, 4)
        )
    }
    assert actual == {
        items: count for items, count in counts.items() if count >= min_support
    }


def test_large_basket_contributes_to_support_without_enumerating_pairs(spark):
    # The 'giant' basket has 100,000 frequent items, which would expand to five billion pairs.
    baskets_expr = "array('giant', concat('a', id div 2), concat('b', id div 2))"
    basket_items_df = spark.range(100_000).selectExpr(
        f"explode({baskets_expr}) AS basket", "string(id) AS item"
    )
    itemsets_df = find_frequent_itemsets(basket_items_df, min_support=3, max_size=4)
    assert values(itemsets_df.groupBy(size("items"), "support").count()) == [
        (2, 3, 50_000)
    ]


def test_pair_join_distributes_large_basket_across_partitions(any_size):
    basket_items_df = any_size.range(2003).selectExpr("id div 2000 AS basket", "id")
    left_df = basket_items_df.toDF("basket", "first")
    right_df = basket_items_df.toDF("basket", "second")
    pairs_df = pair_join(
        left_df, right_df, ["basket"], "first < second", spread_by=("first", "second")
    )
    partition_ids_df = pairs_df.select(spark_partition_id().alias("task"))
    partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 2000 * 1999 // 2 + 3
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_candidate_pairs_exclude_variants_of_same_product(spark):
    tokens_expr = "explode(array('a', 'b', 'c', 'd', string(id))) AS token"
    ranked_df = materialize(
        rank_tokens(spark.range(1000).selectExpr("id", "'p' AS product", tokens_expr))
    )
    assert find_candidate_pairs(
        ranked_df, ranked_df, Fraction("0.6"), differing_in="product"
    ).isEmpty()
