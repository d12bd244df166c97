"""Tests of budget fitting against brute force and of source targets against a reference."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitsplit.llm.knapsack import fit_budget
from kitsplit.llm.mixing import MixConfig, cycled_weights, mix_documents, plan_mix
from kitsplit.llm.queries import SOURCE_SIZES_SQL, source_mix
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import generate_text, table, with_conflicting_columns
from tests.shop import create_large_input_session

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["B"] * 120 + ["a"] * 2 + ["b"] * 17 + ["é"] * 40 + [None] * 30
ROWS = [(i, generate_text(i, 5 + i % 9), source) for i, source in enumerate(SOURCES)]


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source in uncapped
            if size_per_weight * uncapped[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: size_per_weight * weight for source, weight in uncapped.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}


@settings(deadline=None, max_examples=200, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 9000), st.integers(1, 5), min_size=1, max_size=4
    ),
    share=st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(histogram, share):
    lengths = np.array([*histogram])
    counts = np.array([*histogram.values()])
    budget = int(share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    candidates = np.array([*product(*[range(count + 1) for count in counts])])
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert (
        abs(selected_counts @ lengths - budget)
        == np.abs(candidates @ lengths - budget).min()
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(20, 20_000)
    counts = 10**11 // lengths
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=1e-3)


def test_plan_meets_source_targets_and_is_deterministic(spark):
    def collect_plan(docs_df, config=MixConfig()):
        return sorted(
            plan_mix(docs_df, cycled_weights(docs_df, (1, 2, 3)), config).collect()
        )

    plan = collect_plan(
        with_conflicting_columns(
            table(spark, ROWS, DOCS_SCHEMA), "size", "weight", "origin"
        )
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row, (_, text, source) in zip(plan, ROWS, strict=True):
        source_sizes[source] += len(text.split())
        sampled_sizes[source] += row.taken
        assert row.taken in [copies * len(text.split()) for copies in range(4)]
    targets = reference_target_sizes(
        source_sizes, {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }

    assert (
        collect_plan(
            table(
                create_large_input_session(spark), reversed(ROWS), DOCS_SCHEMA
            ).repartition(3)
        )
        == plan
    )
    assert collect_plan(table(spark, ROWS, DOCS_SCHEMA), MixConfig(seed=1)) != plan


def test_mix_handles_edge_case_rows_and_weights(spark):
    long_text = "w " * 500_000
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, " ", "void"),
    ]
    rows += [(4, long_text, None), (5, "d", "unweighted"), (6, "e", "negative")]
    weights = [("x", 1.0), ("x", None), ("void", 1.0), (None, 1.0), ("negative", -1.0)]
    docs_df = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA), "copies")
    mixed_df = mix_documents(
        docs_df, table(spark, weights, "source string, weight double")
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, None: 3, 4: 1}


def test_empty_input_returns_empty_plan(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    assert plan_mix(docs_df, cycled_weights(docs_df, (1,))).collect() == []


def test_source_sizes_match_sql_on_generated_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        source_mix(spark, data_dir), run_sql(SOURCE_SIZES_SQL, data_dir), partial=True
    )
