"""Tests for models, sketches and sampling: holdout accuracy, data leakage and determinism."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kitsplit.models import classify
from kitsplit.models.classify import (
    ConvergenceError,
    detect_bundles,
    predict_return_risk,
)
from kitsplit.models.demand import forecast_demand
from kitsplit.models.prices import estimate_implied_values, impute_prices
from kitsplit.operators.ridge import solve_ridge
from kitsplit.reports.controls import sample_for_audit
from kitsplit.reports.orders import order_reach, unit_price_quantiles
from kitsplit.sources.inputs import Inputs
from kitsplit.specs import with_shared_definitions
from tests.compare import run_sql
from tests.shop import sale, values

SCORED_PERIOD = datetime.date(2023, 8, 1), datetime.date(2023, 10, 31)
FORECAST_MONTH = datetime.date(2023, 12, 1)


@pytest.fixture(scope="module")
def small(spark, data_root) -> Inputs:
    return Inputs(spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def large(spark, data_root) -> Inputs:
    return Inputs(spark, data_root / "sf0.1")


def sql(statement: str, inputs: Inputs) -> pd.DataFrame:
    return run_sql(with_shared_definitions(statement), inputs.folder).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def assert_same_estimates(
    expected_df: DataFrame, actual_df: DataFrame, key_col: str, estimate_col: str
) -> None:
    expected = pytest.approx(
        dict(values(expected_df, key_col, estimate_col)), abs=1.5e-6
    )
    assert dict(values(actual_df, key_col, estimate_col)) == expected


def test_bundle_scores_meet_holdout_auc_threshold(large):
    scored_pdf = detect_bundles(large.sales, large.bundles).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert area_under_roc(holdout_pdf.catalogued, holdout_pdf.score) >= 0.93


def test_bundle_scores_ignore_holdout_labels_titles_and_row_order(small):
    scored_df = detect_bundles(small.sales, small.bundles)
    flipped_labels_df = scored_df.where("catalogued != held_out").selectExpr(
        "product AS bundle_upc"
    )
    masked_titles_df = small.sales.withColumn("product_title", lit("x")).repartition(3)
    assert_same_estimates(
        scored_df,
        detect_bundles(masked_titles_df, flipped_labels_df),
        "product",
        "score",
    )


def test_return_risk_meets_out_of_time_auc_and_calibration_thresholds(large):
    scored_pdf = predict_return_risk(large.sales, *SCORED_PERIOD).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf.returned, scored_pdf.risk) >= 0.65
    assert 0.75 <= scored_pdf.risk.mean() / scored_pdf.returned.mean() <= 1.33


def test_return_risk_does_not_leak_labels_of_scored_sales(small):
    scored_df = predict_return_risk(small.sales, *SCORED_PERIOD)
    returns_df = small.sales.join(scored_df, "recordseq", "semi").withColumn(
        "sale_kind", lit("return")
    )
    all_returned_df = small.sales.union(returns_df).withColumn(
        "financial_status", lit("refunded")
    )
    rescored_df = predict_return_risk(all_returned_df, *SCORED_PERIOD)
    assert set(values(rescored_df, "returned")) == {True}
    assert_same_estimates(scored_df, rescored_df, "recordseq", "risk")


def test_unconverged_fit_raises_convergence_error(small, monkeypatch):
    monkeypatch.setattr(classify, "_GIVE_UP_AFTER", 3)
    with pytest.raises(ConvergenceError):
        predict_return_risk(small.sales, *SCORED_PERIOD)


def test_imputed_prices_halve_median_baseline_error_and_weights_sum_to_one(large):
    items_pdf = impute_prices(large.bundles, large.items).toPandas()
    assert (items_pdf.predicted_price > 0).all()
    test_pdf = items_pdf[items_pdf.role == "test"]
    train_median = items_pdf[items_pdf.role == "train"].bundle_item_price.median()
    log_mae = np.log(test_pdf.predicted_price / test_pdf.bundle_item_price).abs().mean()
    assert log_mae <= np.log(train_median / test_pdf.bundle_item_price).abs().mean() / 2
    assert np.allclose(
        items_pdf.dropna(subset="weight").groupby("bundle_id").weight.sum(), 1
    )


def test_imputation_does_not_leak_test_prices(small):
    perturbed_price = expr("bundle_item_price * if(bundle_item_id % 5 = 0, 3, 1)")
    perturbed_df = impute_prices(
        small.bundles, small.items.withColumn("bundle_item_price", perturbed_price)
    )
    original_df = impute_prices(small.bundles, small.items)
    assert_same_estimates(
        original_df, perturbed_df, "bundle_item_id", "predicted_price"
    )


def test_forecast_outperforms_monthly_mean_and_last_month_baselines(large):
    items_pdf = forecast_demand(
        large.sales, large.bundles, large.items, FORECAST_MONTH
    ).toPandas()
    november_pdf = sql(
        """SELECT item_upc, sum(ordered_item_quantity)::DOUBLE AS november FROM parent_items
           WHERE date_trunc('month', day) = '2023-11-01' GROUP BY ALL""",
        large,
    )
    items_pdf = items_pdf.merge(november_pdf, how="left").fillna({"november": 0})

    def mean_squared_log_error(forecast: pd.Series) -> float:
        return ((np.log1p(forecast) - np.log1p(items_pdf.actual_units)) ** 2).mean()

    assert (items_pdf.forecast_units >= 0).all()
    assert mean_squared_log_error(items_pdf.forecast_units) < min(
        mean_squared_log_error(items_pdf.past_units / 23),
        mean_squared_log_error(items_pdf.november),
    )


def test_forecast_does_not_leak_sales_from_target_month(small):
    forecast_dfs = [
        forecast_demand(sales_df, small.bundles, small.items, FORECAST_MONTH)
        for sales_df in (small.sales, small.sales.where("day < '2023-12-01'"))
    ]
    assert_same_estimates(*forecast_dfs, "item_upc", "forecast_units")


def test_forecast_learns_from_small_training_set_and_older_history(shop):
    def forecast(quantity_expr: str) -> float:
        sales_df = shop.sales.withColumn("ordered_item_quantity", expr(quantity_expr))
        return forecast_demand(
            sales_df, shop.bundles, shop.items, FORECAST_MONTH
        ).first()[-1]

    month_starts = [
        datetime.datetime(2022 + offset // 12, offset % 12 + 1, 1)
        for offset in range(23)
    ]
    shop.fill(sales=[sale(key, day=day) for key, day in enumerate(month_starts)])
    # Units alternate between 0 and 30, so a moving average of recent months would predict 10.
    assert forecast("recordseq % 2 * 30") > 20
    # Swapping the first two months' units leaves the last six months' training examples unchanged.
    swapped_expr = "if(recordseq < 2, 1 - recordseq, recordseq % 2) * 30"
    assert forecast(swapped_expr) != forecast("recordseq % 2 * 30")


def test_implied_values_match_dense_solution(small):
    items_pdf = sql(
        """SELECT * FROM items JOIN bundle USING (bundle_id) WHERE bundle_price > 0
           QUALIFY bool_and(item_upc IS NOT NULL AND (bundle_item_price > 0) IS TRUE)
               OVER (PARTITION BY bundle_id)""",
        small,
    )
    design = pd.crosstab(items_pdf.bundle_id, items_pdf.item_upc).astype(float)
    bundle_prices = items_pdf.groupby("bundle_id").bundle_price.first()
    list_prices = items_pdf.groupby("item_upc").bundle_item_price.mean()
    expected = np.linalg.solve(
        design.T @ design + np.eye(len(list_prices)),
        design.T @ bundle_prices + list_prices,
    )
    actual = dict(
        values(
            estimate_implied_values(small.bundles, small.items),
            "item_upc",
            "implied_value",
        )
    )
    assert actual == pytest.approx(dict(zip(design.columns, expected)), abs=1e-5)


def test_ridge_solves_components_exceeding_task_limit_with_joins(spark):
    rng = np.random.default_rng(0)
    design = np.zeros((14, 8))
    design[:12, :6], design[:12, 0], design[12:, 6:] = rng.integers(0, 3, (12, 6)), 1, 2
    targets = rng.normal(0, 10, 14)
    nonzero_indices = np.argwhere(design).tolist()
    terms_df = spark.createDataFrame(
        [
            (i, f"u{j}", float(design[i, j]), float(targets[i]))
            for i, j in nonzero_indices
        ],
        "equation long, unknown string, factor double, target double",
    )
    actual = dict(values(solve_ridge(terms_df, tolerance=1e-6, terms_per_task=10)))
    expected = np.linalg.solve(design.T @ design + np.eye(8), design.T @ targets)
    assert actual == pytest.approx(
        {f"u{j}": x for j, x in enumerate(expected)}, abs=1e-6
    )


def test_order_reach_is_accurate_and_ignores_duplicates_beyond_sketch_capacity(shop):
    shop.fill()
    orders_df = shop.sales.withColumn("order_id", expr("explode(sequence(1, 200000))"))
    orders_df = orders_df.withColumn("order_id", col("order_id").cast("string"))
    reach = values(order_reach(orders_df, shop.bundles, shop.items))
    assert [row[-1] for row in reach] == pytest.approx([200_000] * 6, rel=0.05)
    duplicated_df = orders_df.union(orders_df).repartition(5)
    assert (
        values(order_reach(duplicated_df, shop.bundles, shop.items.union(shop.items)))
        == reach
    )


def test_price_quantiles_have_at_most_one_percent_rank_error(large):
    exact_pdf = sql(
        """SELECT item_upc, list_sort(list(net_sales * weight / net_quantity)) AS prices
           FROM parent_items WHERE net_quantity > 0 AND net_sales * weight IS NOT NULL
           GROUP BY ALL""",
        large,
    )
    estimates_pdf = unit_price_quantiles(
        large.sales, large.bundles, large.items
    ).toPandas()
    for item in estimates_pdf.merge(exact_pdf).itertuples():
        count = len(item.prices)
        for quantile, estimate in ((0.1, item.p10), (0.5, item.p50), (0.9, item.p90)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                item.prices[min_rank - 1] - 1e-6
                <= estimate
                <= item.prices[max_rank - 1] + 1e-6
            )


def test_audit_sample_is_unbiased_and_independent_of_row_order(large):
    sample_df = sample_for_audit(large.sales)
    sampled_keys = values(sample_df, "recordseq")
    assert len(set(sampled_keys)) == len(sampled_keys)
    assert (
        values(sample_for_audit(large.sales.repartition(7)), "recordseq")
        == sampled_keys
    )
    assert values(sample_for_audit(large.sales, seed=1), "recordseq") != sampled_keys

    medians_query = "SELECT filedate, account, median(recordseq) AS middle FROM parents GROUP BY ALL"
    sample_pdf = (
        sample_df.where("batch_parents > 20")
        .toPandas()
        .merge(sql(medians_query, large))
    )
    assert abs(
        (sample_pdf.recordseq < sample_pdf.middle).mean() - 0.5
    ) <= 2 / math.sqrt(len(sample_pdf))
