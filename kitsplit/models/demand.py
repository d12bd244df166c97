"""One-month-ahead demand forecasts for items sold in bundles."""

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kitsplit.functions.money import sum_or_zero
from kitsplit.plans.breakout import unsplit_bundle_sales
from kitsplit.reports.revenue import aggregate_item_sales
from kitsplit.sources.scratch import materialize_with_metrics

# L2 regularisation strength, as a number of examples. Stabilises the fit on small training sets.
_PRIOR_EXAMPLES = 10

# Windows for summing an item's ordered units. `ago` is the lag in months from the reference month.
_LOOKBACK_WINDOWS = {
    "last_month": "ago = 1",
    "second_last_month": "ago = 2",
    "third_last_month": "ago = 3",
    "last_quarter": "ago BETWEEN 1 AND 3",
    "last_half_year": "ago BETWEEN 1 AND 6",
    "past_units": "ago > 0",
}
_FEATURES = {
    **{
        f"log_{window}": f"ln(1 + greatest({window}, 0))"
        for window in _LOOKBACK_WINDOWS
    },
    "log_age": "ln(age)",
    "log_rate": "ln(1 + greatest(past_units, 0) / age)",
}
_LABEL = "ln(1 + greatest(units, 0))"


def forecast_demand(
    sales: DataFrame, bundles: DataFrame, items: DataFrame, month: datetime.date
) -> DataFrame:
    """Forecast the units ordered in `month` for each item previously sold in a bundle.

    Fits one regression across all items and preceding months to predict monthly units from an
    item's history. `actual_units` is for evaluation only. If sales only began in the previous
    month, there is no training data and the forecast falls back to that month's units.
    """
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    ]
    history, counts = materialize_with_metrics(
        _build_item_histories(sales, bundles, items, month).selectExpr(
            "*", *feature_exprs
        ),
        examples=expr("count_if(in_hand < 0)"),
    )
    forecast_expr = "last_month"
    if counts["examples"]:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        history = assembler.transform(history).selectExpr("*", f"{_LABEL} AS label")
        estimator = LinearRegression(
            solver="normal", regParam=_PRIOR_EXAMPLES / counts["examples"]
        )
        model = estimator.fit(history.filter("in_hand < 0"))
        history = model.transform(history)
        forecast_expr = "expm1(prediction)"
    return history.filter("in_hand = 0").selectExpr(
        "item_upc",
        "past_units",
        "units AS actual_units",
        f"round(greatest({forecast_expr}, 0), 6) AS forecast_units",
    )


def _build_item_histories(
    sales: DataFrame, bundles: DataFrame, items: DataFrame, month: datetime.date
) -> DataFrame:
    """Compute `units`, `age` and lookback totals for each item in each month after its first.

    `in_hand` is the reference month, as an offset from the forecast month (0).
    """
    month_offset = expr(f"(year(day) - {month.year}) * 12 + month(day) - {month.month}")
    bundle_sales = unsplit_bundle_sales(sales).withColumns(
        {"month": month_offset, "net_quantity": col("ordered_item_quantity")}
    )
    windows = {"units": "ago = 0", **_LOOKBACK_WINDOWS}
    return (
        aggregate_item_sales(bundle_sales.filter("month <= 0"), bundles, items, "month")
        .groupBy("item_upc", "month")
        .agg(sum_or_zero("units").alias("ordered"))
        .selectExpr("*", "explode(sequence(month, 0)) AS in_hand")
        .selectExpr("*", "in_hand - month AS ago")
        .groupBy("item_upc", "in_hand")
        .agg(
            F.max("ago").alias("age"),
            *[
                expr(f"sum(if({condition}, ordered, 0)) AS {name}")
                for name, condition in windows.items()
            ],
        )
        .filter("age > 0")
    )
