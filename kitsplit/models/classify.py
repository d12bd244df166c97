"""Binary classifiers for bundle detection and return risk."""

import datetime
import json
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    bool_or,
    col,
    count_if,
    exp,
    expr,
    from_json,
    lit,
    mode,
    to_date,
    unwrap_udt,
    zip_with,
)

from kitsplit.functions.sales import SALE_ID, is_true, is_sale_kind
from kitsplit.functions.text import normalise_key, mentions_bundle
from kitsplit.operators.groups import Groups, join_as_of
from kitsplit.plans.breakout import unsplit_bundle_sales
from kitsplit.sources.scratch import materialize_with_metrics

RETURN_WINDOW_DAYS = 60

# Feature hashing keeps the model size fixed regardless of category cardinality.
_NUM_HASH_FEATURES = 1 << 12
# L2 regularisation strength, expressed as a number of training rows.
_PRIOR_ROWS = 10
# Training stops when the loss stops decreasing. Reaching this iteration limit is a failure.
_GIVE_UP_AFTER = 10_000
_SCORE_DECIMALS = 6

# Aggregates over a product's sales. The title and IDs are deliberately excluded.
_PRODUCT_FEATURES = {
    "without_sku": "avg(int(variant_sku IS NULL))",
    "without_variant_title": "avg(int(variant_title IS NULL))",
    "without_type": "avg(int(product_type IS NULL))",
    "log_price": "coalesce(avg(ln(if(product_price > 0, product_price, NULL))), 0)",
}

# Features available at the time of sale. Payment status is excluded to avoid target leakage.
_SALE_FEATURES = {
    "account": "lower(rtrim(accountname))",
    "size": "lower(rtrim(variant_title))",
    "country": "lower(rtrim(coalesce(billing_country, shipping_country)))",
    "is_company": "int(billing_company IS NOT NULL)",
    "is_discounted": "int(discounts < 0)",
    "log_price": "ln(if(product_price > 0, product_price, NULL))",
    "without_price": "int(coalesce(product_price, 0) <= 0)",
}


class ConvergenceError(RuntimeError):
    """Raised when a model fails to converge, making its probabilities unreliable."""


def _feature_columns(features: Mapping[str, str]) -> list[Column]:
    return [expr(f"{expression} AS {name}") for name, expression in features.items()]


def with_predicted_probability(
    df: DataFrame, feature_cols: list[str], label_col: str, is_training: Column
) -> DataFrame:
    """Add `chance`, the predicted probability that `label_col` is true.

    Fits a logistic regression on the training rows and raises `ConvergenceError` if it does not
    converge. If the training rows lack either class, every row gets their smoothed positive rate.
    """
    df, counts = materialize_with_metrics(
        df, total=count_if(is_training), positive=count_if(is_training & col(label_col))
    )
    if counts["positive"] in (0, counts["total"]):
        return df.withColumn(
            "chance", lit((counts["positive"] + 1) / (counts["total"] + 2))
        )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    hashed = hasher.transform(df).withColumn("label", col(label_col).cast("double"))
    estimator = LogisticRegression(
        regParam=_PRIOR_ROWS / counts["total"],
        standardization=False,
        maxIter=_GIVE_UP_AFTER,
    )
    model = estimator.fit(hashed.filter(is_training))
    if model.summary.totalIterations >= _GIVE_UP_AFTER:
        raise ConvergenceError(
            f"the model of {label_col} is still changing after {_GIVE_UP_AFTER} steps"
        )
    probability = _probability(model)
    return hashed.select(
        *df.columns, F.round(probability, _SCORE_DECIMALS).alias("chance")
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Return the positive-class probability for the sparse vector column `features`.

    `model.transform` would send the training summary and its session to the executors, which
    Spark 4.1 cannot serialise once the session has observed metrics.
    """
    coefficients = json.dumps(model.coefficients.toArray().tolist())
    weights = from_json(lit(coefficients), "array<double>")
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"], vector["values"], lambda index, x: weights[index] * x
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
    )


def detect_bundles(sales: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each product's probability of being a bundle, using the catalogue for labels.

    A fifth of the products are marked `held_out` and excluded from training for evaluation.
    """
    product_sales = sales.filter("product_id IS NOT NULL AND fix_upc IS NULL")
    product_sales = product_sales.withColumn("product", normalise_key("product_id"))
    products = product_sales.groupBy("product").agg(
        is_true(bool_or(mentions_bundle("product_title"))).alias("has_keyword"),
        expr("min(recordseq) % 5 = 0 AS held_out"),
        mode(normalise_key("product_type"), deterministic=True).alias("type"),
        *_feature_columns(_PRODUCT_FEATURES),
    )
    catalogued = bundles.select(
        normalise_key("bundle_upc").alias("product"), lit(True).alias("catalogued")
    )
    products = products.join(catalogued.distinct(), "product", "left").fillna(
        False, "catalogued"
    )
    scored = with_predicted_probability(
        products, ["type", *_PRODUCT_FEATURES], "catalogued", ~col("held_out")
    )
    return scored.selectExpr(
        "product", "catalogued", "has_keyword", "held_out", "chance AS score"
    )


def predict_return_risk(
    sales: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Predict the return probability of each bundle sale in a period, training on earlier sales.

    `returned` indicates whether the sale was actually returned within the return window.
    """
    line_keys = ["order", "variant"]
    # Negate the date so that the as-of join matches each sale to its next return.
    bundle_sales = unsplit_bundle_sales(sales).select(
        "*",
        normalise_key("order_id").alias("order"),
        normalise_key("variant_id").alias("variant"),
        expr("-unix_date(date(day)) AS countdown"),
    )
    bundle_sales = bundle_sales.dropna(subset=[*line_keys, "day"])
    returns = bundle_sales.filter(is_sale_kind("return")).withColumn(
        "version", col("countdown")
    )
    orders = bundle_sales.filter(
        is_sale_kind("order") & (to_date("day") <= last_day)
    ).select(
        "recordseq",
        *line_keys,
        "countdown",
        (to_date("day") < first_day).alias("is_past"),
        *_feature_columns(_SALE_FEATURES),
    )
    is_returned = is_true(expr(f"countdown - version <= {RETURN_WINDOW_DAYS}"))
    labelled = join_as_of(orders, returns, line_keys, "countdown").withColumn(
        "returned", is_returned
    )
    # One return can match both a past and a scored sale of the same order line. Exclude those
    # lines from training to avoid target leakage.
    labelled = Groups(orders, *line_keys).totals(
        labelled, SALE_ID, all_past=bool_and("is_past")
    )
    scored = with_predicted_probability(
        labelled.drop(*line_keys), list(_SALE_FEATURES), "returned", col("all_past")
    )
    return scored.filter("NOT is_past").selectExpr(
        "recordseq", "returned", "chance AS risk"
    )
