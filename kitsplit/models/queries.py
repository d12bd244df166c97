"""Query entry points that run the models on a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from kitsplit.models import classify, demand, prices, titles
from kitsplit.sources.inputs import Inputs


def suggest_catalogue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalogue match for each uncatalogued bundle product."""
    inputs = Inputs(spark, data_dir)
    return titles.suggest_bundles(inputs.sales, inputs.bundles)


def detect_bundle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's probability of being a bundle without using its title."""
    inputs = Inputs(spark, data_dir)
    return classify.detect_bundles(inputs.sales, inputs.bundles)


def bundle_return_risk(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2023, 8, 1),
    last_day: datetime.date = datetime.date(2023, 10, 31),
) -> DataFrame:
    """Predict the return probability of each bundle sold in the period."""
    return classify.predict_return_risk(
        Inputs(spark, data_dir).sales, first_day, last_day
    )


def impute_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every item's price and compute weights that include unpriced items."""
    inputs = Inputs(spark, data_dir)
    return prices.impute_prices(inputs.bundles, inputs.items)


def implied_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's value from the prices of the bundles that contain it."""
    inputs = Inputs(spark, data_dir)
    return prices.estimate_implied_values(inputs.bundles, inputs.items)


def item_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    month: datetime.date = datetime.date(2023, 12, 1),
) -> DataFrame:
    """Return each item's forecast and actual units ordered through bundles in the month."""
    inputs = Inputs(spark, data_dir)
    return demand.forecast_demand(inputs.sales, inputs.bundles, inputs.items, month)
