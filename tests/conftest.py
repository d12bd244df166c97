"""Shared fixtures: a local Spark session and the test input and output locations."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kitsplit.session import get_session
from kitsplit.sources.warehouse import Warehouse
from tests.shop import Shop, create_large_input_session

# The tests run thousands of tiny queries, too short to benefit from the slower C2 JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", conf)


@pytest.fixture(params=["small", "large"])
def any_size(request, spark) -> SparkSession:
    """Return a session parametrized to use the small-input or large-input code paths."""
    return spark if request.param == "small" else create_large_input_session(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def shop(spark, tmp_path) -> Shop:
    return Shop(spark, tmp_path / "shop")
