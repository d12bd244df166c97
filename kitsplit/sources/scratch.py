"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached, so they survive executor loss and Spark can plan
downstream joins from accurate size statistics.
"""

import logging
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kitsplit.session import SMALL_ARROW_BATCHES_CONF, WIDE_ROWS_CONF, use_default_conf

CHECKPOINT_DIR = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/kitsplit/{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kitsplit-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = path or scratch_folder(spark, "step")
    with use_default_conf(spark, WIDE_ROWS_CONF | SMALL_ARROW_BATCHES_CONF):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Materialize the DataFrame bucketed by `column`, so grouping or joining on it needs no shuffle.

    Spark only reads bucketing metadata from a catalog, so a table is registered temporarily.
    """
    spark = df.sparkSession
    table_name = f"kitsplit_step_{uuid.uuid4().hex}"
    with use_default_conf(spark, SMALL_ARROW_BATCHES_CONF):
        writer = df.write.bucketBy(num_buckets, column)
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, "step"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    df: DataFrame, path: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame, collecting `count` and the given aggregates in the same pass."""
    observation = Observation()
    aggregates = {"count": expr("count(*)"), **aggregates}
    observed_df = df.observe(
        observation, *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return materialize(observed_df, path), observation.get


def materialize_with_count(
    df: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame, counting its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, path)
    return materialized_df, metrics["count"]


def report(df: DataFrame, description: str) -> DataFrame:
    """Save rows for review and, if there are any, log a warning with their count and path."""
    path = scratch_folder(df.sparkSession, "report")
    report_df, row_count = materialize_with_count(df, path)
    if row_count:
        log.warning("%d %s, listed in %s", row_count, description, path)
    return report_df
