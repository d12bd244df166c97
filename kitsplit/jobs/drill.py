"""Recovery drill that verifies, on real storage, that retrying an interrupted run completes it."""

import datetime
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from kitsplit.functions.money import sum_amounts, sum_or_zero
from kitsplit.jobs.breakout import (
    AFTER_WRITES,
    BEFORE_WRITES,
    BETWEEN_WRITES,
    Options,
    break_out_batch,
)
from kitsplit.session import clone_session
from kitsplit.sources.tables import ARCHIVE, SALES
from kitsplit.sources.warehouse import Warehouse

STOP_POINTS = (BEFORE_WRITES, BETWEEN_WRITES, AFTER_WRITES)


class InjectedFailure(Exception):
    """Raised to interrupt a run deliberately."""


def options_failing_at(stop_point: str) -> Options:
    """Return options that make a run raise `InjectedFailure` at `stop_point`."""

    def fail_at_stop_point(point: str) -> None:
        if point == stop_point:
            raise InjectedFailure(point)

    return Options(progress=fail_at_stop_point)


def run_recovery_drill(
    warehouse_factory: Callable[[], Warehouse], filedate: datetime.date, account: str
) -> DataFrame:
    """Fail and retry a run at each `stop_point` on a fresh warehouse copy; return control totals.

    The totals should match across stop points, with no duplicate keys or remaining parents. The
    drills run concurrently in separate sessions, because a job changes its session's
    configuration while it writes.
    """

    def fail_and_retry(stop_point: str, warehouse: Warehouse) -> DataFrame:
        with suppress(InjectedFailure):
            break_out_batch(
                warehouse,
                filedate,
                account,
                options_failing_at(stop_point),
                run_id="drill",
            )
        reopened = Warehouse(warehouse.spark, warehouse.root)
        return break_out_batch(reopened, filedate, account, run_id="drill").replaced

    warehouses = {point: warehouse_factory() for point in STOP_POINTS}
    futures = {}
    with ThreadPoolExecutor(len(warehouses)) as pool:
        for point, warehouse in warehouses.items():
            isolated = Warehouse(clone_session(warehouse.spark), warehouse.root)
            futures[point] = pool.submit(
                inheritable_thread_target(isolated.spark)(fail_and_retry),
                point,
                isolated,
            )
    totals = [
        _control_totals(warehouse, futures[point].result()).select(
            lit(point).alias("stop_point"), "*"
        )
        for point, warehouse in warehouses.items()
    ]
    return reduce(DataFrame.union, totals)


def _control_totals(warehouse: Warehouse, parents: DataFrame) -> DataFrame:
    snapshot = warehouse.snapshot()
    per_key = (
        snapshot.read(SALES.name)
        .groupBy("recordseq")
        .agg(count("*").alias("copies"), sum_amounts("net_sales").alias("net_sales"))
        .join(parents.selectExpr("recordseq", "true AS is_parent"), "recordseq", "left")
    )
    return per_key.agg(
        sum_or_zero("copies").alias("sales_rows"),
        count("recordseq").alias("distinct_keys"),
        snapshot.read(ARCHIVE.name).agg(count("*")).scalar().alias("archive_rows"),
        count("is_parent").alias("parents_left"),
        sum_or_zero("net_sales").alias("net_sales"),
    )
