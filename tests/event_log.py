"""Helpers for capturing a job's physical plans from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class Plans:
    """Physical plans captured at the start of each query execution."""

    def __init__(self):
        self.roots: list[dict] = []

    def operators(self, writing: str | None = None) -> Counter:
        """Count operators in all plans, or only in plans that write to the table `writing`."""
        counts = Counter()
        for nodes in (list(_iter_plan_nodes(root)) for root in self.roots):
            writes = [
                node["simpleString"]
                for node in nodes
                if "InsertInto" in node["nodeName"]
            ]
            if writing is None or any(
                f"/{writing}/write=" in write for write in writes
            ):
                counts.update(node["nodeName"].strip() for node in nodes)
        return counts


def _iter_plan_nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _iter_plan_nodes(child)


@contextmanager
def recorded_plans(spark: SparkSession, folder: Path) -> Iterator[Plans]:
    """Record query plans from all sessions in the context. The result is populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    plans = Plans()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield plans
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"].endswith("SQLExecutionStart"):
                plans.roots.append(event["sparkPlanInfo"])
