"""Spark configuration. The library runs on any session; `get_session` builds a tuned one."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Hot key detection is skipped for inputs up to this size.
SMALL_INPUT_BYTES = "spark.kitsplit.smallInputBytes"
# A key with more rows than this is treated as skewed and distributed across several tasks.
HOT_KEY_ROWS = "spark.kitsplit.hotKeyRows"
# A table with more rows than this is never broadcast by the library.
BROADCAST_ROWS = "spark.kitsplit.broadcastRows"
# Many-to-many joins split each side's rows for a key into blocks of about this size.
PAIR_BLOCK_ROWS = "spark.kitsplit.pairBlockRows"
# Approximate limit on stored bytes per task when rewriting several partitions of a table.
REWRITE_TASK_BYTES = "spark.kitsplit.rewriteTaskBytes"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 32 << 20,
    HOT_KEY_ROWS: 100_000,
    BROADCAST_ROWS: 500_000,
    PAIR_BLOCK_ROWS: 256,
    REWRITE_TASK_BYTES: 16 << 20,
}

_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Whole-stage codegen over all 52 sales columns takes the JVM so long to compile that full-row
# jobs run at half speed. Above this many columns, Spark generates small methods instead.
WIDE_ROWS_CONF = {"spark.sql.codegen.maxFields": "40"}
# A small shuffle partition can still be expensive if it fans out or writes many table partitions.
HEAVY_WRITES_CONF = {
    **WIDE_ROWS_CONF,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
# Spark buffers and sorts a task's rows by output partition before writing. Concurrent writers
# skip that sort until a task reaches the writer limit, after which it sorts the remaining rows.
# Each open file buffers a row group, so the default row group size is divided among them.
MAX_OPEN_FILES = 8
UNSORTED_WRITES_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1),
    "parquet.block.size": str((128 << 20) // MAX_OPEN_FILES),
}
# Several copies of an Arrow batch are held across the JVM, Python and off-heap memory. At this
# size its buffers come from the JVM's pool; larger ones are reallocated for each batch.
SMALL_ARROW_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# The vectorized reader holds this many rows in one array, so keep it low for whole documents.
LONG_TEXTS_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}
# Hashes rarely repeat, so the writer would build a dictionary only to fall back to plain encoding.
NO_DICTIONARY_ENCODING_CONF = {"parquet.enable.dictionary": "false"}
# Hashes are incompressible, so a codec would only add copying overhead to every read.
UNCOMPRESSED_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}
# Below this partition size, task startup overhead dominates and the next step gets tiny files.
COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4m"}
# Packed numbers are cheap to process per byte, so they need much larger partitions.
PACK_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "24m"}
# List aggregation falls back to sorting above 128 keys, but thousands of short lists fit in memory.
OBJECT_HASH_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768"
}
# Delete shuffle files once a step is materialized instead of waiting for the driver's next GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Streaming state holds every order line and file line seen so far, which outgrows the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SESSION_CONF = {
    **WIDE_ROWS_CONF,
    **SMALL_ARROW_BATCHES_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The passes of a job generate identical code, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("kitsplit").config(
        map={**_SESSION_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the settings and its own temporary views."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        clone.conf.set(name, value)
    return clone


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a kitsplit setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


@contextmanager
def use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    unset = {
        name: settings[name] for name in settings if spark.conf.get(name, None) is None
    }
    with _override_conf(spark, unset):
        yield


@contextmanager
def limit_task_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes at `REWRITE_TASK_BYTES`.

    Smaller sizes already set on the session are preserved. A Parquet row group is never split.
    """
    max_bytes = get_setting(spark, REWRITE_TASK_BYTES)
    sizes = {
        name: min(max_bytes, _parse_byte_size(spark.conf.get(name, str(max_bytes))))
        for name in _TASK_SIZE_KEYS
    }
    with _override_conf(spark, sizes):
        yield


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as "128m", to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
