"""Versioned Parquet tables with atomic multi-table transactions.

A job updates both the sales table and the archive, and readers must see both changes or neither.
Plain Parquet supports neither row deletes nor multi-table commits, so each change is written to a
new directory. A small manifest, written last, lists the directories that make up every table::

    <root>/_versions/00000007.json
    <root>/storefront_sales/write=7-<id>/filedate=2023-06-15/part-*.parquet

Files are never modified or deleted. A failed job leaves only unreferenced directories, and a
DataFrame stays pinned to the version it was read from. A warehouse supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from kitsplit.session import HEAVY_WRITES_CONF, limit_task_size, use_default_conf
from kitsplit.sources.conform import conform
from kitsplit.sources.files import Folder
from kitsplit.sources.tables import INT, TEXT, Table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An empty Parquet dataset that lets SQL views infer a table's schema.
_SCHEMA_FOLDER = "write=0-schema"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class _Stored:
    """A table's manifest entry: its data directories, attached source and superseded partitions."""

    table: Table
    folders: Collection[str] = ()
    source: str | None = None
    superseded: Collection[str] = ()
    last_id: int | None = None

    def to_json(self) -> dict:
        table_attrs = {**vars(self.table), "schema": self.table.schema.jsonValue()}
        return {**vars(self), "table": table_attrs}

    @classmethod
    def from_json(cls, data: dict) -> "_Stored":
        table_attrs = {
            **data["table"],
            "schema": StructType.fromJson(data["table"]["schema"]),
        }
        return cls(**{**data, "table": Table(**table_attrs)})


def _partition_label(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column."""
    return [row[0] for row in df.select(column).distinct().collect()]


def in_partitions(table: Table, values: Collection) -> Column:
    """Build a partition predicate that never evaluates to null. None selects the null partition."""
    labels = {_partition_label(value) for value in values}
    partition_col = table.partition_by
    dtype = table.schema[partition_col].dataType.simpleString()
    in_list = ", ".join(
        f"CAST('{label}' AS {dtype})" for label in sorted(labels - {_NULL_PARTITION})
    )
    predicate = f"{partition_col} IN ({in_list})" if in_list else "false"
    if _NULL_PARTITION in labels:
        return expr(f"{partition_col} IS NULL OR {predicate}")
    return expr(f"{partition_col} IS NOT NULL AND {predicate}")


class Snapshot:
    """All tables as of one version.

    `marks` holds progress markers that jobs commit with their data to identify completed work.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        version: int,
        tables: dict[str, _Stored],
        marks: dict[str, int],
    ):
        self.warehouse = warehouse
        self.version = version
        self.marks = marks
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def definition(self, name: str) -> Table:
        """Return a table's stored definition."""
        return self._stored(name).table

    def read(self, name: str, written_in: str | None = None) -> DataFrame:
        """Read a table. Filtering on its partition column enables partition pruning.

        `written_in` adds a column of that name with the version that wrote each row, which is
        0 for rows from an attached source.
        """
        metadata = self._stored(name)
        output_table = (
            metadata.table.plus(**{written_in: INT}) if written_in else metadata.table
        )
        scans = [
            conform(
                df.withColumn(written_in, expr(version_sql)) if written_in else df,
                output_table,
            )
            for df, version_sql in self._parts(metadata)
        ]
        return reduce(DataFrame.union, scans)

    def last_id(self, name: str) -> int:
        """Return the identity column's high-water mark, or 0 if none. New ids must exceed it."""
        metadata = self._stored(name)
        if metadata.last_id is None:
            source_df = self.warehouse.spark.read.schema(metadata.table.schema).parquet(
                metadata.source
            )
            max_id = source_df.agg(F.max(metadata.table.identity)).first()[0]
            self._tables[name] = metadata = replace(metadata, last_id=max_id or 0)
        return metadata.last_id

    def unused_folders(self) -> list[str]:
        """List directories from other versions or failed jobs that this snapshot does not reference.

        For the latest snapshot, these are safe to delete once no job or reader is using them.
        """
        return sorted(
            f"{self.warehouse.root}/{name}/{data_dir}"
            for name, metadata in self._tables.items()
            for write_dir in self.warehouse.folder.names(name)
            for data_dir in self._folders_of(metadata.table, write_dir)
            if data_dir not in metadata.folders and data_dir != _SCHEMA_FOLDER
        )

    def _parts(self, metadata: _Stored) -> Iterator[tuple[DataFrame, str]]:
        """Yield each scan that makes up a table, with a SQL expression for its rows' version."""
        spark = self.warehouse.spark
        table = metadata.table
        if metadata.source:
            source_df = spark.read.schema(table.schema).parquet(metadata.source)
            if metadata.superseded:
                source_df = source_df.filter(~in_partitions(table, metadata.superseded))
            yield source_df, "0"
        if metadata.folders:
            base_path = f"{self.warehouse.root}/{table.name}"
            reader = spark.read.schema(table.plus(write=TEXT).schema).option(
                "basePath", base_path
            )
            paths = [f"{base_path}/{data_dir}" for data_dir in metadata.folders]
            yield reader.parquet(*paths), "int(split_part(write, '-', 1))"
        if not metadata.source and not metadata.folders:
            yield spark.range(1).drop("id").limit(0), "0"

    def _latest_rows_sql(self, name: str) -> str:
        """Build SQL that reads a table as of the manifest in the `_latest` CTE."""
        metadata = self._stored(name)
        base_path = f"{self.warehouse.root}/{name}"
        if metadata.table.partition_by:
            raise ValueError(f"{name} is partitioned, so a view cannot follow it")
        if not self.warehouse.folder.has(f"{name}/{_SCHEMA_FOLDER}"):
            empty_df = self.read(name).limit(0)
            empty_df.write.parquet(f"{base_path}/{_SCHEMA_FOLDER}", mode="ignore")
        select_list = ", ".join(metadata.table.schema.names)
        source_literal = "NULL" if metadata.source is None else repr(metadata.source)
        metadata_sql = f"""(
            SELECT if(nullif(tables['{name}'].source, {source_literal}) IS NULL, tables['{name}'],
                      raise_error('{name} was attached anew; define its views again'))
            FROM _latest)"""
        warehouse_sql = f"""SELECT {select_list} FROM parquet.`{base_path}`
            WHERE array_contains({metadata_sql}.folders, 'write=' || write)"""
        source_sql = f"""SELECT {select_list} FROM parquet.`{metadata.source}`
            WHERE {metadata_sql}.source = {source_literal}"""
        return (
            f"{warehouse_sql} UNION ALL {source_sql}"
            if metadata.source
            else warehouse_sql
        )

    def _folders_of(self, table: Table, write_dir: str) -> list[str]:
        if not table.partition_by:
            return [write_dir]
        entries = self.warehouse.folder.names(f"{table.name}/{write_dir}")
        return [
            f"{write_dir}/{entry}"
            for entry in entries
            if entry.startswith(f"{table.partition_by}=")
        ]

    def _stored(self, name: str) -> _Stored:
        if name not in self._tables:
            raise KeyError(f"no table {name} in {self.warehouse.root}")
        return self._tables[name]


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which others see only after the commit."""

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any with the same name. Its ids start at 1."""
        self._tables[table.name] = _Stored(table, last_id=0)

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a copy-on-write table.

        The source files are read-only and must not be modified externally. A partition is copied
        into the warehouse when a job first changes it.
        """
        self._tables[table.name] = _Stored(
            table, source=Folder(self.warehouse.spark, path).path
        )

    def written(self, name: str) -> DataFrame:
        """Read back the rows that this transaction wrote to a table."""
        df = self.read(name, written_in="_version")
        return df.filter(col("_version") == self.version).drop("_version")

    def reserve_ids(self, name: str, max_id: int | None) -> None:
        """Advance a table's identity high-water mark to at least `max_id`."""
        if max_id is not None and max_id > self.last_id(name):
            self._update(name, last_id=max_id)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, creating the table from `df`'s schema and `partition_by` if needed."""
        new_dirs = self._write(self._defined(name, df, partition_by), df)
        self._update(name, folders=[*self._stored(name).folders, *new_dirs])

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with `df`. A missing table is created as in `append`."""
        new_dirs = self._write(self._defined(name, df, partition_by), df)
        self._update(name, folders=new_dirs, source=None, superseded=())

    def replace_partitions(self, name: str, values: Collection, df: DataFrame) -> None:
        """Overwrite the given partitions with the matching rows of `df`, which may leave them empty.

        `df` may cover the whole table; only the given partitions are computed.
        """
        labels = sorted({_partition_label(value) for value in values})
        if not labels:
            return
        metadata = self._stored(name)
        df = df.filter(in_partitions(metadata.table, values))
        if len(labels) == 1:
            new_dirs = self._write(metadata.table, df, labels[0])
        else:
            # Each task sorts its rows by partition, using many times their on-disk size in memory.
            with limit_task_size(df.sparkSession):
                new_dirs = self._write(metadata.table, df)
        retained_dirs = [
            path for path in metadata.folders if path.rpartition("=")[2] not in labels
        ]
        superseded = sorted({*labels, *metadata.superseded}) if metadata.source else ()
        self._update(name, folders=retained_dirs + new_dirs, superseded=superseded)

    def merge_writes(
        self, name: str, after_version: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact all writes newer than `after_version` into one, applying `merge_fn` to their rows."""
        metadata = self._stored(name)
        retained_dirs = [
            path for path in metadata.folders if _parse_version(path) <= after_version
        ]
        recent_dirs = [
            path for path in metadata.folders if _parse_version(path) > after_version
        ]
        snapshot = Snapshot(
            self.warehouse,
            self.version,
            {name: _Stored(metadata.table, recent_dirs)},
            {},
        )
        self._update(
            name,
            folders=retained_dirs
            + self._write(metadata.table, merge_fn(snapshot.read(name))),
        )

    def _defined(self, name: str, df: DataFrame, partition_by: str | None) -> Table:
        if name not in self:
            self.create(Table(name, df.schema.toNullable(), partition_by))
        return self.definition(name)

    def _write(
        self, table: Table, df: DataFrame, static_partition: str | None = None
    ) -> list[str]:
        """Write `df` to a new directory and return its data directories, relative to the table."""
        write_dir = f"write={self.version}-{uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{table.name}/{write_dir}"
        df = conform(df, table)
        observation = Observation()
        partition_col = table.partition_by
        if static_partition:
            # Write directly to the partition directory to avoid sorting by the partition column.
            df = df.drop(partition_col)
            path = f"{path}/{partition_col}={static_partition}"
            partition_col = None
        if table.identity:
            df = df.observe(observation, F.max(table.identity).alias("last"))
        with use_default_conf(df.sparkSession, HEAVY_WRITES_CONF):
            df.write.parquet(path, partitionBy=partition_col)
        if table.identity:
            self.reserve_ids(table.name, observation.get["last"] or 0)
        return self._folders_of(table, write_dir)

    def _update(self, name: str, **changes) -> None:
        self._tables[name] = replace(self._stored(name), **changes)


class Warehouse:
    """Versioned tables under one root directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for a version, by default the latest. Version 0 has no tables."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_version_file(version)))
        tables = {
            name: _Stored.from_json(metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self, base: Snapshot | None = None) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit, or none of them if it raises.

        Starts from `base`, by default the latest snapshot. The commit fails if a newer one exists.
        """
        base = base or self.snapshot()
        txn = Transaction(self, base.version + 1, dict(base._tables), dict(base.marks))
        yield txn
        if txn._tables == base._tables and txn.marks == base.marks:
            return
        tables = {name: metadata.to_json() for name, metadata in txn._tables.items()}
        manifest_json = json.dumps({"tables": tables, "marks": txn.marks})
        if not self.folder.publish_text(_version_file(txn.version), manifest_json):
            raise ConcurrentWriteError(
                f"{self.root} changed after version {base.version} was read"
            )

    def define_view(self, name: str, query: str, tables: Collection[str]) -> None:
        """Register a query as a temporary view over the latest version of unpartitioned tables.

        Spark re-resolves a view's SQL on every use, so the view itself reads the latest manifest
        and filters to the directories it lists, whichever session committed them. The manifest is
        resolved before the table files are listed, so no directory it references can be missed.
        """
        snapshot = self.snapshot()
        min_manifest_name = _version_file(snapshot.version).rpartition("/")[2]
        manifest_schema = (
            "tables map<string, struct<folders: array<string>, source: string>>"
        )
        latest_cte = f"""_latest AS (
            SELECT from_json(max_by(value, _metadata.file_name), '{manifest_schema}').tables AS tables
            FROM text.`{self.root}/_versions/*.json` WHERE _metadata.file_name >= '{min_manifest_name}')"""
        ctes = [
            latest_cte,
            *[f"{table} AS ({snapshot._latest_rows_sql(table)})" for table in tables],
        ]
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS WITH {', '.join(ctes)} FROM ({query})"
        )

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing every manifest."""

        def is_missing(version: int) -> bool:
            return not self.folder.has(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _parse_version(data_dir: str) -> int:
    return int(data_dir.removeprefix("write=").partition("-")[0])


def _version_file(version: int) -> str:
    return f"_versions/{version:08d}.json"
