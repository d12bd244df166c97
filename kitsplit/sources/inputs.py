"""Readers for input tables, each stored as `<table name>.parquet` (a file or a directory)."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kitsplit.sources import tables
from kitsplit.sources.scratch import scratch_folder
from kitsplit.sources.tables import Table
from kitsplit.sources.warehouse import Snapshot, Warehouse

MICRO_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class Catalogue:
    """The bundles, their items, and their listings with distributor accounts."""

    bundles: DataFrame
    items: DataFrame
    listings: DataFrame

    @classmethod
    def stored_in(cls, snapshot: Snapshot) -> "Catalogue":
        """Load the catalogue from a warehouse snapshot."""
        return cls(*[snapshot.read(table.name) for table in tables.CATALOGUE_TABLES])


class Inputs:
    """Read-only access to the tables in a directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def read_as_found(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files, for schema validation."""
        return self.spark.read.parquet(self.path(table))

    def stream(self, table: Table, batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream, in micro-batches of about `batch_bytes`."""
        # File streams require a directory or a glob; a glob also matches single-file tables.
        path_glob = f"{self.folder}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)

    def working_copy(self, *source_tables: Table) -> Warehouse:
        """Create a warehouse in the scratch directory with the given tables attached."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))
        with warehouse.transaction() as txn:
            for table in source_tables:
                txn.attach(table, self.path(table))
        return warehouse

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(tables.SALES)

    @cached_property
    def bundles(self) -> DataFrame:
        return self.read(tables.BUNDLES)

    @cached_property
    def items(self) -> DataFrame:
        return self.read(tables.ITEMS)

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue(self.bundles, self.items, self.read(tables.LISTINGS))

    @cached_property
    def archive(self) -> DataFrame:
        return self.read(tables.ARCHIVE)

    @cached_property
    def entries(self) -> DataFrame:
        return self.read(tables.ENTRIES)

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.read(tables.EXPORT_LINES)

    @cached_property
    def requests(self) -> DataFrame:
        return self.read(tables.REQUESTS)
