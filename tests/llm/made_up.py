"""Test helpers: synthetic text, small DataFrames and a reference connected-components algorithm."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for three synthetic languages.
SYLLABLES_BY_LANG = {
    "aa": "ka lo mi ta ru ne so vi pa du be go".split(),
    "bb": "sch ver ung keit ach üb ei tz en st ne ta".split(),
    "cc": "ció ña que ll os ez rr ía do mi ta ja".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's own columns."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])


def create_small_block_session(spark: SparkSession) -> SparkSession:
    """Create a session that splits groups of more than two rows into pairwise comparison tiles."""
    session = spark.newSession()
    session.conf.set("spark.kitsplit.pairBlockRows", "2")
    return session


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
