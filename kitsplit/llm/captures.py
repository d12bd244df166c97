"""Group WARC records into captures: a response with its request and metadata.

Crawlers link the records of one fetch with WARC-Concurrent-To, but the links can point in either
direction and the records can span files. Records are therefore joined by id, never by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    get,
    sha2,
    struct,
    to_json,
    when,
)

from kitsplit.operators.skew import MaterializedTable, lookup_join
from kitsplit.sources.scratch import materialize, materialize_with_count

_PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, records_per_row: int = 10_000) -> DataFrame:
    """Build one nested row per capture from the output of `warc.read_records`.

    Each capture has a `response` (a response, revisit or resource record) whose id is `capture_id`.
    `requests` and `metadata` hold the records linked to it directly or transitively, sorted by id.
    A record reachable from several captures is assigned to the nearest, with ties broken by lowest
    id. For a revisit, `original` is the record it refers to, if that is present in the input.

    A request or metadata record not linked to any capture gets its own row with a null `response`.
    Other record types are dropped. Records are deduplicated by id, and a missing id is derived
    from a content hash. A capture with more than `records_per_row` records is split across rows,
    numbered from 0 by `part`. Extra columns are ignored, and empty input produces no rows.
    """
    deduplicated = materialize(
        records.filter(
            col("record_type").isin(*_PRIMARY_RECORD_TYPES, *_RELATED_RECORD_TYPES)
        )
        .select(_record_id().alias("id"), _record_struct().alias("record"), "file")
        .groupBy("id")
        .agg(expr("min_by(record, struct(record.payload_digest, file)) AS record"))
    )
    assigned = deduplicated.join(
        _propagate_capture_ids(deduplicated), "id", "left"
    ).selectExpr("coalesce(capture_id, id) AS capture_id", "id", "record")
    oversized = MaterializedTable(
        assigned.groupBy("capture_id")
        .agg(ceil(count("*") / records_per_row).alias("parts"))
        .filter("parts > 1")
    )
    part = expr("if(id = capture_id, 0, int(pmod(xxhash64(id), coalesce(parts, 1))))")
    captures = (
        oversized.attach(assigned, ["capture_id"], "left", spread_by=["id"])
        .groupBy("capture_id", part.alias("part"))
        .agg(collect_list("record").alias("records"))
        .select(
            "capture_id",
            "part",
            get(_records_of_type(*_PRIMARY_RECORD_TYPES), 0).alias("response"),
            _records_of_type("request").alias("requests"),
            _records_of_type("metadata").alias("metadata"),
        )
    )
    return captures.join(_find_original_records(deduplicated), "capture_id", "left")


def _record_id() -> Column:
    content = to_json(struct("record_type", "target_uri", "date", "payload_digest"))
    return coalesce("record_id", format_string("<urn:sha256:%s>", sha2(content, 256)))


def _record_struct() -> Column:
    header_columns = (
        "record_id",
        "record_type",
        "target_uri",
        "date",
        "concurrent_to",
        "refers_to",
    )
    return struct(
        *header_columns,
        "first_line",
        "fields",
        "payload_bytes",
        "payload_digest",
        "payload",
    )


def _records_of_type(*record_types: str) -> Column:
    def compare_ids(a: Column, b: Column) -> Column:
        return (
            when(a.record_id < b.record_id, -1)
            .when(a.record_id > b.record_id, 1)
            .otherwise(0)
        )

    return array_sort(
        F.filter("records", lambda record: record.record_type.isin(*record_types)),
        compare_ids,
    )


def _propagate_capture_ids(records: DataFrame) -> DataFrame:
    """Map each reachable `id` to a `capture_id` by breadth-first search from primary records."""
    is_primary = col("record.record_type").isin(*_PRIMARY_RECORD_TYPES)
    directed_edges = records.select(
        "id", explode("record.concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "id"))
    frontier = assignments = records.filter(is_primary).selectExpr(
        "id", "id AS capture_id"
    )
    while True:
        edges, edge_count = materialize_with_count(
            lookup_join(
                edges, frontier.select("id"), ["id"], "anti", spread_by=["other"]
            )
        )
        if not edge_count:
            return assignments
        frontier, frontier_size = materialize_with_count(
            lookup_join(
                edges, frontier.toDF("other", "capture_id"), ["other"], spread_by=["id"]
            )
            .groupBy("id")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        if not frontier_size:
            return assignments
        assignments = assignments.union(frontier)


def _find_original_records(records: DataFrame) -> DataFrame:
    revisits = records.filter("record.record_type = 'revisit'").selectExpr(
        "id AS capture_id", "record.refers_to AS id"
    )
    originals = lookup_join(revisits, records, ["id"], spread_by=["capture_id"])
    return originals.selectExpr("capture_id", "record AS original")
