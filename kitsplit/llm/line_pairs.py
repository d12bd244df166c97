"""Generate and verify line pairs in tiles to avoid shuffling text once per pair.

Lines that quote the same passage are all candidates for each other, though few are similar. Only
the edit similarity check can tell which, so the pair count grows quadratically. These pairs are
never stored or shuffled: a tile receives each line it needs once and generates a bounded subset.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from kitsplit.llm.batches import (
    as_byte_array,
    split_bytes,
    distinct_pairs,
    sizes_to_offsets,
    expand_ranges,
    release_memory,
    slices_by_size,
    value_lengths,
)
from kitsplit.llm.edit_batches import EditSimilarityChecker
from kitsplit.llm.line_sketch import line_signatures, plausible_pairs, is_very_short
from kitsplit.operators.skew import MaterializedTable
from kitsplit.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_PAIRS_PER_BATCH = 1 << 16
# Target size limits per tile. Tiles shrink towards the minimum only to keep all cores busy.
_TILE_BYTES = 1 << 25
_TILE_PAIRS = 1 << 21
_LEAST_TILE_PAIRS = 1 << 13


def cluster_links(
    members: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    normalise: Callable[[pa.Array], pa.Array],
    min_similarity: float,
) -> DataFrame:
    """Return `src`, `dst` links that connect clusters with similar lines in the same bucket.

    `members` holds the `id` and `cluster` of the lines in each bucket (`list`). Lines in the same
    cluster are never paired; others are paired at most once, however many buckets they share.
    `read_lines` returns the `id` and `line` for a DataFrame of distinct ids.
    """
    spark = members.sparkSession
    mixed_buckets = MaterializedTable(
        members.groupBy("list", "cluster")
        .count()
        .groupBy("list")
        .agg(
            max_by("cluster", "count").alias("largest"),
            expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS pairs"),
            count("*").alias("clusters"),
        )
        .filter("clusters > 1")
    )
    if not mixed_buckets.count:
        return mixed_buckets.rows.selectExpr("largest AS src", "largest AS dst")
    members, member_count = materialize_with_count(
        mixed_buckets.attach(members, ["list"], spread_by=["id"]).selectExpr(
            "list", "id", "cluster", "cluster != largest AS outsider"
        )
    )

    # Each line is replicated to many tiles, so compute its signature up front.
    @arrow_udf("binary")
    def encode_signatures(lines: pa.Array) -> pa.Array:
        signatures = np.column_stack(line_signatures(normalise(lines)))
        offsets = (
            signatures.itemsize * signatures.shape[1] * np.arange(len(signatures) + 1)
        )
        return split_bytes(signatures.ravel(), offsets).cast(pa.binary())

    texts, line_stats = _load_lines_with_stats(
        members.select("id"),
        lambda ids: read_lines(ids).withColumn("mark", encode_signatures("line")),
    )
    pair_count = mixed_buckets.rows.agg(F.sum("pairs")).first()[0]
    cores = spark.sparkContext.defaultParallelism
    blocks = _plan_blocks(
        pair_count, line_stats["count"], line_stats["bytes"] + 8 * member_count, cores
    )

    def check_tile(lines: pa.Table) -> pa.Table:
        links = _tile_cluster_links(lines.sort_by("cluster"), normalise, min_similarity)
        release_memory()
        return links

    assignments = (
        _assign_tiles(members, blocks)
        .join(texts, "id")
        .withColumn("tile", explode("tiles"))
    )
    tiles = (
        assignments.drop("tiles")
        .repartition(_plan_tasks(spark, blocks), "tile")
        .groupBy("tile")
    )
    return materialize(tiles.applyInArrow(check_tile, "src long, dst long"))


def verified_links(
    candidates: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    normalise: Callable[[pa.Array], pa.Array],
    min_similarity: float,
) -> DataFrame:
    """Return `src`, `dst` links with the same connected components as the similar candidate pairs.

    `candidates` holds line ids in `src`, each with an array of `partners`; pairs may repeat.
    `read_lines` returns the `id` and `line` for a DataFrame of distinct ids.
    """
    spark = candidates.sparkSession
    candidates, pair_stats = materialize_with_metrics(
        candidates, pairs=F.sum(size("partners"))
    )
    if not pair_stats["count"]:
        return candidates.selectExpr("src", "explode(partners) AS dst")
    ids = candidates.selectExpr("explode(array_append(partners, src)) AS id")
    texts, line_stats = _load_lines_with_stats(ids, read_lines)
    cores = spark.sparkContext.defaultParallelism
    blocks = _plan_blocks(
        pair_stats["pairs"], line_stats["count"], line_stats["bytes"], cores
    )

    def assign_pairs_to_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_group_by_tile(batch, blocks) for batch in batches)

    def check_tile(pairs: pa.Table, lines: pa.Table) -> pa.Table:
        checker = EditSimilarityChecker(
            normalise(lines["line"].combine_chunks()), min_similarity
        )
        ids = lines["id"].combine_chunks()
        edges = [
            pc.index_in(pc.list_flatten(pairs[side]), ids).to_numpy()
            for side in ("src", "dst")
        ]
        edges = distinct_pairs(np.minimum(*edges), np.maximum(*edges))
        links = _link_components(edges, ids, np.arange(len(ids)), checker)
        del checker
        release_memory()
        return links

    pairs = candidates.mapInArrow(
        assign_pairs_to_tiles, "tile long, src array<long>, dst array<long>"
    )
    pairs = (
        pairs.repartition(_plan_tasks(spark, blocks), "tile") if blocks > 1 else pairs
    )
    tile_line_ids = pairs.selectExpr(
        "tile AS home", "explode(array_union(src, dst)) AS id"
    ).distinct()
    lines = tile_line_ids.join(texts, "id")
    tiles = pairs.groupBy("tile").cogroup(lines.groupBy("home"))
    return materialize(tiles.applyInArrow(check_tile, "src long, dst long"))


def _load_lines_with_stats(
    ids: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the lines for `ids` and return them with `count` and `bytes` metrics."""
    return materialize_with_metrics(
        read_lines(ids.distinct()), bytes=F.sum(octet_length("line"))
    )


def _plan_tasks(spark: SparkSession, blocks: int) -> int:
    """Return an explicit partition count so AQE does not coalesce tiles for their small byte size."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks**2 // 2)


def _plan_blocks(pairs: float, lines: int, text_bytes: int, cores: int) -> int:
    """Return the number of blocks to hash lines into. Each block and each block pair forms a tile."""
    # Every extra tile repeats line preprocessing and checks fewer pairs per NumPy operation.
    tiles = max(pairs / _TILE_PAIRS, min(pairs / _LEAST_TILE_PAIRS, cores))
    # A tile needs at most two lines per pair, and at most all lines of its two blocks.
    blocks_by_pairs = math.sqrt(4 * pairs * text_bytes / lines / _TILE_BYTES)
    return math.ceil(
        max(math.sqrt(2 * tiles), min(blocks_by_pairs, 2 * text_bytes / _TILE_BYTES))
    )


def _assign_tiles(members: DataFrame, blocks: int) -> DataFrame:
    """Return each line's `id`, `cluster`, buckets (`lists`) and the `tiles` where it may be paired."""
    members = members.withColumn("block", pmod(xxhash64("id"), lit(blocks)))
    bucket_blocks = (
        members.groupBy("list", "block")
        .agg(expr("count(*) > 1 AS several"), bool_or("outsider").alias("outsiders"))
        .groupBy("list")
        .agg(
            collect_list("block").alias("with_any"),
            collect_list(expr("if(several, block, NULL)")).alias("with_several"),
            collect_list(expr("if(outsiders, block, NULL)")).alias("with_outsiders"),
        )
    )
    # A bucket's largest cluster pairs only with lines outside it, which may pair with any other line.
    partner_blocks = "if(outsider, concat(array_remove(with_any, block), with_several), with_outsiders)"
    tile_expr = f"least(block, other) * {blocks} + greatest(block, other)"
    tiles_expr = f"transform(array_distinct(flatten(collect_list({partner_blocks}))), other -> {tile_expr}) AS tiles"
    return (
        MaterializedTable(bucket_blocks)
        .attach(members, ["list"], spread_by=["id"])
        .groupBy("id", "cluster", "block")
        .agg(collect_list("list").alias("lists"), expr(tiles_expr))
        .selectExpr("*", f"block * {blocks + 1} AS own_tile")
    )


def _tile_cluster_links(
    lines: pa.Table, normalise: Callable[[pa.Array], pa.Array], min_similarity: float
) -> pa.Table:
    """Compute `cluster_links` for one tile. `lines` must be sorted by cluster."""
    signatures = (
        as_byte_array(lines["mark"].combine_chunks())
        .view(np.int64)
        .reshape(len(lines), -1)
        .T.copy()
    )
    clusters = lines["cluster"].to_numpy()
    roots = np.searchsorted(clusters, clusters)
    is_short = is_very_short(signatures[0], min_similarity)
    candidates = []
    for pairs in _iter_candidate_pairs(lines, roots):
        is_candidate = is_short[pairs].all(axis=0)
        is_candidate[plausible_pairs(signatures, *pairs, min_similarity)] = True
        candidates.append(pairs[:, is_candidate])
    edges = np.hstack(candidates)
    is_paired = np.zeros(len(lines), bool)
    is_paired[edges] = True
    texts = normalise(pc.if_else(is_paired, lines["line"].combine_chunks(), ""))
    return _link_components(
        edges,
        lines["id"].combine_chunks(),
        roots,
        EditSimilarityChecker(texts, min_similarity),
    )


def _iter_candidate_pairs(
    lines: pa.Table, clusters: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of a tile's distinct line pairs that share a bucket but not a cluster."""
    buckets = lines["lists"].combine_chunks()
    offsets = sizes_to_offsets(value_lengths(buckets))
    line_indices = pc.list_parent_indices(buckets).to_numpy()
    bucket_codes = (
        buckets.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    # Pairs within a block are generated only in that block's diagonal tile.
    blocks = lines["block"].to_numpy()
    is_cross_block = lines["tile"][0] != lines["own_tile"][0]
    sides = 2 * bucket_codes + (blocks != blocks[0])[line_indices]
    keys = sides << 32 | clusters[line_indices]
    partner_sides = sides ^ is_cross_block
    order = np.argsort(keys)
    keys = keys[order]
    sorted_line_indices = line_indices[order]
    starts = np.searchsorted(
        keys, partner_sides << 32 | clusters[line_indices], "right"
    )
    counts = np.searchsorted(keys, partner_sides + 1 << 32) - starts
    for rows in slices_by_size(np.add.reduceat(counts, offsets[:-1]), _PAIRS_PER_BATCH):
        entries = slice(offsets[rows.start], offsets[rows.stop])
        probe_indices, match_indices = expand_ranges(starts[entries], counts[entries])
        yield distinct_pairs(
            line_indices[entries][probe_indices], sorted_line_indices[match_indices]
        )


def _group_by_tile(candidates: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    src = np.repeat(candidates["src"].to_numpy(), value_lengths(candidates["partners"]))
    edges = np.stack([src, candidates["partners"].flatten().to_numpy()])
    block_ids = (
        edges.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    ) * blocks >> 32
    tiles = (block_ids.min(axis=0) * blocks + block_ids.max(axis=0)).astype(
        np.min_scalar_type(blocks**2)
    )
    order = np.argsort(tiles, kind="stable")
    tiles, sizes = np.unique(tiles[order], return_counts=True)
    id_lists = [
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids[order]) for ids in edges
    ]
    return pa.record_batch([tiles.astype(np.int64), *id_lists], ["tile", "src", "dst"])


def _link_components(
    edges: np.ndarray,
    ids: pa.Array,
    initial_roots: np.ndarray,
    checker: EditSimilarityChecker,
) -> pa.Table:
    """Run union-find on a tile's similar pairs and link each cluster to its component's first line.

    `initial_roots` holds, for each line, the index of the first line in its existing cluster.
    """
    # Check one pair per line first. This merges near duplicates, so their other pairs can be skipped.
    in_first_pass = np.zeros(edges.shape[1], bool)
    in_first_pass[np.unique(edges.T, return_index=True)[1] // 2] = True
    roots = initial_roots.copy()
    for batch in (edges[:, in_first_pass], edges[:, ~in_first_pass]):
        unmerged = batch[:, roots[batch[0]] != roots[batch[1]]]
        links = roots[unmerged[:, checker.similar(*unmerged)]]
        while (links[0] != links[1]).any():
            np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            links = roots[links]
    merged_roots = np.unique(initial_roots[roots != initial_roots])
    return pa.table(
        [ids.take(merged_roots), ids.take(roots[merged_roots])], ["src", "dst"]
    )
