"""Embedding deduplication with Euclidean p-stable LSH (Datar et al., 2004) and exact cosines.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table buckets
the vectors by quantised random projections, and pairs that share a bucket are verified exactly.

Vector pairs are never materialised as rows, and the hash tables store only ids. Each vector is
assigned to one leader from its buckets, which groups near-duplicates into one or two *cells*:

- Vectors within half the threshold angle of the leader form a *tight* cell. By the triangle
  inequality they are all linked, so their links are counted without pairwise comparison.
- The leader's remaining vectors form a *loose* cell.

Cells that share a bucket are compared with each other, and each loose cell with itself, by matrix
multiplication in tiles of bounded size. Each tile emits link counts and just enough edges to
preserve its connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)

from kitsplit.llm.batches import sizes_to_offsets, value_lengths
from kitsplit.operators.graphs import min_component_labels
from kitsplit.operators.pairs import pair_join
from kitsplit.operators.skew import lookup_join
from kitsplit.session import PAIR_BLOCK_ROWS, get_setting
from kitsplit.sources.scratch import materialize, materialize_with_count

# Quantisation step, as a multiple of the maximum distance between linked vectors.
_BUCKET_WIDTH_IN_RADII = 4
# Target number of unrelated vectors that a vector collides with in each table.
_FALSE_POSITIVES_PER_TABLE = 1 / 16
_PROJECTIONS_PER_BATCH = 1 << 20
# Prevents floating-point error from placing a vector in a tight cell.
_TOLERANCE = 1e-9
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class HashTables:
    """LSH index of `tables` tables, each with `projections` projections quantised to `step`."""

    tables: int
    projections: int
    step: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> "HashTables":
        """Size the index to find a pair at the threshold with probability `recall`.

        Closer pairs have higher recall. Unrelated vectors are assumed to be orthogonal. If they
        are more similar, more candidates are compared, and using more projections is faster.
        """
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        step = _BUCKET_WIDTH_IN_RADII * radius
        target_fpr = _FALSE_POSITIVES_PER_TABLE / max(num_vectors, 1)
        projections = math.ceil(
            math.log(target_fpr, _collision_probability(step / math.sqrt(2)))
        )
        recall_per_table = _collision_probability(_BUCKET_WIDTH_IN_RADII) ** projections
        return cls(
            math.ceil(math.log(1 - recall, 1 - recall_per_table)), projections, step
        )

    def buckets(self, unit_vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Hash vectors in batches, yielding each row slice and its bucket ids in every table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        total_projections = self.tables * self.projections
        directions = (
            rng.standard_normal((unit_vectors.shape[1], total_projections)) / self.step
        )
        offsets = rng.random(total_projections)
        multipliers = rng.integers(1 << 63, size=(self.tables, self.projections)) | 1
        salts = rng.integers(1 << 63, size=self.tables)
        batch_size = max(_PROJECTIONS_PER_BATCH // total_projections, 1)
        for start in range(0, len(unit_vectors), batch_size):
            rows = slice(start, start + batch_size)
            bins = np.floor(unit_vectors[rows] @ directions + offsets).astype(np.int64)
            yield rows, (bins.reshape(-1, *multipliers.shape) * multipliers).sum(
                axis=2
            ) + salts


def embedding_groups(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.97,
    index: HashTables | None = None,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Return one row per `vec_id` with `n_links`, `component_id` (the smallest id in its component)
    and `kept` (true for that smallest id).

    Two `embedding` values are linked only if their double-precision cosine similarity is at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, unless a custom
    `index` is given. Null, empty and zero vectors, and those with null or non-finite elements, are
    never linked, nor are vectors of different dimensions. Rows with the same id are deduplicated
    to their minimum embedding. Rows with a null id collapse into one unlinked row with null
    `component_id` and `kept`. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
    id_col = col("vec_id").cast("long").alias("vec_id")
    vectors, num_vectors = materialize_with_count(
        df.groupBy(id_col).agg(F.min("embedding").alias("embedding"))
    )
    index = index or HashTables.sized_for(num_vectors, threshold, recall)
    postings = _shared_buckets(vectors.filter(_IS_VALID_VECTOR), index)
    members = _assign_cells(vectors, postings, threshold)
    cells = materialize(
        members.groupBy("cell").agg(
            count("*").alias("size"), F.min("vec_id").alias("anchor")
        )
    )
    members_with_size = lookup_join(members, cells, ["cell"], spread_by=["vec_id"])

    tiles = _build_tiles(
        members_with_size, cells, _candidate_cell_pairs(postings, members, cells)
    )
    tight_links = members_with_size.filter("cell.tight AND size > 1").selectExpr(
        "vec_id", "size - 1", "anchor"
    )
    links = materialize(_compare_tiles(tiles, threshold).union(tight_links))
    link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = min_component_labels(
        links.selectExpr("vec_id AS src", "anchor AS dst")
    )
    return (
        vectors.join(
            link_counts.join(components.toDF("vec_id", "least"), "vec_id"),
            "vec_id",
            "left",
        )
        .selectExpr(
            "vec_id", "nvl(links, 0) AS n_links", "nvl(least, vec_id) AS component_id"
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _collision_probability(ratio: float) -> float:
    """Return the collision probability for one projection, where `ratio` is step / distance."""
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def _unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise the vectors and return their flattened values and offsets."""
    sizes = value_lengths(vectors)
    offsets = sizes_to_offsets(sizes)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    # Scale by the largest absolute value first so the squares don't overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes)
    return values, offsets


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        (a, offsets), (b, _) = _unit_vectors(left), _unit_vectors(right)
        return pa.array(np.add.reduceat(a * b, offsets[:-1]))

    return cosine_udf(left_col, right_col)


def _shared_buckets(vectors: DataFrame, index: HashTables) -> DataFrame:
    """Return each `vec_id` in each non-singleton `bucket`, with a hash-selected `leader`."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = value_lengths(batch["embedding"])
            for dim in np.unique(dims):
                group = batch.filter(pa.array(dims == dim))
                ids, (values, _) = group["vec_id"].to_numpy(), _unit_vectors(
                    group["embedding"]
                )
                for rows, buckets in index.buckets(values.reshape(-1, dim)):
                    columns = [np.repeat(ids[rows], index.tables), buckets.ravel()]
                    yield pa.record_batch(columns, ["vec_id", "bucket"])

    postings = materialize(vectors.mapInArrow(hash_vectors, "vec_id long, bucket long"))
    leaders = (
        postings.groupBy("bucket")
        .agg(
            expr("min_by(vec_id, xxhash64(vec_id)) AS leader"), count("*").alias("size")
        )
        .filter("size > 1")
        .drop("size")
    )
    return materialize(lookup_join(postings, leaders, ["bucket"], spread_by=["vec_id"]))


def _assign_cells(
    vectors: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Assign a `cell` to each vector that shares a bucket."""
    leaders = postings.groupBy("vec_id").agg(
        expr("min_by(leader, xxhash64(leader)) AS leader")
    )
    members = vectors.join(leaders, "vec_id")
    joined = lookup_join(
        members, vectors.toDF("leader", "centre"), ["leader"], spread_by=["vec_id"]
    )
    is_tight = (
        _cosine_similarity("embedding", "centre")
        >= math.sqrt((1 + threshold) / 2) + _TOLERANCE
    )
    cell = struct("leader", is_tight.alias("tight"))
    return materialize(joined.select("vec_id", "embedding", cell.alias("cell")))


def _candidate_cell_pairs(
    postings: DataFrame, members: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the distinct (`left_cell`, `right_cell`) pairs whose vectors must be compared."""
    bucket_cells = materialize(
        postings.join(members, "vec_id").select("bucket", "cell").distinct()
    )
    sides = ("left_cell", "right_cell")
    left, right = (bucket_cells.toDF("bucket", side) for side in sides)
    candidates = pair_join(
        left, right, ["bucket"], "left_cell < right_cell", spread_by=sides
    )
    loose_cells = cells.filter("NOT cell.tight AND size > 1")
    return (
        candidates.select(*sides).distinct().union(loose_cells.select("cell", "cell"))
    )


def _build_tiles(
    members_with_size: DataFrame, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Split cells into blocks and build a tile of `left` and `right` vectors per block pair."""
    spark = cells.sparkSession
    num_blocks = ceil(col("size") / get_setting(spark, PAIR_BLOCK_ROWS))
    blocks = materialize(
        members_with_size.groupBy(
            "cell", pmod(F.hash("vec_id"), num_blocks).alias("block")
        ).agg(collect_list(struct("vec_id", "embedding")).alias("vectors"))
    )
    sides = {"left": "right", "right": "left"}
    for side, other in sides.items():
        sizes = cells.selectExpr(f"cell AS {side}_cell", "size")
        pairs = lookup_join(pairs, sizes, [f"{side}_cell"], spread_by=[f"{other}_cell"])
        block_ids = explode(sequence(lit(0), num_blocks - 1))
        pairs = pairs.withColumn(f"{side}_block", block_ids).drop("size")
    tiles = materialize(
        pairs.filter("left_cell != right_cell OR left_block <= right_block")
    )
    for side, other in sides.items():
        join_keys, other_keys = (
            [f"{name}_cell", f"{name}_block"] for name in (side, other)
        )
        tiles = lookup_join(
            tiles, blocks.toDF(*join_keys, side), join_keys, spread_by=other_keys
        )
    is_diagonal = expr("left_cell = right_cell AND left_block = right_block")
    return tiles.select("left", "right", is_diagonal.alias("diagonal"))


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked `vec_id` per tile, with its `links` count and component `anchor`."""

    def iter_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, vectors = column.flatten().flatten()
        ids, (values, offsets) = ids.to_numpy(), _unit_vectors(vectors)
        for start, end in pairwise(sizes_to_offsets(value_lengths(column)).tolist()):
            yield ids[start:end], values[offsets[start] : offsets[end]].reshape(
                end - start, -1
            )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [np.zeros((3, 0), np.int64)]
            for (left_ids, left), (right_ids, right), is_diagonal in zip(
                iter_blocks(batch["left"]),
                iter_blocks(batch["right"]),
                batch["diagonal"].to_pylist(),
            ):
                adjacency = left @ right.T >= threshold
                if is_diagonal:
                    adjacency &= left_ids[:, None] < right_ids
                if adjacency.any():
                    summaries.append(_summarise_links(adjacency, left_ids, right_ids))
            yield pa.record_batch(
                [*np.hstack(summaries)], ["vec_id", "links", "anchor"]
            )

    return tiles.mapInArrow(compare_tiles, "vec_id long, links long, anchor long")


def _summarise_links(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Return a 3-row array of a tile's linked ids, link counts and smallest reachable ids."""
    sentinel = np.iinfo(np.int64).max
    left, previous = left_ids, None
    while not np.array_equal(left, previous):
        right = np.minimum(
            right_ids, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        left, previous = (
            np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1)),
            left,
        )
    summary = np.hstack(
        [
            [left_ids, adjacency.sum(axis=1), left],
            [right_ids, adjacency.sum(axis=0), right],
        ]
    )
    return summary[:, summary[1] > 0]
