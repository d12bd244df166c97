"""Mix sources according to target weights, fitting each source's budget at word granularity.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget,
documents are counted by exact length, a knapsack search decides how many of each length to sample,
and a seeded hash selects them. The search sees one row per distinct length, and a source of n words
has fewer than sqrt(2n) of those. Documents and sources are never collected onto a single node.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from kitsplit.llm.columns import apply_copy_counts, document_key, text_or_empty
from kitsplit.llm.knapsack import fit_budget
from kitsplit.operators.groups import Groups
from kitsplit.operators.skew import MaterializedTable, lookup_join
from kitsplit.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `share` is the output-to-corpus size ratio; `max_epochs` caps epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.share < math.inf or self.max_epochs < 1 or self.seed < 0:
            raise ValueError(
                "share and seed must not be negative, and max_epochs at least 1"
            )


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+"))


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct()).withColumn("all", lit(0))
    ranked = Groups(sources, "all").rank(sources, "place", [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Plan how many copies of each document to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per document.

    `size` is the document length in tokens and defaults to `word_count`. The budget is split in
    proportion to the `weight` of each `source` in `weights`. Each target is capped at `max_epochs`
    times the source size, and the excess is redistributed. `taken` is `copies` times `size`; its
    sum per source is as close to the target as `knapsack.fit_budget` can get. The plan depends
    only on the input rows and the seed.

    Null is treated as a regular source. Sources with a missing, non-positive or non-finite weight
    get no budget, and if a source has several weights the largest is used. Null and negative sizes
    are treated as 0, and such documents get no copies. Rows with the same id, text and source
    count as one document. Other columns are ignored, and empty input produces empty output.
    """
    plan = _plan_copies(docs, weights, config, size).withColumn(
        "taken", col("copies") * col("size")
    )
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "origin.*", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving all columns."""
    return apply_copy_counts(
        docs, document_key("source"), _plan_copies(docs, weights, config, size)
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _plan_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    doc_sizes = materialize(
        docs.select(
            document_key("source").alias("doc"), _source_key(), size.alias("size")
        )
        .groupBy("doc", "origin")
        .agg(F.max("size").alias("size"), count("*").alias("rows"))
    )
    group_keys = ["origin", "size"]
    histogram = materialize(doc_sizes.groupBy(*group_keys).count())
    targets = _source_targets(histogram, weights, config)
    quotas = MaterializedTable(
        _with_quotas(
            lookup_join(histogram, targets, ["origin"], spread_by=["size"]), config
        )
    )

    sample_order = [xxhash64(lit(config.seed), "doc"), "doc"]
    ranked = Groups(doc_sizes, *group_keys).rank(doc_sizes, "place", sample_order)
    return quotas.attach(ranked, group_keys, spread_by=["doc"]).withColumn(
        "copies", expr("if(size = 0, 0, epochs + int(place <= quota))")
    )


def _source_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute `source_size` and `target` for each `origin`.

    Each target is the smaller of the source's cap and its weight times a common scale factor. The
    factor grows as excess budget from capped sources is redistributed, until no more sources reach
    their cap (water-filling).
    """
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    sources = materialize(
        histogram.groupBy("origin")
        .agg(expr("sum(size * count) AS source_size"))
        .join(
            valid_weights.groupBy(_source_key()).agg(F.max(weight).alias("weight")),
            "origin",
            "left",
        )
        .fillna(0.0, "weight")
    )
    cap = col("source_size") * config.max_epochs
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (config.share * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped
    return sources.select(
        "origin", "source_size", least(cap, weight * scale).alias("target")
    )


def _with_quotas(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's full `epochs` and the per-length `quota` of documents given an extra copy."""
    seed = config.seed

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source = table.slice(0, 1).to_pylist()[0]
        lengths = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        epochs, remaining = divmod(round(source["target"]), source["source_size"] or 1)
        quotas = np.zeros_like(counts)
        non_empty = lengths > 0
        if remaining:
            rng = np.random.default_rng(
                [seed, zlib.crc32(repr(source["origin"]).encode())]
            )
            quotas[non_empty] = fit_budget(
                lengths[non_empty], counts[non_empty], remaining, rng
            )
        table = table.append_column("epochs", pa.repeat(epochs, len(table)))
        return table.append_column("quota", pa.array(quotas))

    schema = f"{histogram.schema.toDDL()}, epochs long, quota long"
    return histogram.groupBy("origin").applyInArrow(compute_source_quotas, schema)
