"""Build training conversations by rendering the top-ranked root-to-leaf paths of reply trees.

A message has a `conv_id`, a `message_id` within it, the `parent_id` it replies to, a `score`, a
`role` and a `text`. Paths are found by pointer jumping: each self-join on the ids doubles the path
length. Texts are shuffled once, at the end. Only built-in Spark operations are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from kitsplit.llm.chat_template import ChatTemplate
from kitsplit.llm.columns import text_or_empty
from kitsplit.operators.groups import Groups, preceding_rows_window
from kitsplit.operators.skew import HotKeys, lookup_join
from kitsplit.sources.scratch import materialize, materialize_with_metrics


def chain_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert linear conversations, whose rows have a `turn` number, to `messages` and `links`.

    Each turn replies to the previous one, regardless of gaps in the numbering. Null turns sort last.
    """
    messages = turns.selectExpr("conv_id", "turn AS message_id", "role", "text")
    ids = messages.select("conv_id", "message_id").distinct()
    order_by = [asc_nulls_last("message_id")]
    links = Groups(ids, "conv_id").max_before(
        ids, "parent_id", col("message_id"), order_by
    )
    return messages, links.withColumn("score", lit(0.0))


def format_reply_trees(
    messages: DataFrame,
    links: DataFrame | None = None,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format the top `branches` of each conversation (all if None), one row per branch.

    Ids and scores are read from `links` if given, and otherwise from `messages`. Each row has
    `conv_id`, `leaf_id`, `rank`, `score`, `n_turns`, `text` and `loss_spans`: the UTF-8 byte ranges
    of the message bodies from the template's trained role.

    A branch's score is the mean of its message scores, ignoring null and NaN; unscored branches
    rank last. Ties go to the longer branch, then to the smaller leaf id. A message whose parent is
    null, unknown or itself is a root. Messages in or below a cycle have no root and are dropped.
    Rows with the same id form one message with the minimum parent id and maximum score, and all of
    them become turns, ordered by role and text. Null is a valid id, and null roles and texts are
    treated as empty. Other columns are ignored, and empty input gives empty output.
    """
    paths = _build_leaf_paths(_build_nodes(messages if links is None else links))
    top_branches = _rank_branches(paths)
    if branches is not None:
        top_branches = top_branches.filter(col("rank") <= branches)
    paths = lookup_join(
        paths.select("leaf", "node", "height"),
        top_branches,
        ["leaf"],
        spread_by=["node"],
    )
    contents = messages.select(
        _node_key("message_id").alias("node"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    paths, contents = (df.select("*", "node.conv_id") for df in (paths, contents))
    hot_keys = HotKeys(
        paths.select("conv_id").union(contents.select("conv_id")), ["conv_id"]
    )
    if not hot_keys:
        return _render_branches(_join_turns_by_conversation(paths, contents), template)
    (hot_paths, paths), (hot_contents, contents) = hot_keys.separate(
        materialize(paths)
    ), hot_keys.separate(contents)
    non_skewed = _render_branches(
        _join_turns_by_conversation(paths, contents), template
    )
    return non_skewed.union(
        _render_branches(_join_turns_by_branch(hot_paths, hot_contents), template)
    )


def _node_key(id_column: str) -> Column:
    """Build a message's join key. Structs compare equal even when their fields are null."""
    return struct("conv_id", col(id_column).alias("id"))


def _build_nodes(links: DataFrame) -> DataFrame:
    """Deduplicate links to one row per `node`, with its `parent` and `score`."""
    deduplicated = links.groupBy("conv_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"),
        expr("max(nanvl(double(score), NULL)) AS score"),
    )
    is_reply = expr("parent_id IS NOT NULL AND NOT parent_id <=> message_id")
    parent = when(is_reply, _node_key("parent_id")).alias("parent")
    return materialize(
        deduplicated.select(_node_key("message_id").alias("node"), parent, "score")
    )


def _build_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return every `node` on the path from each `leaf` to its root, with its `height` above the leaf.

    After k iterations, `paths` has the lowest 2**k nodes of each path, and `jumps` the ancestor 2**k
    levels above each node. Joining both to `jumps` doubles the path length and the jump distance.
    """
    parents = nodes.selectExpr("parent AS node").distinct()
    leaves = nodes.join(parents, "node", "anti")
    paths = materialize(
        leaves.selectExpr("node AS origin", "node", "0L AS height", "false AS jump")
    )
    jumps = nodes.filter("parent IS NOT NULL").selectExpr(
        "node AS origin", "parent AS node", "1L AS height", "true AS jump"
    )
    remaining_jumps = None
    while remaining_jumps != 0:
        ancestors = jumps.selectExpr(
            "origin AS node", "node AS ancestor", "height AS further"
        )
        extended, metrics = materialize_with_metrics(
            lookup_join(
                paths.union(jumps), ancestors, ["node"], spread_by=["origin"]
            ).selectExpr(
                "origin", "ancestor AS node", "height + further AS height", "jump"
            ),
            jumps=count_if("jump"),
        )
        paths = paths.union(extended.filter("NOT jump"))
        jumps = extended.filter("jump")
        # In a tree, the jump count drops every iteration. If it doesn't, the rest lead into cycles.
        if metrics["jumps"] == remaining_jumps:
            paths = lookup_join(
                paths, jumps.select("origin"), ["origin"], "anti", spread_by=["height"]
            )
            break
        remaining_jumps = metrics["jumps"]
    paths = paths.selectExpr("origin AS leaf", "node", "height")
    return materialize(
        lookup_join(paths, nodes.select("node", "score"), ["node"], spread_by=["leaf"])
    )


def _rank_branches(paths: DataFrame) -> DataFrame:
    """Return each `leaf` with its branch's `score` and `rank` within the conversation."""
    scored = paths.groupBy("leaf").agg(
        avg("score").alias("score"), count("*").alias("length")
    )
    scored = scored.withColumn("conv_id", col("leaf.conv_id"))
    # Round the score so that floating-point summation order cannot break a tie.
    order_by = [F.round("score", 9).desc_nulls_last(), desc("length"), "leaf"]
    ranked = Groups(scored, "conv_id").rank(scored, "rank", order_by)
    return ranked.select("leaf", "rank", "score")


def _join_turns_by_conversation(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join each path node to its role and text. The join and the rendering share one shuffle."""
    positions = paths.selectExpr(
        "conv_id", "node", "struct(leaf, height, rank, score) AS place"
    )
    return (
        positions.unionByName(contents, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn(
            "places", collect_list("place").over(Window.partitionBy("conv_id", "node"))
        )
        .filter("place IS NULL")
        .select("conv_id", "role", "text", inline("places"))
    )


def _join_turns_by_branch(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join path nodes to roles and texts for trees too large for one task. Costs a second shuffle."""
    turns = lookup_join(paths, contents.drop("conv_id"), ["node"], spread_by=["leaf"])
    return turns.repartition("conv_id", "leaf")


def _render_branches(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = template.header(col("role"))
    body = template.escape(col("text"))
    preceding_turns = preceding_rows_window(
        ["conv_id", "leaf"], [desc("height"), "role", "text"]
    )
    with_offsets = turns.withColumn(
        "marked", concat(header, body, lit(template.end))
    ).withColumn(
        "offset", coalesce(F.sum(octet_length("marked")).over(preceding_turns), lit(0))
    )
    offset = col("offset").cast("int")
    span = struct(
        (offset + octet_length(header)).alias("start"),
        (offset + octet_length("marked") - len(template.end.encode())).alias("end"),
    )
    loss_span = when(col("role") == template.trained_role, span)
    sorted_turns = sort_array(collect_list(struct("offset", "marked")))
    return (
        with_offsets.groupBy("conv_id", "leaf", "rank", "score")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["marked"], "").alias("text"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
        .selectExpr("conv_id", "leaf.id AS leaf_id", "* EXCEPT (conv_id, leaf)")
    )
