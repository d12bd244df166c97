"""Set fingerprints and Jaccard similarity joins that avoid comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, to_json

from kitsplit.operators.groups import Groups
from kitsplit.operators.pairs import pair_join
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize, materialize_with_count

# A set is indexed by its subsets if a match can omit at most this many of its tokens.
_MAX_OMITTED_TOKENS = 3


def fingerprint(token_sql: str) -> Column:
    """Aggregate a multiset into an order-independent 128-bit digest without collecting it."""
    hash_sums = [
        f"sum(CAST(xxhash64({seed}, {token_sql}) AS decimal(20,0)))" for seed in (1, 2)
    ]
    return expr(f"concat_ws(':', {', '.join(hash_sums)})")


def rank_tokens(tokens: DataFrame) -> DataFrame:
    """For distinct rows of `id` and `token`, add the set's `size` and each token's rank, `place`.

    Tokens are ranked rarest first, which keeps very frequent tokens out of the prefix join.
    """
    with_frequency = Groups(tokens, "token").totals(tokens, ["id"], sets=F.count("*"))
    set_groups = Groups(tokens, "id")
    ranked = set_groups.rank(with_frequency, "place", ["sets", "token"])
    return set_groups.totals(ranked, ["token"], size=F.count("*")).drop("sets")


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    differing_in: str | None = None,
) -> DataFrame:
    """Return the ids and sizes of pairs that may meet the threshold and whose left set is no larger.

    Both sides must come from the same `rank_tokens` result. Sets that meet the threshold must share
    one of their first few tokens (prefix filtering; Xiao, Wang, Lin and Yu, 2008), so only those
    are joined. Pairs with equal values in the column `differing_in` are excluded.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    columns = ["id", "size", "place", *filter(None, [differing_in])]
    left = left.select("token", *[col(name).alias(f"left_{name}") for name in columns])
    right = right.select(
        "token", *[col(name).alias(f"right_{name}") for name in columns]
    )
    # The tokens remaining from a position bound the overlap. The smaller set needs more of them.
    left_remaining = "left_size - left_place + 1"
    right_remaining = "right_size - right_place + 1"
    left = left.filter(
        f"({left_remaining}) * {numerator + denominator} >= 2 * left_size * {numerator}"
    )
    right = right.filter(
        f"({right_remaining}) * {denominator} >= right_size * {numerator}"
    )
    is_candidate = expr(
        "left_size < right_size OR left_size = right_size AND left_id < right_id"
    )
    is_candidate &= _meets_threshold(
        f"least({left_remaining}, {right_remaining})", threshold
    )
    if differing_in:
        is_candidate &= col(f"left_{differing_in}") != col(f"right_{differing_in}")
    candidates = pair_join(
        left, right, ["token"], is_candidate, spread_by=("left_id", "right_id")
    )
    return candidates.select(
        "left_id", "right_id", "left_size", "right_size"
    ).distinct()


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    differing_in: str | None = None,
) -> DataFrame:
    """Return the pairs from `find_candidate_pairs` that meet the threshold.

    The result has `left_id`, `right_id`, the number of `shared` tokens, and `similarity`.
    """
    candidates = find_candidate_pairs(left, right, threshold, differing_in)
    left = left.selectExpr("id AS left_id", "token")
    right = right.selectExpr("id AS right_id", "token")
    candidate_tokens = lookup_join(
        candidates, left, ["left_id"], spread_by=["right_id"]
    )
    return (
        lookup_join(candidate_tokens, right, right.columns, spread_by=["left_id"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold("shared", threshold))
        .withColumn("similarity", expr("shared / (left_size + right_size - shared)"))
        .drop("left_size", "right_size")
    )


def _meets_threshold(overlap_sql: str, threshold: Fraction) -> Column:
    numerator = threshold.numerator
    denominator = threshold.denominator
    return expr(
        f"({overlap_sql}) * {numerator + denominator} >= (left_size + right_size) * {numerator}"
    )


def find_best_matches(
    queries: DataFrame, corpus: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the best corpus match that meets the threshold for each distinct query `tokens` array.

    Arrays must be sorted and deduplicated; `corpus` also has an integer `id`. Returns `tokens`,
    `id` and `similarity`. Short texts from a small vocabulary have too many near matches to list,
    so they are joined on shared subsets. Only long ones go through `find_similar_pairs`.
    """
    queries = materialize(
        queries.select("tokens").filter("size(tokens) > 0").distinct()
    )
    corpus = (
        corpus.filter("size(tokens) > 0").groupBy("tokens").agg(F.min("id").alias("id"))
    )
    corpus = materialize(corpus)
    candidates = _match_small_sets(queries, corpus, threshold).union(
        _match_large_sets(queries, corpus, threshold)
    )
    pairs = lookup_join(
        candidates, corpus.toDF("other", "id"), ["id"], spread_by=["tokens"]
    )
    scored = pairs.selectExpr(
        "tokens",
        "id",
        "size(array_intersect(tokens, other)) AS shared",
        "size(array_union(tokens, other)) AS either",
    )
    return (
        scored.filter(
            f"shared * {threshold.denominator} >= either * {threshold.numerator}"
        )
        .groupBy("tokens")
        .agg(
            expr("min_by(id, struct(-shared / either, id)) AS id"),
            expr("max(shared / either) AS similarity"),
        )
    )


def _max_missing_tokens_sql(size_sql: str, threshold: Fraction) -> str:
    """Return SQL for the maximum number of a set's tokens that a match can omit."""
    return f"({size_sql}) * {threshold.denominator - threshold.numerator} div {threshold.denominator}"


def _match_small_sets(
    queries: DataFrame, corpus: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the most similar small corpus set for each small query set.

    Of all corpus sets that contain a given subset, the smallest is the most similar to a query
    that overlaps on that subset. Keeping only that one per subset makes the work linear.
    """
    max_missing = _max_missing_tokens_sql("size(tokens)", threshold)
    # Enumerate subset hashes: each token is either included or, up to the limit, omitted.
    subsets_sql = f"""
        inline(aggregate(tokens, array(struct(0L AS subset, 0 AS left_out)), (so_far, token) ->
            concat(
                transform(so_far, s -> struct(xxhash64(s.subset, token) AS subset, s.left_out)),
                transform(
                    filter(so_far, s -> s.left_out < {max_missing}),
                    s -> struct(s.subset, s.left_out + 1 AS left_out)))))"""
    is_small = f"{max_missing} <= {_MAX_OMITTED_TOKENS}"
    subset_index = (
        corpus.filter(is_small)
        .selectExpr("struct(size(tokens) AS size, id) AS offer", subsets_sql)
        .groupBy("subset")
        .agg(F.min("offer").alias("offer"))
    )
    query_subsets = queries.filter(is_small).selectExpr("tokens", subsets_sql)
    similarity = "(size(tokens) - left_out) / (offer.size + left_out)"
    return (
        lookup_join(query_subsets, subset_index, ["subset"], spread_by=["tokens"])
        .groupBy("tokens")
        .agg(expr(f"min_by(offer.id, struct(-{similarity}, offer.id)) AS id"))
    )


def _match_large_sets(
    queries: DataFrame, corpus: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find each query's best match where either set is too large for `_match_small_sets`."""
    max_match_size = f"size(tokens) * {threshold.denominator} div {threshold.numerator}"
    can_match_large = (
        f"{_max_missing_tokens_sql(max_match_size, threshold)} > {_MAX_OMITTED_TOKENS}"
    )
    queries = queries.filter(can_match_large).withColumn(
        "digest", md5(to_json("tokens"))
    )
    combined = queries.unionByName(
        corpus.filter(can_match_large), allowMissingColumns=True
    )
    tokens = combined.selectExpr(
        "struct(digest, id AS offer) AS id", "explode(tokens) AS token"
    )
    ranked, count = materialize_with_count(rank_tokens(tokens))
    if not count:
        return corpus.limit(0)
    is_large = f"{_max_missing_tokens_sql('size', threshold)} > {_MAX_OMITTED_TOKENS}"
    query_tokens = ranked.filter("id.offer IS NULL")
    corpus_tokens = ranked.filter("id.offer IS NOT NULL")
    larger_matches = find_similar_pairs(
        query_tokens, corpus_tokens.filter(is_large), threshold
    )
    smaller_matches = find_similar_pairs(
        corpus_tokens, query_tokens.filter(is_large), threshold
    )
    pairs = larger_matches.select(
        "left_id.digest", "right_id.offer", "similarity"
    ).union(smaller_matches.select("right_id.digest", "left_id.offer", "similarity"))
    best_matches = pairs.groupBy("digest").agg(
        expr("min_by(offer, struct(-similarity, offer)) AS id")
    )
    return queries.join(best_matches, "digest").select("tokens", "id")
