"""Tests comparing joins, windows, row numbering and proration with brute force on skewed data."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from kitsplit.operators.apportion import MAX_PACKED_PARTS
from kitsplit.operators.groups import Groups, join_as_of
from kitsplit.operators.numbering import number_rows
from kitsplit.operators.skew import (
    fan_out_join,
    lookup_join,
    deduplicate_within_batches,
)
from kitsplit.plans.alternatives import prorate
from kitsplit.session import BROADCAST_ROWS, SMALL_INPUT_BYTES
from kitsplit.sources.scratch import materialize
from tests.compare import get_physical_plan
from tests.shop import (
    PRICES,
    Shop,
    create_large_input_session,
    bundle,
    make_bundle_items,
    sale,
    values,
)


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (id, key, value) rows where a hot key and null each account for about a third."""
    rng = random.Random(7)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(60)}"]) for _ in range(300)]
    return [
        (row_id, key, rng.choice([None, *range(9)])) for row_id, key in enumerate(keys)
    ]


def facts(spark, rows) -> DataFrame:
    return materialize(spark.createDataFrame(rows, "id long, key string, value long"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    session = create_large_input_session(spark)
    facts_df = facts(session, skewed)
    labels = [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unsold", 5)]
    lookup_df = session.createDataFrame(labels, "key string, label int")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert "_salt" in get_physical_plan(joined_df)
    assert values(joined_df) == values(facts_df.join(lookup_df, "key", how))


def test_fan_out_join_matches_left_join_with_skew_on_either_side(spark, skewed):
    session = create_large_input_session(spark)
    facts_df = facts(
        session, [*skewed, *[(row_id, "partless", 0) for row_id in range(300, 320)]]
    )
    keys = ["hot", "k3", "unsold", None] * 10 + ["k4", "k5", "k5"]
    parts_df = session.createDataFrame(list(enumerate(keys)), "part long, key string")
    joined_df = fan_out_join(
        facts_df, parts_df, ["key"], spread_by=["id"], part_id=["part"]
    )
    assert values(joined_df) == values(facts_df.join(parts_df, "key", "left"))


@pytest.mark.parametrize("hot_side", ["facts", "parts"])
def test_fan_out_join_distributes_hot_key_across_partitions(spark, hot_side):
    session = create_large_input_session(spark, hot_key_rows=1000)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    uniform_df = session.range(60_000).selectExpr("id", "id AS key")
    skewed_df = session.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    facts_df, parts_df = (
        (skewed_df, uniform_df) if hot_side == "facts" else (uniform_df, skewed_df)
    )
    joined_df = fan_out_join(
        facts_df,
        parts_df.toDF("part", "key"),
        ["key"],
        spread_by=["id"],
        part_id=["part"],
    )
    per_partition_df = joined_df.groupBy(spark_partition_id()).agg(
        expr("count_if(key = 0) AS hot_rows")
    )
    hot_key_counts = values(per_partition_df, "hot_rows")
    assert sum(hot_key_counts) == 20_000 and max(hot_key_counts) < 20_000 / 3
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / int(
        session.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_join_broadcasts_only_within_row_threshold(
    spark, most_rows, is_broadcast
):
    session = create_large_input_session(spark)
    session.conf.set(SMALL_INPUT_BYTES, "100000")
    session.conf.set(BROADCAST_ROWS, str(most_rows))
    joined_df = lookup_join(
        session.range(20_000), session.range(10), ["id"], spread_by=["id"]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_group_functions_match_brute_force(any_size, skewed):
    df = facts(any_size, skewed)
    value_col = col("value")
    groups = Groups(df, "key")
    df = groups.totals(df, ["id"], size=count("*"))
    df = groups.rank(df, "place", [desc("id")])
    df = groups.sum_before(df, "total", value_col, ["id"])
    df = groups.min_before(
        groups.max_before(df, "most", value_col, ["id"]), "least", value_col, ["id"]
    )

    expected = []
    for row_id, key, _ in skewed:
        group = [row for row in skewed if row[1] == key]
        preceding = [row[2] for row in group if row[0] < row_id and row[2] is not None]
        rank = sum(row[0] >= row_id for row in group)
        extrema = max(preceding, default=None), min(preceding, default=None)
        expected.append((row_id, len(group), rank, sum(preceding), *extrema))
    assert values(df, "id", "size", "place", "total", "most", "least") == expected


def test_join_as_of_matches_brute_force(any_size, skewed):
    events, versions = skewed[:200], skewed[200:]
    versions_df = facts(any_size, versions).withColumnRenamed("id", "version")
    joined_df = join_as_of(facts(any_size, events), versions_df, ["key"], "value")

    def get_latest_version(key, as_of):
        if key is None or as_of is None:
            return None
        candidates = [
            (valid_from, n)
            for n, k, valid_from in versions
            if k == key and valid_from is not None
        ]
        return max(
            [pair for pair in candidates if pair[0] <= as_of], default=(None, None)
        )[1]

    assert values(joined_df, "id", "version") == [
        (n, get_latest_version(key, as_of)) for n, key, as_of in events
    ]


@pytest.mark.parametrize("span", [1, 50, 10**6, 2**63 - 1])
def test_row_numbers_are_contiguous_for_any_key_distribution(spark, span):
    rng = random.Random(span)
    keys = [-span, span, *[rng.randint(-span, span) for _ in range(100)]]
    rows = [(key, tiebreaker) for tiebreaker, key in enumerate(keys * 2)]
    df = spark.createDataFrame(rows, "key long, tie int").repartition(5)
    numbered_df = number_rows(
        df, "id", after=40, by="key", bounds=(-span, span), ties=["tie"]
    )
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted(rows), start=41)
    ]
    assert values(numbered_df, "id", "key", "tie") == expected
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def round_to_scaled_int(value: float, scale: int) -> int:
    return int(Decimal(repr(value)).scaleb(scale).quantize(Decimal(1), ROUND_HALF_UP))


def allocate_by_largest_remainder(
    amount: float | None, prices: list[float]
) -> list[Decimal | None]:
    if amount is None:
        return [None] * len(prices)
    cents = round_to_scaled_int(amount, 2)
    weights = [round_to_scaled_int(price, 4) for price in prices]
    shares = [divmod(abs(cents) * weight, sum(weights)) for weight in weights]
    indices_by_remainder = sorted(
        range(len(weights)), key=lambda index: -shares[index][1]
    )
    round_up_indices = set(
        indices_by_remainder[: abs(cents) - sum(quotient for quotient, _ in shares)]
    )
    signed_cent = Decimal("0.01").copy_sign(cents)
    return [
        (quotient + (index in round_up_indices)) * signed_cent
        for index, (quotient, _) in enumerate(shares)
    ]


def test_prorate_matches_exact_arithmetic_for_any_bundle_size(any_size, tmp_path):
    rng = random.Random(3)
    prices_by_bundle = {
        1: PRICES,
        2: [1.0] * 7,
        3: [0.00005, 9e13, 123456789.12345],
        4: [rng.choice([2.0, rng.uniform(1, 50)]) for _ in range(MAX_PACKED_PARTS + 1)],
        5: [2e6, 3e6 + 0.0001],
    }
    amounts = [19.98, -0.05, 1.005, 0.0, -0.004, None, 987654321012345.5]
    sales = {
        key: pair
        for key, pair in enumerate((n, a) for n in prices_by_bundle for a in amounts)
    }
    shop = Shop(any_size, tmp_path).fill(
        sales=[
            sale(key, product_id=f"P{n}", variant_id=f"V{n}", net_sales=amount)
            for key, (n, amount) in sales.items()
        ],
        bundles=[bundle(n) for n in prices_by_bundle],
        items=[
            i
            for n in prices_by_bundle
            for i in make_bundle_items(n, [*prices_by_bundle[n], 0.00004, -1.0, None])
        ],
    )
    shares = defaultdict(list)
    prorated_df = prorate(shop.sales, shop.bundles, shop.items)
    for key, _, share in values(
        prorated_df, "recordseq", "bundle_item_id", "net_sales"
    ):
        shares[key].append(share)
    assert shares[0] == [Decimal(text) for text in ("7.49", "5.70", "3.04", "3.75")]
    assert shares == {
        key: allocate_by_largest_remainder(a, prices_by_bundle[n])
        for key, (n, a) in sales.items()
    }


def test_deduplicate_within_batches_drops_local_duplicates_and_preserves_all_keys(
    spark,
):
    # Keys this large would lose precision and collide if cast to double.
    key_expr = f"CASE WHEN id % 1000 = 0 THEN {2**60} + id DIV 1000 WHEN id % 2 = 0 THEN 7 END AS key"
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(key_expr, "id")
    deduplicated_keys = [
        row.key for row in deduplicate_within_batches(df, ["key"]).collect()
    ]
    assert set(deduplicated_keys) == {None, 7, *range(2**60, 2**60 + 20)}
    assert deduplicated_keys.count(7) == deduplicated_keys.count(None) == 4
