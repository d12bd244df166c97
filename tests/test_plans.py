"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from kitsplit.plans.breakout import SurrogateKeySpec, split_with_keys
from kitsplit.reports.controls import sample_for_audit
from kitsplit.reports.revenue import monthly_statements, top_items
from kitsplit.sources.tables import ARCHIVE, CATALOGUE_TABLES, REQUESTS, SALES, Table
from tests.compare import get_physical_plan, inspect_write_plans
from tests.shop import DECEMBER, Shop, create_large_input_session, sale


@pytest.fixture
def large_shop(spark, tmp_path) -> Shop:
    session = create_large_input_session(spark)
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Shop(session, tmp_path).fill(sales=[sale(1), sale(2, filedate=DECEMBER)])


def get_scanned_columns(plan: str, table: Table) -> list[set[str]]:
    schemas = re.findall(rf"/{table.name}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_surrogate_key_assignment_avoids_single_partition(large_shop):
    key_spec = SurrogateKeySpec(after=2**40, parent_bounds=(1, 2**40))
    children_df = split_with_keys(large_shop.sales, large_shop.catalogue, key_spec)
    assert "SinglePartition" not in get_physical_plan(children_df)


def test_wide_parent_rows_are_shuffled_once(any_size, tmp_path, capsys):
    shop = Shop(any_size, tmp_path).fill()
    children_df = split_with_keys(
        shop.sales, shop.catalogue, SurrogateKeySpec(100, (100, 100))
    )
    children_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*referrer_url", capsys.readouterr().out))
        == 1
    )


def test_monthly_statements_scan_sales_once(large_shop):
    plans = []
    with inspect_write_plans(plans.append):
        statements_df = monthly_statements(
            large_shop.sales, large_shop.bundles, large_shop.items
        )
    assert (
        len(
            get_scanned_columns(
                "\n".join([*plans, get_physical_plan(statements_df)]), SALES
            )
        )
        == 1
    )


def test_revenue_reports_scan_sales_once_with_column_pruning(large_shop):
    plan = get_physical_plan(
        top_items(large_shop.sales, large_shop.bundles, large_shop.items)
    )
    filter_cols = {"product_title", "variant_title", "fix_upc"}
    aggregation_cols = {
        "accountname",
        "product_id",
        "variant_id",
        "net_sales",
        "net_quantity",
    }
    assert get_scanned_columns(plan, SALES) == [filter_cols | aggregation_cols]


def test_rankings_and_samples_apply_window_group_limit_before_shuffle(large_shop):
    ranking_df = top_items(large_shop.sales, large_shop.bundles, large_shop.items)
    for df in (ranking_df, sample_for_audit(large_shop.sales)):
        assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(df))
