"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

import pytest

from shelfcast.analytics.catalog_profile import (
    QUANTILES,
    CatalogCardinalitySketches,
    compute_price_quantiles,
)
from shelfcast.queries.insights import approx_catalog_counts
from tests.compare import collect_dicts, expected, collect_sorted_tuples
from tests.rows import make_dataframe, make_shop_settings, shop, variant


def test_approx_catalog_counts_are_close_to_exact_distinct_counts(spark, data_dir):
    items_by_shop = defaultdict(list)
    for item in expected("snapshot_items", data_dir):
        items_by_shop[item["shop_id"]].append(item)
    estimates = collect_dicts(approx_catalog_counts(spark, data_dir))
    assert len(estimates) == len(expected("snapshot_list", data_dir))
    for row in estimates:
        saved_at = row["saved_at"].replace(tzinfo=None)
        cumulative_items = [
            item
            for item in items_by_shop[row["shop_id"]]
            if item["saved_at"] <= saved_at
        ]
        item_ids = {item["item_id"] for item in cumulative_items}
        product_ids = {item["group_id"] or item["item_id"] for item in cumulative_items}
        assert row["items"] == sum(
            item["saved_at"] == saved_at for item in cumulative_items
        )
        assert (row["items_so_far"], row["products_so_far"]) == pytest.approx(
            (len(item_ids), len(product_ids)), rel=0.05, abs=2
        )


def test_cardinality_estimates_are_within_tolerance_for_large_shop(spark, tmp_path):
    items_df = spark.range(400_000).selectExpr(
        "1L AS shop_id",
        "timestamp_seconds(id div 200000) AS saved_at",
        "string(id % 300000) AS item_id",
        "string(id % 50000) AS group_id",
    )
    sketches = CatalogCardinalitySketches(spark, str(tmp_path))
    sketches.add(items_df, batch_id=0)
    first, second = sorted(
        collect_sorted_tuples(sketches.totals(), "items_so_far", "products_so_far")
    )
    assert (*first, *second) == pytest.approx(
        (200_000, 50_000, 300_000, 50_000), rel=0.03
    )


def test_prices_are_grouped_by_currency_and_top_category(spark):
    def make_priced_variant(
        seq: int, price: str, category: str | None, shop_id: int = 1
    ) -> dict:
        return variant(
            seq, shop_id, price=price, product={"category": {"full_name": category}}
        )

    variants = [
        make_priced_variant(1, "2.675", " Home > Seats"),
        make_priced_variant(2, "1e2", "Home"),
        make_priced_variant(3, "5", None),
        make_priced_variant(4, "0", "Toys"),
        make_priced_variant(5, "free", "Home"),
        make_priced_variant(6, "7", "Home", shop_id=2),
        make_priced_variant(7, "8", "Home", shop_id=3),
    ]
    settings = make_shop_settings(spark, shop(1), shop(2, currency_override=" chf"))
    quantiles_df = compute_price_quantiles(
        make_dataframe(spark, "product_variants", variants), settings
    )
    assert collect_sorted_tuples(
        quantiles_df, "currency", "top_category", "prices", "p01", "p99"
    ) == [
        ("CHF", "Home", 1, 7.0, 7.0),
        ("EUR", "", 1, 5.0, 5.0),
        ("EUR", "Home", 2, 2.675, 100.0),
    ]


def test_quantile_ranks_are_within_tolerance_for_large_group(spark):
    row_count = 100_003
    variants_df = spark.range(row_count).selectExpr(
        "id AS fetch_seq",
        "1L AS shop_id",
        f"string(id * 7919 % {row_count} + 1) AS price",
        "struct(struct('Home' AS full_name) AS category) AS product",
    )
    [row] = collect_dicts(
        compute_price_quantiles(variants_df, make_shop_settings(spark, shop()))
    )
    assert [row[name] / row_count for name in QUANTILES] == pytest.approx(
        list(QUANTILES.values()), abs=0.002
    )
