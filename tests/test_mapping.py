"""Tests for variant mapping, validation, outcome counts and snapshot guards."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.guards import guard_snapshots
from shelfcast.operators.mapping import build_feed_rows
from shelfcast.operators.outcomes import (
    OUTCOME_COLUMNS,
    compute_variant_outcomes,
    screen_variants,
)
from shelfcast.operators.validation import make_check
from shelfcast.queries.inputs import read_settings, read_variants
from tests.compare import collect_dicts, get_physical_plan, collect_sorted_tuples
from tests.rows import RUN_AT, make_dataframe, media, make_shop_settings, shop, variant


def get_variant_outcomes(spark, variants: list[dict], *shops: dict):
    return compute_variant_outcomes(
        make_dataframe(spark, "product_variants", variants),
        make_shop_settings(spark, *shops),
        RUN_AT.date(),
    )


def metafield(key: str, value: str) -> dict:
    return {"metafields": [{"namespace": "feed", "key": key, "value": value}]}


def test_maps_fully_populated_variant_to_feed_row(spark):
    product = {
        "variants_count": {"count": 2},
        "category": {"full_name": " Home > Seats "},
        "media": {
            "nodes": [
                media("https://img.example/2.jpg"),
                media("ftp://img.example/3.jpg"),
                media("https://img.example/2.jpg"),
            ]
        },
    }
    stool = variant(
        5,
        product=product,
        title="Moss / L",
        barcode="9638-5074",
        price="29.995",
        compare_at_price="4e1",
        inventory_policy="CONTINUE",
        inventory_quantity=0,
        selected_options=[
            {"name": "Size", "value": "S"},
            {"name": "颜色", "value": " Moss"},
            {"name": "Size", "value": "L"},
        ],
        image={"url": "https://img.example/1.jpg"},
        inventory_item={
            "requires_shipping": True,
            "measurement": {"weight": {"unit": "KILOGRAMS", "value": 2.50}},
        },
    )
    settings = make_shop_settings(
        spark,
        shop(
            oversell_availability="pre_order", preorder_lead_days=23, store_country="de"
        ),
    )
    [row] = collect_dicts(
        build_feed_rows(
            make_dataframe(spark, "product_variants", [stool]), settings, RUN_AT.date()
        )
    )
    assert (
        row.items()
        >= {
            "item_id": "5",
            "group_id": "70",
            "gtin": "96385074",
            "mpn": None,
            "title": "Oak Stool - Moss / L",
            "item_group_title": "Oak Stool",
            "description": "Three legs.",
            "url": "https://harbor.example/p/stool?variant=5",
            "product_category": "Home > Seats",
            "price": "40.00 EUR",
            "sale_price": "30.00 EUR",
            "availability": "pre_order",
            "availability_date": "2026-04-01",
            "image_url": "https://img.example/1.jpg",
            "additional_image_urls": "https://img.example/stool.jpg,https://img.example/2.jpg",
            "variant_dict": [
                {"name": "Size", "value": "L"},
                {"name": "颜色", "value": "Moss"},
            ],
            "color": "Moss",
            "size": "L",
            "size_system": "DE",
            "weight": "2.5",
            "item_weight_unit": "kg",
            "is_digital": "false",
            "return_deadline_in_days": 30,
            "target_countries": ["US"],
        }.items()
    )


def test_deduplication_keeps_first_valid_row_per_shop_and_item(spark):
    duplicates = [
        variant(1, number=9, price="free"),
        variant(2, number=9, price="0.004", compare_at_price="5"),
        variant(3, number=9),
        variant(4, number=9),
        variant(5, number=9, shop_id=2),
    ]
    assert collect_sorted_tuples(
        get_variant_outcomes(spark, duplicates, shop(1), shop(2)),
        "fetch_seq",
        "outcome",
        "reason",
    ) == [
        (1, "skipped", "bad_price"),
        (2, "invalid", "sale_not_positive"),
        (3, "written", None),
        (4, "duplicate", "duplicate_item_id"),
        (5, "written", None),
    ]


def test_overrides_apply_before_validation_and_deduplication(spark):
    rules = [
        {"feed_field": "item_id", "source": "feed.id"},
        {"feed_field": "price", "source": "feed.price"},
    ]
    variants = [
        variant(1),
        variant(2, product=metafield("id", " 1 ")),
        variant(3, product=metafield("price", " ")),
    ]
    assert collect_sorted_tuples(
        get_variant_outcomes(spark, variants, shop(metafields=rules)),
        "fetch_seq",
        "item_id",
        "reason",
    ) == [
        (1, "1", None),
        (2, "1", "duplicate_item_id"),
        (3, "3", "required; price_format"),
    ]


def test_custom_checks_reject_rows(spark):
    variants = make_dataframe(
        spark, "product_variants", [variant(1, barcode="96385074"), variant(2)]
    )
    gtin_check = make_check("no_gtin", "gtin", F.isnull("gtin"))
    screened = screen_variants(
        variants, make_shop_settings(spark, shop()), RUN_AT.date(), [gtin_check]
    )
    assert collect_sorted_tuples(screened, "fetch_seq", "outcome", "reason") == [
        (1, "written", None),
        (2, "invalid", "no_gtin"),
    ]


def test_snapshot_guards_report_failure_reasons(spark):
    invalid_overrides = [
        {"price": "0"},
        {"price": "0"},
        {"id": "x"},
        {"product": {"vendor": ""}},
        {"product": {"status": "DRAFT"}},
    ]
    variants = [
        variant(seq, **overrides)
        for seq, overrides in enumerate([*invalid_overrides, {}, {}, {}])
    ]
    variants += [
        variant(20, shop_id=2),
        variant(21, shop_id=2, price="0"),
        variant(30, shop_id=3),
    ]
    shops = [
        shop(1),
        shop(2, max_reject_ratio=0.5),
        shop(3, min_rows=2),
        shop(4),
        shop(5, shard_count=0),
    ]
    verdicts = guard_snapshots(
        get_variant_outcomes(spark, variants, *shops), make_shop_settings(spark, *shops)
    )
    reject_ratio_message = "62.5% of the rows were rejected, but max_reject_ratio allows 35.0%; main reasons: bad_price, bad_id, no_brand"
    assert collect_sorted_tuples(
        verdicts, "shop_id", "verdict", "exit_code", "detail"
    ) == [
        (1, "too_many_rejects", 3, reject_ratio_message),
        (2, "ok", 0, None),
        (3, "too_few_rows", 3, "1 rows, but min_rows is 2"),
        (4, "empty", 3, "none of 0 rows can be published"),
        (5, "bad_config", 2, "problem in the settings: range"),
    ]


@pytest.mark.parametrize(
    ("complete", "columns"), [(True, ["*"]), (False, OUTCOME_COLUMNS)]
)
def test_screening_prunes_columns_and_stays_within_jit_method_size_limit(
    spark, sample_dir, configure, complete, columns
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.codegen.hugeMethodLimit", 65535)
    inputs = read_variants(spark, sample_dir), read_settings(spark, sample_dir)
    screened = screen_variants(*inputs, RUN_AT.date(), complete=complete).select(
        *columns
    )
    assert "handle" not in get_physical_plan(screened)
    assert ("description_html" in get_physical_plan(screened)) == complete
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(screened, "codegen")
                ),
            )
        )
        <= 8000
    )
