"""Boundary-value cases for each query, with manually calculated expected results."""

import json
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pytest

from shelfcast.queries import accounting, discover_queries
from tests.awkward import to_service_json
from tests.compare import run_concurrently, collect_sorted_tuples
from tests.rows import (
    RUN_AT,
    days_ago,
    reading,
    make_feed_record,
    make_saved_state,
    shop,
    variant,
    write_tables,
)

DRAFT = {"status": "DRAFT"}
GTIN = "036000291452"


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


CASES: dict[str, Case] = {}


def case(build: Callable[[], Case]) -> None:
    """Register a boundary case for the query with the same name as the decorated function."""
    CASES[build.__name__] = build()


def seconds_ago(seconds: float):
    return RUN_AT - timedelta(seconds=seconds)


def make_validation_case(scenarios: list[tuple[dict, list[tuple]]]) -> Case:
    records = [
        make_feed_record(record_id, **fields)
        for record_id, (fields, _) in enumerate(scenarios)
    ]
    expected_rows = [
        (record_id, *error)
        for record_id, (_, errors) in enumerate(scenarios)
        for error in errors
    ]
    return Case({"feed_records": records}, "record_id rule field", expected_rows)


@case
def price_moves() -> Case:
    prices = {
        "ten": "40.00 EUR",
        "under": "39.99 EUR",
        "tenth": "0.40 EUR",
        "down": "2.00 EUR",
        "other": "4.00 USD",
    }
    states = [
        make_saved_state(item, days_ago(3), price="4.00 EUR")
        for item in (*prices, "sale", "junk")
    ]
    states += [
        make_saved_state(item, days_ago(1), price=price)
        for item, price in (prices | {"junk": "5 EUR"}).items()
    ]
    states += [
        make_saved_state("sale", days_ago(1), price="9.00 EUR", sale_price="4.00 EUR")
    ]
    states += [
        make_saved_state("free", days_ago(3), price="0.00 EUR"),
        make_saved_state("free", days_ago(1)),
    ]
    expected_rows = [
        ("ten", "suspect", 10.0),
        ("under", "up", 9.9975),
        ("tenth", "suspect", 0.1),
        ("down", "down", 0.5),
    ]
    expected_rows += [("other", "currency", None), ("free", "suspect", None)]
    return Case({"saved_states": states}, "item_id kind ratio", expected_rows)


@case
def product_stockout_spells() -> Case:
    patterns = {
        ("1", "pair"): "oooo",
        ("2", "pair"): "ooio",
        ("3", ""): "o-o-",
        ("4", "odd"): "uuuu",
    }
    availability_by_code = {"o": "out_of_stock", "i": "in_stock", "u": "unknown"}
    states = [
        make_saved_state(
            item,
            days_ago(4 - day),
            availability=availability_by_code[code],
            group_id=group,
        )
        for (item, group), pattern in patterns.items()
        for day, code in enumerate(pattern)
        if code != "-"
    ]
    expected_rows = [
        ("pair", days_ago(4), days_ago(2), 2, "restocked"),
        ("pair", days_ago(1), None, 1, "open"),
        ("3", days_ago(4), days_ago(3), 1, "delisted"),
        ("3", days_ago(2), days_ago(1), 1, "delisted"),
    ]
    return Case(
        {"saved_states": states},
        "group_id started_at ended_at snapshots ending",
        expected_rows,
    )


@case
def stale_availability_time() -> Case:
    listed_availability = {
        1: "pre_order",
        2: "out_of_stock",
        3: "in_stock",
        4: "unknown",
    }
    readings = [(1, 100, None), (1, 70, True), (2, 10.5, False), (2, 10.5, True)]
    readings += [(3, 1000, False), (3, 0, False), (4, 9, False)]
    tables = {
        "saved_states": [
            make_saved_state(item, seconds_ago(1000), availability=status)
            for item, status in listed_availability.items()
        ],
        "variant_updates": [
            reading(n, item, seconds_ago(age), for_sale)
            for n, (item, age, for_sale) in enumerate(readings)
        ],
    }
    return Case(
        tables,
        "items stale_items oversold_seconds hidden_seconds",
        [(3, 2, 30.0, 10.5)],
    )


@case
def delisting_causes() -> Case:
    variants = [
        variant(1, product=DRAFT),
        variant(2, number=1),
        variant(4, number=3),
        variant(3, price="0"),
    ]
    variants[2]["product"]["status"] = "ARCHIVED"
    tables = {
        "shop_configs": [
            shop(1, max_reject_ratio=0.75),
            shop(2),
            shop(3, shard_count=0),
        ],
        "product_variants": variants,
        "saved_states": [
            make_saved_state(item, days_ago(1), shop_id)
            for shop_id, item in [(1, 1), (1, 3), (1, 9), (2, 1), (3, 1)]
        ],
    }
    expected_rows = [
        (1, "3", "bad_price", 3, False),
        (1, "9", "not_fetched", None, False),
        (2, "1", "not_fetched", None, True),
    ]
    return Case(tables, "shop_id item_id cause fetch_seq held_back", expected_rows)


@case
def barcode_quality() -> Case:
    barcodes = [
        None,
        " - ",
        "０3600029145２",
        "1234567",
        "036000291453",
        "0 36000-29145 2",
    ]
    oak_product = {"vendor": " OAK"}
    variants = [
        variant(n, barcode=barcode, sku="A" if n else " ", product=oak_product)
        for n, barcode in enumerate(barcodes)
    ]
    variants += [
        variant(7, number=0, barcode=GTIN),
        variant(8, product={"vendor": None}),
        variant(9, id="none"),
    ]
    columns = (
        "vendor variants absent not_digits bad_length bad_check valid no_identifier"
    )
    return Case(
        {"product_variants": variants},
        columns,
        [("oak", 6, 2, 1, 1, 1, 1, 1), ("", 1, 1, 0, 0, 0, 0, 1)],
    )


@case
def gtin_conflicts() -> Case:
    variants = [
        variant(1, number=9, barcode=GTIN),
        variant(2, barcode=f"0{GTIN}", product={"id": None}),
    ]
    variants += [variant(3, 2, barcode=GTIN), variant(4, 2, number=3, barcode=GTIN)]
    variants += [variant(5, barcode="036000291453"), variant(6, barcode="036000291453")]
    expected_rows = [(item, f"00{GTIN}", 2, 1, "9", 2) for item in ("9", "2")]
    return Case(
        {"product_variants": variants},
        "item_id gtin14 items products first_item_id shops",
        expected_rows,
    )


@case
def incomplete_products() -> Case:
    fetched = [("1", "a/1", None), ("1", "a/1", 2), ("1", "none", 1)]
    fetched += [("2", "2", 1), ("2", "3", 1), ("3", "4", 1), ("4", "5", None)]
    variants = [
        variant(
            seq,
            id=variant_id,
            product={"id": product_id, "variants_count": {"count": declared_count}},
        )
        for seq, (product_id, variant_id, declared_count) in enumerate(fetched)
    ]
    expected_rows = [
        ("1", 2, 1, 1, "missing_variants"),
        ("2", 1, 2, 0, "extra_variants"),
    ]
    return Case(
        {"product_variants": variants},
        "group_id declared fetched unreadable status",
        expected_rows,
    )


@case
def paged_bulk_reconciliation() -> Case:
    paged = [
        variant(1, price="5.0"),
        variant(2, price="free", available_for_sale=None),
        *map(variant, (3, 4, 5)),
    ]
    bulk = [
        variant(1, price="5.00"),
        variant(2, price=None, available_for_sale=False),
        variant(3, price="40.001"),
    ]
    bulk += [variant(4, available_for_sale=False), variant(4), variant(6)]
    lines = [
        {"line_id": n, "shop_id": 1, "line": json.dumps(to_service_json(row))}
        for n, row in enumerate(bulk)
    ]
    expected_rows = [("3", "differs", True, False), ("4", "differs", False, True)]
    expected_rows += [
        ("5", "only_paged", False, False),
        ("6", "only_bulk", False, False),
    ]
    tables = {
        "product_variants": [*paged, variant(7, shop_id=2)],
        "export_lines": lines,
    }
    return Case(tables, "item_id status price_differs sale_flag_differs", expected_rows)


@case
def required_field_miss_rates() -> Case:
    records = [
        make_feed_record(n, title=None if n < 7 else " ", brand="" if n < 8 else "Oak")
        for n in range(20)
    ]
    records += [
        make_feed_record(20, 2, target_countries=[None]),
        make_feed_record(21, 2),
    ]
    tables = {"shop_configs": [shop(2, max_reject_ratio=0.5)], "feed_records": records}
    expected_rows = [
        (1, "title", 0.35, False),
        (1, "brand", 0.4, True),
        (2, "target_countries", 0.5, False),
    ]
    return Case(
        tables, "shop_id field miss_rate blocking", expected_rows, where="missing > 0"
    )


@case
def optional_group_coverage() -> Case:
    orphan = variant(2, inventory_policy="DENY") | {"product": None}
    variants = [variant(1, image={"url": None}, inventory_quantity=0), orphan]
    present_counts = {"variant_image": 1, "featured_media": 1, "inventory": 2}
    denied_groups = (
        "variants_count",
        "product_category",
        "seo",
        "media_gallery",
        "inventory_item",
    )
    expected_rows = [
        *((name, 2, count, False) for name, count in present_counts.items()),
        *((name, 2, 0, True) for name in denied_groups),
    ]
    return Case(
        {"product_variants": variants},
        "field_group total present denied",
        expected_rows,
    )


@case
def active_filter_effect() -> Case:
    variants = [
        variant(n, product={"status": status})
        for n, status in enumerate(["active", " ACTIVE", None])
    ]
    variants.append(variant(3, price=""))
    tables = {
        "shop_configs": [shop(1, max_reject_ratio=0.5), shop(2)],
        "product_variants": variants,
    }
    expected_rows = [
        (1, 1, 4, 0.75, "too_many_rejects", 2, 0.5, "ok"),
        (2, 0, 0, 0.0, "empty", 0, 0.0, "empty"),
    ]
    return Case(tables, "*", expected_rows)


@case
def reject_reason_ranking() -> Case:
    variants = [variant(1), variant(2, product=DRAFT), variant(3, price="0")]
    variants += [variant(4, number=1), variant(5, number=1)]
    expected_rows = [("duplicate_item_id", "duplicate", 2, 4, 1)]
    expected_rows += [
        ("not_active", "skipped", 1, 2, 2),
        ("bad_price", "skipped", 1, 3, 3),
    ]
    return Case(
        {"shop_configs": [shop()], "product_variants": variants},
        "reason outcome rejects first_seq rank",
        expected_rows,
    )


@case
def change_summary() -> Case:
    states = [make_saved_state(item, days_ago(9)) for item in "abcd"] + [
        make_saved_state("x", days_ago(5), version=1)
    ]
    latest_items = {
        "a": {"group_id": "71"},
        "b": {"sale_price": "1", "title": "New"},
        "c": {"availability": ""},
        "e": {},
    }
    states += [
        make_saved_state(item, days_ago(1), **fields)
        for item, fields in latest_items.items()
    ]
    columns = "first_run items added removed price_changed stock_changed title_changed changed"
    return Case(
        {"saved_states": states},
        columns,
        [(True, 4, 4, 0, 0, 0, 0, 0), (False, 4, 1, 1, 1, 1, 1, 2)],
    )


@case
def approx_frequent_tags() -> Case:
    tag_lists = (
        [[" Sale", "sale", "rare", "rare", " ", None]] * 3
        + [["SALE"]] * 2
        + [None] * 995
    )
    variants = [
        variant(seq, product={"tags": tags}) for seq, tags in enumerate(tag_lists)
    ]
    return Case({"product_variants": variants}, "tag variants", [("sale", 5)])


@case
def spec_value_problems() -> Case:
    scenarios = [
        (
            {
                "sale_price": "40.00 EUR",
                "availability_date": "2026-13-45",
                "brand": " ",
            },
            [],
        ),
        ({"sale_price": "40.01 USD"}, [("sale_above_price", "sale_price")]),
        ({"sale_price": "0.00 USD"}, [("sale_currency", "sale_price")]),
        ({"sale_price": "0.00 EUR"}, [("sale_not_positive", "sale_price")]),
        (
            {"price": "40 EUR", "sale_price": "4.0 EUR"},
            [("price_format", "price"), ("sale_format", "sale_price")],
        ),
        (
            {"availability": None},
            [("required", "availability"), ("availability", "availability")],
        ),
        ({"availability": "pre_order"}, [("preorder_date", "availability_date")]),
        ({"availability_date": "2026-03-09\n"}, [("date_format", "availability_date")]),
    ]
    return make_validation_case(scenarios)


@case
def spec_shape_problems() -> Case:
    checkout = {
        "is_eligible_checkout": "true",
        "is_eligible_search": "TRUE",
        "seller_tos": "https://a.example/tos",
    }
    scenarios = [
        (
            {
                "title": "😀" * 150,
                "gtin": GTIN,
                "additional_image_urls": " https://img.example/a, ,",
                "condition": "",
            },
            [],
        ),
        ({"title": "a" * 150 + " "}, [("too_long", "title")]),
        (
            checkout,
            [
                ("checkout_search", "is_eligible_search"),
                ("checkout_policy", "seller_privacy_policy"),
            ],
        ),
        ({"url": " "}, [("url", "url")]),
        (
            {"additional_image_urls": "https://a.example,b"},
            [("extra_image_url", "additional_image_urls")],
        ),
        (
            {"gtin": f" {GTIN}", "age_group": "Adult"},
            [("gtin", "gtin"), ("age_group", "age_group")],
        ),
        (
            {"extra_fields": [{"name": "tone"}, {"name": "tone"}, {"value": "x"}]},
            [("unknown_field", "tone")],
        ),
    ]
    return make_validation_case(scenarios)


@case
def stream_stock_flapping() -> Case:
    series = {1: [True, None, False, True, False, False], 2: [True, False, True]}
    updates = [
        reading(item * 10 + n, item, seconds_ago(100 - n // 2 * 30), for_sale)
        for item, values in series.items()
        for n, for_sale in enumerate(values)
    ]
    columns = "item_id readings flips last_flip_at for_sale"
    return Case(
        {"variant_updates": updates[::-1] * 2},
        columns,
        [("1", 6, 3, seconds_ago(40), False)],
    )


@case
def stream_hourly_stock_activity() -> Case:
    hour_start = RUN_AT.replace(minute=0)
    one_microsecond = timedelta(microseconds=1)
    ten_minutes = timedelta(minutes=10)
    updates = [
        reading(
            1,
            1,
            hour_start - one_microsecond,
            None,
            inventory_policy="CONTINUE",
            inventory_quantity=0,
        ),
        reading(
            2,
            1,
            hour_start,
            True,
            received_at=hour_start + ten_minutes,
            inventory_policy="CONTINUE",
            inventory_quantity=0,
        ),
        reading(
            3,
            "x",
            hour_start,
            True,
            received_at=hour_start + ten_minutes + one_microsecond,
            inventory_policy="CONTINUE",
        ),
    ]
    expected_rows = [(hour_start.replace(hour=6), 1, 1, 0, 0), (hour_start, 2, 0, 1, 1)]
    return Case(
        {"variant_updates": updates * 2},
        "hour_start readings not_for_sale oversold late",
        expected_rows,
    )


@case
def metafield_overrides() -> Case:
    mappings = [
        ("color", "spec.tone"),
        ("color", "undotted"),
        ("size", "undotted"),
        ("size", "spec.tone"),
    ]
    tone_metafield = {"namespace": "spec", "key": "tone", "value": "Moss"}
    tables = {
        "shop_configs": [
            shop(
                metafields=[
                    {"feed_field": field, "source": source}
                    for field, source in mappings
                ]
            )
        ],
        "product_variants": [variant(1, product={"metafields": [tone_metafield]})],
    }
    return Case(tables, "feed_field value", [("size", "Moss")])


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    root = tmp_path_factory.mktemp("boundaries")
    queries = discover_queries()

    def run_case(name: str, boundary_case: Case) -> list[tuple]:
        result_df = queries[name](
            spark, write_tables(root / name, **boundary_case.tables)
        )
        return collect_sorted_tuples(
            result_df.filter(boundary_case.where), *boundary_case.columns.split()
        )

    return run_concurrently(
        {
            name: partial(run_case, name, boundary_case)
            for name, boundary_case in CASES.items()
        }
    )


def test_snapshot_guards_store_top_three_reject_reasons_and_accept_ratio_at_threshold(
    spark, tmp_path
):
    rejects = [
        {"id": "none"},
        *[{"price": "0"}] * 2,
        *[{"product": DRAFT}] * 3,
        {"product": {"vendor": None}},
    ]
    variants = [
        variant(shop_id * 10 + n, shop_id, **overrides)
        for shop_id in (1, 2)
        for n, overrides in enumerate([{}, *rejects])
    ]
    shops = [shop(1), shop(2, max_reject_ratio=0.875)]
    data_dir = write_tables(
        tmp_path / "data", shop_configs=shops, product_variants=variants
    )
    verdicts_df = accounting.snapshot_guards(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(verdicts_df, "shop_id", "verdict") == [
        (1, "too_many_rejects"),
        (2, "ok"),
    ]
    [(detail,)] = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/verdicts/*").filter("shop_id = 1"), "detail"
    )
    assert detail.endswith("main reasons: not_active, bad_price, bad_id")
