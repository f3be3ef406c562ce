"""Small test tables randomly generated from lists of edge-case values.

All data is synthetic, including the credentials and the malformed JSON.
"""

import json
import random
from datetime import timedelta

from shelfcast.schemas import camel_case
from shelfcast.spec import AVAILABILITIES, OUTPUT_FORMATS, TEXT_FIELDS
from tests.rows import (
    RUN_AT,
    days_ago,
    media,
    reading,
    make_feed_record,
    make_saved_state,
    shop,
    variant,
)

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BLANKS = [None, "", " ", "\t\n", "\xa0\x1c", WIDE_SPACE]
TEXTS = [
    *BLANKS,
    "null",
    "#1 choice",
    ' say "hi", then\tleave ',
    "back\\slash\\",
    "two\r\nlines\rand\nmore",
    "Ünï 竹 🌿",
    "x" * 18 + "  🌿 tail",
    "🌿" * 149 + " yz",
    "word " * 1200,
    "a|b",
    "\N{ZERO WIDTH SPACE}",
    "line\N{LINE SEPARATOR}end\x85",
]
URLS = [
    *BLANKS,
    "https://img.example/a.jpg",
    " HTTP://img.example/B.jpg\n",
    "https://img.example/a,b.jpg",
    "https://img.example/p?x=1#top?y",
    "https://img.example/p#a#b",
    "https://img.example:8/a@b",
    "https://made:up@img.example/c.jpg",
    "https://made: up@img.example/c.jpg",
    "ftp://img.example/d.jpg",
    "//img.example/e.jpg",
]
AMOUNTS = [
    *BLANKS,
    "0",
    "-3",
    "+7.",
    ".5",
    "0.004",
    "2.675",
    "40.004",
    " 15e1\xa0",
    "1250E-2",
    "NaN",
    "12,50",
    "$5",
    "1_0",
    "٣",
]
BARCODES = [
    *BLANKS,
    "96385074",
    "0000096385074",
    "4006-3813 33931",
    "4006381333932",
    "00000000",
    "123",
    "9638507²",
    "abcdefab",
]
EDGE_CASE_IDS = [
    *BLANKS,
    "7",
    " 7",
    "7\n",
    "gid://shop/X/8?rev=9",
    "gid://shop/X/9#/3",
    "gid://shop/X/",
    "x/1a/2",
    "/" + "5" * 120,
]
MONEY = [
    *BLANKS,
    "0.00 EUR",
    "4.00 EUR",
    "040.00 EUR",
    "400.00 EUR",
    "39.99 USD",
    "4e1 EUR",
    "40 EUR",
    "9.00  EUR",
    "1.00 EUR\n",
]
OPTION_NAMES = [
    *BLANKS,
    "Color",
    "COLOUR ",
    "颜色",
    "Size",
    "size",
    "尺码",
    "Material",
    "Title",
    "title",
    "Pack",
]
HTML = [
    *BLANKS,
    "<p> </p>",
    "a<BR\xa0/>b</Li>c",
    "1 < 2<br>3 > 2",
    "<a\nhref='x'>link</a><script>var x</script>",
    "&lt;b&gt; &amp;amp; &copy &notit; &#x1F33F;&#150;&#0;&#000000000065; &#99999999999; &zzq; R&D&nbsp;",
    "<>" + "long " * 1100,
]
METAFIELD_KEYS = ["a", "b", "c.d"]
SHOP_COUNT = 26


class RandomDataGenerator(random.Random):
    def sometimes(self, edge_cases: list, default=None, probability: float = 0.12):
        return self.choice(edge_cases) if self.random() < probability else default

    def some(self, factory, most: int = 4) -> list | None:
        """Generate a short list that may be null or contain null entries."""
        entries = [
            self.sometimes([None], factory(), 0.08)
            for _ in range(self.randint(0, most))
        ]
        return self.sometimes([None], entries)

    def flag(self) -> bool | None:
        return self.choice([None, True, True, False])

    def shop_id(self) -> int:
        """Return a skewed shop ID. Shop 1 gets about a third of the rows, and the highest ID has no config."""
        return self.sometimes([1], self.randint(1, SHOP_COUNT + 1), 0.33)

    def options(self) -> list | None:
        return self.some(
            lambda: {
                "name": self.choice(OPTION_NAMES),
                "value": self.sometimes(TEXTS, "Moss", 0.5),
            }
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    variants = [
        _generate_variant(rng, fetch_seq)
        for fetch_seq in rng.sample(range(-500, 10_000), 1500)
    ]
    return {
        "shop_configs": _generate_shops(rng),
        "product_variants": variants,
        "export_lines": _generate_export_lines(rng, variants),
        "api_pages": _generate_api_pages(rng, variants),
        "feed_records": [
            _generate_record(rng, record_id)
            for record_id in rng.sample(range(5000), 900)
        ],
        "saved_states": _generate_saved_states(rng),
        "variant_updates": _generate_updates(rng),
        "delta_responses": _generate_responses(rng),
        "log_messages": [_generate_log_message(rng, log_id) for log_id in range(300)],
    }


def to_service_json(value):
    """Convert a variant row to the shop service's JSON payload format."""
    if isinstance(value, dict):
        return {
            camel_case(key): to_service_json(item)
            for key, item in value.items()
            if key not in ("fetch_seq", "shop_id")
        }
    if isinstance(value, list):
        return [to_service_json(item) for item in value]
    return None if isinstance(value, float) and not abs(value) < float("inf") else value


def _generate_shops(rng: RandomDataGenerator) -> list[dict]:
    def make_valid_config(shop_id: int) -> dict:
        output_format = OUTPUT_FORMATS[shop_id % 4]
        fields = [
            "item_id",
            "group_id",
            "price",
            "availability",
            "description",
            "size",
            "variant_dict",
            *TEXT_FIELDS[::3],
        ]
        return shop(
            shop_id,
            shop_domain=rng.sometimes(
                ["abc", "abcd.", ".x", "Ab$c\\de.f+g", "竹竹竹竹竹.example"],
                f"harbor{shop_id}.shops.example",
                0.4,
            ),
            currency_override=rng.choice([*BLANKS, " chf "]),
            seller_name=rng.choice([" Harbor ", "H" * 68 + "  arbor"]),
            is_eligible_checkout=rng.flag(),
            seller_privacy_policy=" HTTPS://harbor.example/privacy",
            seller_tos="https://harbor.example/terms",
            return_deadline_in_days=rng.choice([None, 0, 14]),
            target_countries=rng.choice([None, [" de", None, "", "DE", "fr"]]),
            store_country=rng.choice([None, " ch "]),
            condition=rng.choice([None, "", "used"]),
            gender=rng.choice(TEXTS),
            default_brand=rng.choice(TEXTS),
            exclude_tags=rng.choice([None, [], [" Hidden", "", None, "ÉTÉ"]]),
            min_price=rng.choice([None, "5e-1", "2.675"]),
            oversell_availability=rng.choice([None, "in_stock", "pre_order"]),
            backorder_restock_days=rng.choice([None, -1, 30]),
            preorder_lead_days=rng.choice([None, 0, 400]),
            prefer_seo_description=rng.flag(),
            emit_additional_images=rng.flag(),
            max_additional_images=rng.choice([None, -1, 1, 2]),
            metafields=rng.some(
                lambda: {
                    "feed_field": rng.choice(fields),
                    "source": f"ns.{rng.choice(METAFIELD_KEYS)}",
                }
            ),
            output_format=output_format,
            remote_filename=f"{rng.choice(['feed', '_my feed+100%', '../up', '商品:v2', '.hidden[1]'])}.{output_format}",
            shard_count=rng.choice([None, 2, 5]),
            min_rows=None if shop_id == 1 else rng.sometimes([0, 500]),
            max_reject_ratio=1.0 if shop_id == 1 else rng.sometimes([None], 0.9),
            delta_include_title=rng.flag(),
            skip_upload_when_unchanged=rng.flag(),
        )

    invalid_overrides = [
        {"shop_domain": None, "min_price": "free"},
        {
            "oversell_availability": "later",
            "shard_count": 3,
            "remote_filename": "plain",
            "store_country": " ",
        },
        {"seller_name": WIDE_SPACE},
        {"output_format": "xml"},
        {"is_eligible_checkout": True, "is_eligible_search": False},
        {"is_eligible_checkout": False, "seller_tos": " "},
        {"age_group": " adult"},
        {"max_reject_ratio": float("nan")},
        {"shard_count": 65},
        {"target_countries": [None, " "]},
        {"store_country": "DEU"},
        {"metafields": [{"feed_field": None, "source": "ns.a"}]},
        {"metafields": [{"feed_field": "color", "source": "ns.a\n"}]},
        {"currency_override": None, "currency_code": "eur "},
    ]
    first_invalid_id = SHOP_COUNT - 1
    invalid_configs = [
        make_valid_config(first_invalid_id + i + (i > 1)) | override
        for i, override in enumerate(invalid_overrides)
    ]
    return [
        *map(make_valid_config, range(1, first_invalid_id)),
        *invalid_configs,
        shop(99),
    ]


def _generate_variant(rng: RandomDataGenerator, fetch_seq: int) -> dict:
    weights = [
        None,
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
        120.0,
        0.000025,
        999999.5,
        1234565.0,
        0.1234565,
        1e100,
    ]
    overrides = [*TEXTS, *MONEY, *AVAILABILITIES, "12"]
    product = {
        "id": rng.sometimes(EDGE_CASE_IDS, f"gid://shop/Product/{rng.randint(1, 12)}"),
        "title": rng.sometimes(TEXTS, "Oak Stool", 0.3),
        "description_html": rng.choice(HTML),
        "vendor": rng.sometimes(TEXTS, "Woodwork", 0.3),
        "product_type": rng.choice(TEXTS),
        "status": rng.sometimes([None, "DRAFT", "active", " ACTIVE"], "ACTIVE", 0.08),
        "online_store_url": rng.sometimes(URLS, "https://harbor.example/p/stool"),
        "tags": rng.some(
            lambda: rng.sometimes(
                [*BLANKS, "hidden\t", "Été"], rng.choice(["oak", " Oak", "sale"])
            )
        ),
        "variants_count": rng.choice(
            [None, {"count": None}, {"count": 1}, {"count": 3}]
        ),
        "category": rng.choice(
            [
                None,
                *(
                    {"full_name": name}
                    for name in (None, " ", "> X", " Home > Seats ", "Toys")
                ),
            ]
        ),
        "seo": rng.choice([None, {"description": rng.choice(TEXTS)}]),
        "featured_media": rng.sometimes(
            [None, {"preview": None}, *map(media, URLS)],
            media("https://img.example/a.jpg"),
            0.3,
        ),
        "media": rng.sometimes(
            [None], {"nodes": rng.some(lambda: media(rng.choice(URLS)))}
        ),
        "metafields": rng.some(
            lambda: {
                "namespace": "ns",
                "key": rng.choice(METAFIELD_KEYS),
                "value": rng.choice(overrides),
            },
            most=2,
        ),
    }
    weight = {
        "unit": rng.choice([None, "GRAMS", "POUNDS", "grams"]),
        "value": rng.choice(weights),
    }
    row = variant(
        fetch_seq,
        rng.shop_id(),
        product=product,
        id=rng.sometimes(
            EDGE_CASE_IDS,
            f"gid://shop/ProductVariant/{rng.randint(1, rng.choice([40, 900]))}",
        ),
        title=rng.sometimes(TEXTS, rng.choice([" DEFAULT title", "Moss"]), 0.3),
        sku=rng.choice(TEXTS),
        barcode=rng.choice(BARCODES),
        price=rng.sometimes(AMOUNTS, "40", 0.25),
        compare_at_price=rng.sometimes(AMOUNTS, None, 0.5),
        available_for_sale=rng.flag(),
        inventory_quantity=rng.choice([None, -2, 0, 5]),
        inventory_policy=rng.choice([None, "DENY", "CONTINUE", "CONTINUE", "continue"]),
        selected_options=rng.options(),
        image=rng.sometimes([{"url": url} for url in URLS], None, 0.3),
        inventory_item=rng.sometimes(
            [None], {"requires_shipping": rng.flag(), "measurement": {"weight": weight}}
        ),
    )
    return row | rng.sometimes([{"product": None}], {}, 0.02)


def _generate_export_lines(
    rng: RandomDataGenerator, variants: list[dict]
) -> list[dict]:
    ignorable = [
        *BLANKS,
        "{}",
        '{"id": "gid://shop/Image/1", "__parentId": "gid://shop/ProductVariant/1"}',
    ]
    malformed = [
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        '{"id": "ProductVariant/1"',
        "{'id': 1}",
        '{"id": "a\tb"}',
    ]
    lines = []
    for row in (
        row
        for row in variants
        if row["shop_id"] in (1, 2, 3, 4, SHOP_COUNT, SHOP_COUNT + 1)
    ):
        payload = to_service_json(row) | rng.sometimes(
            [{"price": "4e1"}, {"availableForSale": None}, {"new": [1]}], {}
        )
        text = json.dumps(payload, ensure_ascii=rng.random() < 0.5).replace(
            "/", rng.choice(["/", "\\/"])
        )
        line = rng.sometimes(
            ignorable + (malformed if row["shop_id"] in (3, SHOP_COUNT) else []),
            f"\xa0{text} \r",
            0.25,
        )
        lines.append(
            {"line_id": row["fetch_seq"], "shop_id": row["shop_id"], "line": line}
        )
    return lines


def _generate_api_pages(rng: RandomDataGenerator, variants: list[dict]) -> list[dict]:
    calls = []
    for fetch_id in range(60):
        cursors = [None, "", *(f"c{page}" for page in range(20))][
            : rng.choice([1, 2, 3, 5, 20])
        ]
        for page, cursor in enumerate(cursors * rng.choice([1, 2])):
            next_cursors = cursors[page % len(cursors) + 1 :]
            page_info = {
                "hasNextPage": bool(next_cursors) or rng.choice([False, None]),
                "endCursor": [*next_cursors, "end"][0],
            }
            page_info |= rng.sometimes(
                [{"endCursor": None}, {"endCursor": cursor}, {"hasNextPage": True}],
                {},
                0.04,
            )
            nodes = rng.some(lambda: to_service_json(rng.choice(variants)), most=3)
            errors = rng.sometimes(
                [[{"message": "busy"}]], rng.choice([None, []]), 0.03
            )
            body = json.dumps(
                {
                    "data": {
                        "productVariants": {"pageInfo": page_info, "nodes": nodes}
                    },
                    "errors": errors,
                }
            )
            body = rng.sometimes(
                [None, body[:-1], body + "}", '{"data": {"productVariants": {}}}'],
                body,
                0.04,
            )
            calls.append(
                {
                    "shop_id": fetch_id % 2,
                    "fetch_id": fetch_id // 2,
                    "request_cursor": cursor,
                    "body": body,
                }
            )
    rng.shuffle(calls)
    return [call | {"call_id": call_id} for call_id, call in enumerate(calls)]


def _generate_record(rng: RandomDataGenerator, record_id: int) -> dict:
    row = make_feed_record(
        record_id,
        rng.shop_id(),
        item_id=str(rng.randint(1, 60)),
        is_eligible_checkout=rng.sometimes(["true", "TRUE"], "false"),
        gtin=rng.sometimes(BARCODES, None, 0.2),
        mpn=rng.sometimes(["A1", " a1", "B2", "C3"], None, 0.1),
        image_url=rng.sometimes(URLS, "https://img.example/a.jpg"),
        additional_image_urls=rng.sometimes(
            [f"{url}, ,https://img.example/b.jpg" for url in URLS]
        ),
        price=rng.sometimes(MONEY, "40.00 EUR", 0.2),
        sale_price=rng.sometimes(MONEY, None, 0.3),
        availability=rng.sometimes([*AVAILABILITIES, "In_stock"], "in_stock"),
        availability_date=rng.sometimes(["", "2026-13-45", "2026-1-1", "2026-01-01\n"]),
        variant_dict=rng.options(),
        age_restriction=rng.sometimes([0, -1, 18]),
        target_countries=rng.sometimes(
            [None, [], [None], [""], ["DE", None, "FR"]], ["DE"]
        ),
        extra_fields=rng.sometimes([rng.options()], None),
    )
    return row | {
        field: rng.choice(TEXTS)
        for field in rng.sample(TEXT_FIELDS, rng.choice([0, 0, 1, 3]))
    }


def _generate_saved_states(rng: RandomDataGenerator) -> list[dict]:
    rows = []
    for shop_id in range(1, SHOP_COUNT + 2):
        is_unchanged = shop_id % 5 == 0
        for day in (
            range(1, 7) if shop_id == 1 else rng.sample(range(1, 7), rng.randint(0, 6))
        ):
            version = 2 if shop_id == 1 else rng.sometimes([1, None], 2)
            for item in [
                "",
                *range(
                    1,
                    (
                        30
                        if is_unchanged or shop_id == 1
                        else rng.choice([10, 20, 30, 30])
                    ),
                ),
            ]:
                row = make_saved_state(item, days_ago(day), shop_id, version)
                rows += (
                    [row]
                    if is_unchanged
                    else rng.sometimes([[]], [_generate_changed_state(rng, row)])
                )
    return rows


def _generate_changed_state(rng: RandomDataGenerator, row: dict) -> dict:
    fields = [
        rng.sometimes(
            [*AVAILABILITIES, "", "gone"], rng.choice(["in_stock", "out_of_stock"]), 0.2
        ),
        rng.sometimes(MONEY[1:], "40.00 EUR", 0.3),
        rng.sometimes(MONEY[1:], ""),
        rng.sometimes([*TEXTS[1:], "bell\x07\x0b\x1e\x7f \\u001F"], "Oak Stool", 0.2),
        rng.sometimes(["", "9"], row["item_id"][-1:]),
        "more",
    ]
    fingerprint = rng.sometimes(["|"], "\x1f").join(
        fields[: rng.sometimes([0, 2, 6], 5)]
    )
    return row | {
        "fingerprint": fingerprint,
        "version": rng.sometimes([1], row["version"], 0.02),
    }


def _generate_updates(rng: RandomDataGenerator) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(5000), 1200):
        event_time = RUN_AT - timedelta(
            hours=rng.choice([0, 1, 8, 24, 30]),
            seconds=rng.choice([-1, 0, 0, 0.5, 3, 12, 95]),
        )
        values = {
            "variant_id": rng.sometimes(
                EDGE_CASE_IDS, f"gid://shop/ProductVariant/{rng.randint(1, 6)}"
            ),
            "product_id": rng.choice(EDGE_CASE_IDS),
            "received_at": event_time
            + timedelta(seconds=rng.choice([0, 600, 600.001, 90_000])),
            "inventory_quantity": rng.choice([None, 0, 4]),
            "inventory_policy": rng.choice([None, "DENY", "CONTINUE"]),
            "price": rng.choice(AMOUNTS),
        }
        rows.append(
            reading(update_id, None, event_time, rng.flag(), rng.shop_id(), **values)
        )
    return rows + rng.choices(rows, k=200)


def _generate_responses(rng: RandomDataGenerator) -> list[dict]:
    disabled_code = "product_feed_api_disabled"
    payloads = [
        {"accepted": "true"},
        {"accepted": 1},
        {"result": {"accepted": True}},
        {"error": {"code": "", "type": disabled_code}},
        {"error": {}, "code": disabled_code},
        {"error": "no", "code": disabled_code},
        {"error": [{"code": "inner"}], "code": "outer"},
        {"error": {"code": 17}},
        [{"accepted": True}],
    ]
    bodies = [None, "", "OK", '{"accepted": true} x', *map(json.dumps, payloads)]
    rows = [
        {
            "push_id": push_id,
            "shop_id": push_id % 7,
            "chunk_no": chunk_no,
            "attempt": attempt,
            "sent_at": RUN_AT,
            "variant_count": rng.choice([1, 2**31 - 1]),
            "http_status": rng.sometimes([None, 403, 403, 403, 500], 200, 0.3),
            "body": rng.sometimes(bodies, ' {"accepted": true}\n', 0.5),
        }
        for push_id in range(150)
        for chunk_no in range(rng.randint(1, 4))
        for attempt in range(1, rng.randint(2, 4))
    ]
    return rows + rng.choices(rows, k=40)


def _generate_log_message(rng: RandomDataGenerator, log_id: int) -> dict:
    shop_id = rng.sometimes([None], rng.shop_id())
    fragments = [
        "madeup-drop-phrase",
        "pin42",
        "xshpat_MADEUP00",
        "shpat_short",
        "sk-madeup_0123456789",
        "API-Key\xa0=\nmadeup",
        "token:",
        "bearer madeup",
        "HTTPS://CHAT.example/api/webhooks/1/madeup",
        "https://chatXexample/api/webhooks/1",
        "sftp://made:up@host",
        f"HARBOR{shop_id}.shops.example",
        "aB$c\\de.f+g abcd.",
        " ",
        WIDE_SPACE,
        "🌿",
    ]
    message = rng.sometimes(
        [None], "".join(rng.choices(fragments, k=rng.randint(0, 6)))
    )
    return {
        "log_id": log_id,
        "shop_id": shop_id,
        "logged_at": days_ago(rng.random() * 3),
        "message": message,
    }
