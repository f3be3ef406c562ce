"""Tests for patch request serialization, idempotency keys, delivery and merging."""

import hashlib
import json
from collections import Counter
from itertools import batched
from urllib.request import Request

from shelfcast.operators.push_outcomes import summarize_push_outcomes
from shelfcast.plans.live_table import LiveTable
from shelfcast.sinks.outbox import read_outbox, write_outbox
from shelfcast.sinks.patch_sender import Receiver, send_requests
from tests.compare import collect_sorted_tuples
from tests.services import make_stub_client

PATCH = "shop_id long, item_id string, group_id string, status string, available boolean, title string"


def test_payloads_are_canonical_json_named_by_content_hash(spark, tmp_path):
    patches = [
        (
            1,
            str(item),
            str(item % 1100),
            "backorder",
            True,
            None if item % 2 else 'Ü"\x1e',
        )
        for item in range(1500)
    ]
    products: dict[str, list] = {}
    for _, item_id, group_id, status, available, title in sorted(patches):
        change = {
            "id": item_id,
            "availability": {"available": available, "status": status},
        }
        products.setdefault(group_id, []).append(
            change | ({"title": title} if title else {})
        )
    expected_payloads = {}
    for chunk_no, chunk in enumerate(batched(products.items(), 500)):
        body = {
            "products": [
                {"id": group_id, "variants": variants} for group_id, variants in chunk
            ]
        }
        payload = json.dumps(body, sort_keys=True, ensure_ascii=False).encode()
        expected_payloads[
            f"shop_id=1/{chunk_no:06d}-{hashlib.sha256(payload).hexdigest()[:32]}.json"
        ] = payload

    # The second iteration writes the two large requests in multiple parts and the small one in a single part.
    for rows, rows_per_part in [(patches, 10_000), (patches[::-1], 150)]:
        requests = write_outbox(
            spark.createDataFrame(rows, PATCH),
            str(tmp_path),
            rows_per_part=rows_per_part,
        )
        assert collect_sorted_tuples(requests, "path", "products") == list(
            zip(expected_payloads, (500, 500, 100), strict=True)
        )
        assert {
            str(file.relative_to(tmp_path)): file.read_bytes()
            for file in tmp_path.rglob("*")
            if file.is_file()
        } == expected_payloads
    assert collect_sorted_tuples(
        read_outbox(spark, str(tmp_path)).drop("chunk_no", "push")
    ) == sorted(patches, key=repr)


def test_outbox_round_trips_special_characters_across_input_splits(
    spark, tmp_path, configure
):
    edge_cases = ['{"availability": ', '{"id": "x", "variants": [', "\\", "{", ""]
    patches = [
        (
            1,
            f"{n}{edge_cases[n % 4]}",
            edge_cases[n % 3],
            "in_stock",
            True,
            edge_cases[n % 5],
        )
        for n in range(90)
    ]
    write_outbox(spark.createDataFrame(patches, PATCH), str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 301)
    assert collect_sorted_tuples(
        read_outbox(spark, str(tmp_path)).drop("chunk_no", "push")
    ) == sorted(patches, key=repr)


def test_sender_retries_and_stops_each_shop_at_first_unrecoverable_error(
    spark, tmp_path
):
    attempts = Counter()

    def handle_request(request: Request) -> tuple[int, object]:
        payload = b"".join(request.data)
        key = request.get_header("Idempotency-key")
        product_id = json.loads(payload)["products"][0]["id"]
        assert (request.method, key) == (
            "PATCH",
            hashlib.sha256(payload).hexdigest()[:32],
        )
        assert request.get_header("Content-length") == str(len(payload))
        attempts[request.full_url, key] += 1
        match request.full_url[-1], product_id:
            case "2", "a" if attempts[request.full_url, key] < 3:
                return 429, ""
            case "3", "b":
                return 400, {"code": f"bad {request.get_header('Authorization')}"}
            case "4", _:
                return 403, {"error": {"code": "product_feed_api_disabled"}}
            case "5", "a":
                return 200, {"accepted": False}
            case "6", _:
                raise ConnectionResetError
        return 200, {"accepted": True}

    patches = [
        (shop_id, item, item, "in_stock", True, None)
        for shop_id in range(1, 8)
        for item in "abc"
    ]
    requests = write_outbox(
        spark.createDataFrame(patches, PATCH), str(tmp_path), chunk_size=1
    )
    # The token is a dummy value. Shop 7 has no token.
    receiver = Receiver(
        "https://receiver.example/{}".format,
        dict.fromkeys(range(7), "made-up").get,
        make_stub_client(handle_request),
    )
    responses = send_requests(requests, str(tmp_path), receiver, push_id=1)
    assert collect_sorted_tuples(responses.groupBy("shop_id").count()) == [
        (1, 3),
        (2, 5),
        (3, 2),
        (4, 1),
        (5, 3),
        (6, 4),
    ]
    assert collect_sorted_tuples(
        summarize_push_outcomes(responses),
        "shop_id",
        "outcome",
        "chunks",
        "stop_chunk",
        "stop_code",
    ) == [
        (1, "ok", 3, None, None),
        (2, "ok", 3, None, None),
        (3, "failed", 1, 1, "bad Bearer ***"),
        (4, "skipped", 0, 0, "product_feed_api_disabled"),
        (5, "failed", 2, None, None),
        (6, "failed", 0, 0, None),
    ]


def test_client_retries_with_exponential_backoff():
    delays = []
    assert make_stub_client(lambda request: (503, "later"), delays.append).call(
        Request("https://a.example")
    ) == (503, "later")
    assert delays == [2, 4, 8]


def test_patch_merge_is_update_only_and_idempotent(spark, tmp_path):
    item_schema = "shop_id long, item_id string, availability string, price string, sale_price string, title string"
    live = LiveTable(spark, str(tmp_path))
    live.load(
        spark.createDataFrame(
            [(1, item, "in_stock", "4.00 EUR", "", "Old") for item in "ab"], item_schema
        )
    )
    patches = spark.createDataFrame(
        [(1, item, "7", "out_of_stock", False, None) for item in "az"], PATCH
    )
    for push_no in (1, 2):
        live.merge(patches, push_no)
        assert collect_sorted_tuples(
            live.table.read(), "item_id", "availability", "title", "patched"
        ) == [
            ("a", "out_of_stock", "Old", True),
            ("b", "in_stock", "Old", False),
        ]


def test_outbox_round_trips_product_with_many_variants(spark, tmp_path):
    patches = spark.range(150_000).selectExpr(
        "1L AS shop_id",
        "string(id) AS item_id",
        "if(id < 3, item_id, 'huge') AS group_id",
        "'in_stock' AS status",
        "true AS available",
        "string(NULL) AS title",
    )
    assert collect_sorted_tuples(
        write_outbox(patches, str(tmp_path)), "products", "variants"
    ) == [(4, 150_000)]
    [file] = tmp_path.glob("*/*")
    large_product = json.loads(file.read_text())["products"][2]
    assert [variant["id"] for variant in large_product["variants"]] == sorted(
        map(str, range(3, 150_000))
    )
    assert (
        read_outbox(spark, str(tmp_path)).filter("group_id = 'huge'").distinct().count()
        == 149_997
    )
