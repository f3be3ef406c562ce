"""Tests for export files, per-shop JSON files, missing inputs and archived fetches. All corrupt input is synthetic."""

import gzip
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.operators.mapping import build_feed_rows
from shelfcast.operators.settings import resolve_settings
from shelfcast.operators.snapshots import baseline
from shelfcast.queries.changes import load_saved_state
from shelfcast.schemas import PRODUCT_VARIANTS
from shelfcast.sources import json_members
from shelfcast.sources.bulk_export import ingest_export, read_export_files
from shelfcast.sources.field_groups import (
    OPTIONAL_GROUPS,
    missing_groups,
    read_variants_without,
)
from shelfcast.sources.paged_fetch import rebuild_fetches
from shelfcast.sources.shop_files import read_config_files, read_state_files
from tests.awkward import to_service_json
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.rows import (
    make_arrow_table,
    days_ago,
    make_dataframe,
    make_saved_state,
    make_shop_settings,
    shop,
    variant,
    write_tables,
)


def write_shop_file(
    base_dir, shop_id: int, filename: str, content: str | bytes
) -> None:
    path = base_dir / f"shop_id={shop_id}" / filename
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_export_preserves_line_order_across_splits_and_files(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.openCostInBytes", 0)
    lines = [f"line\r{number}" if number % 7 else "" for number in range(900)]
    write_shop_file(tmp_path, 1, "a.jsonl", "\n".join(lines[:500]))
    write_shop_file(
        tmp_path, 1, "b.jsonl.gz", gzip.compress("\n".join(lines[500:]).encode())
    )
    write_shop_file(tmp_path, 2, "a.jsonl", "other\n")
    rows = collect_dicts(
        read_export_files(spark, str(tmp_path)).orderBy("shop_id", "line_id")
    )
    assert [row["line"] for row in rows] == [*lines, "other"]
    assert len({(row["shop_id"], row["line_id"]) for row in rows}) == len(rows)


def test_ingest_export_writes_variants_and_quarantines_malformed_lines(spark, tmp_path):
    stool = variant(
        1,
        compare_at_price="50",
        image={"url": "u", "alt_text": "a"},
        selected_options=[{"name": "n", "value": "v"}],
    )
    lines = [json.dumps(to_service_json(stool)), ' {"id": "cut']
    export_lines = make_dataframe(
        spark,
        "export_lines",
        [{"line_id": n, "shop_id": 1, "line": line} for n, line in enumerate(lines, 1)],
    )
    export = ingest_export(export_lines, str(tmp_path / "export"))
    variants = spark.read.schema(PRODUCT_VARIANTS).parquet(
        str(tmp_path / "export" / "kind=variant")
    )
    assert_same_rows(
        variants, make_arrow_table("product_variants", [stool]).to_pylist()
    )
    assert collect_sorted_tuples(export.quarantine()) == [(2, 1, ' {"id": "cut')]


@pytest.mark.parametrize(
    "groups", [["inventory"], ["seo", "variant_image"], list(OPTIONAL_GROUPS)]
)
def test_tolerates_missing_optional_field_groups(spark, tmp_path, caplog, groups):
    variants = read_variants_without(
        spark, write_tables(tmp_path, product_variants=[variant(1)]), groups
    )
    assert sorted(missing_groups(variants.schema)) == sorted(groups)
    assert build_feed_rows(
        variants, make_shop_settings(spark, shop()), days_ago(0).date()
    ).count() == ("featured_media" not in groups)
    assert all(group in caplog.text for group in groups)


def test_missing_or_unreadable_state_is_treated_as_first_run(spark, tmp_path):
    assert load_saved_state(spark, str(tmp_path)).isEmpty()
    (tmp_path / "saved_states.parquet").write_text("no Parquet")
    assert load_saved_state(spark, str(tmp_path)).isEmpty()


def test_reads_settings_and_state_from_json_files(spark, tmp_path):
    overrides = {
        "min_price": 4.5,
        "target_countries": "de",
        "metafields": {"color": "spec.tone"},
        "note": "ignored",
    }
    state = {
        "version": 2,
        "generated_at": "2026-03-08T07:20:00+00:00",
        "items": {"7": "in_stock|4.00 EUR"},
    }
    write_shop_file(
        tmp_path, 1, "config.json", json.dumps(shop() | overrides, indent=2)
    )
    write_shop_file(tmp_path, 1, "state.json", json.dumps(state))
    write_shop_file(
        tmp_path, 2, "config.json", json.dumps(shop(target_countries=["FR", "BE"]))
    )
    write_shop_file(tmp_path, 2, "state.json", "{cut")
    write_shop_file(tmp_path, 3, "config.json", "{cut")
    settings = resolve_settings(read_config_files(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        settings,
        "shop_id",
        "problem",
        "min_price",
        "target_countries",
        "metafields.source",
    ) == [
        (1, None, 4.5, ["DE"], ["spec.tone"]),
        (2, None, 0, ["FR", "BE"], None),
        (3, "missing", 0, ["US"], None),
    ]
    saved_state = baseline(read_state_files(spark, str(tmp_path)))
    assert collect_sorted_tuples(saved_state, "shop_id", "saved_at", "price") == [
        (1, days_ago(1), "4.00 EUR")
    ]


def test_distinguishes_incomplete_fetches_from_empty_fetches(spark, tmp_path):
    def make_api_page(
        call_id: int,
        fetch_id: int,
        cursor: str | None,
        next_cursor: str | None,
        ids: str,
    ) -> dict:
        page_info = {"hasNextPage": next_cursor is not None, "endCursor": next_cursor}
        body = json.dumps(
            {
                "data": {
                    "productVariants": {
                        "pageInfo": page_info,
                        "nodes": [{"id": node_id} for node_id in ids],
                    }
                }
            }
        )
        return {
            "call_id": call_id,
            "shop_id": 1,
            "fetch_id": fetch_id,
            "request_cursor": cursor,
            "body": body,
        }

    complete_fetch = [
        make_api_page(2, 1, None, "next", "ab"),
        make_api_page(1, 1, "next", None, "c"),
        make_api_page(3, 1, "next", None, "z"),
    ]
    empty_fetch = make_api_page(4, 2, None, None, "")
    incomplete_fetch = make_api_page(5, 3, None, "lost", "d")
    rebuilt = rebuild_fetches(
        make_dataframe(
            spark, "api_pages", [*complete_fetch, empty_fetch, incomplete_fetch]
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(rebuilt.variants, "position", "page_no", "id") == [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 2, "c"),
    ]
    assert collect_sorted_tuples(rebuilt.broken, "fetch_id") == [(3,)]


@pytest.mark.parametrize(
    "damage", ["no footer", "no bytes", "bad page", "other columns"]
)
def test_corrupt_state_part_file_yields_empty_baseline(spark, tmp_path, damage):
    state_dir = tmp_path / "saved_states.parquet"
    state_dir.mkdir()
    for days in (1, 2):
        pq.write_table(
            make_arrow_table("saved_states", [make_saved_state("a", days_ago(days))]),
            state_dir / f"{days}.parquet",
        )
    assert collect_sorted_tuples(
        load_saved_state(spark, str(tmp_path)), "saved_at"
    ) == [(days_ago(1),)]
    latest_file = state_dir / "1.parquet"
    if damage == "other columns":
        pq.write_table(pa.table({"other": [1]}), latest_file)
    else:
        original = latest_file.read_bytes()
        corrupted = {
            "no footer": original[:-20],
            "no bytes": b"",
            "bad page": b"PAR1" + b"\xff" * 60 + original[64:],
        }
        latest_file.write_bytes(corrupted[damage])
    assert load_saved_state(spark, str(tmp_path)).isEmpty()


def test_streams_large_state_files_and_ignores_malformed_ones(spark, tmp_path):
    items = {f'é"{number}': f"in_stock|{number}" for number in range(25_000)}
    state = json.dumps(
        {
            "items": items | {"none": None},
            "generated_at": "2026-03-08T07:20:00Z",
            "version": 2,
        }
    )
    for shop_id, content in enumerate(
        [state, state[:-30], state + "x", b"\xff" + state.encode(), '{"items": []}']
    ):
        write_shop_file(tmp_path, shop_id, "state.json", content)
    states = collect_sorted_tuples(
        read_state_files(spark, str(tmp_path)),
        "shop_id",
        "version",
        "item_id",
        "fingerprint",
    )
    assert set(states) == {(0, 2, *item) for item in items.items()}


def test_json_cursor_parses_members_across_buffer_boundaries(monkeypatch):
    monkeypatch.setattr(json_members, "_READ_CHARACTERS", 1)
    content = {
        "number": -12.5e10,
        "text": 'a "}, b',
        "nested": {"list": [1, {}]},
        "": None,
    }
    cursor = json_members.JsonCursor(io.StringIO(json.dumps(content, indent=3)))
    assert {key: cursor.value() for key in cursor.keys()} == content
    assert cursor.peek() == ""
