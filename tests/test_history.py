"""Tests for tables built incrementally from snapshots."""

from pyspark.sql import functions as F

from shelfcast.analytics.catalog_profile import CatalogCardinalitySketches
from shelfcast.analytics.history import ItemHistory
from shelfcast.operators.guards import guard_volumes
from shelfcast.operators.snapshots import compute_snapshot_digests, unpack_state
from shelfcast.plans.snapshot_series import deliver_series
from shelfcast.plans.workspace import Workspace
from shelfcast.queries.inputs import read_snapshot_items
from tests.compare import assert_same_rows, expected, collect_sorted_tuples
from tests.rows import (
    days_ago,
    make_dataframe,
    make_saved_state,
    make_shop_settings,
    shop,
)


def test_incremental_merge_matches_full_history(spark, awkward_dir, tmp_path):
    items_df = read_snapshot_items(spark, awkward_dir)
    history = ItemHistory(spark, str(tmp_path))
    for batch_id, (start, end) in enumerate([(6, 4), (3, 3), (2, 1)]):
        history.merge(
            items_df.filter(F.col("saved_at").between(days_ago(start), days_ago(end))),
            batch_id,
        )
    assert_same_rows(history.read(), expected("item_history", awkward_dir))


def test_cumulative_totals_are_computed_from_stored_sketches(spark, tmp_path):
    sketches = CatalogCardinalitySketches(spark, str(tmp_path))
    for batch_id, items in enumerate([["", "a"], ["a", "b", "c"]]):
        states = [
            make_saved_state(
                item, days_ago(2 - batch_id), group_id="" if item == "c" else "7"
            )
            for item in items
        ]
        sketches.add(
            unpack_state(make_dataframe(spark, "saved_states", states)), batch_id
        )
    assert collect_sorted_tuples(
        sketches.totals(), "items", "items_so_far", "products_so_far"
    ) == [(2, 2, 1), (3, 4, 2)]


def test_rejected_snapshot_is_not_used_as_volume_baseline(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    snapshot_sizes = [
        (1, day, item_count) for day, item_count in enumerate([100, 64, 60, 65, 43])
    ] + [(2, 0, 1)]
    result_df = guard_volumes(
        spark.createDataFrame(snapshot_sizes, "shop_id long, saved_at long, items long")
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            result_df, "shop_id", "saved_at", "reference_items", "accepted"
        )
    ] == [
        (None, True),
        (100, False),
        (100, False),
        (100, True),
        (65, True),
        (None, True),
    ]


def test_digests_depend_only_on_content(spark):
    snapshots = [
        [("a", "x"), ("b", "y")],
        [("b", "y"), ("a", "x")],
        [("a", "y"), ("b", "x")],
        [("a:x", ""), ("b", "y")],
    ]
    rows = [
        make_saved_state(item, days_ago(day), day) | {"fingerprint": fingerprint}
        for day, pairs in enumerate(snapshots)
        for item, fingerprint in pairs
    ]
    digests = [
        digest
        for _, digest in collect_sorted_tuples(
            compute_snapshot_digests(make_dataframe(spark, "saved_states", rows)),
            "shop_id",
            "digest",
        )
    ]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 3
    assert {len(bytes.fromhex(digest)) for digest in digests} == {32}


def test_skipped_delivery_still_saves_state_and_digest(spark, tmp_path):
    states_df = make_dataframe(
        spark,
        "saved_states",
        [
            make_saved_state("old", days_ago(3)),
            make_saved_state("new", days_ago(2)),
            make_saved_state("new", days_ago(1)),
        ],
    )
    workspace = Workspace(spark, str(tmp_path))
    plan_df = deliver_series(
        workspace,
        states_df,
        make_shop_settings(spark, shop(skip_upload_when_unchanged=True)),
        "run",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{workspace.drop_folder}/run"), "item_id", "saved_at"
    ) == [("new", days_ago(2))]
    assert collect_sorted_tuples(
        workspace.state.index.read(), "saved_at", "digest"
    ) == collect_sorted_tuples(
        plan_df.filter("action = 'skipped'"), "saved_at", "digest"
    )
