"""End-to-end tests for successive sync runs against the same workspace."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import sync
from shelfcast.plans.report import overall_exit_code
from shelfcast.plans.sync import SyncOptions, SyncRun
from shelfcast.plans.workspace import Workspace
from shelfcast.sinks.formats import read_feeds
from shelfcast.sinks.outbox import read_outbox
from shelfcast.sinks.patch_sender import Receiver
from shelfcast.sinks.state_store import StateStore
from shelfcast.spec import ExitCode
from shelfcast.storage import folders
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import days_ago, make_dataframe, shop, variant
from tests.services import make_stub_client

SHOPS = [shop(1, shard_count=2), shop(2, skip_upload_when_unchanged=True), shop(3)]
FIRST_DAY_VARIANTS = [
    variant(item, shop_id=item // 10) for item in (11, 12, 13, 21, 31, 32)
]
# Shop 1 sells out of 11, reprices 12, and replaces 13 with 14. Shop 2 is unchanged. Shop 3 has only drafts.
SECOND_DAY_VARIANTS = [
    variant(11, available_for_sale=False),
    variant(12, price="41"),
    variant(14),
    variant(15, title='Tall, "oiled"', price="free"),
    variant(21, shop_id=2),
    variant(31, shop_id=3, product={"status": "DRAFT"}),
]
FIRST_DAY_ITEM_IDS = [("11",), ("12",), ("13",), ("21",), ("31",), ("32",)]
SECOND_DAY_ITEM_IDS = [("11",), ("12",), ("14",), ("21",), ("31",), ("32",)]


class SimulatedCrash(Exception):
    pass


def stop(*arguments):
    raise SimulatedCrash


def start(
    workspace: Workspace,
    variants: list[dict],
    day: int = 1,
    shops: list[dict] = SHOPS,
    **options,
) -> SyncRun:
    input_dfs = make_dataframe(workspace.spark, "shop_configs", shops), make_dataframe(
        workspace.spark, "product_variants", variants
    )
    return SyncRun(workspace, *input_dfs, SyncOptions(days_ago(-day), **options))


def files_in(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def assert_visible_items(workspace: Workspace, expected_ids: list[tuple]) -> None:
    assert (
        collect_sorted_tuples(
            read_feeds(workspace.spark, workspace.drop_folder), "item_id"
        )
        == expected_ids
    )
    assert collect_sorted_tuples(workspace.feeds.read(), "item_id") == expected_ids
    assert collect_sorted_tuples(workspace.state.baseline(), "item_id") == expected_ids


@pytest.fixture(scope="module")
def after_first_day(spark, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("first-day")))
    start(workspace, FIRST_DAY_VARIANTS, day=0, delta=True).execute()
    return workspace


@pytest.fixture
def workspace(spark, after_first_day, tmp_path) -> Workspace:
    return Workspace(
        spark, str(shutil.copytree(after_first_day.root, tmp_path / "work space"))
    )


def test_first_run_publishes_all_items_without_patches(after_first_day):
    assert_visible_items(after_first_day, FIRST_DAY_ITEM_IDS)
    files_before = files_in(after_first_day.root)
    report_df = start(after_first_day, FIRST_DAY_VARIANTS, day=0, delta=True).execute()
    assert (
        collect_sorted_tuples(
            report_df, "first_run", "added", "patch_requests", "exit_code"
        )
        == [(True, None, 0, 0)] * 3
    )
    assert files_in(after_first_day.root) == files_before


def test_second_run_handles_changed_unchanged_and_empty_feeds(spark, workspace):
    unchanged_feed_path = Path(workspace.drop_folder, "shop_id=2", "products.jsonl.gz")
    mtime_before = unchanged_feed_path.stat().st_mtime_ns
    run = start(workspace, SECOND_DAY_VARIANTS, delta=True)
    report_df = run.execute()
    assert collect_sorted_tuples(
        report_df,
        "shop",
        "verdict",
        "delivery",
        "added",
        "removed",
        "price_changed",
        "patched_variants",
    ) == [
        ("ha***r1.shops.example", "ok", "delivered", 1, 1, 1, 1),
        ("ha***r2.shops.example", "ok", "skipped", 0, 0, 0, 0),
        ("ha***r3.shops.example", "empty", None, None, None, None, None),
    ]
    assert overall_exit_code(report_df) == ExitCode.REFUSED
    assert_visible_items(workspace, SECOND_DAY_ITEM_IDS)
    assert unchanged_feed_path.stat().st_mtime_ns == mtime_before
    assert collect_sorted_tuples(
        workspace.state.index.read(), "shop_id", "saved_at"
    ) == [
        (1, days_ago(-1)),
        (2, days_ago(-1)),
        (3, days_ago(0)),
    ]
    patches_df = read_outbox(spark, workspace.outbox_folder(run.name))
    assert collect_sorted_tuples(patches_df, "item_id", "status") == [
        ("11", "out_of_stock")
    ]
    assert collect_sorted_tuples(run.quarantine, "item_id", "reason") == [
        ("15", "bad_price"),
        ("31", "not_active"),
    ]
    assert files_in(workspace.rejects_folder) == {
        "shop_id=1/rejects.csv": b'item_id,title,reason\n15,"Tall, ""oiled""",bad_price\n'
    }
    assert start(workspace, SECOND_DAY_VARIANTS, day=2, delta=True).changes.isEmpty()


def test_dry_run_does_not_modify_published_files(workspace):
    published_folders = [
        workspace.drop_folder,
        f"{workspace.root}/state",
        f"{workspace.root}/outbox",
        workspace.feeds.index.folder,
    ]
    files_before = list(map(files_in, published_folders))
    run = start(workspace, SECOND_DAY_VARIANTS, dry_run=True, delta=True)
    assert (
        collect_sorted_tuples(run.execute().filter("exit_code = 0"), "delivery")
        == [("dry_run",)] * 2
    )
    assert len(files_in(workspace.feeds.folder_of(run.name))) == 3
    assert list(map(files_in, published_folders)) == files_before


def test_run_with_limit_publishes_without_saving_state(workspace):
    start(workspace, FIRST_DAY_VARIANTS, limit=1).execute()
    assert collect_sorted_tuples(workspace.feeds.read(), "item_id") == [
        ("11",),
        ("21",),
        ("31",),
    ]
    assert (
        collect_sorted_tuples(workspace.state.baseline(), "item_id")
        == FIRST_DAY_ITEM_IDS
    )


def test_run_recovers_from_repeated_crashes(spark, workspace, monkeypatch):
    def run_with_crash_at(target, attr_name: str) -> None:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, attr_name, stop)
            start(workspace, SECOND_DAY_VARIANTS, delta=True).execute()

    run_with_crash_at(sync, "write_reject_reports")
    run_with_crash_at(sync, "deliver")
    assert_visible_items(workspace, FIRST_DAY_ITEM_IDS)
    run_with_crash_at(StateStore, "save")
    assert (
        collect_sorted_tuples(workspace.state.baseline(), "item_id")
        == FIRST_DAY_ITEM_IDS
    )
    run_with_crash_at(sync, "build_report")
    report_df = start(workspace, SECOND_DAY_VARIANTS, delta=True).execute()
    assert_visible_items(workspace, SECOND_DAY_ITEM_IDS)
    assert collect_sorted_tuples(
        report_df.filter("shop_id = 1"), "first_run", "stock_changed"
    ) == [(False, 1)]
    assert collect_sorted_tuples(
        read_outbox(spark, f"{workspace.root}/outbox"), "item_id"
    ) == [("11",)]
    assert not list(Path(workspace.root).rglob("_partial*"))


def test_failed_delivery_skips_state_update_only_for_affected_shop(workspace, tmp_path):
    blocked_workspace = Workspace(
        workspace.spark, workspace.root, drop_folder=str(tmp_path / "blocked")
    )
    (tmp_path / "blocked").mkdir()
    (tmp_path / "blocked" / "shop_id=1").write_text(
        "a file where the shop's folder should be"
    )
    report_df = start(
        blocked_workspace, [variant(14), variant(33, shop_id=3)]
    ).execute()
    assert collect_sorted_tuples(report_df, "shop_id", "delivery", "exit_code") == [
        (1, "failed", 1),
        (2, None, 3),
        (3, "delivered", 0),
    ]
    assert overall_exit_code(report_df) == ExitCode.FAILED
    assert collect_sorted_tuples(workspace.state.baseline(), "item_id") == [
        ("11",),
        ("12",),
        ("13",),
        ("21",),
        ("33",),
    ]


def test_failed_push_preserves_baseline_when_retry_is_enabled(workspace):
    # The token is a dummy value.
    receiver = Receiver(
        "https://receiver.example/{}".format,
        "made-up-{}".format,
        make_stub_client(lambda _: (400, {"code": "nope"})),
    )
    report_df = start(
        workspace, SECOND_DAY_VARIANTS, delta=True, receiver=receiver, retry_pushes=True
    ).execute()
    assert collect_sorted_tuples(
        report_df.filter("shop_id = 1"), "push", "exit_code", "detail"
    ) == [("failed", 1, "patches were not accepted: nope")]
    assert (
        collect_sorted_tuples(workspace.state.baseline(), "item_id")
        == FIRST_DAY_ITEM_IDS
    )


def test_older_run_cannot_overwrite_newer_run(workspace):
    with pytest.raises(RuntimeError, match="later run"):
        start(workspace, SECOND_DAY_VARIANTS, day=-1).publish()


def test_drafts_filtered_at_source_do_not_count_as_rejects(workspace):
    variants = [variant(11), variant(12, product={"status": "DRAFT"})]
    verdicts_df = start(workspace, variants, active_only=True).verdicts
    assert collect_sorted_tuples(
        verdicts_df.filter("shop_id = 1"), "total", "verdict"
    ) == [(1, "ok")]


def test_file_name_changes_replace_old_files_in_drop_folder(workspace):
    shops = [
        shop(1, shard_count=1),
        shop(2, remote_filename=".jsonl.gz"),
        shop(3, remote_filename=".parquet", output_format="parquet"),
        shop(4, remote_filename="n" * 291 + ".jsonl.gz"),
    ]
    files_before = files_in(workspace.drop_folder)
    run = start(
        workspace, [*FIRST_DAY_VARIANTS[1:], variant(41, shop_id=4)], shops=shops
    )
    assert collect_sorted_tuples(run.execute(), "shop_id", "exit_code") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert_visible_items(workspace, FIRST_DAY_ITEM_IDS[1:])
    assert set(collect_sorted_tuples(run.read_delivered(), "file_name")) == {
        ("products.jsonl.gz",),
        (".jsonl.gz",),
        (".parquet",),
    }
    assert len(files_in(workspace.drop_folder)) == 3
    assert (
        files_in(f"{workspace.drop_folder}.retired/20260309T072000Z-delta")
        == files_before
    )


def test_partial_move_failure_rolls_back_to_previous_files(workspace):
    Path(
        workspace.drop_folder, "shop_id=1", "products-0003.jsonl.gz", "in the way"
    ).mkdir(parents=True)
    files_before = files_in(f"{workspace.drop_folder}/shop_id=1")
    report_df = start(
        workspace,
        [variant(14), *FIRST_DAY_VARIANTS[3:]],
        shops=[shop(1, shard_count=4), *SHOPS[1:]],
    ).execute()
    assert collect_sorted_tuples(report_df, "shop_id", "delivery") == [
        (1, "failed"),
        (2, "skipped"),
        (3, "delivered_unchanged"),
    ]
    assert files_in(f"{workspace.drop_folder}/shop_id=1") == files_before
    assert_visible_items(workspace, FIRST_DAY_ITEM_IDS)


def test_restart_removes_only_its_own_orphaned_staging_folders(workspace, monkeypatch):
    original_staging_folder = folders.staging_folder

    @contextmanager
    def leak_staging_folder(spark, parent: str):
        with original_staging_folder(spark, parent) as folder:
            yield folder
        Path(folder, "half-written").mkdir(parents=True)
        if parent == workspace.drop_folder:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "staging_folder", leak_staging_folder)
        start(workspace, SECOND_DAY_VARIANTS).execute()
    assert list(Path(workspace.drop_folder).glob("_partial-*"))
    other_run_staging_folder = Path(
        workspace.drop_folder, f"_partial-20260310T072000Z-delta.{'0' * 32}"
    )
    other_run_staging_folder.mkdir()
    start(workspace, SECOND_DAY_VARIANTS).execute()
    assert list(Path(workspace.root).rglob("_partial*")) == [other_run_staging_folder]
    assert_visible_items(workspace, SECOND_DAY_ITEM_IDS)


def test_downstream_steps_read_materialized_outcomes_and_quarantine_lists_invalid_fields(
    workspace, nothing_is_small
):
    shop_config = shop(metafields=[{"feed_field": "seller_url", "source": "feed.link"}])
    invalid_variant = variant(
        12,
        product={
            "metafields": [{"namespace": "feed", "key": "link", "value": "nowhere"}]
        },
    )
    run = start(
        workspace,
        [variant(11), invalid_variant, variant(13, number=11)],
        shops=[shop_config],
    )
    assert {Path(file).parents[1].name for file in run.rows.inputFiles()} == {
        "accounted"
    }
    assert [
        row["faults"] for row in collect_dicts(run.quarantine.orderBy("fetch_seq"))
    ] == [
        [
            {
                "rule": "url",
                "field": "seller_url",
                "value": "nowhere",
                "overridden": True,
            }
        ],
        None,
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_does_not_rewrite_full_catalog(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    same_id_variants = [
        variant(1, number=7, price="free"),
        variant(2, number=7),
        variant(3, number=7),
        variant(4, 2, number=7),
    ]
    other_variants = [variant(5, id=None), *map(variant, range(10, 40))]
    run = start(Workspace(spark, str(tmp_path)), same_id_variants + other_variants)
    expected_outcomes = dict(
        enumerate(["skipped", "written", "duplicate", "written", "skipped"], 1)
    )
    assert sorted(collect_sorted_tuples(run.rows, "fetch_seq", "outcome")) == [
        (row["fetch_seq"], expected_outcomes.get(row["fetch_seq"], "written"))
        for row in same_id_variants + other_variants
    ]
    parquet_metadata = [
        pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(
        metadata.num_rows
        for metadata in parquet_metadata
        if "description" in metadata.schema.names
    ) <= 2 * len(same_id_variants) + len(other_variants)
