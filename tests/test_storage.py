"""Tests for atomic table writes, the state store and scratch space on shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfcast.schemas import BIGINT, TEXT, struct
from shelfcast.sinks.state_store import StateStore
from shelfcast.storage.folders import scratch_folder, scratch_scope
from shelfcast.storage.tables import (
    AppendTable,
    KeyedTable,
    materialize_to_storage,
    write_once,
)
from tests.compare import collect_sorted_tuples
from tests.rows import days_ago, make_dataframe, make_saved_state

SCHEMA = struct(key=BIGINT, value=TEXT)


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        write_once(
            spark,
            path,
            lambda: spark.range(0, 100, 1, 1).selectExpr(
                "if(id < 90, id, raise_error('stop')) AS id"
            ),
        )
    assert list(tmp_path.iterdir()) == []
    assert write_once(spark, path, lambda: spark.range(3)).count() == 3
    assert write_once(spark, path, lambda: spark.range(5)).count() == 3


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().isEmpty()
    for batch_id, value in [(0, "a"), (1, "b"), (1, "again")]:
        log.append(spark.createDataFrame([(1, value)], SCHEMA), batch_id)
    assert collect_sorted_tuples(log.read()) == [(1, "a"), (1, "b")]


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.compact_every = 2
    rows_by_version = {
        1: [(1, "a"), (2, "b")],
        2: [(2, None)],
        9: [(3, "c")],
        10: [(1, "z")],
    }
    for version, rows in [*rows_by_version.items(), (2, [(2, "again")])]:
        table.upsert(spark.createDataFrame(rows, SCHEMA), version)
    assert collect_sorted_tuples(table.read()) == [(1, "z"), (2, None), (3, "c")]
    assert collect_sorted_tuples(table.read(before=9)) == [(1, "a"), (2, None)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="older"):
        table.upsert(spark.createDataFrame([], SCHEMA), 5)


def test_scratch_space_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        [file] = materialize_to_storage(spark.range(0, 3, 1, 1), "numbers").inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists()
    assert not path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_save_overwrites_state_per_shop(spark, tmp_path):
    store = StateStore(spark, str(tmp_path))
    assert store.baseline().isEmpty()
    history = [
        make_saved_state("old", days_ago(3)),
        make_saved_state("a", days_ago(2)),
        make_saved_state("b", days_ago(2), shop_id=2, version=1),
    ]
    store.import_history(make_dataframe(spark, "saved_states", history))
    store.save(
        "1", make_dataframe(spark, "saved_states", [make_saved_state("c", days_ago(1))])
    )
    assert collect_sorted_tuples(store.read(), "shop_id", "item_id") == [
        (1, "c"),
        (2, "b"),
    ]
    assert collect_sorted_tuples(store.baseline(), "item_id") == [("c",)]
    assert collect_sorted_tuples(store.baseline(before="1"), "item_id") == [("a",)]


def test_partially_corrupt_state_is_treated_as_first_run(spark, tmp_path):
    store = StateStore(spark, str(tmp_path))
    store.save(
        "1",
        make_dataframe(
            spark, "saved_states", [make_saved_state("a", days_ago(2), shop_id=2)]
        ),
    )
    store.save(
        "2",
        make_dataframe(
            spark,
            "saved_states",
            [make_saved_state(item, days_ago(1)) for item in range(40)],
        ).repartition(2),
    )
    min((tmp_path / "items" / "2").glob("part-*")).write_text(
        "damage made up for the test"
    )
    assert collect_sorted_tuples(store.baseline(), "shop_id") == [(2,)]
    store.save(
        "3",
        make_dataframe(
            spark, "saved_states", [make_saved_state("b", days_ago(0), shop_id=3)]
        ),
    )
    assert collect_sorted_tuples(store.baseline(), "shop_id") == [(2,), (3,)]
    assert {
        Path(file).parent.name
        for file in store.baseline().inputFiles()
        if "items" in file
    } == {"3"}


def test_inactive_shops_do_not_force_scans_of_old_snapshots(spark, tmp_path):
    store = StateStore(spark, str(tmp_path))
    for run in range(10):
        states = make_dataframe(
            spark,
            "saved_states",
            [
                make_saved_state("a", days_ago(10 - run), shop_id)
                for shop_id in range(run, 10)
            ],
        )
        store.save(
            str(run), states, states.selectExpr("shop_id", f"'digest {run}' AS digest")
        )
    assert spark.read.parquet(*store.baseline().inputFiles()).count() == 10
    assert collect_sorted_tuples(store.baseline(), "shop_id", "saved_at") == [
        (shop_id, days_ago(10 - shop_id)) for shop_id in range(10)
    ]
    assert collect_sorted_tuples(store.index.read(), "shop_id", "digest") == [
        (shop_id, f"digest {shop_id}") for shop_id in range(10)
    ]


def test_compaction_merges_recent_changes_without_full_rewrite(spark, tmp_path):
    def sum_counts_by_key(df):
        return df.groupBy("key").sum("count").toDF("key", "count")

    table = KeyedTable(
        spark,
        str(tmp_path),
        struct(key=BIGINT, count=BIGINT),
        ["key"],
        merge=sum_counts_by_key,
    )
    table.compact_every = 1
    for version in range(7):
        table.upsert(
            spark.range(0, 1, 1, 1).selectExpr("id AS key", f"{10**version}L AS count"),
            version,
        )
    suffixes = [path.suffix for path in sorted(tmp_path.iterdir())]
    assert suffixes == [
        ".whole",
        ".whole",
        ".changes",
        ".whole",
        ".changes",
        ".last2",
        ".changes",
    ]
    assert (
        collect_sorted_tuples(table.read()) == [(0, 1_111_111)]
        and len(table.read().inputFiles()) == 3
    )
    assert collect_sorted_tuples(table.read(before=5)) == [(0, 11_111)]
