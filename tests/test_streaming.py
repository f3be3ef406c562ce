"""Streams give the batch answer however the rows are ordered and cut, and wherever they are stopped."""

import os
import random
from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.snapshots import baseline
from shelfcast.queries import streams
from shelfcast.session import run_concurrently
from shelfcast.sinks.outbox import read_outbox
from shelfcast.sources.tables import stream_table
from shelfcast.storage import folders
from shelfcast.storage.tables import AppendTable, KeyedTable
from shelfcast.streaming.feed_validation import FeedValidation
from shelfcast.streaming.intraday_delta import IntradayDelta
from shelfcast.streaming.snapshot_changes import SnapshotChanges
from shelfcast.streaming.stock_activity import HourlyStockActivity, StockFlapping
from shelfcast.streaming.variant_upsert import VariantUpsert
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    expected,
    stored,
    collect_sorted_tuples,
)
from tests.rows import (
    make_arrow_table,
    days_ago,
    make_dataframe,
    reading,
    make_saved_state,
    make_shop_settings,
    shop,
)


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Lands a table in three shuffled parts and runs the query after each. Returns the job's folder.

    While it works on the second part, the job crashes after every single write.
    """
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    rename = folders.rename
    monkeypatch.setattr(KeyedTable, "compact_every", 2)

    def rename_and_crash(session, source: str, target: str) -> None:
        rename(session, source, target)
        raise RuntimeError("crash made up for the test")

    def crash_until_done(query) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(folders, "rename", rename_and_crash)
            with pytest.raises(StreamingQueryException, match="made up"):
                query(spark, str(data), output)
            try:
                query(spark, str(data), output)
            except StreamingQueryException as crash:
                assert "made up" in str(crash)

    def run(query, table: str) -> str:
        landing = data / f"{table}.parquet"
        landing.mkdir(parents=True)
        for other in {"shop_configs", "saved_states"} - {table}:
            (data / f"{other}.parquet").write_bytes(
                Path(awkward_dir, f"{other}.parquet").read_bytes()
            )
        for number, part in enumerate(
            split_into_batches(table, stored(awkward_dir, table))
        ):
            pq.write_table(make_arrow_table(table, part), landing / f"{number}.parquet")
            if number == 1:
                crash_until_done(query)
            result = query(spark, str(data), output)
        assert_same_rows(result, expected(query.__name__, awkward_dir))
        return output

    return run


def split_into_batches(table: str, rows: list[dict]) -> list[list[dict]]:
    random.Random(4).shuffle(rows)
    if table != "saved_states":
        return [rows[start::3] for start in range(3)]
    days = sorted({row["saved_at"] for row in rows})
    return [
        [row for row in rows if row["saved_at"] in some_days]
        for some_days in batched(days, 2)
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_hourly_stock_activity, "variant_updates"),
        (streams.stream_stock_flapping, "variant_updates"),
        (streams.stream_export_ingest, "export_lines"),
    ],
)
def test_counts_are_exact(run_roughly, query, table):
    run_roughly(query, table)


def test_readings_without_an_item_are_quarantined_once(spark, run_roughly, awkward_dir):
    job = VariantUpsert(
        spark, run_roughly(streams.stream_variant_upsert, "variant_updates")
    )
    unnamed = {
        row["update_id"]
        for row in expected("stock_readings", awkward_dir)
        if row["item_id"] is None
    }
    assert_same_rows(
        job.quarantine.read(),
        [
            row
            for row in stored(awkward_dir, "variant_updates")
            if row["update_id"] in unnamed
        ],
    )


def test_invalid_rows_are_quarantined_with_their_problems(
    spark, run_roughly, awkward_dir
):
    job = FeedValidation(
        spark, run_roughly(streams.stream_feed_validation, "feed_records")
    )
    quarantined = [
        (row["record_id"], len(row["problems"]))
        for row in collect_dicts(job.quarantine.read())
    ]
    invalid = [
        (row["record_id"], row["problems"])
        for row in expected("validate_and_dedupe_feed", awkward_dir)
        if row["problems"]
    ]
    assert sorted(quarantined) == sorted(invalid)


def test_every_snapshot_change_is_logged_once(spark, run_roughly, awkward_dir):
    job = SnapshotChanges(
        spark, run_roughly(streams.stream_snapshot_changes, "saved_states")
    )
    columns = ["shop_id", "item_id", "saved_at", "change", "stock_changed"]
    events = [
        {name: row[name] for name in columns}
        for row in expected("item_events", awkward_dir)
    ]
    assert_same_rows(job.change_log.read().select(*columns), events)


def test_each_patch_changes_something_and_together_they_give_the_result(
    spark, run_roughly, awkward_dir
):
    folder = run_roughly(streams.stream_intraday_delta, "variant_updates")
    baseline = {
        (row["shop_id"], row["item_id"]): row["availability"]
        for row in expected("load_saved_state", awkward_dir)
    }
    shown = dict(baseline)
    for patch in collect_dicts(read_outbox(spark, f"{folder}/outbox").orderBy("push")):
        assert shown[patch["shop_id"], patch["item_id"]] != patch["status"]
        shown[patch["shop_id"], patch["item_id"]] = patch["status"]
    final = {
        (row["shop_id"], row["item_id"]): row["status"]
        for row in expected("stream_intraday_delta", awkward_dir)
    }
    assert shown == baseline | final


def test_only_redacted_messages_are_stored(spark, run_roughly, awkward_dir):
    folder = run_roughly(streams.stream_log_redaction, "log_messages")
    assert sorted(path.name for path in Path(folder).iterdir()) == [
        "checkpoint",
        "messages",
    ]
    messages = spark.read.parquet(f"{folder}/messages").select(
        "log_id", "message", "hits"
    )
    assert_same_rows(messages, expected("redact_secrets", awkward_dir))


def test_a_running_stream_picks_up_new_files_and_keeps_no_scratch_space(
    spark, tmp_path
):
    landing = tmp_path / "variant_updates.parquet"
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    landing.mkdir()
    scratch_before = set(shared.iterdir())
    job = VariantUpsert(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "variant_updates"), every="100 milliseconds"
    )
    try:
        for update_id, (age, for_sale) in enumerate([(1, False), (2, True)]):
            rows = make_arrow_table(
                "variant_updates", [reading(update_id, 7, days_ago(age), for_sale)]
            )
            pq.write_table(rows, tmp_path / "arriving")
            (tmp_path / "arriving").rename(landing / f"{update_id}.parquet")
            query.processAllAvailable()
            assert collect_sorted_tuples(
                job.result(), "available_for_sale", "first_observed_at"
            ) == [(False, days_ago(age))]
    finally:
        query.stop()
    assert set(shared.iterdir()) == scratch_before


def test_no_batch_of_a_backlog_reads_what_earlier_batches_stored(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    landing = tmp_path / "variant_updates.parquet"
    landing.mkdir()
    # The item flips with each file, but the last reading is late and falls between the first two.
    for update_id, (age, for_sale) in enumerate(
        [(8, False), (6, True), (5, False), (4, True), (7, False)]
    ):
        rows = make_arrow_table(
            "variant_updates", [reading(update_id, 7, days_ago(age), for_sale)] * 2
        )
        pq.write_table(rows, landing / f"{update_id}.parquet")
        os.utime(landing / f"{update_id}.parquet", (update_id + 1, update_id + 1))
    known = baseline(
        make_dataframe(spark, "saved_states", [make_saved_state(7, days_ago(9))])
    )
    delta = IntradayDelta(
        spark, str(tmp_path / "delta"), make_shop_settings(spark, shop()), known
    )
    hourly = HourlyStockActivity(spark, str(tmp_path / "hourly"))
    flapping = StockFlapping(spark, str(tmp_path / "flips"))
    stream = stream_table(spark, str(tmp_path), "variant_updates", batch_files=1)
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "read")
        patch.delattr(AppendTable, "read")
        for job in (delta, hourly, flapping):
            patch.setattr(job, "result", lambda: None)
        run_concurrently(
            spark, *(partial(job.catch_up, stream) for job in (delta, hourly, flapping))
        )
    patches = collect_dicts(read_outbox(spark, delta.outbox_folder).orderBy("push"))
    assert [patch["available"] for patch in patches] == [False, True, False, True]
    assert collect_sorted_tuples(hourly.result(), "readings") == [(1,)] * 5
    assert collect_sorted_tuples(
        flapping.result(), "readings", "flips", "last_flip_at"
    ) == [(5, 3, days_ago(4))]
