"""Backfill a series of saved snapshots, optionally skipping unchanged ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup, repartition_by_key
from shelfcast.operators.snapshots import (
    STATE_VERSION,
    compute_snapshot_digests,
    snapshots,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SNAPSHOT_KEY
from shelfcast.storage.tables import write_once


def plan_deliveries(packed_items: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per snapshot with its ``digest``, ``unchanged`` flag and ``action`` (delivered or skipped).

    The receiver expects a daily snapshot, so unchanged ones are still delivered unless the shop opts out.
    """
    shop_window = Window.partitionBy("shop_id").orderBy("saved_at")
    return (
        compute_snapshot_digests(packed_items)
        .join(settings.select("shop_id", "skip_upload_when_unchanged"), "shop_id")
        .withColumn(
            "unchanged", F.equal_null("digest", F.lag("digest").over(shop_window))
        )
        .withColumn(
            "action",
            F.expr(
                "if(unchanged AND skip_upload_when_unchanged, 'skipped', 'delivered')"
            ),
        )
        .drop("skip_upload_when_unchanged")
    )


def deliver_series(
    workspace: Workspace, states: DataFrame, settings: DataFrame, run: str
) -> DataFrame:
    """Update the drop folder and state as if the snapshots had been processed in order, and return the plan.

    Each delivery replaces the previous one, so only a shop's latest delivery is written to ``<drop>/<run>/``.
    The latest snapshot and its digest are saved to the state even if its delivery was skipped.
    """
    spark = workspace.spark
    plan = write_once(
        spark,
        f"{workspace.run_folder(run)}/plan",
        lambda: plan_deliveries(snapshots(states), settings),
    )

    def get_latest_items(plan_rows: DataFrame) -> DataFrame:
        latest_saves = plan_rows.groupBy("shop_id").agg(
            F.max("saved_at").alias("saved_at")
        )
        return join_lookup(
            snapshots(states),
            latest_saves,
            SNAPSHOT_KEY,
            spread="item_id",
            how="left_semi",
        )

    content = repartition_by_key(
        get_latest_items(plan.filter("action = 'delivered'")),
        ["shop_id"],
        spread="item_id",
    )
    digests = plan.groupBy("shop_id").agg(
        F.max_by("digest", "saved_at").alias("digest")
    )
    write_once(
        spark,
        f"{workspace.drop_folder}/{run}",
        lambda: content,
        partition_by=["shop_id"],
    )
    workspace.state.save(
        run, get_latest_items(plan).withColumn("version", F.lit(STATE_VERSION)), digests
    )
    return plan
