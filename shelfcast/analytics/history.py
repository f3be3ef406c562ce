"""Item, price and stockout history derived from unpacked feed snapshots."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import is_money, money_amount, money_currency
from shelfcast.functions.rules import first_match
from shelfcast.operators.diff import changes, pair_consecutive_snapshots
from shelfcast.operators.skew import join_lookup, of_shops
from shelfcast.operators.snapshots import (
    COMPARED_FIELDS,
    item_product_id,
    build_snapshot_timeline,
    join_timeline,
)
from shelfcast.schemas import (
    BIGINT,
    ITEM_KEY,
    PRODUCT_KEY,
    SNAPSHOT_KEY,
    TEXT,
    TIMESTAMP,
    struct,
)
from shelfcast.storage.tables import KeyedTable, materialize_to_storage


class ItemHistory:
    """SCD Type 2 table with one row per item and period in which its feed values were unchanged.

    A period runs from ``valid_from`` up to ``valid_to``, the snapshot in which the item was ``changed`` or
    ``removed``. The latest period stays open while the item is listed.
    """

    SCHEMA = struct(
        struct(shop_id=BIGINT, item_id=TEXT, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
        **dict.fromkeys((*COMPARED_FIELDS, "ended_by"), TEXT),
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/periods", self.SCHEMA, [*ITEM_KEY, "valid_from"]
        )
        self.progress = KeyedTable(
            spark,
            f"{folder}/progress",
            struct(shop_id=BIGINT, up_to=TIMESTAMP),
            ["shop_id"],
        )

    def catch_up(self, items: DataFrame) -> None:
        """Incrementally merge the snapshots that are newer than each shop's high-water mark."""
        batch_id = len(self.table.versions())
        was_interrupted = len(self.progress.versions()) > batch_id
        with_progress = join_lookup(
            items,
            self.progress.read(before=batch_id),
            ["shop_id"],
            spread="item_id",
            how="left",
        )
        new_items = with_progress.filter("up_to IS NULL OR saved_at > up_to").drop(
            "up_to"
        )
        # Record the batch's high-water marks first, so an interrupted merge resumes with the same snapshots.
        self.progress.upsert(
            new_items.groupBy("shop_id").agg(F.max("saved_at").alias("up_to")), batch_id
        )
        batch = join_lookup(
            new_items, self.progress.read(), ["shop_id"], spread="item_id"
        ).filter("saved_at <= up_to")
        self.merge(batch.drop("up_to"), batch_id)
        if was_interrupted:
            self.catch_up(items)

    def merge(self, items: DataFrame, batch_id: int) -> None:
        """Merge complete snapshots, upserting only the periods that open or close.

        The snapshots must be newer than those already merged.
        """
        timeline = materialize_to_storage(build_snapshot_timeline(items), "calendar")
        shops = timeline.filter("age = 0").select("shop_id")
        open_periods = self.table.read(
            before=batch_id, narrow=partial(of_shops, shops=shops)
        ).filter("valid_to IS NULL")
        events = changes(
            pair_consecutive_snapshots(items, timeline, standing=open_periods)
        )
        period_starts = events.selectExpr(
            *ITEM_KEY, "saved_at AS valid_from", "new.*", "change"
        ).unionByName(
            open_periods.drop("valid_to", "ended_by"), allowMissingColumns=True
        )
        item_window = Window.partitionBy(*ITEM_KEY).orderBy("valid_from")
        periods = period_starts.withColumns(
            {
                "valid_to": F.lead("valid_from").over(item_window),
                "ended_by": F.lead("change").over(item_window),
            }
        )
        opened_or_closed = "change IN ('added', 'changed') OR (change IS NULL AND valid_to IS NOT NULL)"
        self.table.upsert(periods.filter(opened_or_closed), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def find_effective_price_changes(items: DataFrame) -> DataFrame:
    """Return changes in effective price (sale price if set, otherwise price) between consecutive snapshots.

    ``kind`` is ``currency`` for a currency change, ``suspect`` for a change of 10x or more, else ``up`` or ``down``.
    """
    price_exprs = (
        f"if({side}.sale_price = '', {side}.price, {side}.sale_price) AS {side}_paid"
        for side in ("old", "new")
    )
    pairs = pair_consecutive_snapshots(
        items, build_snapshot_timeline(items)
    ).selectExpr(*SNAPSHOT_KEY, "item_id", *price_exprs)
    price_changes = pairs.filter(
        (F.col("old_paid") != F.col("new_paid"))
        & is_money("old_paid")
        & is_money("new_paid")
    )
    old_amount = money_amount("old_paid")
    new_amount = money_amount("new_paid")
    same_currency = money_currency("old_paid") == money_currency("new_paid")
    kinds = {
        "currency": ~same_currency,
        "suspect": _is_tenfold(old_amount, new_amount),
        "up": new_amount > old_amount,
    }
    ratio = F.when(
        same_currency,
        F.try_divide(new_amount.cast("double"), old_amount.cast("double")),
    )
    return price_changes.withColumns(
        {"kind": first_match(kinds, otherwise="down"), "ratio": ratio}
    )


def find_stockout_periods(items: DataFrame) -> DataFrame:
    """Return runs of consecutive snapshots in which all of a product's items were out of stock.

    ``ending`` is ``open``, ``restocked`` or ``delisted``.
    """
    products = items.groupBy(*SNAPSHOT_KEY, item_product_id().alias("group_id")).agg(
        F.expr("bool_and(availability = 'out_of_stock') AS sold_out")
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("snapshot_no")
    ending_conditions = {
        "open": F.isnull("next_saved_at"),
        "restocked": F.lead("snapshot_no").over(product_window)
        == F.col("snapshot_no") + 1,
    }
    return (
        join_timeline(products, build_snapshot_timeline(items), spread="group_id")
        .withColumn("ending", first_match(ending_conditions, otherwise="delisted"))
        .filter("sold_out")
        # Gaps and islands: snapshot_no minus the row number is constant within a run of sold-out snapshots.
        .withColumn("spell", F.col("snapshot_no") - F.row_number().over(product_window))
        .groupBy(*PRODUCT_KEY, "spell")
        .agg(
            F.min("saved_at").alias("started_at"),
            F.max_by("next_saved_at", "snapshot_no").alias("ended_at"),
            F.count("*").cast("int").alias("snapshots"),
            F.max_by("ending", "snapshot_no").alias("ending"),
        )
        .drop("spell")
    )


def _is_tenfold(left: Column, right: Column) -> Column:
    return F.greatest(left, right) >= F.try_multiply(F.least(left, right), F.lit(10))
