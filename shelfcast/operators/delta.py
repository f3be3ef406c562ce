"""Build and apply patches, the incremental updates sent to the receiver between full snapshots.

A patch can only update the availability or title of an item that the receiver already has. Additions,
removals and price changes are deferred to the next snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.text import truncate_text, empty_as_null
from shelfcast.operators.skew import join_lookup, with_position
from shelfcast.schemas import ITEM_KEY, PRODUCT_KEY


def is_available(status_col: str) -> Column:
    """Return whether the availability in ``status_col`` means the item can be ordered."""
    return F.col(status_col).isin(*spec.ORDERABLE_AVAILABILITIES)


def build_patches(changed_items: DataFrame, settings: DataFrame) -> DataFrame:
    """Build one patch (shop_id, item_id, group_id, status, available, title) per change that can be pushed."""
    patchable = changed_items.filter(
        "(stock_changed OR title_changed) AND new.group_id != ''"
    )
    with_known_status = patchable.filter(
        F.col("new.availability").isin(*spec.ORDERABLE_AVAILABILITIES, "out_of_stock")
    )
    with_settings = join_lookup(
        with_known_status,
        settings.select("shop_id", "delta_include_title"),
        ["shop_id"],
        spread="item_id",
    )
    title = F.when(
        F.col("delta_include_title"),
        empty_as_null(truncate_text("new.title", spec.LENGTH_LIMITS["title"])),
    )
    return with_settings.filter("stock_changed OR delta_include_title").select(
        *ITEM_KEY,
        "new.group_id",
        F.col("new.availability").alias("status"),
        is_available("new.availability").alias("available"),
        title.alias("title"),
    )


def group_by_product(patches: DataFrame) -> DataFrame:
    """Return one row per product with its patched ``variants`` sorted by id, matching the receiver's data model.

    This collects a whole product into one row. Request building avoids it in order to support any product size.
    """
    variants = F.expr(
        "sort_array(collect_list(struct(item_id AS id, available, status, title))) AS variants"
    )
    return patches.groupBy(*PRODUCT_KEY).agg(variants)


def assign_chunks(
    patches: DataFrame, chunk_size: int = spec.PRODUCTS_PER_PATCH
) -> DataFrame:
    """Return one row per patched product with its request (``chunk_no``) and position in it (``slot``), both 0-based.

    Each shop's products are ordered by ``first_item_id``. ``variants`` is the product's patch count, and
    ``chunk_variants`` is the total for its request.
    """
    products = patches.groupBy(*PRODUCT_KEY).agg(
        F.min("item_id").alias("first_item_id"), F.count("*").alias("variants")
    )
    chunked = with_position(products, ["shop_id"], "first_item_id").selectExpr(
        "* EXCEPT (position)",
        f"(position - 1) div {chunk_size} AS chunk_no",
        f"(position - 1) % {chunk_size} AS slot",
    )
    return chunked.withColumn(
        "chunk_variants",
        F.sum("variants").over(Window.partitionBy("shop_id", "chunk_no")),
    )


def apply_patches(live_feed: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches to a live feed and return only the patched items. Patches for unknown items are ignored."""
    matched = live_feed.join(
        patches.selectExpr(*ITEM_KEY, "status", "title AS new_title"), ITEM_KEY
    )
    updated = matched.withColumns(
        {"availability": F.col("status"), "title": F.coalesce("new_title", "title")}
    )
    return updated.select(*live_feed.columns)
