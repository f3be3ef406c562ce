"""Fetch every shop's catalog from a simulated shop service whose data and responses are provided as tables.

A paginated fetch requests only active products if the service supports filtering. It retries transient errors and waits
whenever its rate limit quota can't cover another page. Bulk export requires owner opt-in and has no image gallery.
In both modes, field groups denied by the service are dropped and incomplete catalogs are not stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import first_match
from shelfcast.operators.mapping import is_active
from shelfcast.operators.retries import simulate_attempts, truncate_after_first_failure
from shelfcast.operators.settings import filter_valid_settings
from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import PRODUCT_VARIANTS
from shelfcast.sources.bulk_export import ingest_export
from shelfcast.sources.field_groups import OPTIONAL_GROUPS, nullify_groups
from shelfcast.storage.tables import materialize_to_storage, write_once

PAGE_RETRY_DELAYS = (1, 2, 4, 8)
# Default rate limits, unless the service's tables override them: quota points, and points restored per second.
FULL_QUOTA, RESTORE_RATE = 2000, 50.0


@dataclass(frozen=True)
class ShopService:
    """Tables that model the service: per-shop behavior (``shops``), page responses (``replies``), variants and exports."""

    shops: DataFrame
    replies: DataFrame
    variants: DataFrame
    export_lines: DataFrame


@dataclass(frozen=True)
class FetchedCatalogs:
    """The ``variants`` of complete catalogs, and one fetch outcome row per shop in ``shops``."""

    variants: DataFrame
    shops: DataFrame

    def failures(self) -> DataFrame:
        return self.shops.filter("failure IS NOT NULL").selectExpr(
            "shop_id", "'fetch_failed' AS failure"
        )


def fetch_catalogs(
    settings: DataFrame,
    service: ShopService,
    folder: str,
    points_per_variant: float = 1.0,
) -> FetchedCatalogs:
    """Fetch and store the catalogs of shops with valid settings. ``points_per_variant`` sets a page's quota cost."""
    spark = settings.sparkSession
    plans = materialize_to_storage(
        _plan_fetches(settings, service.shops, points_per_variant), "fetch-plans"
    )
    bulk_shops = plans.filter("use_bulk AND export_status = 'COMPLETED'").select(
        "shop_id"
    )
    lines = join_lookup(
        service.export_lines, bulk_shops, ["shop_id"], spread="line_id", how="left_semi"
    )
    export = ingest_export(lines, f"{folder}/export")
    paged_shops = plans.filter("NOT use_bulk").select("shop_id", "active_only")
    paged_variants = join_lookup(
        service.variants, paged_shops, ["shop_id"], spread="fetch_seq"
    ).filter(is_active() | ~F.col("active_only"))
    source_variants = paged_variants.select(*PRODUCT_VARIANTS.names).union(
        export.variants()
    )

    outcomes = write_once(
        spark,
        f"{folder}/shops",
        lambda: _compute_fetch_outcomes(
            plans, source_variants, service.replies, export.failures()
        ),
    )

    def build_complete_catalogs() -> DataFrame:
        successful_shops = outcomes.filter("failure IS NULL").select(
            "shop_id", "dropped_groups"
        )
        fetched_variants = join_lookup(
            source_variants, successful_shops, ["shop_id"], spread="fetch_seq"
        )
        return nullify_groups(fetched_variants, "dropped_groups").select(
            *PRODUCT_VARIANTS.names
        )

    return FetchedCatalogs(
        write_once(spark, f"{folder}/variants", build_complete_catalogs), outcomes
    )


def _plan_fetches(
    settings: DataFrame, service_shops: DataFrame, points_per_variant: float
) -> DataFrame:
    shops = filter_valid_settings(settings).join(service_shops, "shop_id", "left")
    unavailable_groups = F.expr(
        "array_append(coalesce(refused_groups, array()), if(use_bulk, 'media_gallery', NULL))"
    )
    return shops.fillna(
        {"use_bulk": False, "refuses_filter": False, "restore_rate": RESTORE_RATE}
    ).select(
        "shop_id",
        "use_bulk",
        "export_status",
        "page_size",
        F.expr("NOT (use_bulk OR refuses_filter) AS active_only"),
        F.array_intersect(F.lit(sorted(OPTIONAL_GROUPS)), unavailable_groups).alias(
            "dropped_groups"
        ),
        (F.col("page_size") * points_per_variant).alias("page_cost"),
        F.expr("greatest(restore_rate, 1) AS restore_rate"),
    )


def _compute_fetch_outcomes(
    plans: DataFrame,
    source_variants: DataFrame,
    responses: DataFrame,
    export_failures: DataFrame,
) -> DataFrame:
    shops = plans.join(
        source_variants.groupBy("shop_id").count(), "shop_id", "left"
    ).fillna(0, ["count"])
    shops = shops.withColumn(
        "pages", F.expr("if(use_bulk, 0, greatest(ceil(count / page_size), 1))")
    )
    shops = materialize_to_storage(shops, "fetch-sizes")

    # Pages with no listed response succeed immediately with a full quota, so only listed pages need to be simulated.
    listed_pages = join_lookup(
        responses.select("shop_id", "page_no").distinct(),
        shops,
        ["shop_id"],
        spread="page_no",
    )
    requested_pages = listed_pages.filter("page_no BETWEEN 1 AND pages")
    attempts = simulate_attempts(
        requested_pages,
        responses,
        ["shop_id", "page_no"],
        PAGE_RETRY_DELAYS,
        points_left=FULL_QUOTA,
    )
    throttle_delay_sql = "if(http_status = 200 AND page_no < pages, greatest(page_cost - points_left, 0) / restore_rate, 0)"
    attempt_stats = (
        truncate_after_first_failure(attempts, "page_no")
        .groupBy("shop_id")
        .agg(
            F.expr("count_if(NOT is_last) AS retries"),
            F.expr(
                f"double(sum(CAST(pause + {throttle_delay_sql} AS DECIMAL(18, 3)))) AS waited_seconds"
            ),
            F.expr(
                "min(page_no) FILTER (WHERE is_last AND http_status IS DISTINCT FROM 200) AS lost_page"
            ),
        )
    )
    failure_conditions = {
        "unfinished_export": F.expr(
            "use_bulk AND export_status IS DISTINCT FROM 'COMPLETED'"
        ),
        "lost_page": F.isnotnull("lost_page"),
    }
    return (
        shops.join(attempt_stats, "shop_id", "left")
        .join(export_failures, "shop_id", "left")
        .withColumn("failure", F.coalesce("failure", first_match(failure_conditions)))
        .selectExpr(
            "shop_id",
            "if(use_bulk, 'bulk', 'paged') AS mode",
            "active_only",
            "dropped_groups",
            "coalesce(lost_page - 1, pages) AS pages",
            "coalesce(retries, 0) AS retries",
            "coalesce(waited_seconds, 0) AS waited_seconds",
            "failure",
            "if(failure IS NULL, count, 0) AS variants",
        )
    )
