"""The run report: one row per shop, safe to share because secrets are redacted and domains are masked."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.masking import mask_domain_in, masked_domain
from shelfcast.operators.diff import CHANGE_FLAGS
from shelfcast.operators.guards import MAX_REPORTED_REASONS
from shelfcast.operators.redaction import Redaction, redact
from shelfcast.schemas import BIGINT, TEXT, struct
from shelfcast.spec import MAX_SHARD_ITEMS, ExitCode
from shelfcast.storage.tables import create_empty_dataframe

MAX_REASONS_IN_REPORT = 5
MAX_SHARDS_IN_SUMMARY = 20

_CHANGE_COLUMNS = ("added", "removed", *CHANGE_FLAGS)
_SUM_COLUMNS = (
    "products",
    "bytes",
    "saved_items",
    *_CHANGE_COLUMNS,
    "patch_requests",
    "patched_variants",
)
_TEXT_COLUMNS = ("content_sha256", "delivery", "error", "push")

# Metrics reported for shops that passed the guards. These columns are null for all other shops.
_METRIC_EXPRESSIONS = {
    "total": "total",
    "written": "written",
    "skipped": "skipped",
    "errors": "invalid + duplicates",
    "products": "products",
    "shards": "shard_count",
    "largest_shard": "if(delivery <=> 'failed', NULL, largest_shard)",
    "bytes": "bytes",
    "content_sha256": "content_sha256",
    "first_run": "saved_items = 0",
    **{name: f"if(saved_items > 0, {name}, NULL)" for name in _CHANGE_COLUMNS},
    "top_reasons": f"slice(reasons.reason, 1, {MAX_REASONS_IN_REPORT})",
    "delivery": "coalesce(delivery, 'dry_run')",
    "patch_requests": "patch_requests",
    "patched_variants": "patched_variants",
    "push": "coalesce(push, if(patch_requests > 0, 'unsent', NULL))",
}


def compute_snapshot_metrics(
    feed: DataFrame, manifest: DataFrame, baseline: DataFrame, changes: DataFrame
) -> list[DataFrame]:
    """Compute report metrics for the new snapshot.

    Patches never include prices, so ``price_changed`` is also the number of changes delivered only by the snapshot.
    """
    products = feed.select("shop_id", F.coalesce("group_id", "item_id")).distinct()
    change_exprs = (
        f"int(change = '{change_type}') AS {change_type}"
        for change_type in ("added", "removed")
    )
    return [
        products.selectExpr("shop_id", "1 AS products"),
        manifest.selectExpr(
            "shop_id",
            "content_sha256",
            "bytes",
            "records AS largest_shard",
            f"if(records > {MAX_SHARD_ITEMS}, file_name, NULL) AS oversized_file",
        ),
        baseline.selectExpr("shop_id", "1 AS saved_items"),
        changes.selectExpr(
            "shop_id",
            *change_exprs,
            *(f"int({flag}) AS {flag}" for flag in CHANGE_FLAGS),
        ),
    ]


def compute_request_metrics(requests: DataFrame) -> DataFrame:
    """Compute report metrics for the patch requests in the outbox."""
    return requests.selectExpr(
        "shop_id", "1 AS patch_requests", "variants AS patched_variants"
    )


def compute_push_metrics(pushes: DataFrame) -> DataFrame:
    """Return each push's outcome for the report, with an error message if the patches were not accepted."""
    error_expr = "concat_ws(': ', 'patches were not accepted', stop_code)"
    return pushes.selectExpr(
        "shop_id", "outcome AS push", f"if(outcome = 'ok', NULL, {error_expr}) AS error"
    )


def build_report(
    settings: DataFrame,
    verdicts: DataFrame,
    metrics: Sequence[DataFrame],
    redaction: Redaction,
    duration: float,
) -> DataFrame:
    """Combine the metrics of the steps that ran in a single aggregation. ``detail`` holds a shop's error message.

    ``reason_counts`` holds the top rejection reasons for shops that passed the guards or had too many rejects.
    """
    numeric_cols = ("shop_id", "largest_shard", *_SUM_COLUMNS)
    text_cols = ("oversized_file", *_TEXT_COLUMNS)
    schema = struct(
        **dict.fromkeys(numeric_cols, BIGINT), **dict.fromkeys(text_cols, TEXT)
    )
    reason_limit = f"decode(verdict, 'ok', {MAX_REASONS_IN_REPORT}, 'too_many_rejects', {MAX_REPORTED_REASONS}, 0)"
    all_metrics = reduce(
        _union_by_name, metrics, create_empty_dataframe(settings.sparkSession, schema)
    )
    totals = all_metrics.groupBy("shop_id").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS),
        *(
            F.expr(f"max({name}) AS {name}")
            for name in (*_TEXT_COLUMNS, "largest_shard")
        ),
        F.expr("sort_array(collect_list(oversized_file)) AS oversized_files"),
    )
    shops = verdicts.join(
        settings.select("shop_id", "shop_domain", "shard_count"), "shop_id"
    )
    report = shops.join(totals, "shop_id", "left").select(
        "shop_id",
        masked_domain("shop_domain").alias("shop"),
        "verdict",
        F.expr(
            f"if('failed' IN (delivery, push), {ExitCode.FAILED.value}, exit_code) AS exit_code"
        ),
        mask_domain_in(F.coalesce("error", "detail"), "shop_domain").alias("detail"),
        *(
            F.expr(f"if(verdict = 'ok', {expr}, NULL) AS {name}")
            for name, expr in _METRIC_EXPRESSIONS.items()
        ),
        F.expr(
            f"slice(coalesce(reasons, array()), 1, {reason_limit}) AS reason_counts"
        ),
        F.expr("coalesce(oversized_files, array()) AS oversized_files"),
        F.lit(duration).alias("duration_seconds"),
    )
    return redact(report, "detail", redaction).drop("hits")


def overall_exit_code(report: DataFrame) -> ExitCode:
    """Return the run's exit code. Failures take precedence, then invalid settings, then rejected snapshots."""
    most_severe = (
        report.filter(F.col("exit_code") != ExitCode.OK.value)
        .agg(F.min("exit_code"))
        .first()[0]
    )
    return ExitCode(most_severe or ExitCode.OK)


def format_summary(report: DataFrame) -> str:
    """Format one summary line per run status, plus a line listing the first oversized shards, if any."""
    status = F.concat_ws(
        ", ", "verdict", "delivery", F.concat(F.lit("push "), "push")
    ).alias("ending")
    totals = (
        report.groupBy(status)
        .agg(F.count("*"), F.sum("written"), F.sum(F.size("oversized_files")))
        .collect()
    )
    lines = [
        f"{name}: {shops} shops, {records or 0} records"
        for name, shops, records, _ in sorted(totals)
    ]
    if oversized_count := sum(count for *_, count in totals):
        files = (
            report.select("shop", F.explode("oversized_files"))
            .orderBy(1, 2)
            .limit(MAX_SHARDS_IN_SUMMARY)
            .collect()
        )
        names = ", ".join(f"{shop} {name}" for shop, name in files)
        lines.append(
            f"{oversized_count} shards have over {MAX_SHARD_ITEMS} rows; raise shard_count: {names}"
        )
    return "\n".join(lines)


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)
