"""Final data quality checks before publishing.

A feed is a full snapshot, so any item missing from it is delisted. A snapshot that is empty, has too few
rows or has too many rejects is therefore refused, and the shop keeps its last accepted snapshot.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import first_match
from shelfcast.operators.settings import filter_valid_settings
from shelfcast.schemas import BIGINT, BOOLEAN, struct
from shelfcast.spec import ExitCode

COUNTERS = {
    "written": "written",
    "skipped": "skipped",
    "invalid": "invalid",
    "duplicates": "duplicate",
}
MAX_REPORTED_REASONS = 3
MIN_RETAINED_PERCENT = 65


def guard_snapshots(
    outcomes: DataFrame, settings: DataFrame, source_failures: DataFrame | None = None
) -> DataFrame:
    """Return one row per shop with counters, ``verdict``, ``exit_code``, ranked reject ``reasons`` and ``detail``.

    Each reason includes its ``rejects`` count.
    ``source_failures`` (shop_id, failure) lists shops whose input is known to be incomplete; the failure
    becomes their verdict. Counters are null for these shops and for shops with invalid settings.
    """
    shops = settings.select("shop_id", "problem", "min_rows", "max_reject_ratio")
    if source_failures is None:
        shops = shops.withColumn("failure", F.lit(None).cast("string"))
    else:
        shops = shops.join(source_failures, "shop_id", "left")
    was_processed = F.expr("problem IS NULL AND failure IS NULL")
    counters = ["total", *COUNTERS]
    verdict = F.coalesce(
        F.when(F.isnotnull("problem"), "bad_config"),
        "failure",
        _verdict(F.col("reject_ratio")),
    )
    exit_code = (
        F.when(F.isnotnull("problem"), ExitCode.BAD_CONFIG.value)
        .when(F.isnotnull("failure"), ExitCode.FAILED.value)
        .when(F.col("verdict") == "ok", ExitCode.OK.value)
        .otherwise(ExitCode.REFUSED.value)
    )
    return (
        shops.join(_count_outcomes(outcomes), "shop_id", "left")
        .withColumns(
            {
                name: F.when(was_processed, F.coalesce(name, F.lit(0)))
                for name in counters
            }
        )
        .withColumn("reject_ratio", _reject_ratio("total"))
        .withColumn("verdict", verdict)
        .withColumns({"exit_code": exit_code, "detail": _verdict_detail()})
        .select(
            "shop_id",
            *counters,
            "reject_ratio",
            "verdict",
            "exit_code",
            "reasons",
            "detail",
        )
    )


def compare_active_filter(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Compare each shop's guard verdict over all variants with its verdict over active products only.

    ``not_active`` is the first skip rule, so a source-side filter would drop exactly the rows with that
    reason, and both verdicts can be computed in a single pass.
    """
    counts = outcomes.groupBy("shop_id").agg(
        F.expr("count_if(outcome = 'written') AS written"),
        F.expr("count(*) AS total_all"),
        F.expr("count_if(reason IS DISTINCT FROM 'not_active') AS total_active"),
    )
    shops = (
        filter_valid_settings(settings)
        .join(counts, "shop_id", "left")
        .fillna(0, ["written", "total_all", "total_active"])
    )
    columns = []
    for scope in ("all", "active"):
        ratio = _reject_ratio(f"total_{scope}")
        columns += [
            f"total_{scope}",
            ratio.alias(f"ratio_{scope}"),
            _verdict(ratio).alias(f"verdict_{scope}"),
        ]
    return shops.select("shop_id", "written", *columns)


def guard_volumes(
    snapshot_sizes: DataFrame, min_retained_percent: int = MIN_RETAINED_PERCENT
) -> DataFrame:
    """Refuse each snapshot (shop_id, saved_at, items) below ``min_retained_percent`` of the last accepted size.

    Each decision depends on the previous ones, which a window function cannot express, so the sorted sizes
    are scanned sequentially with the shop's last accepted item count as state.
    """

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shop_id = baseline = None
        for batch in batches:
            reference_items, accepted = [], []
            for shop_id, item_count in zip(
                batch["shop_id"].to_pylist(), batch["items"].to_pylist(), strict=True
            ):
                if shop_id != current_shop_id:
                    current_shop_id, baseline = shop_id, None
                reference_items.append(baseline)
                accepted.append(
                    baseline is None
                    or item_count * 100 >= baseline * min_retained_percent
                )
                if accepted[-1]:
                    baseline = item_count
            output_batch = batch.append_column(
                "reference_items", pa.array(reference_items, pa.int64())
            )
            yield output_batch.append_column("accepted", pa.array(accepted, pa.bool_()))

    snapshot_sizes = snapshot_sizes.select("shop_id", "saved_at", "items")
    return (
        snapshot_sizes.repartition("shop_id")
        .sortWithinPartitions("shop_id", "saved_at")
        .mapInArrow(
            check_batches,
            struct(snapshot_sizes.schema, reference_items=BIGINT, accepted=BOOLEAN),
        )
        .selectExpr(
            "* EXCEPT (accepted)",
            "(reference_items - items) / reference_items AS drop_ratio",
            "accepted",
        )
    )


def _count_outcomes(outcomes: DataFrame) -> DataFrame:
    # Reasons contain only rule names, so their cardinality per shop stays low regardless of row count.
    reason_counts = outcomes.groupBy("shop_id", "outcome", "reason").agg(
        F.count("*").alias("rows"), F.min("fetch_seq").alias("first_seq")
    )
    sort_entry = F.expr(
        "if(reason IS NULL, NULL, struct(-rows, first_seq, struct(reason, rows AS rejects) AS entry))"
    )
    return reason_counts.groupBy("shop_id").agg(
        F.sum("rows").alias("total"),
        *(
            F.expr(f"sum(rows) FILTER (WHERE outcome = '{outcome}') AS {name}")
            for name, outcome in COUNTERS.items()
        ),
        F.sort_array(F.collect_list(sort_entry))["entry"].alias("reasons"),
    )


def _reject_ratio(total_col: str) -> Column:
    return F.expr(f"({total_col} - written) / greatest({total_col}, 1)")


def _verdict(reject_ratio: Column) -> Column:
    refusal_rules = {
        "empty": F.expr("written = 0"),
        "too_few_rows": F.expr("written < min_rows"),
        "too_many_rejects": reject_ratio > F.col("max_reject_ratio"),
    }
    return first_match(refusal_rules, otherwise="ok")


def _verdict_detail() -> Column:
    return F.expr(f"""CASE verdict
              WHEN 'bad_config' THEN concat('problem in the settings: ', problem)
              WHEN 'empty' THEN format_string('none of %d rows can be published', total)
              WHEN 'too_few_rows' THEN format_string('%d rows, but min_rows is %d', written, min_rows)
              WHEN 'too_many_rejects' THEN format_string(
                '%.1f%% of the rows were rejected, but max_reject_ratio allows %.1f%%; main reasons: %s',
                reject_ratio * 100, max_reject_ratio * 100,
                array_join(slice(reasons.reason, 1, {MAX_REPORTED_REASONS}), ', '))
            END""")
