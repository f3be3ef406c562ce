"""Queries that preview a run's shop verdicts and variant outcomes without writing a feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.analytics.delistings import explain_delistings
from shelfcast.functions.rules import with_pushdown_barrier
from shelfcast.operators.guards import compare_active_filter, guard_snapshots
from shelfcast.operators.outcomes import (
    REJECTED_FILTER,
    rank_reject_reasons,
    screen_variants,
    with_faults,
)
from shelfcast.queries.inputs import (
    RUN_AT,
    new_run_folder,
    resolve_output_folder,
    read_baseline,
    read_outcomes,
    read_settings,
    read_variants,
)
from shelfcast.sinks.reject_reports import read_reject_reports, write_reject_reports
from shelfcast.spec import ExitCode
from shelfcast.storage.tables import materialize_to_storage, write_once


def config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error in each shop's settings, or null if they are valid."""
    exit_code = F.when(F.isnull("problem"), ExitCode.OK.value).otherwise(
        ExitCode.BAD_CONFIG.value
    )
    return read_settings(spark, data_dir).select(
        "shop_id", "problem", exit_code.alias("exit_code")
    )


def variant_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each variant as written, skipped, invalid or duplicate, with the reason.

    The output table is partitioned by outcome; all partitions except ``outcome=written`` form the quarantine.
    """
    folder = new_run_folder(spark, output_dir, "outcomes")
    outcomes = write_once(
        spark, folder, lambda: read_outcomes(spark, data_dir), partition_by=["outcome"]
    )
    return outcomes.select("fetch_seq", "shop_id", "item_id", "outcome", "reason")


def invalid_variant_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """List each invalid variant's failing fields, their values, and whether they came from a metafield override."""
    variants = read_variants(spark, data_dir)
    settings = read_settings(spark, data_dir)
    validated = screen_variants(variants, settings, run_at.astimezone(UTC).date())
    invalid = validated.withColumn(
        "outcome", with_pushdown_barrier(F.col("outcome"))
    ).filter("outcome = 'invalid'")
    quarantine = write_once(
        spark,
        new_run_folder(spark, output_dir, "quarantine"),
        lambda: with_faults(invalid),
    )
    field_errors = quarantine.select(
        "fetch_seq", "shop_id", "item_id", F.inline("faults")
    )
    return field_errors.select(
        "fetch_seq", "rule", "field", "shop_id", "item_id", "value", "overridden"
    )


def snapshot_guards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each shop's row counts and whether its snapshot would be published or blocked.

    The stored verdicts also include the ranked reject ``reasons`` and, if blocked, a ``detail`` naming the top ones.
    """
    verdicts = guard_snapshots(
        read_outcomes(spark, data_dir), read_settings(spark, data_dir)
    )
    return write_once(
        spark, new_run_folder(spark, output_dir, "verdicts"), lambda: verdicts
    ).drop("reasons", "detail")


def active_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's reject ratio and verdict with and without the active-products filter."""
    return compare_active_filter(
        read_outcomes(spark, data_dir), read_settings(spark, data_dir)
    )


def reject_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's reject reasons by rejected row count."""
    return rank_reject_reasons(read_outcomes(spark, data_dir))


def reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV of the first rejected rows for each shop that passed the guards, and read the files back."""
    outcomes = read_outcomes(spark, data_dir)
    verdicts = guard_snapshots(outcomes, read_settings(spark, data_dir))
    report_shops = materialize_to_storage(
        verdicts.filter("verdict = 'ok' AND written < total").select("shop_id"),
        "reporting",
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/rejects"
    write_reject_reports(outcomes.filter(REJECTED_FILTER), report_shops, folder)
    return read_reject_reports(spark, folder).join(report_shops, "shop_id", "left_semi")


def delisting_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delisting cause for each baseline item that would be missing from today's feed."""
    outcomes = read_outcomes(spark, data_dir)
    verdicts = guard_snapshots(outcomes, read_settings(spark, data_dir))
    return explain_delistings(read_baseline(spark, data_dir), outcomes, verdicts)
