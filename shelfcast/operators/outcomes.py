"""Classify every input row as ``written``, ``skipped``, ``invalid`` or ``duplicate``.

Screening validates each row independently. Only rows that pass are deduplicated by item id, so an invalid
first occurrence never displaces a later valid one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.rules import with_pushdown_barrier, first_match
from shelfcast.functions.text import empty_as_null
from shelfcast.operators.mapping import map_listings
from shelfcast.operators.skew import join_lookup, first_n_per_key
from shelfcast.operators.validation import (
    Check,
    broken_rules,
    first_distinct_rules,
    shape_checks,
    value_checks,
    with_problems,
)
from shelfcast.schemas import ITEM_KEY
from shelfcast.spec import FEED_FIELDS
from shelfcast.storage.tables import materialize_to_storage

WRITTEN_FILTER = "outcome = 'written'"
REJECTED_FILTER = "outcome != 'written'"
OUTCOME_COLUMNS = ["fetch_seq", "shop_id", "item_id", "title", "outcome", "reason"]


def screen_variants(
    variants: DataFrame,
    settings: DataFrame,
    run_date: date,
    extra_checks: Sequence[Check] = (),
    complete: bool = True,
) -> DataFrame:
    """Map and validate each variant. Valid rows are marked ``written``; ``mark_duplicates`` may reclassify them.

    Skipped rows keep the original variant number and title so the shop owner can find them in the store.
    """
    mapped = map_listings(variants, settings, run_date, complete).withColumn(
        "broken", broken_rules(extra_checks)
    )
    is_invalid = F.col("broken") != ""
    screened = mapped.withColumns(
        {
            "outcome": first_match(
                {"skipped": F.isnotnull("skip_reason"), "invalid": is_invalid},
                otherwise="written",
            ),
            "reason": F.coalesce(
                "skip_reason", F.when(is_invalid, first_distinct_rules("broken"))
            ),
            "item_id": F.expr("if(skip_reason IS NULL, item_id, variant_number)"),
            "title": F.expr("if(skip_reason IS NULL, title, variant_title)"),
            "overridden_fields": F.map_keys("overrides"),
        }
    )
    return screened.select(
        "fetch_seq", "shop_id", "outcome", "reason", *FEED_FIELDS, "overridden_fields"
    )


def with_faults(rejects: DataFrame, extra_checks: Sequence[Check] = ()) -> DataFrame:
    """Add ``faults`` to screened variants: all validation errors for invalid rows, and null otherwise.

    Each fault holds the ``rule``, the ``field``, its ``value``, and whether it was ``overridden`` by a metafield.
    """
    string_columns = {name: F.col(name).cast("string") for name in FEED_FIELDS}
    string_columns["target_countries"] = F.array_join("target_countries", ",")
    values_by_field = F.map_from_arrays(
        F.lit(list(string_columns)), F.array(*string_columns.values())
    )

    def build_fault(problem: Column) -> Column:
        is_overridden = F.coalesce(
            F.array_contains("overridden_fields", problem["field"]), F.lit(False)
        )
        value = empty_as_null(F.try_element_at(values_by_field, problem["field"]))
        return problem.withField("value", value).withField("overridden", is_overridden)

    is_invalid = F.col("outcome") == "invalid"
    validated = with_problems(
        rejects, (*value_checks(), *shape_checks(), *extra_checks), only=is_invalid
    )
    faults = F.when(is_invalid, F.transform("problems", build_fault))
    return validated.withColumn("faults", faults).drop("problems", "overridden_fields")


def validate_records(records: DataFrame) -> DataFrame:
    """Validate prebuilt feed rows, adding ``problems``, ``outcome`` and ``reason`` columns."""
    validated = with_problems(
        records, value_checks() + shape_checks(), unknown_fields=True
    )
    outcome = with_pushdown_barrier(
        F.expr("if(size(problems) > 0, 'invalid', 'written')")
    )
    reason = F.expr(
        "if(size(problems) > 0, array_join(array_distinct(problems.rule), '; '), NULL)"
    )
    return validated.withColumn("outcome", outcome).withColumn("reason", reason)


def find_duplicate_items(screened: DataFrame, order_col: str) -> DataFrame:
    """Return the item keys with multiple valid rows, each with its minimum ``order_col`` as ``first_claim``."""
    grouped = screened.filter(WRITTEN_FILTER).groupBy(*ITEM_KEY)
    item_counts = grouped.agg(
        F.min(order_col).alias("first_claim"), F.count("*").alias("claims")
    )
    return item_counts.filter("claims > 1").drop("claims")


def mark_duplicates(
    screened: DataFrame, duplicate_items: DataFrame, order_col: str
) -> DataFrame:
    """Mark all but the first valid row of each item as ``duplicate``, and add ``first_claim`` to valid rows.

    Only duplicated item keys are joined back. There are usually few, in which case the wide rows aren't shuffled.
    """
    joined = join_lookup(
        screened, duplicate_items, ITEM_KEY, spread=order_col, how="left"
    )
    is_valid = F.expr(WRITTEN_FILTER)
    is_duplicate = is_valid & (F.col(order_col) > F.col("first_claim"))
    return joined.withColumns(
        {
            "outcome": F.when(is_duplicate, "duplicate").otherwise(F.col("outcome")),
            "reason": F.when(is_duplicate, "duplicate_item_id").otherwise(
                F.col("reason")
            ),
            "first_claim": F.when(is_valid, F.coalesce("first_claim", order_col)),
        }
    )


def compute_variant_outcomes(
    variants: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Return the final outcome of each variant, without its feed row. The variants are scanned only once."""
    screened = screen_variants(variants, settings, run_date, complete=False)
    screened = materialize_to_storage(screened.select(*OUTCOME_COLUMNS), "screened")
    return mark_duplicates(
        screened, find_duplicate_items(screened, "fetch_seq"), "fetch_seq"
    ).select(*OUTCOME_COLUMNS)


def compute_limit_cutoffs(outcomes: DataFrame, limit: int) -> DataFrame:
    """Return the ``fetch_seq`` of each shop's ``limit``-th written row as ``last_seq``, omitting shops with fewer."""
    top_n = first_n_per_key(
        outcomes.filter(WRITTEN_FILTER).select("shop_id", "fetch_seq"),
        ["shop_id"],
        "fetch_seq",
        limit,
    )
    return top_n.filter(F.col("position") == limit).selectExpr(
        "shop_id", "fetch_seq AS last_seq"
    )


def apply_cutoffs(outcomes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep the rows fetched up to and including each shop's cutoff. Shops without a cutoff keep all rows."""
    joined = join_lookup(outcomes, cutoffs, ["shop_id"], spread="fetch_seq", how="left")
    return joined.filter("last_seq IS NULL OR fetch_seq <= last_seq").drop("last_seq")


def rank_reject_reasons(outcomes: DataFrame) -> DataFrame:
    """Rank each shop's reject reasons by descending row count, breaking ties by first occurrence."""
    rank_window = Window.partitionBy("shop_id").orderBy(F.desc("rejects"), "first_seq")
    return (
        outcomes.filter(REJECTED_FILTER)
        .groupBy("shop_id", "reason", "outcome")
        .agg(F.count("*").alias("rejects"), F.min("fetch_seq").alias("first_seq"))
        .withColumn("rank", F.row_number().over(rank_window))
    )
