"""Predict which in-stock items will sell out by the next run. Past availability changes tend to recur."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.snapshots import build_snapshot_timeline, join_timeline
from shelfcast.schemas import ITEM_KEY
from shelfcast.storage.tables import materialize_to_storage

_HISTORY_COLUMNS = ["seen", "flips", "times_out"]
_FEATURES = (
    "1",
    "ln(seen)",
    "double(times_out > 0)",
    "(flips / seen)",
    "(times_out / seen)",
)
_L2_PENALTY = 1.0
_MAX_STEPS, _TOLERANCE = 25, 0.01


def backtest_stockout_risk(items: DataFrame) -> DataFrame:
    """Hold out each shop's latest snapshot and predict it from the earlier ones.

    Returns one row per previously in-stock item that is still listed, with its ``risk`` and ``sold_out`` label.
    """
    examples = materialize_to_storage(_build_examples(items), "stockout-cases")
    risk = _fit_logistic_regression(examples.filter("age > 1 AND sold_out IS NOT NULL"))
    return examples.filter("age = 1 AND sold_out IS NOT NULL").select(
        *ITEM_KEY, "sold_out", risk.alias("risk")
    )


def forecast_stockout_risk(items: DataFrame) -> DataFrame:
    """Train on all snapshots and predict ``risk`` for each in-stock item in its shop's latest snapshot."""
    examples = materialize_to_storage(_build_examples(items), "stockout-cases")
    return examples.filter("age = 0").select(
        *ITEM_KEY,
        _fit_logistic_regression(examples.filter("sold_out IS NOT NULL")).alias("risk"),
    )


def _build_examples(items: DataFrame) -> DataFrame:
    """Build one example per in-stock item and snapshot: its history to date and next-snapshot ``sold_out`` label."""
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("snapshot_no")
    cumulative_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    is_out_of_stock = F.col("availability") == "out_of_stock"
    in_next_snapshot = (
        F.lead("snapshot_no").over(item_window) == F.col("snapshot_no") + 1
    )
    return (
        join_timeline(items, build_snapshot_timeline(items))
        .withColumn(
            "flipped", F.lag(is_out_of_stock).over(item_window) != is_out_of_stock
        )
        .withColumns(
            {
                "seen": F.row_number().over(item_window),
                "flips": F.count_if("flipped").over(cumulative_window),
                "times_out": F.count_if(is_out_of_stock).over(cumulative_window),
                "sold_out": F.when(
                    in_next_snapshot, F.lead(is_out_of_stock).over(item_window)
                ),
            }
        )
        .filter("availability = 'in_stock'")
        .select(*ITEM_KEY, "age", *_HISTORY_COLUMNS, "sold_out")
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression for ``sold_out`` and return it as an expression over the history columns.

    Examples with identical history are pre-aggregated into counts, and each Newton step is one aggregation over them.
    The sums use decimals, so they don't depend on summation order and the predictions are deterministic.
    """
    example_counts = materialize_to_storage(
        examples.groupBy(*_HISTORY_COLUMNS, "sold_out").count(), "habits"
    )
    gradient_terms = [f"(risk - int(sold_out)) * {feature}" for feature in _FEATURES]
    hessian_terms = [
        f"risk * (1 - risk) * {x_i} * {x_j}" for x_i in _FEATURES for x_j in _FEATURES
    ]
    sum_exprs = [
        f"coalesce(sum(CAST(count * {term} AS DECIMAL(28, 9))), 0)"
        for term in (*gradient_terms, *hessian_terms)
    ]
    weights = np.zeros(len(_FEATURES))
    for _ in range(_MAX_STEPS):
        sums = (
            example_counts.withColumn("risk", _predict_risk(weights))
            .selectExpr(*sum_exprs)
            .collect()[0]
        )
        gradient, *hessian = np.array(sums, float).reshape(-1, len(weights))
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)),
            gradient + _L2_PENALTY * weights,
        )
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return _predict_risk(weights)


def _predict_risk(weights: np.ndarray) -> Column:
    log_odds = sum(
        F.expr(feature) * weight
        for feature, weight in zip(_FEATURES, weights.tolist(), strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))
