"""A voting classifier based on token-label co-occurrence counts.

The model is a table of counts, so training is an aggregation and inference is a join, for any number
of tokens and labels. All votes are combined with a noisy-OR.
Subtracting a product's own counts is exactly equivalent to training without it, so every labelled example gets
a leave-one-out prediction without refitting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.text import ColumnOrName, null_as_empty
from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import PRODUCT_KEY

# Added to a token's total count so that a rare token never yields a probability of 1.
SMOOTHING = 2
# Votes are fixed-point integers in this unit, so their sum doesn't depend on summation order.
_VOTE_UNIT = 1e-12


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, never returning null. Each Han character is a separate token."""
    return F.regexp_extract_all(
        F.lower(null_as_empty(text)),
        F.lit(r"\p{IsHan}|[\p{L}\p{M}\p{N}&&\P{IsHan}]+"),
        0,
    )


def predict_labels(
    examples: DataFrame, product_tokens: DataFrame, labels_per_product: int
) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to each example, using only counts from other products.

    ``examples`` has one row per product and ``subject``, with a nullable ``label``. ``product_tokens`` has one
    row per product and ``token``, with the ``subjects`` containing the token and their distinct ``own_labels``.
    Each product must have at most ``labels_per_product`` distinct labels.
    """
    keys = [*PRODUCT_KEY, "subject"]
    votes = _compute_token_votes(product_tokens).withColumn(
        "subject", F.explode("subjects")
    )
    scores = votes.groupBy(*keys, "candidate").agg(F.sum("vote").alias("score"))
    top_candidates = scores.groupBy(*keys).agg(
        F.max(F.struct("score", "candidate"))["candidate"].alias("voted"),
        (F.max("score") / F.sum("score")).alias("lead"),
        (-F.expm1(-F.max("score") * _VOTE_UNIT)).alias("support"),
    )
    predictions = _with_majority_label(examples, labels_per_product).join(
        top_candidates, keys, "left"
    )
    return predictions.select(
        *examples.columns,
        F.coalesce("voted", "commonest").alias("predicted"),
        F.when(
            F.isnotnull("commonest"),
            F.coalesce(F.col("lead") * F.col("support"), F.lit(0.0)),
        ).alias("confidence"),
    )


def _compute_token_votes(product_tokens: DataFrame) -> DataFrame:
    token_labels = product_tokens.select(
        "token", F.explode("own_labels").alias("label")
    )
    counts = token_labels.groupBy("token", "label").agg(F.count("*").alias("products"))
    model = counts.groupBy("token").agg(
        F.sum("products").alias("total"),
        F.expr("collect_list(struct(label AS candidate, products)) AS candidates"),
    )
    return (
        join_lookup(product_tokens, model, ["token"], spread="group_id")
        .select("*", F.inline("candidates"))
        .withColumn(
            "others", F.expr("products - int(array_contains(own_labels, candidate))")
        )
        .withColumn(
            "share", F.expr(f"others / (total - size(own_labels) + {SMOOTHING})")
        )
        .filter("others > 0")
        .withColumn("vote", F.ceil(-F.log1p(-F.col("share")) / _VOTE_UNIT))
    )


def _with_majority_label(examples: DataFrame, labels_per_product: int) -> DataFrame:
    """Add the most frequent label among other products, as a fallback for examples with no votes."""
    counts = (
        examples.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.count_distinct(*PRODUCT_KEY).alias("products"))
    )
    # Excluding a product only lowers its own labels' counts, so the top labels_per_product + 1 are enough.
    top_labels = counts.orderBy(F.desc("products"), F.desc("label")).limit(
        labels_per_product + 1
    )

    def subtract_own_count(label_count: Column) -> Column:
        other_count = label_count["products"] - F.array_contains(
            "own_labels", label_count["label"]
        ).cast("int")
        return F.when(
            other_count > 0,
            F.struct(other_count.alias("others"), label_count["label"].alias("label")),
        )

    return (
        examples.withColumn(
            "own_labels", F.collect_set("label").over(Window.partitionBy(*PRODUCT_KEY))
        )
        .withColumn(
            "leaders",
            top_labels.select(F.collect_list(F.struct("products", "label"))).scalar(),
        )
        .withColumn(
            "commonest",
            F.array_max(F.transform("leaders", subtract_own_count))["label"],
        )
    )
