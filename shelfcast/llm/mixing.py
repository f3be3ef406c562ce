"""Weighted source mixing with exact word budgets, using native Spark expressions.

Each source's budget is filled with full epochs first. For the remainder, documents are ordered by a seeded hash of
their id and selected until their cumulative size reaches the budget. This uses a distributed prefix sum: the hash
space is split into ranges, range totals are accumulated per source, and only the range containing the cutoff needs
a per-document running total. No task sorts an entire source, and the texts are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import unwrap_rows, wrap_rows
from shelfcast.operators.skew import join_lookup, with_position
from shelfcast.storage.tables import materialize_to_storage

Weights = Mapping[str | None, float] | Sequence[float]

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and ``taken`` (tokens sampled from the row across all epochs).

    ``docs`` must have ``doc_id``, ``source`` and ``size``, in words or any other tokens. ``weights`` is either a
    mapping from source to weight (default 0) or a sequence cycled over the sources in code point order, nulls last.
    The total budget is ``total_share`` times the corpus size. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed to the other sources.

    Per source, ``taken`` sums to the target, rounded down. Null sources form their own group, and null sizes count as
    0. Rows of a source with the same id, or with null ids, are truncated proportionally, each rounded down. The
    result is deterministic.
    """
    rows = wrap_rows(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        origin=F.struct(F.col("source").alias("source")),
        key=F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")),
        size=F.coalesce(F.col("size").cast("bigint"), F.lit(0)),
    )
    doc_sizes = materialize_to_storage(rows.drop("row"), "sizes")
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = _with_targets(
        _with_weights(materialize_to_storage(sources, "sources"), weights),
        total_share,
        max_epochs,
    )
    budgets = sources.withColumn("budget", F.floor(F.round("target", 3))).withColumns(
        {
            "epochs": F.expr("budget DIV greatest(source_size, 1)"),
            "rest": F.expr("budget % greatest(source_size, 1)"),
        }
    )
    # Use about sqrt(n) ranges for the largest source's n documents, so each prefix sum covers about sqrt(n) rows.
    range_bits = (sources.agg(F.max("documents")).first()[0] or 0).bit_length() // 2 + 1
    plans = materialize_to_storage(
        budgets.join(_find_cutoffs(doc_sizes, budgets, range_bits), "origin", "left"),
        "budgets",
    )

    key, size = F.col("key"), F.col("size")
    cutoff_tokens = F.expr("CAST(size AS DECIMAL(19)) * cut_takes DIV cut_size")
    partial_epoch_tokens = (
        F.when(key < F.col("cut_key"), size)
        .when(key == F.col("cut_key"), cutoff_tokens)
        .otherwise(0)
    )
    return unwrap_rows(
        join_lookup(rows, plans, ["origin"], spread="key"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.col("epochs") * size + partial_epoch_tokens,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by word count, with one row per sampled document and epoch. Adds ``epoch`` and ``n_words``.

    The document at a budget's cutoff is truncated after its last sampled word, and ``n_chars`` is the length of the
    output text. Documents without words are dropped. See ``plan_mix`` for the parameters and sampling rules.
    """
    sized_docs = wrap_rows(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count(F.col("text")),
    )
    plan = plan_mix(sized_docs, weights, total_share, max_epochs, seed)
    epochs = F.when(
        F.col("taken") > 0,
        F.sequence(F.lit(0), F.expr("CAST((taken - 1) DIV size AS INT)")),
    )
    samples = plan.select("row", "size", "taken", F.explode(epochs).alias("epoch"))
    samples = samples.withColumn(
        "n_words", F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    )
    prefix_pattern = F.concat(
        F.lit(f"^(?:[{_SPACE}]*+[^{_SPACE}]++){{"),
        F.col("n_words").cast("string"),
        F.lit("}+"),
    )
    text = F.col("row.text")
    sampled_text = F.when(
        F.col("n_words") < F.col("size"), F.regexp_substr(text, prefix_pattern)
    ).otherwise(text)
    return unwrap_rows(
        samples.withColumn("text", sampled_text),
        text=F.col("text"),
        n_chars=F.length("text").cast("bigint"),
        epoch=F.col("epoch"),
        n_words=F.col("n_words"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(F.struct(F.lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "origin"), F.lit(0.0))
        )
    ordered = sources.withColumn(
        "order", F.coalesce(F.concat(F.lit("0"), "origin.source"), F.lit("1"))
    )
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return (
        with_position(ordered, [], "order")
        .withColumn("weight", F.get(weight_array, index))
        .drop("order", "position")
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources until no more reach their cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * tokens_per_weight)
        remaining = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _find_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, range_bits: int
) -> DataFrame:
    """Return the cutoff key of each source's partial epoch, that key's total size, and the tokens sampled from it."""
    with_range = doc_sizes.withColumn("range", F.shiftright("key", 64 - range_bits))
    range_sizes = with_range.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    cutoff_ranges = _find_budget_boundary(
        range_sizes.join(budgets.select("origin", "rest"), "origin"), "range"
    ).drop("size")
    grouped_by_key = with_range.join(cutoff_ranges, ["origin", "range"]).groupBy(
        "origin", "key", "rest"
    )
    cutoff_keys = _find_budget_boundary(
        grouped_by_key.agg(F.sum("size").alias("size")), "key"
    )
    return cutoff_keys.selectExpr(
        "origin", "key AS cut_key", "size AS cut_size", "rest AS cut_takes"
    )


def _find_budget_boundary(sizes: DataFrame, order_col: str) -> DataFrame:
    """Return each source's row where cumulative ``size`` first exceeds ``rest``, with ``rest`` set to what remains."""
    preceding_total = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_col)
    ) - F.col("size")
    return sizes.withColumn("rest", F.col("rest") - preceding_total).filter(
        "rest >= 0 AND rest < size"
    )
