"""Simulate HTTP requests with retries from a table of mock responses, without network calls or real delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.web import RETRY_DELAYS_SECONDS, TRANSIENT_STATUSES

ACCEPTED_BODY = '{"accepted": true}'


def simulate_attempts(
    requests: DataFrame,
    responses: DataFrame,
    keys: Sequence[str],
    delays: Sequence[float],
    **default_response,
) -> DataFrame:
    """Return one row per request and ``attempt``, with its response, the preceding ``pause`` and an ``is_last`` flag.

    Transient failures are retried after each of the ``delays``. Attempts missing from ``responses`` get HTTP 200
    and the ``default_response`` fields.
    """
    fields = {"http_status": 200} | default_response
    grouped = responses.filter(F.col("attempt").between(1, len(delays) + 1)).groupBy(
        *keys
    )
    lookup = grouped.agg(
        F.map_from_entries(F.collect_set(F.struct("attempt", F.struct(*fields)))).alias(
            "script"
        )
    )
    default = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
    candidates = F.array(
        *(
            F.coalesce(F.col("script")[index + 1], default)
            for index in range(len(delays) + 1)
        )
    )
    is_terminal = F.transform(
        "possible.http_status",
        lambda code: code.isNotNull() & ~code.isin(*TRANSIENT_STATUSES),
    )
    num_attempts = F.coalesce(
        F.nullif(F.array_position(is_terminal, True), F.lit(0)), F.size("possible")
    ).cast("int")
    return (
        requests.join(lookup, list(keys), "left")
        .withColumn("possible", candidates)
        .withColumn("made", num_attempts)
        .select(
            "*", F.posexplode(F.slice("possible", 1, "made")).alias("index", "reply")
        )
        .select(
            *requests.columns,
            F.expr("bigint(index + 1) AS attempt"),
            "reply.*",
            F.lit([0.0, *map(float, delays)])[F.col("index")].alias("pause"),
            F.expr("index + 1 = made AS is_last"),
        )
    )


def truncate_after_first_failure(attempts: DataFrame, order_col: str) -> DataFrame:
    """Drop each shop's requests after the first one, by ``order_col``, whose final status is not HTTP 200."""
    failed = attempts.filter("is_last AND http_status IS DISTINCT FROM 200")
    first_failures = failed.groupBy("shop_id").agg(F.min(order_col).alias("stop"))
    joined = join_lookup(
        attempts, first_failures, ["shop_id"], spread=order_col, how="left"
    )
    return joined.filter(f"stop IS NULL OR {order_col} <= stop").drop("stop")


def simulate_push(
    requests: DataFrame, responses: DataFrame, push_id: int = 0
) -> DataFrame:
    """Simulate sending outbox requests with mock responses, returning all attempts for ``summarize_push_outcomes``."""
    chunks = requests.selectExpr(
        "shop_id", "chunk_no", "idempotency_key", "variants AS variant_count"
    )
    attempts = simulate_attempts(
        chunks,
        responses,
        ["shop_id", "chunk_no"],
        RETRY_DELAYS_SECONDS,
        body=ACCEPTED_BODY,
    )
    return truncate_after_first_failure(attempts, "chunk_no").withColumn(
        "push_id", F.lit(push_id).cast("bigint")
    )
