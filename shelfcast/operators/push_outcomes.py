"""Derive push outcomes from the receiver's responses to patch requests. HTTP 200 alone does not mean success."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.json_text import parse_json_object
from shelfcast.functions.rules import first_match
from shelfcast.operators.skew import join_lookup

PUSH_KEY = ["shop_id", "push_id"]

# Error codes the receiver returns when patch requests are not enabled for an account.
DISABLED_CODES = ("product_feed_api_disabled", "product_feed_delta_api_disabled")


def summarize_push_outcomes(responses: DataFrame) -> DataFrame:
    """Return each push's outcome (``ok``, ``failed`` or ``skipped``), accepted counts, and stop chunk and code.

    Only the latest attempt per chunk is used. An unaccepted HTTP 200 is an error but does not stop the push.
    Any other status stops it, and later chunks are ignored.
    """
    latest = (
        responses.groupBy(*PUSH_KEY, "chunk_no")
        .agg(
            F.max_by(F.struct("http_status", "body", "variant_count"), "attempt").alias(
                "last"
            )
        )
        .select(*PUSH_KEY, "chunk_no", "last.*")
    )
    joined = join_lookup(
        latest, _first_failures(latest), PUSH_KEY, spread="chunk_no", how="left"
    )
    is_accepted = F.when(
        F.col("http_status") == 200,
        parse_json_object("body", "accepted boolean")["accepted"],
    )
    pushes = (
        joined.filter("stop_chunk IS NULL OR chunk_no <= stop_chunk")
        .withColumn("accepted", F.coalesce(is_accepted, F.lit(False)))
        .fillna(False, ["disabled"])
        .groupBy(*PUSH_KEY, "stop_chunk", "stop_code", "disabled")
        .agg(
            F.expr("count_if(accepted) AS chunks"),
            F.expr("sum(if(accepted, variant_count, 0)) AS variants"),
            F.expr("count_if(NOT accepted) - int(disabled) AS errors"),
        )
    )
    outcome = first_match(
        {"skipped": F.col("disabled"), "failed": F.col("errors") > 0}, otherwise="ok"
    )
    return pushes.select(
        *PUSH_KEY,
        outcome.alias("outcome"),
        "chunks",
        "variants",
        "errors",
        "stop_chunk",
        "stop_code"
    )


def _first_failures(responses: DataFrame) -> DataFrame:
    first_failures = (
        responses.filter("http_status IS DISTINCT FROM 200")
        .groupBy(*PUSH_KEY)
        .agg(F.min(F.struct("chunk_no", "http_status", "body")).alias("stop"))
        .withColumn(
            "said",
            parse_json_object(
                "stop.body", "error struct<code: string, type: string>, code string"
            ),
        )
    )
    code = F.expr(
        "nullif(if(said.error IS NULL, said.code, coalesce(nullif(said.error.code, ''), said.error.type)), '')"
    )
    is_disabled = (F.col("stop.http_status") == 403) & code.isin(*DISABLED_CODES)
    return first_failures.select(
        *PUSH_KEY,
        F.col("stop.chunk_no").alias("stop_chunk"),
        code.alias("stop_code"),
        is_disabled.alias("disabled")
    )
