"""Queries that redact and mask log messages so they are safe to store and share."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.redaction import Redaction, mask_domains, redact
from shelfcast.queries.inputs import new_run_folder
from shelfcast.sources.tables import read_table
from shelfcast.storage.tables import write_once

# Placeholder secrets and webhook host. Pass your own Redaction for real messages.
SAMPLE_REDACTION = Redaction(
    known_secrets=("madeup-drop-phrase", "pin42"), webhook_host="chat.example"
)


def redact_secrets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redaction: Redaction = SAMPLE_REDACTION,
) -> DataFrame:
    """Write the log messages with tokens, keys, passwords, webhook URLs and URL credentials redacted."""
    redacted = redact(read_table(spark, data_dir, "log_messages"), "message", redaction)
    materialized = write_once(
        spark, new_run_folder(spark, output_dir, "messages"), lambda: redacted
    )
    return materialized.select("log_id", "message", "hits")


def mask_shop_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the shop's domain in each log message."""
    messages = read_table(spark, data_dir, "log_messages")
    configs = read_table(spark, data_dir, "shop_configs")
    return mask_domains(messages, "message", configs, spread="log_id").select(
        "log_id", "masked_domain", "message"
    )
