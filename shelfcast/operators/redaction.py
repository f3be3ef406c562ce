"""Redact credentials from text before it is stored or displayed."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.masking import MASK, mask_domain_in, masked_domain
from shelfcast.functions.text import SPACE
from shelfcast.functions.urls import CREDENTIALS
from shelfcast.operators.skew import join_lookup

# Shorter known secrets would cause too many false positives in ordinary text.
MIN_SECRET_LENGTH = 8


@dataclass(frozen=True)
class Redaction:
    """Redaction rules covering literal ``known_secrets`` and common credential patterns.

    Known secrets are embedded in the query plan, so the Spark event log must be treated as equally sensitive.
    """

    known_secrets: Sequence[str] = field(default=(), repr=False)
    webhook_host: str | None = None

    def patterns(self) -> list[str]:
        """Return the regex patterns in application order. Without ``webhook_host``, webhooks on any host match."""
        host = re.escape(self.webhook_host) if self.webhook_host else f"[^/{SPACE}]+"
        return [
            *(
                re.escape(secret)
                for secret in self.known_secrets
                if len(secret) >= MIN_SECRET_LENGTH
            ),
            # Shop tokens, API keys, key-value credentials, webhook URLs and credentials embedded in URLs.
            "shp(?:at|ca|pa|ss)_[A-Za-z0-9]{8,}",
            "sk-[A-Za-z0-9_-]{16,}",
            f"(?iu)(?:bearer|token|api[_-]?key|password)[{SPACE}]*[:=][{SPACE}]*[^{SPACE}]+",
            f"(?iu)https://{host}/api/webhooks/[^{SPACE}]+",
            f"://{CREDENTIALS}",
        ]

    def apply(self, text: str) -> str:
        """Redact a single string without Spark, such as an error message after Spark has crashed."""
        for pattern in self.patterns():
            text = re.sub(pattern.replace(SPACE, r"\s"), MASK, text)
        return text


def redact(df: DataFrame, column: str, config: Redaction) -> DataFrame:
    """Mask secrets in a text column and add ``hits``, the replacement count. Also supports streaming DataFrames."""
    df = df.withColumn("hits", F.lit(0))
    for pattern in config.patterns():
        match_count = F.coalesce(F.regexp_count(column, F.lit(pattern)), F.lit(0))
        # Most values contain no secret; skipping the replace means they are scanned only once per pattern.
        redacted = F.when(
            F.col("_found") > 0, F.regexp_replace(column, pattern, MASK)
        ).otherwise(F.col(column))
        df = df.withColumn("_found", match_count).withColumns(
            {column: redacted, "hits": F.expr("hits + _found")}
        )
    return df.drop("_found")


def mask_domains(
    df: DataFrame, column: str, configs: DataFrame, spread: str
) -> DataFrame:
    """Mask each row's shop domain in a text column, and add the masked form as ``masked_domain``."""
    domains = configs.select(
        "shop_id", "shop_domain", masked_domain("shop_domain").alias("masked_domain")
    )
    joined = join_lookup(df, domains, ["shop_id"], spread, how="left")
    return joined.withColumn(column, mask_domain_in(column, "shop_domain")).drop(
        "shop_domain"
    )
