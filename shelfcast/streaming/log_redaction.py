"""Streaming redaction of run log messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.clock import utc_date
from shelfcast.operators.redaction import Redaction, redact
from shelfcast.schemas import INT, LOG_MESSAGES, struct
from shelfcast.storage.tables import AppendTable
from shelfcast.streaming.job import StreamJob


class LogRedaction(StreamJob):
    """Stores only redacted text. The job is stateless, so no messages end up in its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, redaction: Redaction):
        super().__init__(spark, folder)
        self.redaction = redaction
        self.messages = AppendTable(
            spark, f"{folder}/messages", struct(LOG_MESSAGES, hits=INT)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return redact(stream_df, "message", self.redaction)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the number of messages and shops that leaked a secret, per UTC day."""
        messages_by_day = self.messages.read().groupBy(
            utc_date("logged_at").alias("log_date")
        )
        return messages_by_day.agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(hits > 0) AS leaking"),
            F.expr("sum(hits) AS hits"),
            F.expr("count(DISTINCT if(hits > 0, shop_id, NULL)) AS leaking_shops"),
            F.expr("sum(coalesce(length(message), 0)) AS stored_chars"),
        )
