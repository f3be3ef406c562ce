"""Streaming ingestion of bulk export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.identifiers import id_number
from shelfcast.operators.skew import repartition_if_small
from shelfcast.schemas import PRODUCT_VARIANTS, TEXT, struct
from shelfcast.sources.bulk_export import ParsedExport, parse_export_lines
from shelfcast.storage.tables import AppendTable
from shelfcast.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Parses each line once and appends it to a table partitioned by kind, quarantining corrupt lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = AppendTable(
            spark,
            f"{folder}/lines",
            struct(PRODUCT_VARIANTS, line=TEXT, kind=TEXT),
            ["kind"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.append(
            parse_export_lines(repartition_if_small(batch_df, "line_id")), batch_id
        )

    def export(self) -> ParsedExport:
        """Return the ingested variants and quarantined lines."""
        return ParsedExport(self.lines.read())

    def result(self) -> DataFrame:
        """Return each shop's line counts by kind, distinct item count and first corrupt line."""
        lines_by_shop = self.lines.read().groupBy("shop_id")
        return lines_by_shop.agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_lines")
                for kind in ("variant", "child", "blank", "corrupt")
            ),
            F.count_distinct(id_number("id")).alias("items"),
            F.expr("min(if(kind = 'corrupt', fetch_seq, NULL)) AS first_corrupt_line"),
        )
