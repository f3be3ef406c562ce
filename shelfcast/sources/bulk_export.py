"""Bulk exports: a shop's full catalog as JSON Lines, with variants and their child objects interleaved."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.json_text import parse_json_object
from shelfcast.functions.paths import source_file_shop_id
from shelfcast.functions.rules import with_pushdown_barrier, first_match
from shelfcast.functions.text import trim_to_null
from shelfcast.operators.skew import join_lookup, repartition_if_small
from shelfcast.schemas import PRODUCT_VARIANTS, VARIANT, to_camel_case_schema
from shelfcast.storage.tables import write_once

_ROW_INDEX_MASK = (1 << 33) - 1
_FILE_SIZE_BITS = 42


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``<folder>/shop_id=<id>/`` as (line_id, shop_id, line) rows.

    ``line_id`` increases monotonically across a shop's files in file name order, but is not consecutive.
    This lets large files be read in parallel without an extra pass to count their lines.
    """
    source_file = F.col("_metadata.file_path").alias("file")
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    files = listing.select(source_file, source_file_shop_id().alias("shop_id"))
    numbered_files = files.withColumn(
        "file_no", F.row_number().over(Window.partitionBy("shop_id").orderBy("file"))
    )
    # A block has more bytes than lines, so its offset plus the row index within the partition preserves file order.
    line_position = F.col(
        "_metadata.file_block_start"
    ) + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    raw_lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = join_lookup(
        raw_lines.select(source_file, line_position.alias("place"), "value"),
        numbered_files,
        ["file"],
        spread="place",
    )
    return lines.selectExpr(
        f"shiftleft(bigint(file_no), {_FILE_SIZE_BITS}) + place AS line_id",
        "shop_id",
        "value AS line",
    )


def parse_export_lines(
    lines: DataFrame, variant_schema: StructType = VARIANT
) -> DataFrame:
    """Parse each line and classify its ``kind`` as blank, corrupt, variant or child. ``line_id`` becomes ``fetch_seq``.

    Variants get the columns of ``variant_schema``, which can be pruned to reduce parsing cost.
    Corrupt lines keep their raw ``line``.
    """
    kind = first_match(
        {
            "blank": F.isnull("text"),
            "corrupt": F.isnull("object"),
            "variant": F.col("object.id").contains("ProductVariant/"),
        },
        otherwise="child",
    )
    parsed_object = with_pushdown_barrier(
        parse_json_object("text", to_camel_case_schema(variant_schema)).cast(
            variant_schema
        )
    )
    return (
        lines.withColumn("text", trim_to_null("line"))
        .withColumn("object", parsed_object)
        .withColumn("kind", kind)
        .withColumn("variant", F.expr("if(kind = 'variant', object, NULL)"))
        .selectExpr(
            "line_id AS fetch_seq",
            "shop_id",
            "variant.*",
            "if(kind = 'corrupt', line, NULL) AS line",
            "kind",
        )
    )


@dataclass(frozen=True)
class ParsedExport:
    """Views over the output of ``parse_export_lines``."""

    lines: DataFrame

    def variants(self) -> DataFrame:
        """Return the variants with the same schema as a paginated fetch."""
        return self.lines.filter("kind = 'variant'").select(*PRODUCT_VARIANTS.names)

    def quarantine(self) -> DataFrame:
        """Return the corrupt lines with their raw text."""
        return self.lines.filter("kind = 'corrupt'").selectExpr(
            "fetch_seq AS line_id", "shop_id", "line"
        )

    def failures(self) -> DataFrame:
        """Return the shops that must not publish, since any corrupt line may be an item that would be delisted."""
        return (
            self.quarantine()
            .selectExpr("shop_id", "'corrupt_export' AS failure")
            .distinct()
        )


def ingest_export(lines: DataFrame, folder: str) -> ParsedExport:
    """Parse the lines once and store them in a table partitioned by ``kind``.

    The ``kind=variant`` partition can be read as a table of product variants, and ``kind=corrupt`` is the quarantine.
    """
    parsed_lines = parse_export_lines(repartition_if_small(lines, "line_id"))
    stored_lines = write_once(
        lines.sparkSession,
        folder,
        lambda: parsed_lines,
        partition_by=["kind"],
        repetitive=["shop_id"],
    )
    return ParsedExport(stored_lines)
