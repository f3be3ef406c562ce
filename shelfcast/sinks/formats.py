"""Row encoders, writers and readers for the four feed formats, partitioned by shop.

JSON Lines preserves arrays, objects and integers. The tabular formats store 44 string columns.
"""

from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shelfcast.functions.json_text import json_string
from shelfcast.functions.lists import deduplicate_by_key
from shelfcast.functions.paths import (
    source_file_name,
    path_segment,
    source_file_shop_id,
)
from shelfcast.functions.text import null_as_empty
from shelfcast.operators.skew import repartition_by_key
from shelfcast.schemas import FEED_ROW, NAMED_VALUES, TEXT, struct
from shelfcast.session import run_concurrently
from shelfcast.spec import FEED_FIELDS, OUTPUT_FORMATS, TEXT_FIELDS

SEPARATORS = {"csv.gz": ",", "tsv.gz": "\t"}

# Use minimal quoting, escape quotes by doubling, and preserve whitespace. Spark's defaults trim and use backslashes.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The first field is quoted if it starts with the comment character, so use one that requires quoting anyway.
    "comment": '"',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "enforceSchema": "false",
}

_TEXT_ROW_SCHEMA = struct(**dict.fromkeys(FEED_FIELDS, TEXT))
_JSON_ROW_SCHEMA = struct(
    **{field.name: field.dataType for field in FEED_ROW}
    | {"variant_dict": MapType(TEXT, TEXT)}
)


@cache
def json_line() -> Column:
    """Serialize a feed row as a JSON object, omitting null fields."""
    nested_cols = {
        "variant_dict": F.map_from_entries(_variant_options()),
        "target_countries": F.array_compact("target_countries"),
    }
    values = (
        nested_cols[field].alias(field) if field in nested_cols else field
        for field in FEED_FIELDS
    )
    return F.to_json(F.struct(*values), {"ignoreNullFields": "true"})


@cache
def cells() -> Column:
    """Cast ``cell_texts`` to the nullable schema used by Parquet feeds."""
    return cell_texts().cast(_TEXT_ROW_SCHEMA)


@cache
def cell_texts() -> Column:
    """Convert a feed row to a struct of strings.

    Nulls become empty strings, arrays are comma-separated, and variant options become a JSON object.
    """
    json_members = F.transform(
        F.sort_array(_variant_options()),
        lambda option: F.concat_ws(
            ": ", *map(json_string, (option["name"], option["value"]))
        ),
    )
    flattened = {
        "variant_dict": F.concat(
            F.lit("{"), F.array_join(json_members, ", "), F.lit("}")
        ),
        "target_countries": F.array_join("target_countries", ","),
        "return_deadline_in_days": F.expr("string(return_deadline_in_days)"),
        "age_restriction": F.expr("string(age_restriction)"),
    }
    return F.struct(
        *(
            null_as_empty(flattened.get(field, field)).alias(field)
            for field in FEED_FIELDS
        )
    )


def csv_line(values: Column, separator: str = ",") -> Column:
    """Serialize a struct of strings as a newline-terminated CSV record."""
    return F.concat(
        F.to_csv(values, {**CSV_WRITE_OPTIONS, "sep": separator}), F.lit("\n")
    )


def write_feed_folder(
    feed: DataFrame, folder: str, output_format: str, spread: str = "item_id"
) -> None:
    """Write feed rows to ``<folder>/shop_id=<id>/``. Small shops get one file; large shops are split across several."""
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(OUTPUT_FORMATS)}, not {output_format}"
        )
    feed = repartition_by_key(feed, ["shop_id"], spread)
    if output_format == "jsonl.gz":
        encoded = feed.select("shop_id", json_line().alias("line"))
    else:
        encoded = feed.select("shop_id", cells().alias("cells")).select(
            "shop_id", "cells.*"
        )
    writer = encoded.write.partitionBy("shop_id")
    if output_format == "parquet":
        writer.parquet(folder, compression="zstd")
        return
    writer = writer.options(
        **CSV_WRITE_OPTIONS,
        compression="gzip",
        extension=output_format.removesuffix(".gz"),
    )
    if output_format == "jsonl.gz":
        # The receiver infers the format from the file extension, which only the CSV writer lets us set. The JSON
        # contains no raw tabs or newlines, so the CSV writer outputs each line unchanged.
        writer.csv(folder, sep="\t", escapeQuotes=False)
    else:
        writer.csv(folder, sep=SEPARATORS[output_format], header=True)


def read_feed_folder(
    spark: SparkSession, folders: str | list[str], output_format: str
) -> DataFrame:
    """Read all feed files of one format, adding the source ``folder`` name, ``shop_id`` and ``file_name``.

    JSON Lines rows are typed, include each line's ``key_count``, and have their options sorted by name.
    Tabular formats are read as strings; empty CSV and TSV fields are read as null.
    """
    if output_format != "jsonl.gz":
        return _read_files(spark, folders, output_format)
    lines = _reader(spark, output_format).text(folders, lineSep="\n")
    parsed = lines.select(
        *_source_file_columns(),
        "value",
        F.from_json("value", _JSON_ROW_SCHEMA).alias("row"),
    )
    rows = parsed.selectExpr(
        "* EXCEPT (value, row)", "size(json_object_keys(value)) AS key_count", "row.*"
    )
    return rows.withColumn(
        "variant_dict", F.sort_array(F.map_entries("variant_dict")).cast(NAMED_VALUES)
    )


def read_feeds(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Read the text fields from feed files of all formats, returning null for missing or empty values."""
    feeds = run_concurrently(
        spark, *(partial(_read_files, spark, folders, fmt) for fmt in OUTPUT_FORMATS)
    )
    source_cols = ["folder", "shop_id", "file_name"]
    rows = reduce(
        DataFrame.union, (feed.selectExpr(*source_cols, *TEXT_FIELDS) for feed in feeds)
    )
    return rows.selectExpr(
        *source_cols, *(f"nullif({field}, '') AS {field}" for field in TEXT_FIELDS)
    )


def _read_files(
    spark: SparkSession, folders: str | list[str], output_format: str
) -> DataFrame:
    reader = _reader(spark, output_format)
    if output_format == "jsonl.gz":
        rows = reader.schema(_JSON_ROW_SCHEMA).json(folders)
    elif output_format == "parquet":
        rows = reader.schema(_TEXT_ROW_SCHEMA).load(folders, format="parquet")
    else:
        rows = (
            reader.schema(_TEXT_ROW_SCHEMA)
            .options(**CSV_READ_OPTIONS)
            .csv(folders, sep=SEPARATORS[output_format])
        )
    return rows.select(*_source_file_columns(), "*")


def _reader(spark: SparkSession, output_format: str) -> DataFrameReader:
    return spark.read.options(
        recursiveFileLookup="true", pathGlobFilter=f"*.{output_format}"
    )


@cache
def _source_file_columns() -> list[Column]:
    return [
        path_segment(3).alias("folder"),
        source_file_shop_id().alias("shop_id"),
        source_file_name().alias("file_name"),
    ]


def _variant_options() -> Column:
    non_null_options = F.filter(
        "variant_dict",
        lambda option: option["name"].isNotNull() & option["value"].isNotNull(),
    )
    return deduplicate_by_key(non_null_options, "name")
