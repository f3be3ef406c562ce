"""Readers for the per-shop JSON settings and state files that single-shop jobs keep in ``<folder>/shop_id=<id>/``."""

import io
import json
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from shelfcast.functions.paths import source_file_shop_id
from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import (
    BIGINT,
    INT,
    SAVED_STATES,
    SHOP_CONFIGS,
    TEXT,
    TEXT_ARRAY,
    TIMESTAMP,
    struct,
)
from shelfcast.sources.json_members import JsonCursor
from shelfcast.storage.tables import materialize_to_storage
from shelfcast.storage.task_io import iter_rows, open_filesystem

_MEMBER_SCHEMA = struct(shop_id=BIGINT, item_id=TEXT, fingerprint=TEXT, header=TEXT)
_MEMBERS_PER_BATCH = 10_000


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``config.json`` as a row of shop settings. A malformed file yields a row that fails validation.

    ``metafields`` is an object mapping feed fields to sources, and ``target_countries`` may be a single code.
    """
    field_types = {
        field.name: field.dataType for field in SHOP_CONFIGS if field.name != "shop_id"
    }
    schema = struct(
        **field_types | {"metafields": MapType(TEXT, TEXT), "target_countries": TEXT}
    )
    countries = F.coalesce(
        F.from_json("target_countries", TEXT_ARRAY), F.array("target_countries")
    )
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="config.json"
    )
    configs = reader.json(folder, multiLine=True)
    return configs.select(source_file_shop_id().alias("shop_id"), "*").withColumns(
        {
            "metafields": F.map_entries("metafields").cast(field_types["metafields"]),
            "target_countries": F.when(F.isnotnull("target_countries"), countries),
        }
    )


def read_state_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``state.json`` as saved state rows. A malformed file yields none, so its shop falls back to a first run.

    Items are streamed one at a time. The other top-level members are emitted as one header row once the file is fully read.
    """
    listing = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="state.json"
    )
    members = listing.select(source_file_shop_id().alias("shop_id"), "path").mapInArrow(
        _stream_states, _MEMBER_SCHEMA
    )
    members = materialize_to_storage(members, "state-files")
    header = F.from_json("header", struct(version=INT, generated_at=TIMESTAMP)).alias(
        "header"
    )
    headers = (
        members.where("header IS NOT NULL")
        .select("shop_id", header)
        .select("shop_id", "header.*")
    )
    items = join_lookup(
        members,
        headers.withColumnRenamed("generated_at", "saved_at"),
        ["shop_id"],
        spread="item_id",
    )
    return items.dropna(subset=["saved_at", "fingerprint"]).select(*SAVED_STATES.names)


def _stream_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_MEMBER_SCHEMA)
    for file_row in iter_rows(batches):
        folder, _, file_name = file_row["path"].rpartition("/")
        with open_filesystem(folder).open_input_stream(file_name) as stream, suppress(
            ValueError
        ):
            for members in batched(
                _state_members(io.TextIOWrapper(stream, "utf-8-sig")),
                _MEMBERS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(
                    [file_row | member for member in members], schema
                )


def _state_members(stream: TextIO) -> Iterator[dict]:
    cursor, header = JsonCursor(stream), {}
    for key in cursor.keys():
        if key != "items":
            header[key] = cursor.value()
            continue
        for item_id in cursor.keys():
            fingerprint = cursor.value()
            yield {
                "item_id": item_id,
                "fingerprint": None if fingerprint is None else str(fingerprint),
            }
    if not cursor.peek():
        yield {"header": json.dumps(header)}
