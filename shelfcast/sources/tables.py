"""Readers for the input tables in a data directory. Each is ``<name>.parquet``, a single file or a directory."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.schemas import SAVED_STATES, TABLES
from shelfcast.storage import folders
from shelfcast.storage.tables import create_empty_dataframe

log = logging.getLogger(__name__)

MAX_FILES_PER_TRIGGER = 2000


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with its default schema, or with the given subset of it."""
    return spark.read.schema(schema or TABLES[name]).parquet(
        _existing_path(spark, data_dir, name)
    )


def read_saved_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved states. A missing, incompatible or corrupt table is treated as a first run and yields no rows.

    There is no way to tell which shops a corrupt file covered, so falling back to partial or stale state is unsafe.
    """
    path = f"{data_dir}/saved_states.parquet"
    if folders.exists(spark, path) and not folders.has_empty_file(spark, path):
        states_df = read_table(spark, data_dir, "saved_states")
        if _is_intact(states_df):
            return states_df
    log.warning("there is no usable saved_states table")
    return create_empty_dataframe(spark, SAVED_STATES)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_files: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a stream, starting with existing files and picking up new ones as they arrive.

    Each micro-batch reads at most ``batch_files`` files. Pass None for no limit.
    """
    reader = spark.readStream.schema(TABLES[name])
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    # A streaming source must be a directory or a glob, and only a glob can also match a single file.
    parent, _, basename = _existing_path(spark, data_dir, name).rpartition("/")
    return reader.parquet(f"{parent}/{{{basename}}}")


def _is_intact(states_df: DataFrame) -> bool:
    """Scan every value to detect corrupt files. A schema mismatch surfaces as a null ``shop_id`` or ``saved_at``."""
    try:
        check_df = states_df.selectExpr(
            "count_if(shop_id IS NULL OR saved_at IS NULL) AS shapeless", "max(hash(*))"
        )
        return check_df.collect()[0].shapeless == 0
    except (PySparkException, Py4JJavaError) as exc:
        if "FAILED_READ_FILE" in str(exc):
            return False
        raise


def _existing_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    return path
