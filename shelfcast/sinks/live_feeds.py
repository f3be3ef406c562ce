"""Track the latest published snapshot of each shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.functions.paths import safe_file_name, shop_file_path
from shelfcast.schemas import BIGINT, TEXT, struct
from shelfcast.sinks.formats import read_feeds
from shelfcast.storage import folders
from shelfcast.storage.tables import KeyedTable

_FILE_SCHEMA = struct(file_name=TEXT, file_sha256=TEXT)
_INDEX_SCHEMA = struct(shop_id=BIGINT, run=TEXT, files=ArrayType(_FILE_SCHEMA))


class LiveFeeds:
    """Shard files for all runs, with an index that maps each shop to its live run.

    Each run writes to its own folder, which is not visible to readers until the index references it. Readers
    therefore always see a consistent snapshot of a shop, never a mix of runs or a partially written file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files_folder = f"{folder}/files"
        self.index = KeyedTable(
            spark, f"{folder}/index", _INDEX_SCHEMA, keys=["shop_id"]
        )

    def folder_of(self, run_name: str) -> str:
        return f"{self.files_folder}/{run_name}"

    def switch_to(self, run_name: str, manifest: DataFrame) -> None:
        """Mark the run's files as live for the shops in the manifest."""
        self.index.upsert(
            _file_sets(manifest).withColumn("run", F.lit(run_name)), run_name
        )

    def unchanged_shops(self, run_name: str, manifest: DataFrame) -> DataFrame:
        """Return the shops whose file names and checksums in the manifest match those live before the run."""
        return (
            _file_sets(manifest)
            .join(self.index.read(before=run_name), ["shop_id", "files"], "left_semi")
            .select("shop_id")
        )

    def files(self, before: str) -> DataFrame:
        """Return the ``shop_id``, ``path`` and run ``folder`` of every file that was live before the given run."""
        folder = F.concat(
            F.lit(f"{folders.qualify_path(self.spark, self.files_folder)}/"), "run"
        ).alias("folder")
        live_files = self.index.read(before).select(
            "shop_id", "run", F.explode("files.file_name").alias("name")
        )
        return live_files.select(
            "shop_id",
            shop_file_path(safe_file_name(F.col("name"))).alias("path"),
            folder,
        )

    def read(self) -> DataFrame:
        """Read the text fields of all live feed rows, scanning only the indexed folder for each shop."""
        live_runs = self.index.read().select("run", "shop_id").collect()
        return read_feeds(
            self.spark,
            [
                f"{self.folder_of(run_name)}/shop_id={shop_id}"
                for run_name, shop_id in live_runs
            ],
        ).drop("folder")


def _file_sets(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("shop_id").agg(
        F.sort_array(F.collect_list(F.struct(*_FILE_SCHEMA.names))).alias("files")
    )
