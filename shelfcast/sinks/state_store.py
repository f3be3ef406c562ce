"""Storage for each shop's latest state, the baseline for change detection in its next run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.operators.snapshots import get_latest_states, snapshots, unpack_state
from shelfcast.schemas import BIGINT, SAVED_STATES, TEXT, TIMESTAMP, struct
from shelfcast.storage import folders
from shelfcast.storage.tables import (
    KeyedTable,
    create_empty_dataframe,
    materialize_to_storage,
    write_once,
)

# Sorts before every other run name.
IMPORT_RUN = "0-import"

_INDEX_SCHEMA = struct(
    shop_id=BIGINT, run=TEXT, saved_at=TIMESTAMP, items=BIGINT, digest=TEXT
)
_ITEMS_SCHEMA = struct(SAVED_STATES, run=TEXT)
_DICTIONARY_COLUMNS = ("shop_id", "saved_at", "version", "run")


class StateStore:
    """State rows saved by each run, plus an index with the row count and digest of each shop's state.

    Every save copies forward the states of all other shops, so reads open one snapshot regardless of the store's age.
    Updating the index commits the new state for all shops atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.items_folder = f"{folder}/items"
        self.index = KeyedTable(
            spark, f"{folder}/index", _INDEX_SCHEMA, keys=["shop_id"]
        )

    def is_empty(self, before: str) -> bool:
        """Return True if nothing was saved before the given run."""
        return all(version >= before for version in self.index.versions())

    def save(
        self,
        run: str,
        states: DataFrame,
        digests: DataFrame | None = None,
        previous_states: DataFrame | None = None,
    ) -> None:
        """Overwrite the full state of every shop in ``states`` and keep ``previous_states`` for all other shops.

        ``digests`` must have a ``digest`` for exactly the shops in ``states``.
        ``previous_states`` defaults to the stored states.
        """
        if run in self.index.versions():
            return
        if digests is None:
            digests = states.selectExpr("shop_id", "string(NULL) AS digest").distinct()

        def merge_states() -> DataFrame:
            existing_states = (
                self.read(before=run) if previous_states is None else previous_states
            )
            retained_states = join_lookup(
                existing_states,
                digests.select("shop_id"),
                ["shop_id"],
                spread="item_id",
                how="left_anti",
            )
            return (
                states.select(*SAVED_STATES.names)
                .unionByName(retained_states)
                .withColumn("run", F.lit(run))
            )

        stored_states = write_once(
            self.spark,
            f"{self.items_folder}/{run}",
            merge_states,
            repetitive=_DICTIONARY_COLUMNS,
        )
        shop_stats = stored_states.groupBy("shop_id").agg(
            F.max("saved_at").alias("saved_at"), F.count("*").alias("items")
        )
        retained_digests = (
            self.index.read(before=run)
            .join(digests, "shop_id", "left_anti")
            .select("shop_id", "digest")
        )
        index_rows = shop_stats.join(
            digests.unionByName(retained_digests), "shop_id", "full"
        )
        self.index.upsert(index_rows.withColumn("run", F.lit(run)), run)

    def import_history(self, states: DataFrame) -> None:
        """Bootstrap the store from states that earlier runs saved elsewhere. No-op unless the store is empty."""
        if not self.index.versions():
            self.save(IMPORT_RUN, get_latest_states(states))

    def read(self, before: str | None = None) -> DataFrame:
        """Return every shop's current state, or its state before the given run.

        A state with any missing or corrupt files is excluded. The shop then safely falls back to a first
        run instead of failing every day or being compared against a partial state.
        """
        index = self.index.read(before)
        referenced_runs = {row.run for row in index.select("run").distinct().collect()}
        paths = [
            f"{self.items_folder}/{run}"
            for run in folders.list_children(self.spark, self.items_folder)
            if run in referenced_runs
        ]
        if not paths:
            return create_empty_dataframe(self.spark, SAVED_STATES)
        readable_rows = (
            self.spark.read.schema(_ITEMS_SCHEMA)
            .option("ignoreCorruptFiles", "true")
            .parquet(*paths)
        )
        row_counts = (
            readable_rows.groupBy("shop_id", "run")
            .count()
            .join(index, ["shop_id", "run"], "full")
        )
        completeness = materialize_to_storage(
            row_counts.selectExpr("shop_id", "run", "count <=> items AS whole"),
            "checked-states",
        )
        if completeness.filter("NOT whole").isEmpty():
            return self.spark.read.schema(SAVED_STATES).parquet(*paths)
        complete_states = join_lookup(
            readable_rows,
            completeness.filter("whole"),
            ["shop_id", "run"],
            spread="item_id",
            how="left_semi",
        )
        return complete_states.select(*SAVED_STATES.names)

    def baseline(self, before: str | None = None) -> DataFrame:
        """Return the unpacked states that are usable as a comparison baseline."""
        return unpack_state(snapshots(self.read(before)))
