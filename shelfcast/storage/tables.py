"""Parquet tables with atomic commits.

Data is never overwritten. Each commit is written to a hidden staging directory and then renamed, and is
skipped if its directory already exists. Writes are thus idempotent, so jobs are safe to stop, resume and rerun.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.storage import folders

Transform = Callable[[DataFrame], DataFrame]
Version = int | str

_DICTIONARY_OPTION = "parquet.enable.dictionary"


def materialize_to_storage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = f"{folders.scratch_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    repetitive: Sequence[str] | None = None,
) -> DataFrame:
    """Return the table at ``path``, first building it and writing it atomically if it does not exist.

    If given, ``repetitive`` restricts dictionary encoding to those low-cardinality columns. Dictionary
    lookups for long, high-cardinality strings cost more than the rest of the write.
    """
    if folders.exists(spark, path):
        # An empty partitioned table has no files to infer the schema from.
        return (
            spark.read.parquet(path)
            if folders.list_children(spark, path)
            else build().limit(0)
        )
    df = build()
    writer = df.write.partitionBy(*partition_by)
    if repetitive is not None:
        writer = writer.options(
            **{_DICTIONARY_OPTION: False},
            **{f"{_DICTIONARY_OPTION}#{name}": True for name in repetitive},
        )
    with folders.staging_folder(spark, path.rpartition("/")[0]) as staging_dir:
        writer.parquet(f"{staging_dir}/rows")
        folders.rename(spark, f"{staging_dir}/rows", path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)


class AppendTable:
    """An append-only table. Appends are idempotent per batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it already exists, and return its stored rows."""
        path = f"{self.folder}/batch={batch_id}"
        if not folders.exists(self.spark, path):
            write_once(
                self.spark,
                path,
                lambda: df.select(*self.schema.names),
                self.partition_by,
            )
        return self._read(path)

    def next_batch_id(self) -> int:
        batch_dirs = folders.list_children(self.spark, self.folder)
        return (
            max((int(name.removeprefix("batch=")) for name in batch_dirs), default=-1)
            + 1
        )

    def read(self) -> DataFrame:
        if not folders.exists(self.spark, self.folder):
            return create_empty_dataframe(self.spark, self.schema)
        return self._read(self.folder)

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts.

    An upsert writes only its own rows, and readers merge them with earlier commits. After ``compact_every`` commits
    at the same level, the next upsert compacts them into a larger one. Write amplification and the number of
    directories read therefore grow only logarithmically with the number of versions.
    By default the latest row per key is kept; pass ``merge`` to combine each key's rows differently.
    Versions (integers or strings) must sort in write order. Concurrent writers are not supported.
    """

    compact_every = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Transform | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.merge = merge or self._newest_rows

    def versions(self) -> list[str]:
        return [version for version, _ in self._steps()]

    def upsert(self, df: DataFrame, version: Version) -> None:
        """Upsert rows, which must have unique keys. This is a no-op if the version already exists."""
        version = _format_version(version)
        existing_versions = self.versions()
        if version in existing_versions:
            return
        if existing_versions and version < existing_versions[-1]:
            raise ValueError(
                f"version {version} is older than {existing_versions[-1]} in {self.folder}"
            )
        df = df.select(*self.schema.names, F.lit(version).alias("_version"))
        target_span = 1
        while (len(existing_versions) + 1) % (
            target_span * (self.compact_every + 1)
        ) == 0:
            target_span *= self.compact_every + 1
        paths_to_compact, span = [], 1
        for path, version_count in self._live_steps():
            if span < target_span:
                paths_to_compact.append(path)
                span += version_count
        if paths_to_compact:
            merged_df = self.merge(self._stored(paths_to_compact).unionByName(df))
            df = merged_df.select(*self.schema.names, F.lit(version).alias("_version"))
        kind = (
            "whole"
            if span > len(existing_versions)
            else f"last{span}" if paths_to_compact else "changes"
        )
        write_once(self.spark, f"{self.folder}/{version}.{kind}", lambda: df)

    def read(
        self, before: Version | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the given version.

        ``narrow`` filters rows by key ahead of the merge, so only matching rows are shuffled.
        """
        paths = [path for path, _ in self._live_steps(before)]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        stored_df = narrow(self._stored(paths)) if narrow else self._stored(paths)
        return (stored_df if len(paths) == 1 else self.merge(stored_df)).select(
            *self.schema.names
        )

    def _steps(self) -> list[tuple[str, str]]:
        return sorted(
            tuple(name.rsplit(".", 1))
            for name in folders.list_children(self.spark, self.folder)
        )

    def _live_steps(self, before: Version | None = None) -> Iterator[tuple[str, int]]:
        """Yield each active commit's path and the number of versions it covers, newest first."""
        commits = [
            commit
            for commit in self._steps()
            if before is None or commit[0] < _format_version(before)
        ]
        while commits:
            version, kind = commits[-1]
            version_count = {"changes": 1, "whole": len(commits)}.get(kind) or int(
                kind.removeprefix("last")
            )
            yield f"{self.folder}/{version}.{kind}", version_count
            del commits[-version_count:]

    def _stored(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("_version", "string")
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(values, "_version").alias("row"))
            .select(*self.keys, "row.*")
        )


def _format_version(version: Version) -> str:
    return f"{version:012d}" if isinstance(version, int) else version
