"""Deliver shard files to the receiver's drop folder.

Each file is staged under a temporary name and its size is verified. A shop's files replace the previous
ones only if all of them were staged successfully. A failure in one shop doesn't block the others.

The drop folder contains only each shop's live snapshot. Previous files whose names aren't in the new snapshot
are archived to ``<drop folder>.retired/<source run>/``, as are files added by a delivery that is rolled back.
The archive is never purged.
"""

import posixpath
import shutil
import time
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import BIGINT, TEXT, struct
from shelfcast.storage import folders
from shelfcast.storage.tables import create_empty_dataframe, materialize_to_storage
from shelfcast.storage.task_io import open_filesystem, commit_staged_file, stage_file

RETRY_DELAYS = (0.5, 2.0)
ARCHIVE_SUFFIX = ".retired"

_FILE_SCHEMA = struct(shop_id=BIGINT, path=TEXT, bytes=BIGINT)
_PREVIOUS_FILE_SCHEMA = struct(shop_id=BIGINT, path=TEXT, folder=TEXT)


class _DeliveryPaths(NamedTuple):
    """The source run folder, the target drop folder, and the name of the target's staging subfolder."""

    source: str
    target: str
    staging: str


def deliver(
    manifest: DataFrame,
    source_folder: str,
    drop_folder: str,
    previous_files: DataFrame | None = None,
) -> DataFrame:
    """Deliver the manifest's files and return one row per shop, with an ``error`` that is null on success.

    ``previous_files`` lists the last delivered files, as returned by ``LiveFeeds.files``. It is used to roll back
    a shop if any of its new files fails to commit.
    """
    spark = manifest.sparkSession
    source = folders.qualify_path(spark, source_folder)
    target = folders.qualify_path(spark, drop_folder)
    previous_files = (
        create_empty_dataframe(spark, _PREVIOUS_FILE_SCHEMA)
        if previous_files is None
        else previous_files
    )
    previous_by_shop = previous_files.groupBy("shop_id").agg(
        F.collect_list(F.struct("path", "folder")).alias("earlier")
    )
    with folders.staging_folder(spark, drop_folder) as staging:
        route = _DeliveryPaths(source, target, posixpath.basename(staging))
        files = manifest.select(*_FILE_SCHEMA.names, "error").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        staged_files = files.mapInArrow(
            partial(_copy_files, route=route),
            struct(_FILE_SCHEMA, staged=TEXT, error=TEXT),
        )
        staged_by_shop = staged_files.groupBy("shop_id").agg(
            F.sort_array(F.collect_list(F.struct("path", "staged", "bytes"))).alias(
                "files"
            ),
            F.min("error").alias("error"),
        )
        pending_commits = staged_by_shop.join(previous_by_shop, "shop_id", "left")
        results = pending_commits.mapInArrow(
            partial(_commit_shops, route=route), struct(shop_id=BIGINT, error=TEXT)
        )
        return materialize_to_storage(results, "deliveries")


def _copy_files(
    batches: Iterator[pa.RecordBatch], route: _DeliveryPaths
) -> Iterator[pa.RecordBatch]:
    source_fs = open_filesystem(route.source)
    target_fs = open_filesystem(route.target)
    for batch in batches:
        results = [
            _copy_with_retries(source_fs, target_fs, route.staging, file)
            for file in batch.to_pylist()
        ]
        staged_paths, errors = (
            pa.array(column, pa.string()) for column in zip(*results, strict=True)
        )
        yield batch.select(_FILE_SCHEMA.names).append_column(
            "staged", staged_paths
        ).append_column("error", errors)


def _copy_with_retries(
    source_fs: fs.FileSystem, target_fs: fs.FileSystem, staging: str, file: dict
) -> tuple[str | None, str | None]:
    if file["error"]:
        return None, file["error"]
    for delay in (0, *RETRY_DELAYS):
        time.sleep(delay)
        try:
            staged_path = _stage_copy(source_fs, file["path"], target_fs, staging)
            _verify_size(target_fs, staged_path, file["bytes"])
            return staged_path, None
        except OSError as exc:
            error = f"{file['path']}: {exc}"
    return None, error


def _stage_copy(
    source_fs: fs.FileSystem, path: str, target_fs: fs.FileSystem, staging: str
) -> str:
    with source_fs.open_input_stream(path, compression=None) as stream:
        return stage_file(target_fs, staging, partial(shutil.copyfileobj, stream)).path


def _commit_shops(
    batches: Iterator[pa.RecordBatch], route: _DeliveryPaths
) -> Iterator[pa.RecordBatch]:
    target_fs = open_filesystem(route.target)
    for batch in batches:
        errors = [
            shop["error"] or _commit_or_roll_back(shop, target_fs, route)
            for shop in batch.to_pylist()
        ]
        yield pa.record_batch(
            {"shop_id": batch["shop_id"], "error": pa.array(errors, pa.string())}
        )


def _commit_or_roll_back(
    shop: dict, target_fs: fs.FileSystem, route: _DeliveryPaths
) -> str | None:
    previous_files = {file["path"]: file for file in shop["earlier"] or []}
    modified_paths = []
    try:
        for file in shop["files"]:
            # A previous task attempt may have already committed the file.
            if target_fs.get_file_info(file["staged"]).is_file:
                commit_staged_file(target_fs, file["staged"], file["path"])
            modified_paths.append(file["path"])
            _verify_size(target_fs, file["path"], file["bytes"])
        for path in sorted(previous_files.keys() - modified_paths):
            if target_fs.get_file_info(path).is_file:
                _archive(route.target, path, previous_files[path]["folder"])
            modified_paths.append(path)
        return None
    except OSError as exc:
        return f"{exc}{_roll_back(modified_paths, previous_files, target_fs, route)}"


def _roll_back(
    modified_paths: list[str],
    previous_files: dict[str, dict],
    target_fs: fs.FileSystem,
    route: _DeliveryPaths,
) -> str:
    """Roll back a shop's delivery: restore its previous files and archive new files that have no previous version."""
    try:
        for path in modified_paths:
            if path in previous_files:
                commit_staged_file(
                    target_fs,
                    _stage_copy(
                        open_filesystem(previous_files[path]["folder"]),
                        path,
                        target_fs,
                        route.staging,
                    ),
                    path,
                )
            else:
                _archive(route.target, path, route.source)
        return ""
    except OSError as exc:
        return f"; the earlier files could not be restored: {exc}"


def _archive(target: str, path: str, run_folder: str) -> None:
    parent, name = posixpath.split(target)
    archive_path = f"{name}{ARCHIVE_SUFFIX}/{posixpath.basename(run_folder)}/{path}"
    commit_staged_file(open_filesystem(parent), f"{name}/{path}", archive_path)


def _verify_size(filesystem: fs.FileSystem, path: str, expected_size: int) -> None:
    if (actual_size := filesystem.get_file_info(path).size) != expected_size:
        raise OSError(f"{actual_size} bytes arrived instead of {expected_size}")
