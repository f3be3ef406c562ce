"""Directory operations for any Spark-writable file system, and scratch space on shared storage."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staging_run: ContextVar[str] = ContextVar("staging_run", default="")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
    return sorted(name for name in _list_entries(spark, folder) if not _is_hidden(name))


def has_empty_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path is or contains a non-hidden zero-byte file, which Spark would silently skip."""
    visible_statuses = (
        status
        for name, status in _list_entries(spark, path).items()
        if not _is_hidden(name)
    )
    return any(status.isFile() and not status.getLen() for status in visible_statuses)


def next_number(spark: SparkSession, folder: str) -> str:
    """Return the next zero-padded sequence number, which sorts after the directory's numbered entries."""
    return f"{max((int(name) for name in list_children(spark, folder) if name.isdecimal()), default=0) + 1:06d}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    file_system, destination = _get_filesystem_and_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(_get_filesystem_and_path(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging directory in ``parent``, and delete it with any remaining contents on exit."""
    folder = f"{parent}/_partial-{_staging_run.get()}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staging_for(run: str) -> Iterator[None]:
    """Tag staging directories created in this context with ``run``, so they can be found if the run is killed."""
    token = _staging_run.set(run)
    try:
        yield
    finally:
        _staging_run.reset(token)


def clear_staging(spark: SparkSession, parent: str, run: str) -> None:
    """Delete only the staging directories left in ``parent`` by killed attempts of the given run."""
    for name in _list_entries(spark, parent):
        if re.fullmatch(rf"_partial-{re.escape(run)}\.[0-9a-f]{{32}}", name):
            file_system, hadoop_path = _get_filesystem_and_path(
                spark, f"{parent}/{name}"
            )
            file_system.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory shared by all executors. It is deleted when its ``scratch_scope`` or the application ends."""
    scope = _scope.get()
    folder = f"{scope or _shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they don't accumulate in a long-running stream."""
    folder = scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _single_machine_folder()


@cache
def _single_machine_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def _list_entries(spark: SparkSession, folder: str) -> dict:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return {status.getPath().getName(): status for status in statuses}


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
