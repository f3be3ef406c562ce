"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import html
import io
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.queries import sql
from shelfcast.schemas import TABLES


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=repr,
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def expected(query_name: str, data_dir: str) -> list[dict]:
    """Run the named query's reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect(config={"autoinstall_known_extensions": False}) as connection:
        connection.create_function(
            "decode_entities", html.unescape, ["VARCHAR"], "VARCHAR"
        )
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql.build_statement(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame | list[dict], expected_rows: list[dict]) -> None:
    actual_counts = Counter(
        map(
            _normalize_value,
            actual if isinstance(actual, list) else collect_dicts(actual),
        )
    )
    expected_counts = Counter(map(_normalize_value, expected_rows))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value


def run_concurrently(jobs: dict[str, Callable[[], object]]) -> dict[str, Future]:
    """Return a completed future for each job. Small Spark jobs mostly wait, so they run in a thread pool."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)
