"""DataFrame helpers that let operators pass through arbitrary input columns without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of ids to broadcast (8 MB). Larger sets use a shuffle join.
BROADCAST_IDS = 1_000_000


def wrap_rows(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add temporary columns, which then can't collide with them."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unwrap_rows(rows: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and include the ``added`` columns, overwriting any with the same name."""
    row = F.col("row")
    for name, value in added.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against materialized ``doc_id`` values, broadcasting small sets to avoid shuffling texts."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return unwrap_rows(wrap_rows(docs, doc_id=F.col("doc_id")).join(ids, "doc_id", how))
