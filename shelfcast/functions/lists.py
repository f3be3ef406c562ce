"""Expressions for small array columns. Null arrays are treated as empty, and null elements are ignored."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import ColumnOrName


def entry_count(entries: ColumnOrName) -> Column:
    """Count the non-null elements; 0 for a null array."""
    return F.coalesce(F.array_size(F.array_compact(entries)), F.lit(0))


def first_where(entries: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null."""
    return F.get(F.filter(entries, predicate), 0)


def clean_strings(
    entries: ColumnOrName, clean_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``clean_fn`` to each element and drop empty results, preserving order. Never returns null."""
    return F.coalesce(
        F.filter(F.transform(entries, clean_fn), lambda text: text != ""), F.array()
    )


def deduplicate_by_key(entries: Column, key: str) -> Column:
    """Deduplicate structs by their ``key`` field, keeping the last occurrence at the position of the first."""
    keys = F.array_distinct(entries[key])
    deduplicated = F.transform(
        keys,
        lambda key_value: first_where(
            F.reverse(entries), lambda entry: entry[key] == key_value
        ),
    )
    return F.when(F.array_size(keys) == F.array_size(entries), entries).otherwise(
        deduplicated
    )
