"""Helpers for combining named conditions. A null condition is treated as not matching."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first matching rule. Later rules aren't evaluated for that row."""
    names = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*names, F.lit(otherwise))


def look_up(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a small static mapping, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters read the value instead of recomputing it.

    Spark pushes a filter below the projections it depends on by inlining their expressions. For parsing
    or a long chain of rules, this multiplies both execution and planning time. Spark can't push the
    filter below a generator, so the value is wrapped in a single-element array and exploded.
    """
    return F.explode_outer(F.array(value))
