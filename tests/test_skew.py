"""Tests that skew-aware joins and ranking return exact results and spread hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.skew import (
    join_lookup,
    repartition_by_key,
    first_n_per_key,
    salted_join,
    with_position,
)
from tests.compare import (
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_tuples,
)

ROW_COUNT = 6000


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(0, 600, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    salted = salted_join(rows, lookup, ["key"], "id", how, rows_per_salt=20)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        rows.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_spreads_hot_and_null_keys(rows, lookup):
    assert get_max_partition_fraction(rows.join(lookup, "key", "left")) > 0.33
    assert (
        get_max_partition_fraction(
            salted_join(rows, lookup, ["key"], "id", "left", rows_per_salt=20)
        )
        < 0.2
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_uses_precomputed_key_counts_without_scanning_input(rows):
    key_counts = rows.groupBy("key").count()
    salted = salted_join(
        rows, key_counts, ["key"], "id", rows_per_salt=20, size="count"
    )
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        rows.join(key_counts, "key")
    )
    assert get_max_partition_fraction(salted) < 0.25
    salted_join(
        rows.filter("raise_error(string(id)) IS NULL"),
        key_counts,
        ["key"],
        "id",
        size="count",
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_repartition_by_key_splits_only_hot_keys(rows):
    repartitioned = repartition_by_key(rows, ["key"], "id", rows_per_salt=20)
    partitions_per_key = (
        repartitioned.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task").alias("tasks"))
    )
    assert collect_sorted_tuples(repartitioned) == collect_sorted_tuples(rows)
    assert collect_sorted_tuples(partitions_per_key.filter("tasks > 1"), "key") == [
        (0,),
        (None,),
    ]
    assert get_max_partition_fraction(repartitioned) < 0.2


def test_lookup_is_broadcast_only_within_threshold(rows, lookup, configure):
    assert "_salt" not in get_physical_plan(join_lookup(rows, lookup, ["key"], "id"))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "_salt" in get_physical_plan(join_lookup(rows, lookup, ["key"], "id"))


@pytest.mark.usefixtures("nothing_is_small")
def test_range_partitioned_ranking_matches_row_number(rows):
    keyed = rows.fillna(1).withColumn("order", F.xxhash64("id"))
    ranked = keyed.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy("order"))
    )
    assert collect_sorted_tuples(
        with_position(keyed, ["key"], "order"), "id", "position"
    ) == collect_sorted_tuples(ranked, "id", "position")
    for limit in (3, 1500):
        assert collect_sorted_tuples(
            first_n_per_key(keyed, ["key"], "order", limit), "id"
        ) == collect_sorted_tuples(ranked.filter(f"position <= {limit}"), "id")


def test_first_n_per_key_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(first_n_per_key(rows, ["key"], "id", 200))
    assert "WindowGroupLimit" in plan
    assert "200, Partial" in plan
