"""Skew-aware joins and ranking, for data where one shop, item or code may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage.tables import materialize_to_storage

ROWS_PER_SALT = 50_000
# Caps the broadcast list of hot keys. Any key left out holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000
# Maximum size of a broadcast Bloom filter, in 64-bit words. The false positive rate is 6% at a million keys.
SIEVE_WORDS = 1 << 18
# Up to this rank, Spark's window group limit keeps only each group's top rows in every task before the shuffle.
_PRUNED_RANKS = 1000


def is_broadcastable(rows: DataFrame) -> bool:
    """True if Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame, spread: str) -> DataFrame:
    """Repartition an input of a few small files before costly per-row work. The scan already splits large inputs."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        _estimated_bytes(rows) > _get_sql_conf(rows).filesMaxPartitionBytes()
        or len(rows.inputFiles()) >= cores
    ):
        return rows
    return rows.repartition(cores, spread)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``lookup``, which has one row per key.

    A small lookup is broadcast. One estimated to be too large is materialized and checked again, because
    aggregates are often far smaller than estimated. If it is still too large, a salted shuffle join
    distributes the rows of hot keys across tasks by the ``spread`` column.
    ``how`` must be inner, left, left_semi or left_anti, so that each input row is either kept or dropped.
    If the lookup already has a row count per key, pass that column as ``size`` to avoid an extra scan of ``rows``.

    Adaptive query execution is no substitute: it doesn't split the hot keys of a join with an aggregate.
    """
    if spread not in rows.columns:
        raise ValueError(f"the rows have no column {spread} to be spread by")
    if not is_broadcastable(lookup):
        lookup = materialize_to_storage(lookup, "lookup")
        if not is_broadcastable(lookup):
            return salted_join(rows, lookup, keys, spread, how, size=size)
    return rows.join(F.broadcast(lookup), list(keys), how)


def of_shops(items: DataFrame, shops: DataFrame) -> DataFrame:
    """Filter ``items`` to the given ``shops``, which must have distinct ``shop_id`` values."""
    return join_lookup(items, shops, ["shop_id"], spread="item_id", how="left_semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
    size: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key according to its row count, replicating only its lookup row."""
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    count_source = lookup.filter(F.col(size) > rows_per_salt) if size else rows
    hot_keys = materialize_to_storage(
        _find_hot_keys(count_source, keys, rows_per_salt, size), "hot-keys"
    )
    salted_rows = _with_salt_count(rows, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.hash(spread), "_salts")
    )
    replicated_lookup = _with_salt_count(lookup, hot_keys, keys).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def key_sieve(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter that sets one bit per lookup key. Its size is bounded, so it can always be broadcast."""
    word, bit = _bloom_filter_position(keys)
    return lookup.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame, bloom: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of a ``key_sieve`` Bloom filter, without a shuffle."""
    word, bit = _bloom_filter_position(keys)
    joined = rows.join(F.broadcast(bloom), word == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.filter(might_match).drop(*bloom.columns), joined.filter(
        ~might_match
    ).drop(*bloom.columns)


def repartition_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    spread: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Repartition by key for a partitioned write, salting hot keys across multiple tasks."""
    salted = _with_salt_count(rows, _find_hot_keys(rows, keys, rows_per_salt), keys)
    return salted.repartition(*keys, F.pmod(F.hash(spread), "_salts")).drop("_salts")


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``. Partial aggregation runs before the shuffle."""
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(values, order).alias("first"))
        .select(*keys, "first.*")
    )


def with_position(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``position``, a one-based row number per key, sorted by ``order``, which must be unique within the key.

    A plain window sorts all of a key's rows in one task, which only suits small inputs. Large inputs are evenly
    range-partitioned, numbered within each partition, and offset by the key's row count in preceding partitions.
    """
    if is_broadcastable(rows):
        return rows.withColumn(
            "position",
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(order))
            .cast("bigint"),
        )
    partitioned = rows.repartitionByRange(*keys, order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give both passes below the same partition assignment.
    partitioned = materialize_to_storage(partitioned, "ranges")
    range_keys = [*keys, "_range"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, preceding_count.alias("_offset"))
    )
    position = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(order)
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn("position", position)
        .drop("_range", "_offset")
    )


def first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their one-based ``position``."""
    if count < _PRUNED_RANKS:
        ranked = rows.withColumn(
            "position", F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        )
    else:
        ranked = with_position(rows, keys, order)
    return ranked.filter(F.col("position") <= count)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int, size: str | None = None
) -> DataFrame:
    # Hashing gives fixed-width keys and also handles nulls. A collision only causes unnecessary salting.
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(
            F.ceil(F.sum(size or F.lit(1)) / rows_per_salt).cast("int").alias("_salts")
        )
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def _with_salt_count(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = rows.withColumn("_key_hash", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.drop("_key_hash").fillna(1, ["_salts"])


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*keys), F.lit(64))
    )
    return F.pmod(F.xxhash64(*keys), F.lit(SIEVE_WORDS)), bit


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
