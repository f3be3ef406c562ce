"""Rebuild paginated fetches from archived shop service responses.

A fetch with a missing page looks like a smaller catalog, and publishing it would delist the missing items.
Variants are therefore only returned for fetches with an unbroken cursor chain from the first page to the last.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfcast.functions.json_text import parse_json_object
from shelfcast.functions.lists import entry_count
from shelfcast.functions.rules import with_pushdown_barrier
from shelfcast.operators.chains import START, follow_chains
from shelfcast.operators.skew import first_per_key
from shelfcast.schemas import BOOLEAN, TEXT, VARIANT, to_camel_case_schema, struct
from shelfcast.session import run_concurrently
from shelfcast.storage.tables import materialize_to_storage, write_once

FETCH_KEY = ["shop_id", "fetch_id"]
_EMPTY_ERROR_VALUES = ("", "[]", "{}")


@dataclass(frozen=True)
class RebuiltFetches:
    """The ``variants`` of complete fetches (with ``position``, ``page_no`` and ``call_id``) and the ``broken`` fetches."""

    variants: DataFrame
    broken: DataFrame


def rebuild_fetches(calls: DataFrame, folder: str) -> RebuiltFetches:
    """Write the variants of complete fetches and the list of broken fetches to separate tables."""
    spark = calls.sparkSession
    pages = materialize_to_storage(order_pages(calls), "pages")
    variants, broken_fetches = run_concurrently(
        spark,
        lambda: write_once(
            spark, f"{folder}/variants", lambda: _variants(calls, pages)
        ),
        lambda: write_once(
            spark,
            f"{folder}/broken_fetches",
            lambda: _find_broken_fetches(calls, pages),
        ),
    )
    return RebuiltFetches(variants, broken_fetches)


def order_pages(calls: DataFrame) -> DataFrame:
    """Return the calls that make up complete fetches, with their ``page_no`` and ``nodes_before`` offset.

    Only cursors and counts are shuffled. Valid responses are deduplicated by cursor, keeping the earliest call.
    """
    page = F.col("answer.data.productVariants")
    has_no_errors = F.coalesce("answer.errors", F.lit("")).isin(*_EMPTY_ERROR_VALUES)
    links = (
        calls.withColumn(
            "answer",
            with_pushdown_barrier(
                parse_json_object("body", _response_schema(struct(id=TEXT)))
            ),
        )
        .filter(page["pageInfo"].isNotNull() & has_no_errors)
        .select(
            *FETCH_KEY,
            _node(F.col("request_cursor")).alias("node"),
            F.when(
                page["pageInfo"]["hasNextPage"], _node(page["pageInfo"]["endCursor"])
            ).alias("next_node"),
            F.col("call_id").alias("link_id"),
            entry_count(page["nodes"]).alias("weight"),
        )
    )
    links = materialize_to_storage(
        first_per_key(links, [*FETCH_KEY, "node"], "link_id"), "links"
    )
    chains = follow_chains(links, FETCH_KEY)
    return chains.selectExpr(
        *FETCH_KEY, "link_id AS call_id", "step AS page_no", "offset AS nodes_before"
    )


def _variants(calls: DataFrame, pages: DataFrame) -> DataFrame:
    nodes = F.from_json("body", _response_schema(to_camel_case_schema(VARIANT)))[
        "data"
    ]["productVariants"]["nodes"]
    return (
        calls.join(pages, [*FETCH_KEY, "call_id"])
        .select(
            *pages.columns,
            F.posexplode(F.array_compact(nodes).cast(ArrayType(VARIANT))).alias(
                "index", "node"
            ),
        )
        .selectExpr(
            *FETCH_KEY,
            "nodes_before + index + 1 AS position",
            "page_no",
            "call_id",
            "node.*",
        )
    )


def _find_broken_fetches(calls: DataFrame, pages: DataFrame) -> DataFrame:
    fetches = calls.groupBy(*FETCH_KEY).agg(F.count("*").alias("calls"))
    return fetches.join(pages.filter("page_no = 1"), FETCH_KEY, "left_anti")


def _response_schema(node_schema: StructType) -> StructType:
    page_schema = struct(
        pageInfo=struct(hasNextPage=BOOLEAN, endCursor=TEXT),
        nodes=ArrayType(node_schema),
    )
    return struct(data=struct(productVariants=page_schema), errors=TEXT)


def _node(cursor: Column) -> Column:
    """Convert a cursor to a chain node id. The prefix distinguishes an empty cursor from the null start cursor."""
    return F.coalesce(F.concat(F.lit(">"), cursor), F.lit(START))
