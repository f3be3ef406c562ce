"""Factories for valid input rows. Each test overrides only the fields it exercises."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.operators.settings import resolve_settings
from shelfcast.schemas import TABLES

RUN_AT = datetime(2026, 3, 9, 7, 20, tzinfo=UTC)


def days_ago(days: float) -> datetime:
    return RUN_AT - timedelta(days=days)


def shop(shop_id: int = 1, **overrides) -> dict:
    return {
        "shop_id": shop_id,
        "shop_domain": f"harbor{shop_id}.shops.example",
        "currency_code": "EUR",
        "seller_name": "Harbor Goods",
        "seller_url": "https://harbor.example",
        "return_policy": "https://harbor.example/returns",
    } | overrides


def media(url: str | None) -> dict:
    return {"preview": {"image": {"url": url}}}


def variant(
    fetch_seq: int,
    shop_id: int = 1,
    number: int | None = None,
    product: dict | None = None,
    **values,
) -> dict:
    default_product = {
        "id": "gid://shop/Product/70",
        "title": "Oak Stool",
        "description_html": "<p>Three legs.</p>",
        "vendor": "Woodwork",
        "status": "ACTIVE",
        "online_store_url": "https://harbor.example/p/stool",
        "featured_media": media("https://img.example/stool.jpg"),
    }
    return {
        "fetch_seq": fetch_seq,
        "shop_id": shop_id,
        "id": f"gid://shop/ProductVariant/{fetch_seq if number is None else number}",
        "price": "40",
        "available_for_sale": True,
        "product": default_product | (product or {}),
    } | values


def make_feed_record(record_id: int, shop_id: int = 1, **overrides) -> dict:
    return {
        "record_id": record_id,
        "shop_id": shop_id,
        "is_eligible_search": "true",
        "is_eligible_checkout": "false",
        "item_id": str(record_id),
        "title": "Oak Stool",
        "description": "Three legs.",
        "url": "https://harbor.example/p/stool",
        "brand": "Woodwork",
        "image_url": "https://img.example/stool.jpg",
        "price": "40.00 EUR",
        "availability": "in_stock",
        "seller_name": "Harbor Goods",
        "seller_url": "https://harbor.example",
        "return_policy": "https://harbor.example/returns",
        "target_countries": ["DE"],
        "store_country": "DE",
    } | overrides


def make_saved_state(
    item_id, saved_at: datetime, shop_id: int = 1, version: int | None = 2, **overrides
) -> dict:
    defaults = {
        "availability": "in_stock",
        "price": "40.00 EUR",
        "sale_price": "",
        "title": "Oak Stool",
        "group_id": "70",
    }
    fingerprint = "\x1f".join((defaults | overrides).values())
    return {
        "shop_id": shop_id,
        "saved_at": saved_at,
        "item_id": str(item_id),
        "version": version,
        "fingerprint": fingerprint,
    }


def reading(
    update_id: int,
    item_id,
    observed_at: datetime,
    for_sale: bool | None,
    shop_id: int = 1,
    **values,
) -> dict:
    return {
        "update_id": update_id,
        "shop_id": shop_id,
        "variant_id": f"gid://shop/ProductVariant/{item_id}",
        "product_id": "gid://shop/Product/70",
        "observed_at": observed_at,
        "received_at": observed_at,
        "available_for_sale": for_sale,
    } | values


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def make_shop_settings(spark: SparkSession, *shops: dict) -> DataFrame:
    return resolve_settings(make_dataframe(spark, "shop_configs", list(shops)))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
