"""Tests for feed file contents, naming and delivery, verified by reading the files without Spark."""

import csv
import gzip
import hashlib
import io
import json
from collections import Counter
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfcast.operators.sharding import check_shard_sizes
from shelfcast.queries.feeds import deliver_feed_files
from shelfcast.sinks.delivery import deliver
from shelfcast.sinks.formats import read_feeds, write_feed_folder
from shelfcast.sinks.named_files import write_named_files
from shelfcast.sinks.shard_files import write_shard_files
from shelfcast.spec import FEED_FIELDS, OUTPUT_FORMATS
from tests.compare import collect_dicts, expected, collect_sorted_tuples
from tests.rows import make_dataframe, make_feed_record, make_shop_settings, shop

EDGE_CASE_RECORD = make_feed_record(
    1,
    is_eligible_search="#true",
    title=' a "b", c\td\r\ne\\ ',
    brand="null",
    color="",
    age_restriction=18,
    target_countries=["DE", None, "FR"],
    variant_dict=[
        {"name": "颜色", "value": "x"},
        {"name": "Size", "value": '12"'},
        {"name": "颜色", "value": "红"},
    ],
)
OPTIONS = {"Size": '12"', "颜色": "红"}
EXPECTED_CELLS = dict.fromkeys(FEED_FIELDS, "") | {
    name: value for name, value in EDGE_CASE_RECORD.items() if name in FEED_FIELDS
}
EXPECTED_CELLS |= {
    "age_restriction": "18",
    "target_countries": "DE,FR",
    "variant_dict": json.dumps(OPTIONS, ensure_ascii=False),
}


def compute_expected_shard(item_id: str, shard_count: int) -> int:
    return hashlib.sha1(item_id.encode()).digest()[0] % shard_count


def read_feed_rows(path: Path) -> list[dict]:
    if path.suffix == ".parquet":
        table = pq.ParquetFile(path).read()
        assert table.schema == pa.schema([(name, pa.string()) for name in FEED_FIELDS])
        return table.to_pylist()
    with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
        if path.name.endswith(".jsonl.gz"):
            return [json.loads(line) for line in file]
        reader = csv.DictReader(
            file, delimiter="\t" if path.name.endswith(".tsv.gz") else ","
        )
        assert reader.fieldnames == list(FEED_FIELDS)
        return list(reader)


def make_settings_per_format(spark, shard_count: int):
    shops = [
        shop(
            shop_id,
            output_format=output_format,
            remote_filename=f"feed.{output_format}",
            shard_count=shard_count,
        )
        for shop_id, output_format in enumerate(OUTPUT_FORMATS)
    ]
    return make_shop_settings(spark, *shops)


@pytest.mark.parametrize("output_format", OUTPUT_FORMATS)
def test_folder_and_shard_writers_serialize_rows_in_expected_format(
    spark, tmp_path, output_format
):
    feed_df = make_dataframe(spark, "feed_records", [EDGE_CASE_RECORD])
    write_feed_folder(feed_df, str(tmp_path / "folder"), output_format)
    settings = make_shop_settings(
        spark,
        shop(output_format=output_format, remote_filename=f"feed.{output_format}"),
    )
    write_shard_files(feed_df, settings, str(tmp_path / "shards"))
    files = list(tmp_path.glob(f"*/shop_id=1/*.{output_format}"))
    assert len(files) == 2
    for file in files:
        if output_format == "jsonl.gz":
            typed_fields = {
                name: value
                for name, value in EDGE_CASE_RECORD.items()
                if name in FEED_FIELDS
            }
            assert read_feed_rows(file) == [
                typed_fields
                | {"variant_dict": OPTIONS, "target_countries": ["DE", "FR"]}
            ]
        elif output_format == "parquet":
            assert read_feed_rows(file) == [EXPECTED_CELLS]
            assert (
                pq.ParquetFile(file).metadata.row_group(0).column(0).compression
                == "ZSTD"
            )
        else:
            expected_csv = io.StringIO()
            separator = "\t" if output_format == "tsv.gz" else ","
            csv.writer(
                expected_csv, delimiter=separator, lineterminator="\n"
            ).writerows([EXPECTED_CELLS, EXPECTED_CELLS.values()])
            assert (
                gzip.decompress(file.read_bytes()).decode() == expected_csv.getvalue()
            )


def test_writes_one_file_per_shard_including_empty_shards(spark, tmp_path):
    feed_df = make_dataframe(
        spark,
        "feed_records",
        [make_feed_record(shop_id, shop_id, item_id="7") for shop_id in range(4)],
    )
    write_shard_files(
        feed_df, make_settings_per_format(spark, shard_count=3), str(tmp_path)
    )
    row_counts = {
        str(file.relative_to(tmp_path)): len(read_feed_rows(file))
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert row_counts == {
        f"shop_id={shop_id}/feed-000{shard}.{output_format}": int(
            shard == compute_expected_shard("7", 3)
        )
        for shop_id, output_format in enumerate(OUTPUT_FORMATS)
        for shard in range(3)
    }


@pytest.mark.parametrize("rows_per_part", [1000, 30])
def test_output_bytes_are_deterministic_for_single_and_multipart_writes(
    spark, tmp_path, configure, rows_per_part
):
    rows = [
        make_feed_record(item, shop_id) for shop_id in range(4) for item in range(300)
    ]
    settings = make_settings_per_format(spark, shard_count=2)
    first_manifest = collect_dicts(
        write_shard_files(
            make_dataframe(spark, "feed_records", rows),
            settings,
            str(tmp_path / "a"),
            rows_per_part,
        )
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    reordered_df = make_dataframe(spark, "feed_records", rows[::-1]).repartition(3)
    second_manifest = collect_dicts(
        write_shard_files(reordered_df, settings, str(tmp_path / "b"), rows_per_part)
    )
    assert sorted(first_manifest, key=repr) == sorted(second_manifest, key=repr)
    assert sorted(path.name for path in (tmp_path / "a").iterdir()) == [
        f"shop_id={shop_id}" for shop_id in range(4)
    ]
    for file in first_manifest:
        path, shard = tmp_path / "a" / file["path"], int(file["file_name"][5:9])
        assert sorted(int(row["item_id"]) for row in read_feed_rows(path)) == [
            n for n in range(300) if compute_expected_shard(str(n), 2) == shard
        ]
        assert hashlib.sha256(path.read_bytes()).hexdigest() == file["file_sha256"]
    assert read_feeds(spark, str(tmp_path / "a")).count() == len(rows)


def test_task_retry_after_partial_write_is_idempotent(spark, tmp_path):
    def fail_once(path: str, sha256: str) -> str:
        if path.endswith("7") and TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")
        return path

    df = spark.range(100).selectExpr(
        "concat('shop_id=1/', id % 10) AS path", "id", "concat(id, ' ') AS text"
    )
    assert write_named_files(df, str(tmp_path), ["id"], naming=fail_once).count() == 10
    contents = {
        file.name: file.read_text().split()
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert contents == {
        str(digit): [str(number) for number in range(digit, 100, 10)]
        for digit in range(10)
    }


def test_byte_count_mismatch_preserves_all_existing_files_for_shop(spark, tmp_path):
    settings = make_shop_settings(spark, shop(1, shard_count=2), shop(2))
    feed_df = make_dataframe(
        spark, "feed_records", [make_feed_record(1, 1), make_feed_record(2, 2)]
    )
    manifest_df = write_shard_files(feed_df, settings, str(tmp_path / "local"))
    existing_paths = [
        tmp_path / "drop" / file["path"] for file in collect_dicts(manifest_df)
    ]
    for path in existing_paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("yesterday")
    off_by_one_df = manifest_df.withColumn(
        "bytes", F.expr("bytes + int(file_name = 'products-0001.jsonl.gz')")
    )
    errors = dict(
        collect_sorted_tuples(
            deliver(off_by_one_df, str(tmp_path / "local"), str(tmp_path / "drop"))
        )
    )
    assert "bytes arrived instead of" in errors[1]
    assert errors[2] is None
    assert {
        path.parent.name for path in existing_paths if path.read_bytes() != b"yesterday"
    } == {"shop_id=2"}
    assert sorted(
        path for path in (tmp_path / "drop").rglob("*") if path.is_file()
    ) == sorted(existing_paths)


def test_manifest_matches_delivered_files(spark, data_dir, tmp_path):
    manifest = collect_dicts(
        deliver_feed_files(spark, data_dir, str(tmp_path)).orderBy(
            "shop_id", "file_name"
        )
    )
    shard_counts = {
        row["shop_id"]: row["shard_count"]
        for row in expected("running_shops", data_dir)
    }
    valid_keys = {
        (row["shop_id"], row["item_id"])
        for row in expected("stream_feed_validation", data_dir)
    }
    expected_counts = Counter(
        (row["shop_id"], row["file_name"])
        for row in expected("shard_routing", data_dir)
        if row["shop_id"] in shard_counts
        and (row["shop_id"], row["item_id"]) in valid_keys
    )
    assert {
        (file["shop_id"], file["file_name"]): file["records"]
        for file in manifest
        if file["records"]
    } == expected_counts
    delivered_paths = {
        (path.parent.name, unquote(path.name)): path
        for path in tmp_path.glob("drop/*/*")
    }
    assert len(delivered_paths) == len(manifest)
    for file in manifest:
        content = delivered_paths[
            f"shop_id={file['shop_id']}", file["file_name"]
        ].read_bytes()
        digests = [
            other["file_sha256"]
            for other in manifest
            if other["shop_id"] == file["shop_id"]
        ]
        assert (file["bytes"], file["file_sha256"]) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert (
            file["content_sha256"]
            == hashlib.sha256("".join(digests).encode()).hexdigest()
        )
        assert len(digests) == shard_counts[file["shop_id"]]


@pytest.mark.parametrize("limit", [400, 90, 3])
def test_required_shard_count_matches_brute_force(spark, limit):
    items = [str(item) for item in range(400)]
    records_df = make_dataframe(
        spark, "feed_records", [make_feed_record(int(item)) for item in items]
    )
    valid_shard_counts = [
        count
        for count in range(1, 65)
        if max(Counter(compute_expected_shard(item, count) for item in items).values())
        <= limit
    ]
    shard_sizes = Counter(compute_expected_shard(item, 2) for item in items)
    result_df = check_shard_sizes(
        records_df, make_shop_settings(spark, shop(shard_count=2)), limit
    )
    assert collect_sorted_tuples(result_df, "shard", "over_limit", "needed_shards") == [
        (shard, shard_sizes[shard] > limit, min(valid_shard_counts, default=None))
        for shard in range(2)
    ]
