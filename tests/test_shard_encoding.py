"""Tests for per-row encoding and formatting when writing shard files."""

import re

from pyspark.sql import functions as F

from shelfcast.functions.numbers import six_digit_text
from shelfcast.sinks import shard_files
from tests.compare import collect_sorted_tuples
from tests.rows import make_dataframe, make_feed_record, make_shop_settings, shop


def test_csv_encoding_inlines_struct_to_avoid_copy(
    spark, tmp_path, monkeypatch, capsys
):
    write_named_files = shard_files.write_named_files

    def explain_and_write(df, *args, **kwargs):
        df.explain("formatted")
        return write_named_files(df, *args, **kwargs)

    monkeypatch.setattr(shard_files, "write_named_files", explain_and_write)
    settings = make_shop_settings(
        spark, shop(output_format="csv.gz", remote_filename="products.csv.gz")
    )
    manifest = shard_files.write_shard_files(
        make_dataframe(spark, "feed_records", [make_feed_record(1)]),
        settings,
        str(tmp_path),
    )
    assert collect_sorted_tuples(manifest, "records") == [(1,)]
    plan = capsys.readouterr().out
    assert re.search(r"to_csv\(.*?, struct\(is_eligible_search", plan, re.DOTALL)
    assert not re.search(r", cells#\d+, Some\(", plan)


def test_six_digit_text_matches_python_general_format(spark):
    significands = (1, 5, 10, 12, 105, 1200, 99999, 100001, 123456, 999999, 1234565)
    values = [
        (float(f"{significand}e{exponent}"),)
        for significand in significands
        for exponent in range(-9, 7)
    ]
    formatted = spark.createDataFrame(values, "value double").select(
        "value", six_digit_text(F.col("value"))
    )
    assert dict(formatted.collect()) == {value: f"{value:g}" for (value,) in values}
