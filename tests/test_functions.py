"""Tests for column expressions against known values and Python reference implementations."""

import json
import random
import sys
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.clock import utc_date, utc_hour
from shelfcast.functions.identifiers import id_number, is_gtin
from shelfcast.functions.json_text import is_json_object, json_string, parse_json_object
from shelfcast.functions.markup import plain_text
from shelfcast.functions.masking import masked_domain
from shelfcast.functions.numbers import format_money, parse_amount, six_digit_text
from shelfcast.functions.paths import safe_file_name
from shelfcast.functions.text import SPACE, truncate_text, trim
from shelfcast.functions.urls import is_bad_url, with_query_parameter


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input in `cases` to its expected value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        results = input_df.select(
            "value", column_fn(F.col("value")).alias("result")
        ).toArrow()
        assert (
            dict(
                zip(
                    results["value"].to_pylist(),
                    results["result"].to_pylist(),
                    strict=True,
                )
            )
            == cases
        )

    return assert_cases


def test_whitespace_handling_matches_python(check):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "🌿",
    ]
    check(trim, {f"{char}x{char}": f"{char}x{char}".strip() for char in characters})
    check(
        lambda text: text.rlike(f"[{SPACE}]"),
        {char: char.isspace() for char in characters},
    )


def test_truncate_text_counts_code_points_and_trims_before_ellipsis(check):
    check(
        lambda text: truncate_text(text, 4),
        {
            None: None,
            "🌿🌿🌿🌿": "🌿🌿🌿🌿",
            "🌿🌿🌿🌿🌿": "🌿🌿🌿…",
            "a\xa0 bc": "a…",
            "     ": "…",
        },
    )


def test_parse_amount_returns_exact_decimal_or_null(check):
    valid_amounts = [
        "12.50",
        " +7.\n",
        ".5",
        "-3",
        "1250e-2",
        "1E17",
        "1e-18",
        "0e999999999",
        "9" * 18 + "." + "9" * 18,
        "1." + "0" * 30,
    ]
    invalid_amounts = [
        None,
        "",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "12,50",
        "$5",
        "1_0",
        "1d",
        "٣",
        "1e18",
        "1e-19",
        "1e-999999999999",
    ]
    check(
        parse_amount,
        {text: Decimal(text.strip()) for text in valid_amounts}
        | dict.fromkeys(invalid_amounts),
    )


def test_money_is_rounded_half_up(check):
    cases = {
        "2.675": "2.68 USD",
        "0.005": "0.01 USD",
        "0.004": "0.00 USD",
        "15e1": "150.00 USD",
        "999.995": "1000.00 USD",
    }
    check(lambda text: format_money(parse_amount(text), F.lit("USD")), cases)


def test_six_digit_text_matches_python_g_format(check):
    rng = random.Random(1)
    near_ties = [
        float(f"{rng.randint(100_000, 999_999)}5e{rng.randint(-14, 18)}")
        for _ in range(4000)
    ]
    binary_fractions = [
        rng.randint(1, 10**7) / 2 ** rng.randint(1, 12) for _ in range(2000)
    ]
    mixed_magnitudes = [
        rng.random() * 10 ** rng.randint(-300, 300) for _ in range(2000)
    ]
    edge_cases = [
        120.0,
        0.5,
        999999.5,
        999999.4,
        0.0001,
        0.00009999996,
        123456.5,
        sys.float_info.max,
    ]
    check(
        six_digit_text,
        {
            value: f"{value:g}"
            for value in near_ties + binary_fractions + mixed_magnitudes + edge_cases
        },
    )


def test_extracts_numeric_id_from_global_id(check):
    valid_cases = {
        "gid://shop/Variant/45?rev=7": "45",
        "045": "045",
        "a/1#/2": "1",
        "a/1b/2": "2",
        "a?x=/3": "3",
    }
    check(
        id_number,
        valid_cases
        | dict.fromkeys([None, "", " 45", "45\n", "a/45\n", "45?x", "a/", "a/٣"]),
    )


def test_gtin_validation_matches_reference_checksum(check):
    def is_valid(code: str) -> bool:
        total = sum(map(int, code[::-2])) + 3 * sum(map(int, code[-2::-2]))
        return len(code) in (8, 12, 13, 14) and total % 10 == 0

    rng = random.Random(2)
    codes = [
        "".join(rng.choices("0123456789", k=rng.randint(7, 15))) for _ in range(4000)
    ] + [
        "9" * 13 + "7",
        "9" * 40,
    ]
    check(
        is_gtin,
        {code: is_valid(code) for code in codes}
        | dict.fromkeys([None, "", "0000000a", "96385074\n"], False),
    )


def test_detects_invalid_urls(check):
    # These URLs use dummy credentials.
    invalid_urls = [
        " ",
        "ftp://a.example",
        "//a.example",
        "https:/a",
        "https://made:up@a.example",
        " HTTP://made:u:p@a",
    ]
    accepted_urls = [
        None,
        "",
        "https://a.example",
        "\xa0HTTP://A",
        "https://a.example:8/b@c",
        "https://made@a",
        "https://a:@b",
    ]
    check(
        is_bad_url,
        dict.fromkeys(invalid_urls, True) | dict.fromkeys(accepted_urls, False),
    )


def test_query_parameter_is_inserted_before_fragment(check):
    cases = {
        "p": "p?v=7",
        "p?a=1": "p?a=1&v=7",
        "p#x?y": "p?v=7#x?y",
        "p?a#x#y": "p?a&v=7#x#y",
        None: None,
    }
    check(lambda url: with_query_parameter(url, "v", F.lit("7")), cases)


def test_converts_html_to_plain_text(check):
    cases = {
        None: None,
        "<p>Oak</p><P>ash<BR />elm</P>": "Oak ash elm",
        "1 < 2<br>3": "1 < 2 3",
        "<a\nhref='x'>see</a><style>p {}</style>": "see p {}",
        "&lt;b&gt; &amp;amp; &copy R&D &#x2605;&#150;": "<b> &amp; © R&D ★–",
        "&nbsp;a&nbsp;\n b ": "a b",
        f"&#{'9' * 5000};&#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER}A",
    }
    check(plain_text, cases)


def test_is_json_object_requires_single_well_formed_object(check):
    # The malformed inputs are synthetic test data.
    valid_objects = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_marker": {}}',
    ]
    invalid_inputs = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    malformed_nested = [
        '{"a": {"b": tru}, "c": 1}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{},{"_marker":"0"}]',
    ]
    check(
        is_json_object,
        dict.fromkeys(valid_objects, True)
        | dict.fromkeys(invalid_inputs + malformed_nested, False),
    )


def test_json_type_mismatch_nulls_only_affected_field(check):
    check(
        lambda text: parse_json_object(text, "n int, id string"),
        {'{"n": {"x": [1]}, "id": "7"}': {"n": None, "id": "7"}},
    )


def test_json_string_matches_python_json_dumps(check):
    texts = [
        *map(chr, range(0x100)),
        "",
        'a"\\/\n🌿',
        "\\u001F\x1f🌿A",
        "\N{LINE SEPARATOR}",
    ]
    check(
        json_string,
        {text: json.dumps(text, ensure_ascii=False) for text in texts} | {None: None},
    )


def test_masked_domains(check):
    cases = {
        "kolabu.shops.example": "ko***bu.shops.example",
        "abcd.x": "a***.x",
        "abcde.": "ab***de",
        ".x": "***.x",
        "": None,
    }
    check(masked_domain, cases)


def test_safe_file_name_prevents_path_traversal_and_hidden_files(check):
    check(
        safe_file_name,
        {
            "my feed_1.csv.gz": "my feed_1.csv.gz",
            "../x": "%2E.%2Fx",
            "_a:b%": "%5Fa%3Ab%25",
        },
    )


def test_time_buckets_use_utc_including_pre_epoch_timestamps(check):
    end_of_day = datetime(2026, 3, 8, 23, 59, 59, 999_999, UTC)
    pre_epoch = datetime(1969, 12, 31, 0, 30, tzinfo=UTC)
    check(utc_date, {end_of_day: date(2026, 3, 8), pre_epoch: date(1969, 12, 31)})
    check(
        utc_hour,
        {
            end_of_day: datetime(2026, 3, 8, 23, tzinfo=UTC),
            pre_epoch: datetime(1969, 12, 31, tzinfo=UTC),
        },
    )
