"""All addresses, numbers and names here are made up for the tests."""

import hashlib
import math
import random
import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.personal_data import find_personal_data, sanitise
from tests.compare import collect_dicts, get_physical_plan, stored
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_conflicting_columns,
    documents,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_tuples(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def collect_personal_data(spark, texts: list, **options) -> list[dict]:
    return collect_dicts(
        find_personal_data(documents(spark, texts), **options).orderBy("doc_id")
    )


def test_detected_entities_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "😀",
        "é",
        "\n",
        "x",
        "1.2.3.4",
        "256",
        "0000000000007",
        "99999999999",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+12",
        "(",
        "5",
    ]
    rng = random.Random(3)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)),
    ]
    rows = collect_personal_data(spark, texts, min_support=10_000)
    assert [get_span_tuples(row) for row in rows] == [
        find_expected_spans(text) for text in texts
    ]
    assert {span[0] for row in rows for span in get_span_tuples(row)} == set(
        REFERENCE_RULES
    )
    assert all(row["sanitised_text"] == row["text"] for row in rows if not row["spans"])


@pytest.fixture(scope="module")
def letters(spark) -> list[dict]:
    pii_texts = [
        f"Letter {n}: Quillfeather of Brackenby writes from q.f@example.org today"
        for n in "abcd"
    ]
    clean_texts = [
        f"Letter {n}: bread and broth from a friend of mine who writes today"
        for n in range(60)
    ]
    duplicates = ["Zanthorpe has z@example.org"] * 5
    return collect_personal_data(
        spark,
        [
            *pii_texts,
            "+4222 2222 2222 26 and 10.0.0.1@example.org",
            *duplicates,
            *clean_texts,
        ],
    )


def test_identifying_terms_are_generalised_or_removed(letters):
    assert (
        letters[0]["sanitised_text"]
        == "Letter a: [REMOVED] of Br* writes from [EMAIL] today"
    )
    assert get_span_tuples(letters[0]) == [
        ("term", 10, 22),
        ("term", 26, 35),
        ("email", 48, 63),
    ]


def test_overlapping_entities_are_all_reported_and_replaced_once(letters):
    assert [span[0] for span in get_span_tuples(letters[4])] == [
        "phone",
        "card",
        "email",
        "ip",
    ]
    assert letters[4]["sanitised_text"] == "[PHONE] and [EMAIL]"


def test_duplicates_add_no_support_and_clean_documents_are_unchanged(letters):
    assert letters[5]["sanitised_text"] == "Zanthorpe has [EMAIL]"
    assert all(
        row["sanitised_text"] == row["text"] and not row["spans"]
        for row in letters[10:]
    )


def test_disclosure_risk_matches_brute_force(spark):
    rng = random.Random(5)
    person_ids = [rng.randrange(8) if i % 2 else None for i in range(120)]
    word_sets = [
        {f"w{rng.randrange(150)}" for _ in range(8)} | {f"w{200 + (person_id or 0)}"}
        for person_id in person_ids
    ]
    texts = [
        " ".join(words) + ("" if person_id is None else f" p{person_id}@x.yz")
        for words, person_id in zip(word_sets, person_ids, strict=True)
    ]

    def is_identifying(word: str, target_id: int) -> bool:
        ids_with_word = [
            person_id
            for words, person_id in zip(word_sets, person_ids, strict=True)
            if word in words
        ]
        information_content = math.log(len(person_ids) / person_ids.count(target_id))
        support = ids_with_word.count(target_id)
        return (
            support >= 2
            and information_content + math.log(support / len(ids_with_word))
            > 0.55 * information_content
        )

    rows = collect_personal_data(spark, texts, max_disclosure=0.55, min_support=2)
    actual = [
        {
            row["text"][start:end]
            for kind, start, end in get_span_tuples(row)
            if kind == "term"
        }
        for row in rows
    ]
    expected = [
        {
            word
            for word in words
            if person_id is not None and is_identifying(word, person_id)
        }
        for words, person_id in zip(word_sets, person_ids)
    ]
    assert actual == expected and sum(map(len, expected)) > 50


def test_handles_long_character_runs_and_entity_lists(spark):
    texts = [
        "a" * 300_000 + " b@c.de",
        "7" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "u@v.w, " * 20_000,
    ]
    rows = collect_personal_data(spark, texts)
    assert [len(row["spans"]) for row in rows] == [1, 0, 1, 20_000]
    assert rows[3]["sanitised_text"] == "[EMAIL], " * 20_000


def test_preserves_text_between_spans_for_any_gap_length(spark):
    gaps = [
        "😀é\r\n"[: size % 5] + "😀" * size + " "
        for size in (0, 1, 247, 248, 255, 256, 511, 700)
    ]
    texts = [f"{before}a@b.cd {after}e@f.gh" for before in gaps for after in gaps]
    expected = [re.sub("a@b.cd|e@f.gh", "[EMAIL]", text) for text in texts]
    assert [
        row["sanitised_text"] for row in collect_personal_data(spark, texts)
    ] == expected


def test_sanitise_preserves_rows_and_schema(spark):
    docs = documents(
        spark,
        ["to a@b.cd", "to a@b.cd", None, ""],
        ids=[1, 1, None, None],
        spans=[1] * 4,
        **make_conflicting_columns(4),
    )
    sanitised_df = sanitise(docs)
    rows = collect_dicts(sanitised_df.orderBy("text"))
    assert sanitised_df.dtypes == docs.dtypes
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (None, None),
        ("", 0),
        *[("to [EMAIL]", 10)] * 2,
    ]
    assert_conflicting_columns_preserved(rows)
    assert collect_dicts(sanitise(documents(spark, []))) == []


def test_query_hashes_spans_without_python_udfs(spark, sample_dir):
    result = queries.personal_data_spans(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    for row in collect_dicts(result):
        spans = find_expected_spans(texts.pop(row["doc_id"]))
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == serialised_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
    assert not texts
