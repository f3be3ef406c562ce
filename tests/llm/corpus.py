"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "number",
    "key",
    "origin",
    "block",
    "hits",
    "count",
    "guess",
    "weighed",
    "entities",
    "odd.name",
)

SYLLABLES = {
    "north": "ka ri ten sko vald hei um fjo".split(),
    "south": "lo ma ción rre que illa za ño".split(),
    "east": "ша ми кро вет ло ус да жи".split(),
    "west": "th wy ough ing er ba sh ly".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with tokens unique to the seed and position."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a documents DataFrame. IDs default to a sequence from 0; pass other columns as keyword arguments."""
    data = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        "n_chars": [None if text is None else len(text) for text in texts],
    } | columns
    table = pa.table(
        {name: data.pop(name, [None] * len(texts)) for name in DOCUMENTS_SCHEMA.names},
        DOCUMENTS_SCHEMA,
    )
    for name, values in data.items():
        table = table.append_column(name, pa.array(values))
    return spark.createDataFrame(table)


def make_conflicting_columns(num_rows: int) -> dict[str, list]:
    return {name: ["theirs"] * num_rows for name in CONFLICTING_COLUMNS}


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"theirs"}


def run_duckdb_query(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect(config={"autoinstall_known_extensions": False}) as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
