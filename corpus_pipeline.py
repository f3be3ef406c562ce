"""Build a training mix: quality filtering, near-deduplication, decontamination, PII redaction and source weighting.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the full output of the
previous one, and all but the last preserve the input columns. Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality,
)
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.queries import STANDARD_MIX, read_corpus_table
from shelfcast.operators.skew import repartition_if_small
from shelfcast.session import build_session
from shelfcast.storage.tables import materialize_to_storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply importance resampling, using the documents labelled good as the target distribution.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    target_docs = quality.select_target_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.keep_resampled(docs, quality.fit_importance(docs, target_docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked at 80% similarity on five-word shingles. Rows with a null id are kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, MinHash(threshold=0.8, shingle_words=5)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII: addresses, numbers and the words that reveal them. All rows are kept, and null text stays null."""
    return personal_data.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with ``epoch`` and ``n_words``. Null counts as its own source."""
    return mixing.mix_sources(docs, **STANDARD_MIX)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_storage(
            stage(spark, repartition_if_small(docs, "doc_id"), sf_dir), name
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
