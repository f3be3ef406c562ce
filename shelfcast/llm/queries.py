"""Predefined corpus jobs over a data directory. Each takes ``(spark, data_dir)`` and returns one row per document.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontamination,
    language,
    main_text,
    mixing,
    personal_data,
    quality,
    repeats,
    tokens,
)
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import group_near_duplicates
from shelfcast.operators.skew import repartition_if_small

CONTEXT_TOKENS = 4096
# Source weights cycle through 5, 2, 1. The total budget is 1.5x the corpus size, with at most two epochs per source.
STANDARD_MIX = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", is_held_out)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of those spans, and all spans including disclosing terms."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in personal_data.ENTITY_KINDS),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != personal_data.TERM)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), MinHash(threshold=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with earlier ones (substrings of 50+ bytes) and hash the remaining content."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing boilerplate such as menus, ads and comments."""
    pages = repartition_if_small(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        "page_id",
    )
    extracted = main_text.extract_main_text(pages, main_text.fit_block_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    return tokens.count_tokens(_read_documents(spark, data_dir), model_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarise the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality and flag whether resampling selects it."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_importance(
        docs,
        quality.select_target_documents(
            docs, read_corpus_table(spark, data_dir, "labels")
        ),
    )
    return quality.resample(docs, model).select(
        "doc_id", "log_weight", "sample_key", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``STANDARD_MIX``."""
    size = mixing.word_count(F.col("text")).alias("size")
    mix_plan = mixing.plan_mix(
        _read_documents(spark, data_dir, "source").select("doc_id", "source", size),
        **STANDARD_MIX,
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
    return repartition_if_small(docs, "doc_id")
