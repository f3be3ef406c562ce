"""Redact personal data (PII) and the terms that could disclose it, using native Spark expressions.

Regexes detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. Masking an entity
isn't enough if the document still contains a word, such as a surname, that rarely occurs without it in the corpus.
Each word is therefore scored against the entities in its document. Its *disclosure* is their pointwise mutual
information (PMI) divided by the entity's information content: 0 for an unrelated word, 1 for one that never occurs
without the entity. A word above the disclosure threshold is generalised to its prefix, or removed if the prefix also
exceeds the threshold (Sánchez and Batet, 2016).
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import unwrap_rows, wrap_rows
from shelfcast.llm.spans import running_max_end, find_spans, let, replace_spans
from shelfcast.operators.skew import join_lookup
from shelfcast.storage.tables import materialize_to_storage

TERM = "term"
REMOVED = "[REMOVED]"
GENERALISED_LETTERS = 2

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"


class Kind(NamedTuple):
    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn


# Lookbehinds and possessive quantifiers don't affect the matches. They prevent quadratic runtime and stack overflows.
ENTITY_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
        F.lower,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        lambda value: value,
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
)


def find_personal_data(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Add ``spans`` (kind, start, end, replacement; sorted by start, then kind) and ``sanitised_text`` columns.

    A span's kind is one of ``ENTITY_KINDS``, or ``term`` for a word whose disclosure exceeds ``max_disclosure``.
    Frequencies are computed over all rows. A word must co-occur with an entity in at least ``min_support`` distinct
    texts; otherwise any rare word would appear to disclose the entities near it. Documents without an entity are
    left unchanged.

    Null or empty text has no spans and is left unchanged. IDs are not used, so they may be null or duplicated.
    Duplicate rows each count towards the frequencies, but only once towards the support.
    """
    rows, text = wrap_rows(docs), F.col("row.text")
    clean = unwrap_rows(
        rows.filter(~_has_entity(text)),
        spans=F.array().cast(_SPANS_SCHEMA),
        sanitised_text=text,
    )
    pii_rows = rows.filter(_has_entity(text)).withColumn(
        "entities", _find_entity_spans(text)
    )
    pii_rows = materialize_to_storage(
        pii_rows.withColumn("number", F.monotonically_increasing_id()), "personal-data"
    )

    texts = pii_rows.select(
        "number", text.alias("text"), F.col("entities.entity").alias("entities")
    )
    disclosing_terms = _find_disclosing_terms(
        texts, docs.select("text"), max_disclosure, min_support
    )
    annotated = pii_rows.join(
        _find_term_spans(
            texts, materialize_to_storage(disclosing_terms, "revealing-terms")
        ),
        "number",
        "left",
    )
    annotated = annotated.select(
        "row", _combine_spans(F.col("entities"), F.col("terms")).alias("spans")
    )
    return clean.union(
        unwrap_rows(
            annotated,
            spans=F.col("spans"),
            sanitised_text=replace_spans(text, F.col("spans")),
        )
    )


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Redact ``text`` in every row using ``find_personal_data``, updating ``n_chars`` (if present) for changed rows."""
    annotated = find_personal_data(
        wrap_rows(docs, text=F.col("text")), max_disclosure, min_support
    )
    updates = {"text": F.col("sanitised_text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            F.size("spans") > 0, F.length("sanitised_text")
        ).otherwise(F.col("row.n_chars"))
    return unwrap_rows(annotated, **updates)


def _has_entity(text: Column) -> Column:
    conditions = (
        F.exists(F.regexp_extract_all(text, F.lit(kind.pattern), 0), kind.is_valid)
        for kind in ENTITY_KINDS
    )
    return F.when(text.rlike("[0-9@]"), reduce(or_, conditions)).otherwise(False)


def _build_span(
    start: Column,
    rank: int,
    end: Column,
    kind: str,
    replacement: Column,
    entity: Column,
) -> Column:
    fields = dict(
        start=start,
        rank=F.lit(rank),
        end=end,
        kind=F.lit(kind),
        replacement=replacement,
        entity=entity,
    )
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_entity_spans(text: Column) -> Column:
    def find_spans_for_kind(rank: int, kind: Kind) -> Column:
        def to_span(match: Column) -> Column:
            entity_hash = F.xxhash64(F.lit(kind.name), kind.identity(match.value))
            return _build_span(
                match.start,
                rank,
                match.end,
                kind.name,
                F.lit(f"[{kind.name.upper()}]"),
                entity_hash,
            )

        valid_matches = F.filter(
            find_spans(text, kind.pattern), lambda match: kind.is_valid(match.value)
        )
        return F.transform(valid_matches, to_span)

    return F.concat(
        *(find_spans_for_kind(rank, kind) for rank, kind in enumerate(ENTITY_KINDS))
    )


def _generalise_word(word: Column) -> Column:
    return F.concat(F.substring(word, 1, GENERALISED_LETTERS), F.lit("*"))


def _terms(text: Column) -> Column:
    """Return the distinct words in a text plus their generalised forms, which are scored the same way."""
    words = F.array_except(
        F.split(F.lower(text), f"[^{_WORD_CHARACTERS}]+"), F.array(F.lit(""))
    )
    return let(
        words,
        lambda tokens: F.concat(
            tokens, F.array_distinct(F.transform(tokens, _generalise_word))
        ),
    )


def _find_disclosing_terms(
    texts: DataFrame, corpus: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return ``number`` and ``term`` for each term that exceeds ``max_disclosure`` for an entity in the same text."""
    texts = texts.withColumn("version", F.xxhash64("text"))
    has_min_support = (F.count_distinct("version") >= min_support).alias("supported")
    mentions = texts.select(
        "number", "version", F.explode(F.array_distinct("entities")).alias("entity")
    )
    # Entities in exactly the same documents (e.g. a copied address list) share a "circle" key and are scored once.
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("number")).alias("circle"),
        F.count("*").alias("with_entity"),
        has_min_support,
    )
    entity_docs = join_lookup(
        mentions, entity_stats.filter("supported"), ["entity"], spread="number"
    )
    entity_docs = (
        entity_docs.select("number", "circle", "with_entity")
        .distinct()
        .join(texts.drop("entities"), "number")
    )
    cooccurrences = (
        materialize_to_storage(entity_docs, "exposed")
        .withColumn("term", F.explode(_terms(F.col("text"))))
        .drop("text")
    )

    pair_counts = cooccurrences.groupBy("circle", "with_entity", "term").agg(
        F.count("*").alias("with_both"), has_min_support
    )
    doc_frequencies = (
        corpus.select(F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    information_content = F.log(F.lit(corpus.count()) / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("count"))
    pair_stats = join_lookup(
        pair_counts.filter("supported"),
        doc_frequencies,
        ["term"],
        spread="circle",
        size="count",
    )
    disclosing_pairs = pair_stats.filter(
        pmi > max_disclosure * information_content
    ).select("circle", "term")
    cooccurrences = join_lookup(
        cooccurrences,
        disclosing_pairs,
        ["circle", "term"],
        spread="number",
        how="left_semi",
    )
    return cooccurrences.select("number", "term").distinct()


def _find_term_spans(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Collect the spans of disclosing words per text, omitting texts that have none."""
    occurrences = F.inline(find_spans(F.col("text"), f"[{_WORD_CHARACTERS}]+"))
    disclosing_prefixes = disclosing_terms.select(
        "number", F.col("term").alias("general"), F.lit(True).alias("still_reveals")
    )
    words = (
        texts.join(disclosing_terms, "number", "semi")
        .select("number", occurrences)
        .withColumn("term", F.lower("value"))
        .join(disclosing_terms, ["number", "term"], "semi")
        .withColumn("general", _generalise_word(F.col("term")))
        .join(disclosing_prefixes, ["number", "general"], "left")
    )
    can_generalise = F.col("still_reveals").isNull() & (
        F.length("value") > GENERALISED_LETTERS
    )
    replacement = F.when(can_generalise, _generalise_word(F.col("value"))).otherwise(
        REMOVED
    )
    span = _build_span(
        F.col("start"),
        len(ENTITY_KINDS),
        F.col("end"),
        TERM,
        replacement,
        F.lit(None).cast("bigint"),
    )
    return words.groupBy("number").agg(F.collect_list(span).alias("terms"))


def _combine_spans(entity_spans: Column, term_spans: Column) -> Column:
    """Combine entity and term spans, sorted by start and kind, dropping terms contained in an entity span."""

    def drop_covered_terms(spans: Column) -> Column:
        return let(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span.kind != TERM) | (span.end > F.get(max_ends, i)),
            ),
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        )

    return F.transform(
        let(
            F.sort_array(F.concat(entity_spans, F.coalesce(term_spans, F.array()))),
            drop_covered_terms,
        ),
        select_output_fields,
    )
