"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to verify their results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS size FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.a, shared.b
    FROM shared JOIN sizes one ON one.doc_id = shared.a JOIN sizes other ON other.doc_id = shared.b
    WHERE 100 * shared.size >= 85 * (one.size + other.size - shared.size)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, links.b FROM reach JOIN links ON links.a = reach.reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = rf"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
),
item_windows AS (
    SELECT item_id::VARCHAR AS item_id, unnest(list_transform(
        generate_series(1, len(words) - width + 1), lambda place: array_to_string(words[place:place + width - 1], ' ')
    )) AS passage
    FROM items WHERE width > 0
),
text_windows AS (
    SELECT doc_id, width, unnest(places) AS place,
        unnest(list_transform(places, lambda start: array_to_string(words[start:start + width - 1], ' '))) AS passage
    FROM (
        SELECT *, generate_series(1, len(words) - width + 1) AS places
        FROM texts JOIN (SELECT DISTINCT width FROM items) ON width BETWEEN 1 AND len(words)
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM text_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

# The source mix, excluding the ``taken`` column, which depends on the random ordering.
SOURCE_TARGETS = r"""
WITH
sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (2 * sum(source_size) OVER not_full - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER not_full AS level
    FROM sources
    WINDOW not_full AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
