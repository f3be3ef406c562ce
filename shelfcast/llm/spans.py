"""Find and replace text spans with native Spark expressions. Offsets are in code points, and ends are exclusive."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return F.get(F.transform(F.array(value), body), 0)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - distance), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values, scan)


def find_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches, which must be non-empty."""

    def build_spans(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end among each span's predecessors, then the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each sorted span with its ``replacement``. Overlapping spans merge and use the first replacement."""

    def apply_replacements(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = (start / _CHUNK_SIZE).cast("int")
            num_chunks = ((end - start) / _CHUNK_SIZE).cast("int") + 2
            return F.substr(
                F.array_join(F.slice(chunks, first_chunk + 1, num_chunks), ""),
                start % _CHUNK_SIZE + 1,
                end - start,
            )

        def build_segment(span: Column, i: Column) -> Column:
            start = F.get(max_ends, i)
            return F.when(
                span.start >= start,
                F.concat(slice_text(start, span.start), span.replacement),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    # Split the text into chunks first, because substring would scan from the start of the text for every span.
    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return let(
        chunked,
        lambda chunks: let(
            running_max_end(spans),
            lambda max_ends: apply_replacements(chunks, max_ends),
        ),
    )
