"""Column expressions for strings and arrays, all subquadratic in the length of a row."""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    count,
    decode,
    encode,
    explode,
    length,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_UTF32_BOM = codecs.BOM_UTF32_BE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so that downstream filters reuse it without recomputing."""
    return explode(array(value))


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def hex_digits(number: Column, digits: int = 16) -> Column:
    """Return the last ``digits`` lowercase hex digits of an integer interpreted as unsigned."""
    return lower(right(lpad(F.hex(number), 16, "0"), lit(digits)))


def terms(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric terms. Null yields an empty array."""
    return regexp_extract_all(lower(or_empty(text)), lit(TERM_PATTERN), 0)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array (by default, its cumulative sum).

    Arrays cannot be appended to in place, so this makes log n passes, doubling the stride each time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values) + 1).cast("int"))
        strides = transform(passes, lambda k: F.pow(2.0, k).cast("int"))
        return aggregate(strides, values, scan_step)

    return let(values, scan)


def make_span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with 0-based code point offsets and an exclusive ``end``."""
    span_fields = {"start": start, "end": end, **fields}
    return struct(*(value.alias(name) for name, value in span_fields.items()))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a pattern as spans with their ``value``."""

    def build_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(matches)
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda a, b: length(a) + length(b))
        )
        return zip_with(
            matches,
            F.slice(end_offsets, 1, size(matches)),
            lambda value, end: make_span(end - length(value), end, value=value),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's substring. Fixed-width UTF-32 avoids rescanning the text per span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = encoded.substr(
            4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
        return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

    utf32_text = encode(text, "UTF-32")
    return let(
        utf32_text,
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def document_frequencies(docs_df: DataFrame) -> DataFrame:
    """Return each ``term`` in the ``text`` column with its document frequency as ``docs``."""
    terms_df = docs_df.select(explode(array_distinct(terms("text"))).alias("term"))
    return terms_df.groupBy("term").agg(count("*").alias("docs"))
