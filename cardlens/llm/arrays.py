"""Array and string expressions that have no built-in Spark equivalent. All run in the JVM, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# A scan copies its accumulator for every element, so long arrays are scanned in blocks of this size.
SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(F.array(value), body)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a non-empty integer array. 0 must be the identity for `combine`."""

    def scan_sequential(block: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, x: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), x)))

        return aggregate(
            F.slice(block, 1, size(block) - 1), F.array(initial), append_prefix
        )

    def scan_blockwise(array: Column) -> Column:
        block_starts = sequence(lit(0), size(array) - 1, lit(SCAN_BLOCK_SIZE))
        block_indices = transform(
            block_starts,
            lambda start: sequence(
                start, least(start + SCAN_BLOCK_SIZE, size(array)) - 1
            ),
        )
        return let(
            transform(
                block_indices, lambda indices: transform(indices, lambda i: array[i])
            ),
            scan_and_flatten,
        )

    def scan_and_flatten(blocks: Column) -> Column:
        block_prefixes = scan_sequential(
            transform(blocks, lambda block: aggregate(block, lit(0), combine)), lit(0)
        )
        return flatten(zip_with(blocks, block_prefixes, scan_sequential))

    def scan(array: Column) -> Column:
        return when(size(array) > SCAN_BLOCK_SIZE, scan_blockwise(array)).otherwise(
            scan_sequential(array, lit(0))
        )

    return let(values, scan)


def regex_match_spans(
    text: Column, pattern: Column | str, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must never match the empty string.

    Each match is a struct with its `value`, its `start` and `end` offsets as measured by `length_fn`, and the text
    `before` and `after` it up to the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, i: Column) -> Column:
            value = matches[i]
            before = gaps[i]
            after = gaps[i + 1]
            start = offset + length_fn(before)
            fields = {
                "value": value,
                "start": start,
                "end": start + length_fn(value),
                "before": before,
                "after": after,
            }
            return struct(*[field.alias(name) for name, field in fields.items()])

        strides = transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return transform(exclusive_scan(strides, lambda a, b: a + b), build_span)

    def spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), spans_or_empty)
