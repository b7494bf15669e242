"""Array column expressions built using only Spark's higher-order functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
)

_SCAN_BLOCK_SIZE = 128


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse the result throughout ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so an expression referenced in a
    lambda would otherwise be recomputed for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    Appending to an array copies it, so the scan is split into per-block and cross-block passes.
    """

    def scan(array: Column, initial: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), x)))

        return aggregate(array, F.array(initial), append_next)

    def reduce_block(block: Column) -> Column:
        return aggregate(block, lit(0), lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 1, size(block)),
            )

        return flatten(
            bind_once(scan(transform(blocks, reduce_block), lit(0)), scan_from_offsets)
        )

    def split_into_blocks(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
        )

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as ``start`` and exclusive ``end`` in code points.

    ``substring`` rescans the text from the beginning on every call, whereas this scans it once.
    """

    def slice_spans(chars: Column) -> Column:
        def slice_span(span: Column) -> Column:
            length = greatest(span["end"] - span["start"], lit(0))
            return array_join(F.slice(chars, span["start"] + 1, length), "")

        return transform(spans, slice_span)

    return bind_once(split(text, ""), slice_spans)
