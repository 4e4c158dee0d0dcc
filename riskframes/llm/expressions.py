"""Column expressions for per-row array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return get(transform(array(value), lambda x: body(x)), 0)


def running_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array in log n passes. Appending to an accumulator would take n."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def extract_matches_with_context(
    text: Column, pattern: str, context_chars: int
) -> Column:
    """Extract all leftmost, non-overlapping matches as structs of `start`, `end`, `value`, `before` and `after`.

    Returns null if nothing matches. Offsets are in code points. `before` and `after` hold up to
    `context_chars` characters, truncated at adjacent matches.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match_struct(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            )

        segment_lengths = transform(values, lambda x, i: length(gaps[i]) + length(x))
        return transform(let(segment_lengths, running_sums), build_match_struct)

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )
