"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    from_json,
    lit,
    pmod,
    transform,
    try_divide,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it several times."""
    return transform(array(value), lambda x: func(x))[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, avoiding the per-element JVM calls that `lit(list)` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return floor_divide(value + (divisor - 1), divisor)
