"""Parse numbers from strings using one strict grammar that rejects values such as `12d`, `0x1F` and `NaN`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    transform,
    when,
)

from flowwarden.functions.common import let
from flowwarden.functions.text import trim

_NUMBER_CHARACTERS = r"\A[0-9.eE+-]*+\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_DIGITS_FRACTION_EXPONENT = r"\A[+-]?([0-9]*)\.?([0-9]*)[eE]?(.*)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def _as_double(text: Column) -> Column:
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def decimal_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null if it is invalid or not finite."""
    return finite_or_null(_as_double(text))


def parse_decimals(texts: Column, padded: bool = False) -> Column:
    """Parse each array element as `decimal_number` does, trimming whitespace first if `padded` is set.

    Most arrays contain only numeric characters, for which Spark's cast follows the same grammar.
    This fast path checks the whole array once instead of trimming and validating each element.
    """

    def parse_array(values: Column) -> Column:
        has_only_numeric_chars = array_join(values, "").rlike(_NUMBER_CHARACTERS)
        parsed_elementwise = transform(
            transform(values, trim) if padded else values, _as_double
        )
        return when(has_only_numeric_chars, values.try_cast("array<double>")).otherwise(
            parsed_elementwise
        )

    return transform(let(texts, parse_array), finite_or_null)


def parse_decimals_or_zero(texts: Column, padded: bool = False) -> Column:
    """Parse an array with `parse_decimals`, replacing null and invalid elements with 0."""
    return transform(
        parse_decimals(texts, padded), lambda number: coalesce(number, lit(0.0))
    )


def parse_truncated_int(text: Column) -> Column:
    """Parse a decimal number and truncate toward zero, returning null if it is invalid or overflows 32 bits."""
    return _as_double(text).try_cast("int")


def parse_exact_integer(text: Column, integer_type: str) -> Column:
    """Parse a number such as `443`, `443.0` or `4.43e2` as an integer without losing precision.

    Returns null if it has a nonzero fractional part, however small, or overflows `integer_type`.
    """
    digits, fraction, exponent = (
        regexp_extract(text, _DIGITS_FRACTION_EXPONENT, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(digits, fraction), lit("0")))
    decimal_point_pos = length(digits) + coalesce(exponent.try_cast("double"), lit(0.0))
    return (
        when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast(integer_type))
        .when(decimal_number(text).isNull(), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos <= decimal_point_pos,
            text.try_cast("decimal(38,0)").try_cast(integer_type),
        )
    )
