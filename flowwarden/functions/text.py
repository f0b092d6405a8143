"""Whitespace trimming, column name normalization and CSV splitting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# The code points with the Unicode White_Space property.
_SPACES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACES))

_IN_QUOTES = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',((?:"{_IN_QUOTES}"?)?+[^,]*+)'
_QUOTED_PART_AND_REST = rf'(?s)\A"({_IN_QUOTES})"?(.*)'


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_not_blank(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character. Returns false for null."""
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")


def clean_name(name: Column) -> Column:
    """Trim a column name and collapse each run of whitespace into a single space."""
    return regexp_replace(trim(name), r"\p{IsWhite_Space}+", " ")


def split_csv(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    Quoting can only begin at the start of a field, `""` inside quotes is an escaped quote, and an unclosed
    quote extends to the end of the line.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    quoted, rest = (
        regexp_extract(field, _QUOTED_PART_AND_REST, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), rest)
    return when(field.startswith('"'), unquoted).otherwise(field)
