"""Handle valid JSON that exceeds parser limits on nesting depth, number length or key length.

Payloads are sender-controlled, so exceeding a limit must not make a valid record look malformed. The rare payloads
that may be affected are rewritten, without recursion, into a form that is equivalent for every job.
"""

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length, replace, when

# Spark's parser limits: 1,000 nesting levels, 1,000 digits across a number's three parts, 50,000 characters per key.
_SAFE_LEVELS = 900
_SAFE_DIGITS = 300
_SAFE_KEY = 10_000

_STRING = r'"(?:[^"\\]++|\\.?)*+"?'
_STRING_OR_BRACKET = re.compile(rf"({_STRING}|[][{{}}])", re.DOTALL)
_STRING_OR_NUMBER = re.compile(rf"({_STRING})(\s*+:)?|[-0-9][-+.0-9eE]*+", re.DOTALL)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


def strict_decoder() -> json.JSONDecoder:
    """Return a decoder for standard JSON only. Objects become tuples of pairs, and numbers keep their source text."""
    return json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str,
        parse_float=str,
        parse_constant=_reject_constant,
    )


def prune_nested_values(text: str, max_depth: int = 2) -> str:
    """Replace arrays and objects nested deeper than `max_depth` with `[]`, validating them innermost first.

    Raises ValueError if a pruned value is invalid JSON or if an array or object is unclosed.
    """
    decoder, stack = strict_decoder(), [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > max_depth:
                decoder.decode(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("an array or object is not closed")
    return "".join(stack[0])


def _shorten_token(token: re.Match) -> str:
    """Hash an oversized key or quote an oversized number. All numeric field parsers also accept strings."""
    if token[2] and len(token[1]) > _SAFE_KEY:
        return f'"{hashlib.sha256(json.dumps(json.loads(token[1])).encode()).hexdigest()}":'
    return (
        f'"{token[0]}"'
        if token[1] is None and len(token[0]) >= _SAFE_DIGITS
        else token[0]
    )


def _rewrite_json(text: str) -> str | None:
    try:
        strict_decoder().decode(pruned := prune_nested_values(text))
    except ValueError:
        return None
    return _STRING_OR_NUMBER.sub(_shorten_token, pruned)


def _rewrite_batch(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return texts
    return pa.array(
        [text and _rewrite_json(text) for text in texts.to_pylist()], pa.string()
    )


def fit_to_parser_limits(text: Column) -> Column:
    """Rewrite valid JSON to fit Spark's parser limits. Only values that may exceed a limit are sent to the UDF."""
    bracket_count = octet_length(text) - octet_length(
        replace(replace(text, lit("[")), lit("{"))
    )
    has_long_number = text.rlike(f"[^0-9][0-9]{{{_SAFE_DIGITS}}}")
    may_exceed_limits = (
        (octet_length(text) > _SAFE_KEY)
        | (bracket_count > _SAFE_LEVELS)
        | has_long_number
    )
    return coalesce(
        arrow_udf(_rewrite_batch, "string")(when(may_exceed_limits, text)), text
    )
