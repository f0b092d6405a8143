"""Validate the bodies and signature headers of requests to the event store."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    expr,
    format_string,
    get,
    isnull,
    length,
    lit,
    struct,
    to_json,
    transform,
    try_subtract,
    unix_seconds,
    when,
    xxhash64,
)

from flowwarden.features import FEATURE_NAMES
from flowwarden.functions.common import constant_array, let
from flowwarden.functions.json_limits import fit_to_parser_limits
from flowwarden.functions.json_text import (
    as_boolean,
    as_object,
    as_scalar_text,
    as_string,
    place_of,
    tagged_object,
)
from flowwarden.functions.numbers import (
    decimal_number,
    parse_decimals,
    finite_or_null,
    parse_exact_integer,
)
from flowwarden.functions.signing import request_signature
from flowwarden.functions.text import trim
from flowwarden.functions.times import format_iso_timestamp, iso_time
from flowwarden.functions.vectors import features_as_struct, with_stored_features
from flowwarden.operators.verdicts import get_verdict_label
from flowwarden.sources.schemas import EVENT_COLUMNS, EVENT_FIELDS

MAX_AGE_S = 120

# Maximum length of each string field in the event table.
MAX_LENGTHS = {
    "sensor_name": 64,
    "src_ip": 45,
    "dst_ip": 45,
    "proto": 16,
    "verdict": 16,
}
REQUIRED_FIELDS = ("event_time", "src_ip", "dst_ip")
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

_MAX_REPORTED_DIGITS = 18


def _make_bounded_string_parser(max_length: int) -> Callable[[Column], Column]:
    return lambda value: let(
        as_string(value), lambda text: when(length(text) <= max_length, text)
    )


def _get_field_parser(field: str) -> Callable[[Column], Column]:
    """Return a parser that converts a tagged JSON value to the field's type, or to null if the value is invalid."""
    if field == "features_json":
        return as_object
    if field in MAX_LENGTHS:
        return _make_bounded_string_parser(MAX_LENGTHS[field])
    data_type = EVENT_FIELDS[field]
    if data_type in ("int", "bigint"):
        return lambda value: let(
            as_scalar_text(value), lambda text: parse_exact_integer(text, data_type)
        )
    return {
        "timestamp": lambda value: let(as_string(value), iso_time),
        "double": lambda value: let(as_scalar_text(value), decimal_number),
        "boolean": as_boolean,
    }[data_type]


def _has_invalid_feature(features: Column, numbers: Column) -> Column:
    """Check if any feature is null in `numbers`, ignoring non-finite literals and keys overridden by a later duplicate."""

    def is_invalid(value: Column, position: Column) -> Column:
        is_non_finite = as_string(value).isin(*NON_FINITE_LITERALS).eqNullSafe(True)
        return (
            numbers[position].isNull()
            & ~is_non_finite
            & (place_of(features, features["keys"][position]) == position)
        )

    has_nulls = exists(numbers, lambda number: number.isNull())
    return has_nulls & array_contains(transform(features["values"], is_invalid), True)


def validate_bodies(requests: DataFrame) -> DataFrame:
    """Add `body_status`, the event fields and a `features` array. Parsed values are valid only if the status is `ok`.

    The status is the first failed check among `bad_json`, `extra_field`, `missing_field` and `bad_value`.
    Materialize the result before filtering, or Spark parses each body again to evaluate the filter.
    """
    members = col("members")
    features = col("features_json")
    numbers = col("numbers")
    raw_values = {field: col(f"sent_{field}") for field in EVENT_FIELDS}
    parsed = (
        requests.withColumn("members", fit_to_parser_limits(col("body")))
        .withColumn("members", tagged_object(members))
        .withColumns(
            {
                f"sent_{field}": get(members["values"], place_of(members, field))
                for field in EVENT_FIELDS
            }
        )
        .withColumns(
            {
                field: _get_field_parser(field)(raw_values[field])
                for field in EVENT_FIELDS
            }
        )
        .withColumn(
            "numbers", parse_decimals(transform(features["values"], as_scalar_text))
        )
    )
    parse_failures = [
        raw_values[field].isNotNull() & isnull(field) for field in EVENT_FIELDS
    ]
    parse_failures.append(
        array_contains(members["keys"], "features_json") & features.isNull()
    )
    status = (
        when(members.isNull(), "bad_json")
        .when(
            exists(members["keys"], lambda key: ~key.isin(*EVENT_FIELDS)), "extra_field"
        )
        .when(
            reduce(or_, (raw_values[field].isNull() for field in REQUIRED_FIELDS)),
            "missing_field",
        )
        .when(
            reduce(or_, parse_failures) | _has_invalid_feature(features, numbers),
            "bad_value",
        )
        .otherwise("ok")
    )
    names = constant_array(FEATURE_NAMES, "string")
    feature_vector = transform(
        names, lambda name: coalesce(get(numbers, place_of(features, name)), lit(0.0))
    )
    validated = parsed.withColumns({"body_status": status, "features": feature_vector})
    return validated.drop(
        "members",
        "features_json",
        "numbers",
        *(f"sent_{field}" for field in EVENT_FIELDS),
    )


def requests_to_events(valid_requests: DataFrame) -> DataFrame:
    """Convert validated requests to event table rows. The event ID is the request ID, so it is stable across retries."""
    is_anomaly = coalesce("is_anomaly", lit(False))
    return valid_requests.withColumns(
        {
            "id": col("request_id"),
            "created_at": col("received_at"),
            "features_json": to_json(features_as_struct()),
            "mlp_anom": coalesce("mlp_anom", lit(False)),
            "is_anomaly": is_anomaly,
            "verdict": when(col("verdict") != "", col("verdict")).otherwise(
                get_verdict_label(is_anomaly)
            ),
        }
    ).select(*EVENT_COLUMNS)


def _has_headers() -> Column:
    return expr("(x_timestamp <> '' AND x_nonce <> '' AND x_signature <> '') IS TRUE")


def check_freshness(requests: DataFrame, max_age_s: int = MAX_AGE_S) -> DataFrame:
    """Add `header_status` (`missing_header`, `bad_timestamp`, `stale` or `fresh`) and the clock skew `skew_s`."""
    timestamp = trim(col("x_timestamp"))
    is_integer = timestamp.rlike(r"\A[+-]?[0-9]++\z")
    skew = try_subtract(unix_seconds("received_at"), timestamp.try_cast("bigint"))
    status = (
        when(~_has_headers(), "missing_header")
        .when(~is_integer, "bad_timestamp")
        .when(skew.between(-max_age_s, max_age_s), "fresh")
        .otherwise("stale")
    )
    should_report_skew = _has_headers() & timestamp.rlike(
        rf"\A[+-]?[0-9]{{1,{_MAX_REPORTED_DIGITS}}}\z"
    )
    return requests.withColumns(
        {"header_status": status, "skew_s": when(should_report_skew, skew)}
    )


def check_signatures(requests: DataFrame, secret: str) -> DataFrame:
    """Add `expected_signature` and `signature_status` (`missing_header`, `bad_signature` or `ok`).

    The signature is computed over the raw body; parsing and reserializing the body would change it.
    """
    with_expected = requests.withColumn(
        "expected_signature", when(_has_headers(), request_signature(secret))
    )
    matches = trim(col("x_signature")) == col("expected_signature")
    status = (
        when(~_has_headers(), "missing_header")
        .when(matches, "ok")
        .otherwise("bad_signature")
    )
    return with_expected.withColumn("signature_status", status)


def sign_events(events: DataFrame, secret: str) -> DataFrame:
    """Convert stored events to signed requests with canonical bodies: sorted keys, no whitespace, nulls included.

    The nonce is derived from the event, so the receiver detects a replay if the event is forwarded twice.
    """
    fields = {field: col(field) for field in EVENT_FIELDS} | {
        "event_time": format_iso_timestamp(col("event_time")),
        "features_json": features_as_struct(sorted(FEATURE_NAMES)),
        "mlp_score": finite_or_null(col("mlp_score")),
        "iso_score": finite_or_null(col("iso_score")),
    }
    body = to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )
    requests = with_stored_features(events).select(
        col("id").alias("request_id"),
        col("created_at").alias("received_at"),
        unix_seconds("created_at").cast("string").alias("x_timestamp"),
        format_string(
            "%016x%016x", xxhash64("created_at", "sensor_name", "src_ip"), "id"
        ).alias("x_nonce"),
        body.alias("body"),
    )
    return requests.withColumn("x_signature", request_signature(secret))
