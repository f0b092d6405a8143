"""Normalize raw flow records with sender-specific keys into the 34 features and flow metadata.

Each record is first converted to `texts`, an array of raw strings for the features followed by the
metadata fields. Posted JSON and CSV logs differ only in how this array is built.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flowwarden.features import (
    FEATURE_ALIASES,
    FEATURE_COUNT,
    FEATURE_NAMES,
    METADATA_KEYS,
    UNSPECIFIED_IP,
)
from flowwarden.functions.numbers import parse_decimals_or_zero, parse_truncated_int
from flowwarden.functions.text import WHITE_SPACE
from flowwarden.functions.times import (
    iso_time,
    parse_timestamp_with_pattern,
    parse_slash_timestamp,
)

# Additional timestamp formats: `;`-separated Spark datetime patterns, tried before the built-in formats.
TIME_FORMATS_SETTING = "spark.flowwarden.timeFormats"

# Accepted keys for each element of `texts`, in priority order.
FIELD_ALIASES = (
    *((name, *FEATURE_ALIASES.get(name, ())) for name in FEATURE_NAMES),
    *METADATA_KEYS.values(),
)

_KNOWN_KEYS = frozenset(key.lower() for keys in FIELD_ALIASES for key in keys)
_WHITE_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")


def _clean_key(key: str) -> str:
    return _WHITE_SPACE_RUN.sub(" ", key).strip(" ")


def resolve_text_positions(keys: Sequence[str]) -> list[list[int]]:
    """Return the candidate positions in `keys` for each element of `texts`, in priority order.

    Each alias is matched exactly, then case-insensitively. For duplicate keys, the last occurrence is used.
    """
    cleaned_keys = [_clean_key(key) for key in keys]
    by_key = {key: position for position, key in enumerate(cleaned_keys)}
    by_lower_key = {key.lower(): position for position, key in enumerate(cleaned_keys)}
    return [
        [
            position
            for alias in aliases
            for position in (by_key.get(alias), by_lower_key.get(alias.lower()))
            if position is not None
        ]
        for aliases in FIELD_ALIASES
    ]


def unknown_keys(keys: Sequence[str]) -> list[str]:
    """Return the distinct cleaned, lowercased keys that match no feature or metadata field."""
    return sorted({_clean_key(key).lower() for key in keys} - _KNOWN_KEYS)


def get_feature_texts() -> Column:
    """Return the slice of `texts` that holds the feature values."""
    return F.slice("texts", 1, FEATURE_COUNT)


def parse_texts(records: DataFrame, arrival_time_col: str) -> DataFrame:
    """Replace `texts` with `features` and typed metadata. A missing or invalid event time defaults to arrival time."""
    metadata = {
        field: col("texts")[FEATURE_COUNT + position]
        for position, field in enumerate(METADATA_KEYS)
    }
    patterns = filter(
        None,
        map(
            str.strip,
            records.sparkSession.conf.get(TIME_FORMATS_SETTING, "").split(";"),
        ),
    )
    timestamp_candidates = [
        parse_timestamp_with_pattern(metadata["event_time"], pattern)
        for pattern in patterns
    ]
    timestamp_candidates += [
        iso_time(metadata["event_time"]),
        parse_slash_timestamp(metadata["event_time"]),
    ]
    return records.withColumns(
        {
            "event_time": coalesce(*timestamp_candidates, arrival_time_col),
            "src_ip": coalesce(metadata["src_ip"], lit(UNSPECIFIED_IP)),
            "src_port": parse_truncated_int(metadata["src_port"]),
            "dst_ip": coalesce(metadata["dst_ip"], lit(UNSPECIFIED_IP)),
            "dst_port": parse_truncated_int(metadata["dst_port"]),
            "proto": metadata["proto"],
            "features": parse_decimals_or_zero(get_feature_texts()),
        }
    ).drop("texts")
