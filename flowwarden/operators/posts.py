"""Parse posted JSON bodies containing a single raw flow record or an array of records.

Bodies are decoded in Arrow batches with Python's `json`. Spark's readers would reformat numbers and lose
the order of duplicate keys, both of which affect how a record is interpreted. Senders reuse a few key
layouts, so keys are resolved once per layout and values are selected in Arrow. Spark then parses numbers and timestamps.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, repeat, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode_outer,
    when,
)

from flowwarden.features import FEATURE_COUNT, FEATURE_NAMES
from flowwarden.functions.common import constant_array
from flowwarden.functions.json_limits import strict_decoder, prune_nested_values
from flowwarden.functions.numbers import parse_decimals
from flowwarden.functions.text import WHITE_SPACE
from flowwarden.operators.raw_records import (
    FIELD_ALIASES,
    get_feature_texts,
    parse_texts,
    resolve_text_positions,
    unknown_keys,
)
from flowwarden.session import arrow_batches_of, materialize

# Takes a batch's distinct key layouts, each record's layout index, and the flattened values of all records.
# Returns a list of strings per record.
RecordReader = Callable[[list[tuple], np.ndarray, list], pa.ListArray]

_POST_COLUMNS = ["post_id", "received_at", "sensor_name"]
_ITEM_SCHEMA = """
    post_id bigint, received_at timestamp, sensor_name string, shape string, item_no int, texts array<string>,
    invalid_body string"""

_NON_SCALAR_MARKER = "?"

# Approximate amount of JSON to decode at once. Decoded bodies use many times more memory than the raw text.
_PIECE_BYTES = 2**20


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of whole posts whose bodies, excluding the last, total less than `_PIECE_BYTES`."""
    sizes = pc.binary_length(batch["body"]).fill_null(0).to_numpy()
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // _PIECE_BYTES,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, lengths)


def _decode_body(decoder: json.JSONDecoder, body: str | None) -> tuple[str, list]:
    try:
        try:
            value = decoder.decode(body or "")
        except RecursionError:
            value = decoder.decode(prune_nested_values(body))
    except ValueError:
        value = None
    if isinstance(value, tuple):
        return "object", [value]
    return ("array", value) if isinstance(value, list) else ("invalid", [])


def _to_string_array(texts: Sequence[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _explode_posts(posts: DataFrame, record_reader: RecordReader) -> DataFrame:
    """Explode posts into one row per body element. A post with no elements yields one row with a null `item_no`.

    `shape` is `object`, `array` or `invalid`. `texts` is the output of `record_reader` for the element, or null
    if the element is not an object.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = strict_decoder()
        for batch in chain.from_iterable(map(_pieces, batches)):
            items = []
            layouts = {}
            layout_numbers = []
            values = []
            for post_index, body in enumerate(batch["body"].to_pylist()):
                shape, elements = _decode_body(decoder, body)
                if not elements:
                    items.append(
                        (
                            post_index,
                            shape,
                            None,
                            None,
                            body if shape == "invalid" else None,
                        )
                    )
                for item_no, element in enumerate(elements, 1):
                    is_object = isinstance(element, tuple)
                    items.append(
                        (
                            post_index,
                            shape,
                            item_no,
                            len(layout_numbers) if is_object else None,
                            None,
                        )
                    )
                    if is_object:
                        keys, record_values = zip(*element) if element else ((), ())
                        layout_numbers.append(layouts.setdefault(keys, len(layouts)))
                        values += record_values
            post_indices, shapes, item_numbers, record_indices, invalid_bodies = zip(
                *items
            )
            texts = record_reader(
                list(layouts), np.array(layout_numbers, np.int64), values
            )
            yield (
                batch.select(_POST_COLUMNS)
                .take(pa.array(post_indices))
                .append_column("shape", pa.array(shapes))
                .append_column("item_no", pa.array(item_numbers, pa.int32()))
                .append_column(
                    "texts", texts.take(pa.array(record_indices, pa.int64()))
                )
                .append_column("invalid_body", pa.array(invalid_bodies, pa.string()))
            )

    return (
        posts.select(*_POST_COLUMNS, "body")
        .distinct()
        .mapInArrow(decode_batches, _ITEM_SCHEMA)
    )


def _read_texts(
    layouts: list[tuple], layout_numbers: np.ndarray, values: list
) -> pa.ListArray:
    """Select the first non-null, non-blank candidate value for each field, vectorized across records.

    Boolean and nested values count as a match for features but are skipped for metadata fields.
    """
    texts = np.fromiter(values, object, len(values))
    is_bool_or_nested = np.fromiter(
        map(isinstance, values, repeat((bool, list, tuple))), bool, len(values)
    )
    texts[is_bool_or_nested] = _NON_SCALAR_MARKER
    texts = pc.utf8_trim(_to_string_array(texts), WHITE_SPACE)
    is_not_blank = pc.binary_length(texts).fill_null(0).to_numpy() > 0

    positions = [
        field_positions
        for keys in layouts
        for field_positions in resolve_text_positions(keys)
    ]
    key_counts = np.array([len(keys) for keys in layouts], np.int64)[layout_numbers]
    selected_indices = np.full((len(layout_numbers), len(FIELD_ALIASES)), -1)
    for layout_candidates in zip_longest(*positions, fillvalue=-1):
        candidates = np.reshape(layout_candidates, (-1, len(FIELD_ALIASES)))[
            layout_numbers
        ]
        record, field = np.nonzero((selected_indices < 0) & (candidates >= 0))
        index = (np.cumsum(key_counts) - key_counts)[record] + candidates[record, field]
        selected_indices[record, field] = np.where(
            is_not_blank[index]
            & ~(is_bool_or_nested[index] & (field >= FEATURE_COUNT)),
            index,
            -1,
        )
    selected_texts = texts.take(
        pa.array(selected_indices.ravel(), mask=selected_indices.ravel() < 0)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(selected_indices) + 1) * len(FIELD_ALIASES), selected_texts
    )


def _read_unknown_keys(
    layouts: list[tuple], layout_numbers: np.ndarray, values: list
) -> pa.ListArray:
    keys_by_layout = list(map(unknown_keys, layouts))
    keys = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, keys_by_layout)]),
        _to_string_array(list(chain(*keys_by_layout))),
    )
    return keys.take(layout_numbers)


def _read_empty_texts(
    layouts: list[tuple], layout_numbers: np.ndarray, values: list
) -> pa.ListArray:
    return pa.array([[]] * len(layout_numbers), pa.list_(pa.string()))


def parse_post_items(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and explode them into items, populating `texts` for flow records."""
    return _explode_posts(posts, _read_texts)


def parse_post_structure(posts: DataFrame) -> DataFrame:
    """Parse posts like `parse_post_items` but leave `texts` empty, for jobs that only count flows."""
    return _explode_posts(posts, _read_empty_texts)


def materialize_decoded(df: DataFrame) -> DataFrame:
    """Materialize decoded posts, limiting Arrow batch size so Python receives only the bodies it decodes next."""
    with arrow_batches_of(df.sparkSession, _PIECE_BYTES):
        return materialize(df)


def extract_flows(items: DataFrame) -> DataFrame:
    """Return the items that are flow records, with parsed `features` and metadata."""
    return parse_texts(items.where(col("texts").isNotNull()), "received_at")


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return invalid bodies and non-object elements, with a rejection `reason`."""
    is_invalid_body = col("shape") == "invalid"
    is_non_object = col("item_no").isNotNull() & col("texts").isNull()
    reason = when(is_invalid_body, "invalid_body").otherwise("not_an_object")
    return items.where(is_invalid_body | is_non_object).select(
        *_POST_COLUMNS, "item_no", reason.alias("reason"), "invalid_body"
    )


def build_receipts(items: DataFrame) -> DataFrame:
    """Return each post's `shape` and the number of elements `accepted` as flows or `dropped`."""
    accepted_count = count("texts")
    return items.groupBy(*_POST_COLUMNS, "shape").agg(
        accepted_count.cast("int").alias("accepted"),
        (count("item_no") - accepted_count).cast("int").alias("dropped"),
    )


def compute_parse_quality(posts: DataFrame) -> DataFrame:
    """Count missing, unparseable, explicit zero and non-zero values per sensor and feature."""
    values = arrays_zip(
        get_feature_texts().alias("text"),
        parse_decimals(get_feature_texts()).alias("number"),
    )
    counts = (
        parse_post_items(posts)
        .where("texts IS NOT NULL")
        .select("sensor_name", values.alias("values"))
        .select("sensor_name", posexplode_outer("values").alias("place", "value"))
        .select("sensor_name", "place", "value.*")
        .groupBy("sensor_name", "place")
        .agg(
            count("*").alias("flows"),
            (count("*") - count("text")).alias("absent"),
            (count("text") - count("number")).alias("unreadable"),
            count_if(col("number") == 0).alias("true_zero"),
            count_if(col("number") != 0).alias("non_zero"),
        )
    )
    with_feature_names = counts.withColumn(
        "place", constant_array(FEATURE_NAMES, "string")[col("place")]
    )
    return with_feature_names.withColumnRenamed("place", "feature")


def summarize_unknown_keys(posts: DataFrame) -> DataFrame:
    """Return flow, post and sensor counts for each unrecognized key, and when it was first and last seen."""
    keys = _explode_posts(posts, _read_unknown_keys).select(
        *_POST_COLUMNS, explode("texts").alias("key_name")
    )
    counts_per_post = keys.groupBy("key_name", *_POST_COLUMNS).agg(
        count("*").alias("flows")
    )
    return counts_per_post.groupBy("key_name").agg(
        F.sum("flows").alias("flows"),
        count("*").alias("posts"),
        count_distinct("sensor_name").alias("sensors"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
