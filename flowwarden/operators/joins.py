"""Join helpers for skewed keys and for wide rows that are expensive to shuffle."""

import math
from collections.abc import Callable
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from flowwarden.session import materialize, materialize_with_aggregates

BROADCAST_SETTING = "spark.flowwarden.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# The Bloom filter is a table of indexed 64-bit words. Each key sets four bits in a single word.
_WORD_BYTES, _BITS_PER_KEY = 16, 4
# The false positive rate is about 0.5% at the target number of keys per word, and about 50% at the maximum.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if its estimated size is below the threshold.

    A larger lookup uses a sort-merge join. Once materialized, it enters that join as a plain shuffle input,
    which is the plan shape that adaptive query execution needs to split skewed keys on the other side.
    """
    lookup, size = materialize_with_aggregates(
        lookup, F.sum(_estimate_bytes(struct("*"), lookup.schema))
    )
    return (
        broadcast(lookup)
        if (size or 0) < _get_broadcast_threshold(lookup)
        else lookup.hint("merge")
    )


def bloom_filter_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join wide rows, such as text, on `key` to the `key` column of a lookup that matches only some of them.

    A small lookup is broadcast. Otherwise a Bloom filter within the same size limit is broadcast, and only rows that
    pass it are shuffled for the exact join; an anti join scans `df` again for the rest. If the keys would saturate
    the filter, all rows are shuffled. Every strategy returns the same result, without the lookup's `key` column.
    """
    threshold = _get_broadcast_threshold(lookup)
    size = F.sum(_estimate_bytes(struct("*"), lookup.schema))
    # Re-alias the columns to avoid ambiguous self-join references when `lookup` is derived from `df`.
    lookup, size, num_keys = materialize_with_aggregates(
        lookup.toDF(*lookup.columns), size, count("*")
    )

    def join_lookup(left: DataFrame, strategy: str) -> DataFrame:
        joined = left.join(lookup.hint(strategy), key == lookup["key"], how)
        return joined.drop(lookup["key"]) if how == "inner" else joined

    if (size or 0) < threshold:
        return join_lookup(df, "broadcast")
    num_words = min(
        math.ceil((num_keys or 0) / _KEYS_PER_WORD), threshold // _WORD_BYTES
    )
    if not num_words or num_keys > _MOST_KEYS_PER_WORD * num_words:
        return join_lookup(df, "merge")
    candidates, unmatched = split_by_bloom_filter(df, key, lookup, num_words)
    return (
        join_lookup(candidates, "merge").union(unmatched)
        if how == "left_anti"
        else join_lookup(candidates, "merge")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `lookup` and rows whose key definitely is not.

    The broadcast Bloom filter has at most `num_words` rows, regardless of the size of `lookup`.
    """
    word_index, mask = _get_bloom_position(lookup["key"], num_words)
    bloom = materialize(
        lookup.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    # Cast to the lookup's key type, since equal values of different types hash differently.
    word_index, mask = _get_bloom_position(
        key.try_cast(lookup.schema["key"].dataType.simpleString()), num_words
    )
    might_contain = (word_index == bloom["word"]) & (
        mask.bitwiseAND(bitwise_not(bloom["bits"])) == 0
    )
    return df.join(broadcast(bloom), might_contain, "left_semi"), df.join(
        broadcast(bloom), might_contain, "left_anti"
    )


def _get_bloom_position(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = xxhash64(key)
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, mask


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(8).cast("long"),
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_bytes(to_json(value), StringType())
    return (
        16 + coalesce(octet_length(value), lit(0))
        if isinstance(data_type, (StringType, BinaryType))
        else lit(8)
    )


def compute_salt(df: DataFrame, *salt_columns: Column | str) -> Column:
    """Hash `salt_columns` into a salt that, combined with a key, distributes its rows across all shuffle partitions."""
    return pmod(
        xxhash64(*salt_columns),
        lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_column: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str]
) -> DataFrame:
    """Add per-`key` aggregates to each row, using salted two-stage aggregation to avoid skew.

    Pass each aggregate as `name=(function, value)`, with `F.sum`, `F.min` or `F.max`. Rows are salted by
    `salt_column`, so a task merges only one partial result per salt. Rows with a null key are dropped.
    `df` is scanned twice, so it should be materialized or cheap to recompute.
    """
    salted = df.withColumn("_salt", compute_salt(df, salt_column))
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )
