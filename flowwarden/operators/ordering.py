"""Skew-resistant row numbers and running aggregates that avoid processing a whole table or key in one task.

A standard window sends all rows for a key to one task. These operators range-partition by key and sort
order instead, so a hot key is split across as many consecutive partitions as its size requires. Each
partition is scanned independently, seeded with an aggregate of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from flowwarden.functions.common import constant_array
from flowwarden.session import materialize_with_aggregates

Order = Sequence[Column | str]
Aggregate = Callable[[str], Column]

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def _sort_into_partitions(
    df: DataFrame, order: Order
) -> tuple[DataFrame, int | None, int]:
    """Range-partition and sort rows, adding the partition ID `_slice` and the 0-based row offset `_place`.

    Also returns the last partition ID and the row count. Range boundaries are sampled, so the result is
    materialized to give every consumer the same partitions.
    """
    sorted_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    partitioned = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_place": row_offset}
    )
    return materialize_with_aggregates(partitioned, F.max("_slice"), count("*"))


def number_rows(
    df: DataFrame, order: Order, output_col: str = "row_no"
) -> tuple[DataFrame, int]:
    """Number all rows from 1 in `order`, which must have no ties. Returns the numbered rows and the row count.

    If `order` is empty, rows are numbered in their existing order without a shuffle.
    """
    partitioned, last_partition_id, row_count = _sort_into_partitions(df, order)
    sizes = (
        dict(partitioned.groupBy("_slice").count().collect())
        if last_partition_id
        else {0: row_count}
    )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_no = constant_array(offsets, "bigint")[col("_slice")] + col("_place") + 1
    return (
        partitioned.withColumn(output_col, row_no).drop("_slice", "_place"),
        offsets[-1],
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    **agg_specs: tuple[Aggregate, Column]
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row.

    Each spec is `name=(aggregate, value)`, where the aggregate must be able to merge its own partial results:
    `F.sum`, `F.min` or `F.max`. `order` must have no ties within a key.
    """
    values = {name: value for name, (_, value) in agg_specs.items()}
    key = struct(*keys) if keys else lit(0)
    partitioned, last_partition_id, _ = _sort_into_partitions(
        df.withColumns({"_key": key, **values}), ["_key", *order]
    )
    aggregates = {name: aggregate(name) for name, (aggregate, _) in agg_specs.items()}
    if last_partition_id:
        partitioned = partitioned.unionByName(
            _compute_partition_carryover(partitioned, aggregates),
            allowMissingColumns=True,
        )
    running_window = (
        Window.partitionBy("_slice", "_key")
        .orderBy(asc_nulls_first("_place"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated = partitioned.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )
    return aggregated.where(col("_place").isNotNull()).drop("_key", "_slice", "_place")


def _compute_partition_carryover(
    partitioned: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregate preceding partitions per key. Only a partition's first and last keys can span partitions."""
    key_bounds = partitioned.groupBy("_slice").agg(
        F.min("_key").alias("_first"), F.max("_key").alias("_last")
    )
    # Safe to broadcast: `key_bounds` has one row per shuffle partition, regardless of data size.
    boundary_rows = partitioned.join(broadcast(key_bounds), "_slice").where(
        "_key = _first OR _key = _last"
    )
    subtotals = boundary_rows.groupBy("_slice", "_key").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return subtotals.withColumns(
        {name: agg.over(preceding_window) for name, agg in aggregates.items()}
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with `row_no`. Spark also applies the limit before the shuffle."""
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("row_no", row_no).where(col("row_no") <= limit)
