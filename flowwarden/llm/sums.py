"""Distributed element-wise sums of fixed-size arrays over the rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowwarden.llm.words import rebatch_by_size

_NUM_SLICES = 256
_SCHEMA = "slice long, values binary"


def sum_over_partitions(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `map_fn` to each partition of `df`, passed as an iterator of batches, and sum the results.

    Partial sums are split into slices, and each slice is merged by one reducer. Only the total is collected.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (partial_sum := map_fn(batches)).any():
            yield _to_record_batch(
                dict(enumerate(np.array_split(partial_sum.ravel(), _NUM_SLICES)))
            )

    slices = (
        df.mapInArrow(compute_partial_sum, _SCHEMA)
        .repartition("slice")
        .mapInArrow(_merge_partial_sums, _SCHEMA)
    )
    packed = b"".join(values for _, values in sorted(slices.collect()))
    return np.frombuffer(packed).reshape(shape) if packed else np.zeros(shape)


def sum_over_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `map_fn` to each record batch of `df` and sum the results."""
    return sum_over_partitions(
        df, lambda batches: sum(map(map_fn, batches), np.zeros(shape)), shape
    )


def sum_over_texts(
    texts: DataFrame, map_fn: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `map_fn` to chunks of the `text` column and sum the results."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            (map_fn(chunk["text"]) for chunk in rebatch_by_size([batch])),
            np.zeros(shape),
        )

    return sum_over_batches(texts.select("text"), sum_batch, shape)


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, values in zip(batch["slice"].to_pylist(), batch["values"]):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(values.as_py())
    if totals:
        yield _to_record_batch(totals)


def _to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": list(slices),
            "values": [values.tobytes() for values in slices.values()],
        }
    )
