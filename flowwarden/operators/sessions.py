"""Gap-based sessionization over time buckets instead of individual rows.

A bucket as wide as the session gap cannot contain a longer idle interval. Rows are therefore
pre-aggregated map-side by key and bucket, and only each key's buckets are sorted. The number of
buckets depends on the key's time range, not its row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from flowwarden.functions.common import floor_divide


def get_time_bucket(timestamp_us: Column, gap_us: int) -> Column:
    """Return the time bucket of a timestamp, aliased as `slot`."""
    return floor_divide(timestamp_us, gap_us + 1).alias("slot")


def with_session_start(buckets: DataFrame, key: str, gap_us: int) -> DataFrame:
    """Add the session start time, `session_us`. Expects one row per key and `slot` with `first_us` and `last_us`."""
    window = Window.partitionBy(key).orderBy("slot")
    is_same_session = col("first_us") - lag("last_us").over(window) <= gap_us
    with_starts = buckets.withColumn(
        "session_us", when(is_same_session, None).otherwise(col("first_us"))
    )
    return with_starts.withColumn("session_us", F.max("session_us").over(window))
