"""Per-source packet statistics for detecting scans and floods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, shiftright

from flowwarden.functions.times import utc_date
from flowwarden.operators.flows import ip_packets
from flowwarden.session import materialize

# 2^13 HyperLogLog registers give a standard error of 1.2%. Small sets use a sparse form that is nearly exact.
_SKETCH_BITS = 13


def estimate_source_fanout(packets: DataFrame) -> DataFrame:
    """Estimate the number of distinct `hosts` and `ports` contacted per source and UTC day.

    Duplicate packets do not affect distinct counts or min/max, so no deduplication is needed.
    """

    def approx_distinct_sql(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS}))"

    return (
        ip_packets(packets)
        .groupBy("src_ip", utc_date("ts").alias("packet_date"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            # Hash the address because the sketch ignores empty strings.
            F.expr(approx_distinct_sql("xxhash64(dst_ip)")).alias("hosts"),
            F.expr(approx_distinct_sql("dst_port")).alias("ports"),
        )
    )


def find_heavy_hitters(packets: DataFrame, min_share: float) -> DataFrame:
    """Return the sources that sent at least `min_share` of all distinct packets.

    Packet IDs are aggregated into 64-bit bitmaps before the shuffle. This deduplicates them exactly,
    and sources with denser packet IDs shuffle fewer rows.
    """
    bitmaps = (
        packets.where(col("src_ip").isNotNull())
        .groupBy("src_ip", shiftright("packet_id", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(packet_id & 63))) AS ids"))
    )
    source_counts = materialize(
        bitmaps.groupBy("src_ip").agg(F.sum(bit_count("ids")).alias("packets"))
    )
    total = source_counts.agg(F.sum("packets")).first()[0] or 0
    return source_counts.where(col("packets") / max(total, 1) >= min_share).withColumn(
        "total_packets", lit(total).cast("bigint")
    )
