"""Basic sensor output: flow records with ten features, sent as small JSON batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from flowwarden.features import FEATURE_NAMES, METADATA_KEYS, UNSPECIFIED_IP
from flowwarden.functions.common import floor_divide
from flowwarden.functions.times import format_iso_timestamp, iso_time, utc_date
from flowwarden.functions.vectors import (
    feature_vector,
    features_as_struct,
    mask_non_sensor_features,
)
from flowwarden.operators.flows import MIN_DURATION_S

RECORDS_PER_BODY = 20

# The destination port is omitted because it is already sent as a feature.
_SENT_METADATA = {
    "event_time": "string",
    "src_ip": "string",
    "dst_ip": "string",
    "src_port": "int",
    "proto": "string",
}


def flows_to_records(flows: DataFrame) -> DataFrame:
    """Convert packet-derived flows to ten-feature sensor records. A source port or protocol of 0 becomes null."""
    return flows.select(
        "record_id",
        "event_time",
        "sensor_name",
        "src_ip",
        expr("nullif(src_port, 0) AS src_port"),
        "dst_ip",
        expr("nvl(dst_port, 0) AS dst_port"),
        expr("nullif(proto, '0') AS proto"),
        col("ended_at").alias("exported_at"),
        mask_non_sensor_features(),
    )


def summaries_to_records(summaries: DataFrame) -> DataFrame:
    """Deduplicate flow meter summaries and convert them to flow records. Null, NaN and infinite metrics become 0."""

    def finite_or_zero(column: str) -> str:
        return f"if(abs({column}) < double('inf'), {column}, 0)"

    duration_s = f"greatest({finite_or_zero('bidirectional_duration_ms')} / 1000, {MIN_DURATION_S})"
    features = feature_vector(
        {
            "packet_length_std": finite_or_zero("bidirectional_stddev_ps"),
            "total_length_of_bwd_packets": finite_or_zero("dst2src_bytes"),
            "subflow_bwd_bytes": finite_or_zero("dst2src_bytes"),
            "destination_port": "nvl(dst_port, 0)",
            "total_length_of_fwd_packets": finite_or_zero("src2dst_bytes"),
            "subflow_fwd_bytes": finite_or_zero("src2dst_bytes"),
            "packet_length_mean": finite_or_zero("bidirectional_mean_ps"),
            "flow_duration": f"{finite_or_zero('bidirectional_duration_ms')} * 1000",
            "flow_bytes_s": f"{finite_or_zero('bidirectional_bytes')} / {duration_s}",
            "flow_packets_s": f"{finite_or_zero('bidirectional_packets')} / {duration_s}",
        }
    )
    return summaries.distinct().select(
        col("summary_id").alias("record_id"),
        col("exported_at").alias("event_time"),
        "sensor_name",
        expr(f"nvl(src_ip, '{UNSPECIFIED_IP}') AS src_ip"),
        expr("nullif(src_port, 0) AS src_port"),
        expr(f"nvl(dst_ip, '{UNSPECIFIED_IP}') AS dst_ip"),
        expr("nvl(dst_port, 0) AS dst_port"),
        expr("string(nullif(protocol, 0)) AS proto"),
        "exported_at",
        features,
    )


def serialize_posts(
    records: DataFrame, records_per_body: int = RECORDS_PER_BODY
) -> DataFrame:
    """Serialize flow records into a posts table for the scoring jobs, including the `record_ids` of each body.

    A single record becomes a JSON object, and multiple records become an array. Each sensor's records are
    batched within hash buckets to spread high-volume sensors across tasks. A body never spans two dates.
    """
    if records_per_body < 1:
        raise ValueError("a body must hold at least one record")
    columns = {name: col(name) for name in _SENT_METADATA} | {
        "event_time": format_iso_timestamp(col("event_time"))
    }
    metadata = [value.alias(METADATA_KEYS[name][0]) for name, value in columns.items()]
    record_json = to_json(struct(*metadata, "named.*"), {"ignoreNullFields": "false"})

    num_buckets = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_number = F.row_number().over(
        Window.partitionBy("sensor_name", "lane").orderBy("record_id")
    )
    bodies = (
        records.withColumn(
            "lane",
            struct(
                utc_date("exported_at"), pmod(xxhash64("record_id"), lit(num_buckets))
            ),
        )
        .withColumn("place", row_number)
        .withColumn("named", features_as_struct())
        .groupBy(
            "sensor_name", "lane", floor_divide(col("place") - 1, records_per_body)
        )
        .agg(
            F.max("exported_at").alias("received_at"),
            sort_array(
                collect_list(struct("record_id", record_json.alias("text")))
            ).alias("items"),
        )
    )
    return bodies.selectExpr(
        "items[0].record_id AS post_id",
        "received_at",
        "sensor_name",
        "if(size(items) = 1, items[0].text, concat('[', array_join(items.text, ','), ']')) AS body",
        "items.record_id AS record_ids",
    )


def deserialize_sensor_posts(posts: DataFrame) -> DataFrame:
    """Parse flow records from `serialize_posts` output. The schema is known, so Spark parses the JSON natively."""
    fields = [
        f"`{METADATA_KEYS[name][0]}`: {data_type}"
        for name, data_type in _SENT_METADATA.items()
    ]
    fields += [f"`{name}`: double" for name in FEATURE_NAMES]
    records = from_json("body", f"array<struct<{', '.join(fields)}>>")
    return (
        posts.select(
            "sensor_name",
            "received_at",
            "record_ids",
            posexplode_outer(records).alias("place", "record"),
        )
        .selectExpr(
            "record_ids[place] AS record_id",
            "sensor_name",
            "received_at AS exported_at",
            *(
                f"record.`{METADATA_KEYS[name][0]}` AS {name}"
                for name in _SENT_METADATA
            ),
            "array("
            + ", ".join(f"record.`{name}`" for name in FEATURE_NAMES)
            + ") AS features",
        )
        .withColumn("event_time", iso_time(col("event_time")))
    )
