"""Declared schemas of the input tables. Timestamps are UTC instants."""

from flowwarden.features import FEATURE_COLUMNS

FEATURES_SCHEMA = ", ".join(f"{column} double" for column in FEATURE_COLUMNS)

# The 15 fields that a scoring service sends to the event store.
EVENT_FIELDS = {
    "event_time": "timestamp",
    "sensor_name": "string",
    "flow_id": "bigint",
    "src_ip": "string",
    "src_port": "int",
    "dst_ip": "string",
    "dst_port": "int",
    "proto": "string",
    "features_json": "string",
    "mlp_score": "double",
    "mlp_anom": "boolean",
    "iso_score": "double",
    "iso_anom": "boolean",
    "is_anomaly": "boolean",
    "verdict": "string",
}

# The 17 columns of a stored event.
EVENT_COLUMNS = {
    "id": "bigint",
    "event_time": "timestamp",
    "created_at": "timestamp",
    **EVENT_FIELDS,
}

FOREST_NODE_SCHEMA = "tree int, node int, feature int, threshold double, left_node int, right_node int, samples int"


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


TABLE_SCHEMAS = {
    "packets": """
        packet_id bigint, sensor_name string, ts timestamp, src_ip string, src_port int, dst_ip string,
        dst_port int, proto string, packet_len int, header_len int, tcp_window int""",
    "flow_summaries": """
        summary_id bigint, sensor_name string, exported_at timestamp, src_ip string, src_port int,
        dst_ip string, dst_port int, protocol int, bidirectional_duration_ms double, src2dst_bytes double,
        dst2src_bytes double, bidirectional_bytes double, bidirectional_packets double,
        bidirectional_mean_ps double, bidirectional_stddev_ps double""",
    "flow_posts": "post_id bigint, received_at timestamp, sensor_name string, body string",
    "flow_log_lines": "file_id bigint, line_no bigint, sensor_name string, read_at timestamp, line string",
    "capture_lines": "file_id bigint, line_no bigint, line string",
    "labeled_flows": f"sample_id bigint, label string, {FEATURES_SCHEMA}",
    "event_requests": """
        request_id bigint, received_at timestamp, remote_addr string, x_timestamp string, x_nonce string,
        x_signature string, body string""",
    "request_nonces": "id bigint, scope string, nonce string, created_at timestamp, expires_at timestamp",
    "flow_events": to_ddl(EVENT_COLUMNS),
    "firewall_actions": """
        id bigint, src_ip string, action_type string, target string, description string, created_at timestamp""",
    "firewall_rules": "gateway string, listed_at timestamp, chain_name string, src_ip string, jump string",
    "model_bundles": f"""
        model_name string, feature_names array<string>, scaler_mean array<double>, scaler_scale array<double>,
        w1 array<array<double>>, b1 array<double>, w2 array<array<double>>, b2 array<double>,
        w3 array<double>, b3 double, forest array<struct<{FOREST_NODE_SCHEMA}>>""",
}
