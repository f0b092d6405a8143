"""Feature and metadata names shared by sensors, models and the event store."""

# Model input features. Scalers and weights index them by position, so the order is part of the format.
FEATURE_NAMES = (
    "Packet Length Std",
    "Total Length of Bwd Packets",
    "Subflow Bwd Bytes",
    "Destination Port",
    "Packet Length Variance",
    "Bwd Packet Length Mean",
    "Avg Bwd Segment Size",
    "Bwd Packet Length Max",
    "Init_Win_bytes_backward",
    "Total Length of Fwd Packets",
    "Subflow Fwd Bytes",
    "Init_Win_bytes_forward",
    "Average Packet Size",
    "Packet Length Mean",
    "Max Packet Length",
    "Fwd Packet Length Max",
    "Flow IAT Max",
    "Bwd Header Length",
    "Flow Duration",
    "Fwd IAT Max",
    "Fwd Header Length",
    "Fwd IAT Total",
    "Fwd IAT Mean",
    "Flow IAT Mean",
    "Flow Bytes/s",
    "Bwd Packet Length Std",
    "Subflow Bwd Packets",
    "Total Backward Packets",
    "Fwd Packet Length Mean",
    "Avg Fwd Segment Size",
    "Bwd Packet Length Min",
    "Flow Packets/s",
    "Fwd Packets/s",
    "Bwd Packets/s",
)

# Alternative feature names used by flow meters, in order of precedence.
FEATURE_ALIASES = {
    "Total Length of Bwd Packets": (
        "Total Length of Backward Packets",
        "TotLen Bwd Pkts",
    ),
    "Destination Port": ("Dst Port", "Dest Port"),
    "Init_Win_bytes_backward": ("Init Win bytes backward",),
    "Total Length of Fwd Packets": (
        "Total Length of Forward Packets",
        "TotLen Fwd Pkts",
    ),
    "Init_Win_bytes_forward": ("Init Win bytes forward",),
    "Flow Bytes/s": ("FlowBytes/s",),
    "Total Backward Packets": ("Total Bwd Packets", "Tot Bwd Pkts"),
    "Flow Packets/s": ("FlowPackets/s",),
    "Fwd Packets/s": ("FwdPackets/s",),
    "Bwd Packets/s": ("BwdPackets/s",),
}

# Candidate keys for each metadata field in a raw flow record, in order of precedence.
METADATA_KEYS = {
    "event_time": ("Timestamp", "Flow Start Time", "Start Time", "time", "Time"),
    "src_ip": ("Source IP", "Src IP", "src_ip", "src"),
    "dst_ip": ("Destination IP", "Dst IP", "dest_ip", "dst"),
    "src_port": ("Source Port", "Src Port", "src_port"),
    "dst_port": ("Destination Port", "Dst Port", "dest_port"),
    "proto": ("Protocol", "proto"),
}

FEATURE_COUNT = len(FEATURE_NAMES)
FEATURE_COLUMNS = tuple(
    name.lower().replace(" ", "_").replace("/", "_") for name in FEATURE_NAMES
)

# The ten features a basic sensor measures; it reports the others as 0.
SENSOR_COLUMNS = (
    "packet_length_std",
    "total_length_of_bwd_packets",
    "subflow_bwd_bytes",
    "destination_port",
    "total_length_of_fwd_packets",
    "subflow_fwd_bytes",
    "packet_length_mean",
    "flow_duration",
    "flow_bytes_s",
    "flow_packets_s",
)

# Columns that record when and where a flow was observed.
FLOW_METADATA = (
    "event_time",
    "sensor_name",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "proto",
)

# Placeholder for a missing IP address.
UNSPECIFIED_IP = "0.0.0.0"
