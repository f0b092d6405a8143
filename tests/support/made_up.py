"""A small synthetic dataset of edge cases: ties, skewed keys, duplicates, nulls and malformed text.

All values are synthetic test data, including the secret, the addresses and the corrupted bodies.
Each table is shuffled and split across several files, so no job can rely on input order.
"""

import hashlib
import hmac
import json
import random
from datetime import timezone
from pathlib import Path

import numpy as np

from flowwarden.features import (
    FEATURE_ALIASES,
    FEATURE_COLUMNS,
    FEATURE_COUNT,
    FEATURE_NAMES,
    METADATA_KEYS,
)
from flowwarden.models.network import PARAMETER_SHAPES
from tests.support.tables import at, write_table

SECRET = "fixture-secret"
FILES_PER_TABLE = 3
SECONDS_PER_DAY = 86_400
NAN, INF = float("nan"), float("inf")

SENSORS = ["edge", "Edge", "büro", None]
NUMBER_TEXTS = [
    "1",
    "0",
    "-0.0",
    "2.5",
    "+3",
    ".5",
    "7.",
    "1e1",
    " 4\xa0",
    "",
    " ",
    "12d",
    "0x1F",
    "1_0",
    "1e999",
    "NaN",
    "٣",
]
TIME_TEXTS = [
    *(
        "2025-03-10T01:02:03",
        "2025-03-10 01:02:03.5Z",
        "2025-03-10T01:02:03.123456+05:30",
        "2024-02-29T23:59:59-23:59",
    ),
    *(
        "2025-02-29T00:00:00",
        "2025-03-10T24:00:00",
        "2025-03-10T01:02:60",
        "2025-03-10",
        "2025-03-10T01:02:03.1234567",
    ),
    *(
        "3/4/2025 7:05",
        "13/4/2025 17:05:09",
        "04/13/2025 00:00",
        "13/13/2025 1:00",
        "2/30/2025 1:00",
        "3/4/25 7:05",
        "soon",
    ),
]
LABELS = [
    *["BENIGN"] * 12,
    *(
        " BENIGN\xa0",
        "benign",
        "Bot",
        "DoS slowloris\t",
        "PortScan",
        "PortScan",
        "DDoS",
        "",
        " ",
        "Ünknown",
    ),
    *(
        "Web Attack \x96 XSS",
        "web attack \x85 brute force",
        "Web Attack\nXSS",
        "x WEB ATTACK: sql injection y",
    ),
]


def make_packet(
    packet_id: int, seconds: float, size: int = 100, reply: bool = False
) -> dict:
    client = ("10.0.0.2", 5000)
    server = ("10.0.0.1", 80)
    endpoint_fields = dict(
        zip(
            ("src_ip", "src_port", "dst_ip", "dst_port"),
            server + client if reply else client + server,
        )
    )
    return {
        "packet_id": packet_id,
        "sensor_name": "edge",
        "ts": at(seconds),
        "packet_len": size,
        **endpoint_fields,
    }


def packets(rng: random.Random) -> list[dict]:
    def generate_conversation(
        count: int, gaps: list[float], endpoint_pair: list[tuple], **common_fields
    ) -> list[dict]:
        rows = []
        offset_s = rng.uniform(0, 2 * SECONDS_PER_DAY)
        for _ in range(count):
            offset_s += rng.choice(gaps)
            (src_ip, src_port), (dst_ip, dst_port) = rng.sample(endpoint_pair, 2)
            sizes = {
                "packet_len": rng.choice([40, 40, 576, 1500]),
                "header_len": rng.choice([20, 32, None]),
            }
            endpoint_fields = {
                "src_ip": src_ip,
                "src_port": src_port,
                "dst_ip": dst_ip,
                "dst_port": dst_port,
            }
            rows.append(
                {
                    "ts": at(round(offset_s, 6)),
                    "tcp_window": rng.choice([0, 512, None]),
                    **sizes,
                    **endpoint_fields,
                    **common_fields,
                }
            )
        return rows

    backup_endpoints = [("10.0.0.9", 4040), ("10.0.0.1", 873)]
    rows = generate_conversation(
        1500,
        [0, 0.3, 1.7, 5, 9.999999],
        backup_endpoints,
        sensor_name="edge",
        proto="6",
    )
    rows += generate_conversation(
        700, [0, 0, 5, 10], backup_endpoints, sensor_name="Edge", proto="6"
    )
    endpoints = [
        (ip, port)
        for ip in ("10.0.0.1", "10.0.0.2", "", "::1")
        for port in (None, 0, 80)
    ] + [(None, 1)]
    for _ in range(60):
        common_fields = {
            "sensor_name": rng.choice(SENSORS[:3]),
            "proto": rng.choice(["6", "0", None]),
        }
        gaps = rng.choice([[0, 0.001, 2], [3, 10, 10], [1, 10, 10.000001, 400]])
        rows += generate_conversation(
            rng.choice([1, 2, 5, 90]),
            gaps,
            rng.choices(endpoints, k=2),
            **common_fields,
        )
    for row, packet_id in zip(rows, rng.sample(range(-100, 10 * len(rows)), len(rows))):
        row["packet_id"] = packet_id
    return rows + rng.choices(rows, k=100) + [rows[700]] * 300


def flow_summaries(rng: random.Random) -> list[dict]:
    metrics = ["duration_ms", "bytes", "packets", "mean_ps", "stddev_ps"]
    metric_columns = [
        "src2dst_bytes",
        "dst2src_bytes",
        *(f"bidirectional_{name}" for name in metrics),
    ]
    rows = [
        {
            "summary_id": index,
            "sensor_name": rng.choice(SENSORS),
            "exported_at": at(index),
            **{
                name: rng.choice(["10.0.0.1", "", None])
                for name in ("src_ip", "dst_ip")
            },
            **{
                name: rng.choice([0, 6, None])
                for name in ("src_port", "dst_port", "protocol")
            },
            **{
                name: rng.choice([0.0, 1.5, 900.0, -2.0, 1e35, NAN, INF, None])
                for name in metric_columns
            },
        }
        for index in range(60)
    ]
    return rows + rows[:5]


def _random_raw_keys(rng: random.Random) -> list[str]:
    names = [
        *FEATURE_NAMES,
        *sum(FEATURE_ALIASES.values(), ()),
        *sum(METADATA_KEYS.values(), ()),
        "Note",
        "ÖRT",
        "",
    ]
    formatters = [
        str,
        str,
        str.upper,
        str.lower,
        lambda key: f"\xa0{key.replace(' ', ' \t')} ",
    ]
    return [
        rng.choice(formatters)(name)
        for name in rng.choices(names, k=rng.choice([0, 8, 90]))
    ]


def _random_raw_value(rng: random.Random, key: str) -> str:
    if "time" in key.lower():
        return rng.choice(TIME_TEXTS)
    return (
        "1e39"
        if rng.random() < 0.002
        else rng.choice([*NUMBER_TEXTS, "2147483647.9", "-2147483649", " tcp "])
    )


def flow_posts(rng: random.Random) -> list[dict]:
    def random_json_object() -> str:
        json_literals = [
            "null",
            "true",
            "1.50",
            "6",
            "1E1",
            "1e999",
            "[1]",
            '{"a": {"Note": 2}}',
        ]
        members = [
            f"{json.dumps(key)}: {rng.choice(json_literals) if rng.random() < 0.3 else json.dumps(_random_raw_value(rng, key))}"
            for key in _random_raw_keys(rng)
        ]
        return "{" + ", ".join(members) + "}"

    def random_json_array() -> str:
        non_objects = ["null", "7", "[]", "[{}]", '"{}"']
        return (
            "["
            + ",".join(
                random_json_object() if rng.random() < 0.8 else rng.choice(non_objects)
                for _ in range(rng.randrange(6))
            )
            + "]"
        )

    edge_case_bodies = [
        None,
        "",
        " ",
        "42",
        '"ping"',
        "null",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
        "\xa0{}",
        "[{}",
        "{},{}",
        "\n[ ]\t",
    ]
    bodies = edge_case_bodies + [
        rng.choice([random_json_object, random_json_array])() for _ in range(90)
    ]
    rows = [
        {
            "post_id": post_id,
            "received_at": at(rng.randrange(-90, 90)),
            "sensor_name": rng.choice(SENSORS),
            "body": body,
        }
        for post_id, body in enumerate(bodies)
    ]
    return rows + rng.choices(rows, k=20)


def _generate_csv_lines(
    rng: random.Random, file_id: int, header: list[str], count: int, generate_value
) -> list[dict]:
    def format_line(fields: list[str]) -> str:
        return ",".join(
            f'"{field}"' if rng.random() < 0.05 else field for field in fields
        )

    lines = ["", " \t"][: rng.randrange(3)] + [format_line(header)]
    for _ in range(count):
        fields = [generate_value(name) for name in header]
        malformed_rows = [
            fields[: len(fields) // 2],
            [*fields, "x"],
            ["\xa0"],
            header,
            ['"a,""b"""c"d', 'e"f', '"open,', *fields],
        ]
        lines.append(
            format_line(fields if rng.random() < 0.8 else rng.choice(malformed_rows))
        )
    return [
        {"file_id": file_id, "line_no": 2 * index + file_id, "line": text}
        for index, text in enumerate(lines)
    ]


def flow_log_lines(rng: random.Random) -> list[dict]:
    rows = [
        row | {"sensor_name": rng.choice(SENSORS), "read_at": at(rng.randrange(99))}
        for file_id, count in enumerate([90, 0, 20, 20, 20, 20, 20])
        for row in _generate_csv_lines(
            rng,
            file_id,
            ["Src IP", *_random_raw_keys(rng)],
            count,
            lambda key: _random_raw_value(rng, key),
        )
    ]
    return rows + rng.choices(rows, k=40)


def capture_lines(rng: random.Random) -> list[dict]:
    def random_value(name: str) -> str:
        return (
            rng.choice(LABELS).replace("\n", " ")
            if "Label" in name
            else rng.choice(NUMBER_TEXTS)
        )

    full_header = [
        f" {name.replace(' ', '  ')}"
        for name in (*FEATURE_NAMES, "Label", "Label", "Flow Duration", "Idle Min")
    ]
    layouts = [
        (full_header, 150),
        (full_header, 0),
        (full_header, 40),
        (full_header[3:], 20),
        ([*FEATURE_NAMES, "label"], 5),
    ]
    files = [
        _generate_csv_lines(
            rng, file_id, rng.sample(header, len(header)), count, random_value
        )
        for file_id, (header, count) in enumerate(layouts)
    ]
    return [*sum(files, []), {"file_id": 9, "line_no": 1, "line": " "}]


def labeled_flows(rng: random.Random) -> list[dict]:
    def random_features(mean: float) -> dict:
        invalid_values = [NAN, INF, -INF, None]
        return {
            name: (
                rng.choice(invalid_values)
                if rng.random() < 0.02
                else rng.gauss(mean, 2)
            )
            for name in FEATURE_COLUMNS
        }

    duplicate_features = [random_features(0.5) for _ in range(8)]
    rows = []
    for index in range(500):
        label = rng.choice([*LABELS, None])
        features = (
            rng.choice(duplicate_features)
            if rng.random() < 0.15
            else random_features(0 if "BENIGN" in (label or "") else 1.5)
        )
        rows.append(
            {
                "sample_id": 7 * index - 50,
                "label": label,
                **features,
                "bwd_packet_length_min": 0.1,
            }
        )
    return rows


def make_signed_request(
    request_id: int,
    seconds: float,
    nonce: str,
    body: str | None,
    timestamp: str | None = None,
) -> dict:
    timestamp = (
        str(int(at(seconds).replace(tzinfo=timezone.utc).timestamp()))
        if timestamp is None
        else timestamp
    )
    signature = hmac.new(
        SECRET.encode(), f"{timestamp}.{nonce}.{body or ''}".encode(), hashlib.sha256
    ).hexdigest()
    headers = {"x_timestamp": timestamp, "x_nonce": nonce, "x_signature": signature}
    return {
        "request_id": request_id,
        "received_at": at(seconds),
        "body": body,
        **headers,
    }


def generate_event_body(rng: random.Random, fault_rate: float) -> str:
    number_values = [
        "443",
        '"443"',
        "443.0",
        "4.43e2",
        "-0",
        "0e999",
        "1e-30",
        "443.5",
        "2147483648",
        '" 1"',
        '"+7."',
        "1e999",
    ]
    number_values += [
        "9223372036854775807.0",
        "9223372036854775808",
        "443.0000000000000000000001",
        '"NaN"',
        "true",
        "null",
    ]
    string_values = [
        '""',
        '" "',
        '"10.0.0.1"',
        '"6:"',
        '"true"',
        '"{}"',
        json.dumps("😀" * 16),
        json.dumps("x" * 17),
        "6",
        "{}",
        "null",
    ]
    feature_values = [
        '{"Flow Duration": "NaN", "x": 1}',
        '{"Flow Duration": "a", "Flow Duration": "2"}',
        '{"a": 1, "a": null}',
    ]
    feature_values += [
        "{}",
        "null",
        "[]",
        '"{}"',
        '{"a": [1]}',
        '{"a": "inf"}',
        '{"a": 1e999}',
        '{"flow duration": 3}',
    ]
    choices = {
        "event_time": [json.dumps(text) for text in TIME_TEXTS] + ["null", "5"],
        "features_json": [
            '{"Flow Duration": 1.5, "Flow Bytes/s": "7"}',
            *feature_values,
        ],
        **dict.fromkeys(
            ("src_ip", "dst_ip", "sensor_name", "proto", "verdict"),
            [rng.choice(string_values[:7]), *string_values],
        ),
        **dict.fromkeys(
            ("flow_id", "src_port", "dst_port", "mlp_score", "iso_score"), number_values
        ),
        **dict.fromkeys(
            ("mlp_anom", "iso_anom", "is_anomaly"),
            [rng.choice(["true", "false"]), "null", '"true"', "1"],
        ),
    }
    members = [
        (key, rng.choice(values) if rng.random() < fault_rate else values[0])
        for key, values in choices.items()
    ]
    members = [member for member in members if rng.random() > fault_rate / 2]
    if rng.random() < 3 * fault_rate:
        key = rng.choice([*choices, "Verdict", "id", "stamp"])
        members.insert(
            rng.randrange(len(members) + 1),
            (key, rng.choice(choices.get(key, ["null"]))),
        )
    return "{" + ", ".join(f'"{key}" :{value}' for key, value in members) + "}"


def event_requests(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in rng.sample(range(5000), 500):
        seconds = rng.randrange(40) * 100 + rng.choice([0, 0, 0.000001, 0.7])
        now = int(at(seconds).replace(tzinfo=timezone.utc).timestamp())
        timestamps = [
            f" +{now}",
            f"{now:030}",
            f"{now - 120}",
            f"{now + 121}",
            "9" * 30,
            f"{now}.0",
            " ",
            "-5",
        ]
        nonce = rng.choice(
            [
                "stuck",
                "stuck",
                " STUCK\xa0",
                " ",
                "kept",
                f"n{rng.randrange(60)}",
                f"once{request_id}",
            ]
        )
        body = generate_event_body(rng, 0.05)
        body = (
            rng.choice([None, body[:-1], f"[{body}]", f"{body} x", f"\t{body}\n"])
            if rng.random() < 0.1
            else body
        )
        row = make_signed_request(
            request_id,
            seconds,
            nonce,
            body,
            rng.choice(timestamps) if rng.random() < 0.15 else None,
        )
        if rng.random() < 0.15:
            header = rng.choice(
                ["x_timestamp", "x_nonce", "x_signature", "x_signature"]
            )
            row[header] = rng.choice(
                [None, "", row[header].upper(), f" {row[header]}\t"]
            )
        rows.append(
            row | {"remote_addr": rng.choice(["172.20.0.1", "172.20.0.2", None])}
        )
    return rows


def request_nonces(_: random.Random) -> list[dict]:
    claims = [
        ("ingest", "Stuck", -10, 100),
        ("ingest", "stuck ", -20, 200),
        ("ingest", "KEPT", -5, 30 * SECONDS_PER_DAY),
    ]
    claims += [
        ("console", "n1", -5, 30 * SECONDS_PER_DAY),
        ("Ingest", "n2", -5, 9999),
        ("ingest", "old", -900, -600),
        ("ingest", "old", -800, -600),
    ]
    return [
        {
            "id": index,
            "scope": scope,
            "nonce": nonce,
            "created_at": at(created),
            "expires_at": at(expires),
        }
        for index, (scope, nonce, created, expires) in enumerate(claims)
    ]


def _random_address(rng: random.Random) -> str:
    return rng.choice(
        [
            "203.0.113.6",
            f"10.0.0.{rng.randrange(25)}",
            rng.choice(["", " ", "0.0.0.0", "::A", "::a", "é", "😀", "\uffff"]),
        ]
    )


def _random_offset_seconds(rng: random.Random) -> float:
    return (
        SECONDS_PER_DAY + rng.randrange(-60, 60) * 30 + rng.choice([0, 0, 0.000001, 11])
    )


def make_event(
    event_id: int, seconds: float, src_ip: str, dst_ip: str, **overrides
) -> dict:
    defaults = {
        "mlp_anom": True,
        "is_anomaly": True,
        "verdict": "anomaly",
        "features_json": "{}",
    }
    timestamps = {"event_time": at(seconds), "created_at": at(seconds)}
    return {
        "id": event_id,
        "src_ip": src_ip,
        "dst_ip": dst_ip,
        **timestamps,
        **defaults,
        **overrides,
    }


def flow_events(rng: random.Random) -> list[dict]:
    def random_features_json() -> str:
        values = [
            (
                rng.choice([*NUMBER_TEXTS, None, True, [1]])
                if rng.random() < 0.3
                else rng.gauss(0, 3)
            )
            for _ in FEATURE_NAMES
        ]
        text = json.dumps(dict(zip(FEATURE_NAMES, values)))
        invalid_payloads = [
            "",
            f"[{text}]",
            f"{text} x",
            text[:-1],
            text[:-1] + ', "Flow Duration": 1e39}',
            '{"Flow Duration": NaN}',
        ]
        return rng.choice(invalid_payloads) if rng.random() < 0.15 else text

    rows = []
    for event_id in rng.sample(range(9000), 400):
        rows.append(
            make_event(
                event_id,
                _random_offset_seconds(rng),
                _random_address(rng),
                _random_address(rng),
                created_at=at(_random_offset_seconds(rng)),
                sensor_name=rng.choice(SENSORS),
                dst_port=rng.choice([22, 80, None]),
                features_json=random_features_json(),
                mlp_score=rng.choice([0.1, 0.5, NAN, INF, None]),
                iso_score=rng.choice([-0.2, -0.1, NAN, None]),
                iso_anom=rng.choice([True, False, None]),
                is_anomaly=rng.random() < 0.5,
                verdict=rng.choice(["anomaly", "normal", 'Geprüft "x"']),
            )
        )
    hosts = [f"192.168.0.{octet}" for octet in rng.sample(range(200), 70)]
    hop_times = [*range(6), 5, *[0] * 63]
    chain = [
        make_event(9000 + hop, hop_times[hop], *hosts[hop : hop + 2])
        for hop in range(69)
    ]
    return [
        *rows,
        *chain,
        make_event(9100, 99, hosts[0], hosts[3]),
        make_event(9101, 0, "198.51.100.1", "203.0.113.6"),
    ]


def firewall_actions(rng: random.Random) -> list[dict]:
    action_types = [
        "BLOCK",
        "BLOCK",
        "block",
        "UNBLOCK",
        "Unblock",
        "BLOCK ",
        "",
        "NOTE",
    ]
    offsets = sorted(_random_offset_seconds(rng) for _ in range(400))
    return [
        {
            "id": 3 * index,
            "src_ip": (
                _random_address(rng) if index % 4 else f"10.0.1.{rng.randrange(40)}"
            ),
            "action_type": rng.choice(action_types),
            "created_at": at(seconds - rng.choice([0, 0, 0, 900])),
        }
        for index, seconds in enumerate(offsets)
    ]


def firewall_rules(rng: random.Random) -> list[dict]:
    snapshots = [
        ("east", -900),
        ("east", 600),
        ("west", 600),
        ("lab", -600),
        ("late", 9000),
    ]
    rows = [
        {
            "gateway": gateway,
            "listed_at": at(SECONDS_PER_DAY + seconds),
            "chain_name": rng.choice(["FORWARD"] * 5 + ["INPUT"]),
            "src_ip": rng.choice(
                [_random_address(rng), f"10.0.1.{rng.randrange(50)}", None]
            ),
            "jump": rng.choice(["DROP"] * 5 + ["drop", None]),
        }
        for gateway, seconds in snapshots
        for _ in range(50)
    ]
    return [
        *rows,
        {
            "gateway": "lab",
            "listed_at": at(SECONDS_PER_DAY - 300),
            "chain_name": "INPUT",
        },
    ]


def bundle(name: str, seed: int, trees: int = 0) -> dict:
    rng = np.random.default_rng(seed)
    forest = []
    for tree in range(trees):
        for node in range(9):
            split = {
                "feature": int(rng.integers(FEATURE_COUNT)) + 1,
                "threshold": rng.normal(),
            }
            children = {"left_node": 2 * node + 1, "right_node": 2 * node + 2}
            samples = 12 if node == 0 else int(rng.integers(1, 5))
            forest.append(
                {
                    "tree": 5 * tree,
                    "node": node,
                    "samples": samples,
                    **(split | children if node < 4 else {}),
                }
            )
    return {
        "model_name": name,
        "feature_names": list(FEATURE_NAMES),
        "scaler_mean": rng.normal(size=FEATURE_COUNT).tolist(),
        "scaler_scale": [0.0, *rng.uniform(1, 3, FEATURE_COUNT - 1)],
        **{
            param: rng.normal(0, 0.2, shape).tolist()
            for param, shape in PARAMETER_SHAPES.items()
        },
        "forest": forest[::-1] or None,
    }


def make_single_packet_detector() -> dict:
    """Build a model bundle that flags only flows with the extreme packet rate produced by a single packet."""
    weights = {
        "w1": [[float(index == 31) for index in range(34)]] * 100,
        "w2": [[1.0] * 100] * 50,
        "w3": [1.0] * 50,
    }
    return bundle("live", 0) | weights | {"b3": -1e6}


def model_bundles(_: random.Random) -> list[dict]:
    return [
        bundle("live", 5, trees=4),
        bundle("candidate", 2),
        bundle("swapped", 3) | {"feature_names": FEATURE_NAMES[::-1]},
    ]


TABLE_GENERATORS = (
    *(
        packets,
        flow_summaries,
        flow_posts,
        flow_log_lines,
        capture_lines,
        labeled_flows,
        event_requests,
    ),
    *(request_nonces, flow_events, firewall_actions, firewall_rules, model_bundles),
)


def write_all_tables(folder: Path, seed: int) -> None:
    """Generate every synthetic table and write it to the data folder."""
    for generator in TABLE_GENERATORS:
        rng = random.Random(seed)
        rows = generator(rng)
        write_table(
            folder, generator.__name__, rng.sample(rows, len(rows)), FILES_PER_TABLE
        )
