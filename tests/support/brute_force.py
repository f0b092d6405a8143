"""Row-by-row reference implementations of the jobs, written for clarity and sharing no logic with the library."""

import csv
import hashlib
import hmac
import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import regex

from flowwarden.features import (
    FEATURE_ALIASES,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    METADATA_KEYS,
    SENSOR_COLUMNS,
)
from flowwarden.sources.schemas import EVENT_FIELDS
from tests.support.made_up import SECRET
from tests.support.tables import load

MICROSECOND = timedelta(microseconds=1)
HELD_OUT_LABELS = {"Bot", "DoS slowloris", "DoS Slowhttptest"}


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def distinct(rows: list[dict], *keys: str) -> list[dict]:
    return list({tuple(row[key] for key in keys): row for row in rows}.values())


def trim(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def clean_name(text: str) -> str:
    return regex.sub(r"\p{White_Space}+", " ", trim(text))


def parse_number(text) -> float | None:
    if isinstance(text, str) and regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def finite_or_zero(value: float | None) -> float:
    return value if value is not None and math.isfinite(value) else 0.0


def parse_iso_timestamp(text: str) -> datetime | None:
    if not regex.fullmatch(
        r"(?a)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", text
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def parse_slash_timestamp(text: str) -> datetime | None:
    if not regex.fullmatch(r"(?a)\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?", text):
        return None
    first, second, year, *time_parts = map(int, regex.split("[/ :]", text))
    try:
        return datetime(
            year, *((second, first) if first > 12 else (first, second)), *time_parts
        )
    except ValueError:
        return None


class JsonNumber(str):
    """A JSON number preserved as its original text."""


class JsonObjectPairs(list):
    """A JSON object represented as an ordered list of key-value pairs."""


def parse_json(text: str | None):
    """Parse standard JSON, returning `None` for invalid input."""
    try:
        return json.loads(
            text,
            object_pairs_hook=JsonObjectPairs,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except (TypeError, ValueError):
        return None


def group_packets_into_flows(
    folder, idle_s: float = 10, active_s: float = 300
) -> list[tuple[list[dict], str]]:
    """Return each flow's ordered packets, tagged with their direction, and its expiry reason."""

    def source_endpoint(packet):
        return packet["src_ip"], packet["src_port"]

    def conversation_key(packet):
        return (
            packet["sensor_name"],
            packet["proto"],
            frozenset(
                {source_endpoint(packet), (packet["dst_ip"], packet["dst_port"])}
            ),
        )

    valid_packets = [
        row
        for row in distinct(load(folder, "packets"), "packet_id")
        if None not in (row["src_ip"], row["dst_ip"])
    ]
    flows = []
    for rows in group_by(valid_packets, conversation_key).values():
        flow = []
        for packet in sorted(rows, key=lambda row: (row["ts"], row["packet_id"])):
            is_idle = flow and packet["ts"] - flow[-1]["ts"] > timedelta(seconds=idle_s)
            if is_idle or (
                flow and packet["ts"] - flow[0]["ts"] >= timedelta(seconds=active_s)
            ):
                flows.append((flow, "idle" if is_idle else "active"))
                flow = []
            first = flow[0] if flow else packet
            position = {"first_packet_id": first["packet_id"], "seq_no": len(flow) + 1}
            gap = (packet["ts"] - flow[-1]["ts"]) // MICROSECOND if flow else None
            flow.append(
                packet
                | position
                | {
                    "is_forward": source_endpoint(packet) == source_endpoint(first),
                    "gap_us": gap,
                }
            )
        flows.append((flow, "idle"))
    return flows


def flow_rows(folder, **timeouts) -> list[dict]:
    def mean(values):
        return statistics.fmean(values) if values else 0

    def variance(values):
        return statistics.variance(values) if len(values) > 1 else 0

    def gaps_us(packets):
        return [
            (later["ts"] - earlier["ts"]) // MICROSECOND
            for earlier, later in zip(packets, packets[1:])
        ]

    def initial_tcp_window(packets):
        return (
            packets[0]["tcp_window"]
            if packets and packets[0]["tcp_window"] is not None
            else -1
        )

    rows = []
    for flow, expiry in group_packets_into_flows(folder, **timeouts):
        forward, backward = (
            [packet for packet in flow if packet["is_forward"] == is_forward]
            for is_forward in (True, False)
        )
        sizes, fwd_sizes, bwd_sizes = (
            [packet["packet_len"] for packet in subset]
            for subset in (flow, forward, backward)
        )
        duration_s = max(sum(gaps_us(flow)) / 1e6, 1e-9)
        values = [
            *(
                math.sqrt(variance(sizes)),
                sum(bwd_sizes),
                sum(bwd_sizes),
                flow[0]["dst_port"] or 0,
                variance(sizes),
            ),
            *(
                mean(bwd_sizes),
                mean(bwd_sizes),
                max(bwd_sizes, default=0),
                initial_tcp_window(backward),
                sum(fwd_sizes),
                sum(fwd_sizes),
            ),
            *(
                initial_tcp_window(forward),
                mean(sizes),
                mean(sizes),
                max(sizes),
                max(fwd_sizes),
                max(gaps_us(flow), default=0),
            ),
            *(
                sum(packet["header_len"] or 0 for packet in backward),
                sum(gaps_us(flow)),
                max(gaps_us(forward), default=0),
            ),
            *(
                sum(packet["header_len"] or 0 for packet in forward),
                sum(gaps_us(forward)),
                mean(gaps_us(forward)),
            ),
            *(
                mean(gaps_us(flow)),
                sum(sizes) / duration_s,
                math.sqrt(variance(bwd_sizes)),
                len(bwd_sizes),
                len(bwd_sizes),
            ),
            *(
                mean(fwd_sizes),
                mean(fwd_sizes),
                min(bwd_sizes, default=0),
                *(len(subset) / duration_s for subset in (sizes, fwd_sizes, bwd_sizes)),
            ),
        ]
        timestamps = {
            "event_time": flow[0]["ts"],
            "started_at": flow[0]["ts"],
            "ended_at": flow[-1]["ts"],
        }
        rows.append(
            flow[0]
            | timestamps
            | {"packets": len(flow), "expiry": expiry}
            | dict(zip(FEATURE_COLUMNS, values, strict=True))
        )
    return rows


def zero_non_sensor_features(row: dict) -> dict:
    return row | {name: 0.0 for name in FEATURE_COLUMNS if name not in SENSOR_COLUMNS}


def sensor_rows(folder) -> list[dict]:
    return [
        zero_non_sensor_features(row)
        | {
            "src_port": row["src_port"] or None,
            "proto": None if row["proto"] == "0" else row["proto"],
        }
        for row in flow_rows(folder)
    ]


def get_candidate_values(pairs: list[tuple], aliases) -> list:
    """Return the non-null, non-blank values whose keys match any alias, in priority order."""
    matches = []
    for alias in aliases:
        matches += [value for key, value in pairs if key == alias][-1:]
        matches += [value for key, value in pairs if key.lower() == alias.lower()][-1:]
    return [
        value
        for value in (trim(v) if isinstance(v, str) else v for v in matches)
        if value is not None and value != ""
    ]


def parse_raw_flow(pairs, arrival_time: datetime) -> dict:
    pairs = [(clean_name(key), value) for key, value in pairs]
    selected_values = [
        get_candidate_values(pairs, (name, *FEATURE_ALIASES.get(name, ())))[:1]
        for name in FEATURE_NAMES
    ]
    row = {
        column: (parse_number(matches[0]) if matches else 0) or 0.0
        for column, matches in zip(FEATURE_COLUMNS, selected_values)
    }
    for field, aliases in METADATA_KEYS.items():
        row[field] = next(
            (
                str(value)
                for value in get_candidate_values(pairs, aliases)
                if isinstance(value, str)
            ),
            None,
        )
    row["event_time"] = (
        parse_iso_timestamp(row["event_time"] or "")
        or parse_slash_timestamp(row["event_time"] or "")
        or arrival_time
    )
    for side in ("src", "dst"):
        port = parse_number(row[f"{side}_port"])
        row[f"{side}_port"] = (
            int(port) if port is not None and -(2**31) <= int(port) < 2**31 else None
        )
        row[f"{side}_ip"] = row[f"{side}_ip"] or "0.0.0.0"
    return row | {"taken": selected_values, "keys": {key.lower() for key, _ in pairs}}


def post_elements(folder) -> list[tuple[dict, str, list]]:
    results = []
    for post in distinct(load(folder, "flow_posts"), "post_id"):
        value = parse_json(post["body"])
        shape = {JsonObjectPairs: "object", list: "array"}.get(type(value), "invalid")
        results.append(
            (post, shape, {"object": [value], "array": value, "invalid": []}[shape])
        )
    return results


def posted_flows(folder) -> list[dict]:
    return [
        post | {"item_no": item_no} | parse_raw_flow(element, post["received_at"])
        for post, _, elements in post_elements(folder)
        for item_no, element in enumerate(elements, 1)
        if isinstance(element, JsonObjectPairs)
    ]


def parse_csv_files(folder, table: str) -> dict[int, tuple[list[str], list[dict]]]:
    """Map each file ID to its normalized header names and its data lines with parsed `fields`."""
    files = {}
    for file_id, rows in group_by(
        distinct(load(folder, table), "file_id", "line_no"), "file_id"
    ).items():
        non_blank_rows = sorted(
            (row for row in rows if trim(row["line"])), key=lambda row: row["line_no"]
        )
        parsed = [
            row | {"fields": next(csv.reader([row["line"]]))} for row in non_blank_rows
        ]
        files[file_id] = (
            [clean_name(name) for name in parsed[0]["fields"]] if parsed else []
        ), parsed[1:]
    return files


def log_records(folder) -> list[dict]:
    rows = []
    for names, lines in parse_csv_files(folder, "flow_log_lines").values():
        for line in lines:
            field_count_diff = len(line["fields"]) - len(names)
            fit = (
                "cut"
                if field_count_diff > 0
                else "padded" if field_count_diff else "exact"
            )
            rows.append(
                line
                | {
                    "field_names": names,
                    "field_values": (line["fields"] + [""] * -field_count_diff)[
                        : len(names)
                    ],
                    "fit": fit,
                }
            )
    return rows


def logged_flows(folder) -> list[dict]:
    return [
        row
        | parse_raw_flow(zip(row["field_names"], row["field_values"]), row["read_at"])
        for row in log_records(folder)
    ]


def clean_label(raw: str | None) -> str:
    label = trim(raw or "")
    for suffix in ("Brute Force", "XSS", "SQL Injection"):
        label = regex.sub(
            f"(?ai)Web Attack[^\n]*{suffix}", f"Web Attack - {suffix}", label
        )
    return label


def capture_rows(folder) -> list[dict]:
    rows = []
    for names, lines in parse_csv_files(folder, "capture_lines").values():
        for line in lines if "Label" in names else []:
            fields = dict(
                reversed(list(zip(names, line["fields"] + [""] * len(names))))
            )
            label = clean_label(fields["Label"])
            dataset = {"": "unlabelled", "BENIGN": "benign"}.get(label, "attack")
            values = [
                parse_number(trim(fields.get(name, ""))) or 0.0
                for name in FEATURE_NAMES
            ]
            has_all_features = set(FEATURE_NAMES) <= set(names)
            rows.append(
                line
                | {"label": label, "dataset": dataset, "usable": has_all_features}
                | dict(zip(FEATURE_COLUMNS, values))
            )
    return rows


def cleaned_flows(folder) -> list[dict]:
    return [
        row
        | {name: finite_or_zero(row[name]) for name in FEATURE_COLUMNS}
        | {"label": clean_label(row["label"])}
        for row in load(folder, "labeled_flows")
    ]


def labeled_samples(folder) -> list[dict]:
    return [
        row | {"y": int(row["label"] != "BENIGN")}
        for row in cleaned_flows(folder)
        if row["label"]
    ]


def compute_test_quotas(labels: list[str]) -> dict[str, int]:
    """Return the number of test set rows for each label."""
    label_counts = Counter(labels)
    known_counts = {
        label: size
        for label, size in label_counts.items()
        if label != "BENIGN" and label not in HELD_OUT_LABELS
    }
    total = sum(known_counts.values())
    test_size = math.ceil(total / 5)
    quotas = {label: test_size * size // total for label, size in known_counts.items()}
    for label in sorted(
        known_counts,
        key=lambda label: (-(test_size * known_counts[label] % total), label),
    )[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    quotas |= {label: label_counts[label] for label in HELD_OUT_LABELS} | {
        "BENIGN": math.ceil(label_counts["BENIGN"] / 5)
    }
    return {label: count for label, count in quotas.items() if count}


def to_float32_features(row: dict) -> dict | None:
    with np.errstate(over="ignore"):
        values = np.array([row[name] for name in FEATURE_COLUMNS], np.float32)
    return dict(zip(FEATURE_COLUMNS, values)) if np.isfinite(values).all() else None


class Model:
    """Reference model that scores one flow at a time using a stored model bundle."""

    def __init__(self, bundle: dict) -> None:
        self.parts = {
            name: np.array(bundle[name])
            for name in ("w1", "b1", "w2", "b2", "w3", "b3")
        }
        self.mean = np.array(bundle["scaler_mean"])
        self.scale = np.array([scale or 1 for scale in bundle["scaler_scale"]])
        self.trees = [
            {node["node"]: node for node in nodes}
            for nodes in group_by(bundle["forest"] or [], "tree").values()
        ]

    @classmethod
    def named(cls, folder, name: str = "live") -> "Model":
        return cls(
            next(
                row
                for row in load(folder, "model_bundles")
                if row["model_name"] == name
            )
        )

    def scaled(self, row: dict) -> np.ndarray:
        return (
            np.array([row[name] for name in FEATURE_COLUMNS], float) - self.mean
        ) / self.scale

    def logit(self, values: np.ndarray) -> float:
        for layer in "12":
            values = np.maximum(
                0, self.parts[f"b{layer}"] + self.parts[f"w{layer}"] @ values
            )
        return float(self.parts["b3"] + self.parts["w3"] @ values)

    def classify(self, row: dict) -> float:
        return round(1 / (1 + math.exp(min(-self.logit(self.scaled(row)), 700))), 6)

    def isolate(self, row: dict) -> float | None:
        def average_path_length(n):
            return (
                0
                if n <= 1
                else (
                    1
                    if n == 2
                    else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
                )
            )

        values, path_length = self.scaled(row).tolist(), 0
        for tree in self.trees:
            node = tree[0]
            while node["feature"] is not None:
                node = tree[
                    node[
                        (
                            "left_node"
                            if values[node["feature"] - 1] <= node["threshold"]
                            else "right_node"
                        )
                    ]
                ]
                path_length += 1
            path_length += average_path_length(node["samples"])
        return (
            round(
                0.5
                - 2
                ** (
                    -path_length
                    / sum(
                        average_path_length(tree[0]["samples"]) for tree in self.trees
                    )
                ),
                6,
            )
            if self.trees
            else None
        )

    def verdict(self, row: dict) -> dict:
        mlp_score = self.classify(row)
        iso_score = self.isolate(row)
        flags = {
            "mlp_anom": mlp_score >= 0.5,
            "iso_anom": None if iso_score is None else iso_score < -0.1,
        }
        is_anomaly = any(flags.values())
        return {
            "mlp_score": mlp_score,
            "iso_score": iso_score,
            **flags,
            "is_anomaly": is_anomaly,
            "verdict": "anomaly" if is_anomaly else "normal",
        }

    def live_verdict(self, row: dict) -> dict | None:
        """Return the verdict for the features cast to float32, or `None` if they overflow."""
        return (
            self.verdict(features) if (features := to_float32_features(row)) else None
        )

    def live_events(self, rows: list[dict]) -> list[dict]:
        return [row | verdict for row in rows if (verdict := self.live_verdict(row))]


def scored_samples(folder, name: str = "live") -> list[dict]:
    model = Model.named(folder, name)
    return [
        row | {"score": (score := model.classify(row)), "predicted": int(score >= 0.5)}
        for row in labeled_samples(folder)
    ]


def pairwise_auc(rows: list[dict], score_column: str = "score") -> float | None:
    benign, attacks = (
        np.array([row[score_column] for row in rows if row["y"] == y]) for y in (0, 1)
    )
    if not len(benign) or not len(attacks):
        return None
    return float(
        np.mean(
            [
                np.mean(attack > benign) + np.mean(attack == benign) / 2
                for attack in attacks
            ]
        )
    )


def parse_stored_features(text: str) -> dict:
    value = parse_json(text)
    fields = dict(value) if isinstance(value, JsonObjectPairs) else {}
    return {
        column: parse_number(fields.get(name)) or 0.0
        for name, column in zip(FEATURE_NAMES, FEATURE_COLUMNS)
    }


def _parse_field_value(field: str, value):
    """Convert a JSON value to the event field's type, returning `None` if it is invalid for that field."""
    max_lengths = {
        "sensor_name": 64,
        "src_ip": 45,
        "dst_ip": 45,
        "proto": 16,
        "verdict": 16,
    }
    bit_widths = {"src_port": 32, "dst_port": 32, "flow_id": 64}
    if field == "event_time":
        return parse_iso_timestamp(value) if type(value) is str else None
    if field in max_lengths:
        return (
            value if type(value) is str and len(value) <= max_lengths[field] else None
        )
    if field in bit_widths:
        number = Decimal(value if parse_number(value) is not None else "0.5")
        limit = 2 ** (bit_widths[field] - 1)
        return (
            int(number)
            if number == number.to_integral_value() and -limit <= number < limit
            else None
        )
    if field == "features_json":
        is_object = isinstance(value, JsonObjectPairs)
        is_valid = is_object and all(
            parse_number(v) is not None or v in ("NaN", "Infinity", "-Infinity")
            for v in dict(value).values()
        )
        return dict(value) if is_valid else None
    return (
        parse_number(value)
        if field.endswith("score")
        else value if isinstance(value, bool) else None
    )


def parse_event_body(body: str | None) -> tuple[str, dict | None]:
    """Return the body's validation status and the parsed event (`None` if invalid)."""
    value = parse_json(body)
    if not isinstance(value, JsonObjectPairs):
        return "bad_json", None
    payload = dict(value)
    if payload.keys() - EVENT_FIELDS.keys():
        return "extra_field", None
    if any(payload.get(field) is None for field in ("event_time", "src_ip", "dst_ip")):
        return "missing_field", None
    event = {
        field: _parse_field_value(field, payload.get(field)) for field in EVENT_FIELDS
    }
    if any(
        event[field] is None
        and (payload[field] is not None or field == "features_json")
        for field in payload
    ):
        return "bad_value", None
    features = event.pop("features_json") or {}
    event |= {
        column: parse_number(features.get(name)) or 0.0
        for name, column in zip(FEATURE_NAMES, FEATURE_COLUMNS)
    }
    event |= {flag: bool(event[flag]) for flag in ("mlp_anom", "is_anomaly")}
    return "ok", event | {
        "verdict": event["verdict"] or ("anomaly" if event["is_anomaly"] else "normal")
    }


def header_status(request: dict) -> str:
    if not all(request[name] for name in ("x_timestamp", "x_nonce", "x_signature")):
        return "missing_header"
    if not regex.fullmatch("[+-]?[0-9]+", trim(request["x_timestamp"])):
        return "bad_timestamp"
    now = (request["received_at"] - datetime(1970, 1, 1)) // timedelta(seconds=1)
    return "fresh" if abs(now - int(trim(request["x_timestamp"]))) <= 120 else "stale"


def compute_signature(request: dict) -> str:
    message = f"{request['x_timestamp']}.{request['x_nonce']}.{request['body'] or ''}"
    return hmac.new(SECRET.encode(), message.encode(), hashlib.sha256).hexdigest()


def replay_decisions(requests: list[dict], stored_nonces: list[dict]) -> list[dict]:
    claims = {}
    for row in sorted(stored_nonces, key=lambda row: row["expires_at"]):
        if row["scope"] == "ingest":
            claims[trim(row["nonce"]).lower()] = {
                "held_until": row["expires_at"],
                "claim_id": None,
            }
    decisions = []
    for request in sorted(
        requests, key=lambda row: (row["received_at"], row["request_id"])
    ):
        if header_status(request) == "fresh":
            key = trim(request["x_nonce"]).lower()
            is_replay = (
                key in claims and claims[key]["held_until"] >= request["received_at"]
            )
            if not is_replay:
                claims[key] = {
                    "held_until": request["received_at"] + timedelta(seconds=300),
                    "claim_id": request["request_id"],
                }
            decisions.append(
                request | claims[key] | {"nonce_key": key, "is_replay": is_replay}
            )
    return decisions


def request_outcomes(folder) -> list[dict]:
    requests = [
        (request, *parse_event_body(request["body"]))
        for request in load(folder, "event_requests")
    ]
    decisions = replay_decisions(
        [request for request, status, _ in requests if status == "ok"],
        load(folder, "request_nonces"),
    )
    replay_ids = {row["request_id"] for row in decisions if row["is_replay"]}
    rows = []
    for request, body_status, event in requests:
        checks = [
            body_status,
            header_status(request),
            "replay" if request["request_id"] in replay_ids else "ok",
        ]
        checks.append(
            "accepted"
            if trim(request["x_signature"] or "") == compute_signature(request)
            else "bad_signature"
        )
        outcome = next(status for status in checks if status not in ("ok", "fresh"))
        event = event if outcome == "accepted" else dict.fromkeys(EVENT_FIELDS)
        rows.append(
            request
            | event
            | {
                "outcome": outcome,
                "block_written": bool(event["is_anomaly"] and event["src_ip"]),
            }
        )
    return rows


def controller_rules(folder) -> list[dict]:
    log = sorted(load(folder, "firewall_actions"), key=lambda row: row["id"])

    def get_blocked_ips(actions):
        latest_actions = {
            row["src_ip"]: action_type
            for row in actions
            if (action_type := row["action_type"].upper()) in ("BLOCK", "UNBLOCK")
        }
        return {
            address
            for address, action_type in latest_actions.items()
            if action_type == "BLOCK"
        }

    rows, final_blocklist = [], get_blocked_ips(log)
    for gateway, gateway_rules in group_by(
        load(folder, "firewall_rules"), "gateway"
    ).items():
        latest_listed_at = max(row["listed_at"] for row in gateway_rules)
        counts_before = Counter(
            row["src_ip"]
            for row in gateway_rules
            if (row["listed_at"], row["chain_name"], row["jump"])
            == (latest_listed_at, "FORWARD", "DROP")
            and row["src_ip"] is not None
        )
        first_new_index = next(
            (
                index
                for index, row in enumerate(log)
                if row["created_at"] > latest_listed_at
            ),
            len(log),
        )
        counts_after = counts_before | Counter(get_blocked_ips(log[:first_new_index]))
        for action in log[first_new_index:]:
            rule_count = counts_after[action["src_ip"]]
            counts_after[action["src_ip"]] = {
                "BLOCK": rule_count or 1,
                "UNBLOCK": 0,
            }.get(action["action_type"].upper(), rule_count)
        rows += [
            {
                "gateway": gateway,
                "src_ip": ip,
                "rules_before": counts_before[ip],
                "rules_after": counts_after[ip],
                "blocked": ip in final_blocklist,
            }
            for ip in counts_before | counts_after
        ]
    return rows


def repair_commands(folder) -> list[dict]:
    log = sorted(load(folder, "firewall_actions"), key=lambda row: row["id"])
    log = [
        row | {"kind": row["action_type"].upper(), "action_id": row["id"]}
        for row in log
    ]
    commands = []
    for gateway, gateway_rules in group_by(
        load(folder, "firewall_rules"), "gateway"
    ).items():
        snapshots = sorted(group_by(gateway_rules, "listed_at").items())
        offsets = [
            next(
                (n for n, row in enumerate(log) if row["created_at"] > listed_at),
                len(log),
            )
            for listed_at, _ in snapshots
        ]
        for (listed_at, rules), start, end in zip(
            snapshots, offsets, [*offsets[1:], len(log)]
        ):
            rule_counts = Counter(
                row["src_ip"]
                for row in rules
                if (row["chain_name"], row["jump"]) == ("FORWARD", "DROP")
            )
            latest_prior_actions = {
                row["src_ip"]: row
                for row in log[:start]
                if row["kind"] in ("BLOCK", "UNBLOCK")
            }
            prior_blocks = [
                row | {"command": "restore"}
                for row in latest_prior_actions.values()
                if row["kind"] == "BLOCK"
            ]
            for action in prior_blocks + log[start:end]:
                old_count = rule_counts[action["src_ip"]]
                rule_counts[action["src_ip"]] = new_count = {
                    "BLOCK": old_count or 1,
                    "UNBLOCK": 0,
                }.get(action["kind"], old_count)
                if new_count != old_count:
                    change = {
                        "command": "add" if new_count else "remove",
                        "copies": abs(new_count - old_count),
                    }
                    commands.append(
                        {"gateway": gateway, "listed_at": listed_at} | change | action
                    )
    return commands
