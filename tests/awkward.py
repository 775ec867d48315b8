"""Small synthetic input tables covering the edge cases that their schemas allow.

Low-cardinality IDs and coarse timestamps make ties, collisions and exact boundary values common. The data is
skewed toward one player and one event, and every nullable column contains nulls.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from matchlens.schemas import METRICS, WIRE_SCHEMA
from matchlens.sources.dataset import INPUT_TABLES, input_path
from tests.support import DAY, create_arrow_table, timestamp_at, payload

# IDs that differ only in case, whitespace or Unicode form, plus two whose UTF-16 and code point orders differ.
PLAYER_IDS = [
    "ann",
    "Ann",
    "ann ",
    "",
    "zoë",
    "zoë",
    "～",
    "\U0001f600",
    "o'neil",
    *"abcdefgh",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{}",
    b"crash",
    b'{"event_id": "cut',
    b"[{}]",
    b"{}",
    b'{"kills": 1} x',
    b"null",
]

_HALF_DAY = DAY // 2
_DAY_OFFSETS = (-9, -8, -4, -1, 0, 0, 1, 3, 4, 5)
_LAG_SECONDS = (0, 0, 0, 10, 10, 10, 60, 299, 300, 301, -300, -301, DAY, 3 * DAY)
_NORMAL_METRIC_VALUES = {
    "accuracy": (0.0, 0.2, 0.3, 0.31, 0.85),
    "reaction_time_ms": (100, 200, 250, 260),
    "movement_speed": (4.0, 5.0, 5.5, 15.0),
    "headshot_ratio": (0.1, 0.2, 0.6),
    "view_angle_change": (5.0, 20.0, 90.0),
}
_SUSPICIOUS_VALUES = {
    "accuracy": (0.86, 0.9, 0.91, 0.95, 0.96, 31.0, -1.0),
    "reaction_time_ms": (99, 0, -1),
    "movement_speed": (16.0, 20.0, 20.5, 30.0, 999.0, -1.0),
    "headshot_ratio": (0.61, 1.5),
    "view_angle_change": (90.5, 180.0),
}


def write_input_tables(data_dir: Path, seed: int, **overrides: list) -> str:
    """Write all input tables to ``data_dir`` and return its path. ``overrides`` replaces rows by table name."""
    rng = random.Random(seed)
    raw_events = _generate_events(rng, "stored", sessions=90)
    tables = {
        "raw_events": raw_events,
        "telemetry_messages": _generate_messages(
            rng, _generate_events(rng, "sent", sessions=20) + rng.sample(raw_events, 30)
        ),
        "profile_changes": _generate_profile_changes(rng),
        "session_reviews": _generate_reviews(rng, raw_events),
        "feature_requests": _generate_requests(rng),
        "detection_rules": _generate_rules(rng),
        "scoring_models": _generate_models(rng),
    }
    for name, rows in (tables | overrides).items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(INPUT_TABLES[name], rows),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def _random_player_id(rng: random.Random) -> str:
    return "guest" if rng.random() < 1 / 3 else rng.choice(PLAYER_IDS)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return exactly noon or midnight on a random day."""
    return timestamp_at(rng.randint(-20, 16) * _HALF_DAY)


def _generate_events(rng: random.Random, prefix: str, sessions: int) -> list[dict]:
    rows = []
    for _ in range(sessions):
        # Half of the sessions begin a minute before midnight.
        day = rng.choice(_DAY_OFFSETS)
        seconds = day * DAY + rng.choice((0, _HALF_DAY - 60))
        session_keys = {
            "player_id": _random_player_id(rng),
            "session_id": rng.choice("stuv"),
            "match_id": f"m{day}{rng.choice('xy')}",
        }
        team = rng.choice((0, 1, 2))
        anomaly_rate = rng.choice((0, 0.02, 0.5))
        direction = rng.choice((-1, 1))
        for step in range(rng.randint(1, 25)):
            seconds += rng.choice((0, 0, 1, 1, 5, 30, 60, 300, 0.000001))
            row = _event(rng, seconds, anomaly_rate) | session_keys
            row |= {
                "event_id": f"{prefix}{len(rows)}",
                "position_x": direction * step * 10.0,
                "kills": step // 3,
            }
            row["team_id"] = team if rng.random() < 0.95 else 1
            rows.append(
                row | {name: None for name in WIRE_SCHEMA if rng.random() < 0.03}
            )

    bad_timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        datetime(2038, 1, 19, tzinfo=UTC),
    )
    for row in rng.sample(rows, len(rows) // 10):
        redelivery = {"event_received": row["event_received"] + timedelta(seconds=10)}
        mutations = (
            {},
            redelivery,
            {"accuracy": 0.99},
            {"team_id": 7},
            {"event_time": rng.choice(bad_timestamps)},
        )
        rows.append(row | rng.choice(mutations))
    return [
        *rows,
        *[rows[0] | {"accuracy": 0.97}] * (len(rows) // 5),
        *[{"event_received": timestamp_at(0)}] * 3,
    ]


def _event(rng: random.Random, seconds: float, anomaly_rate: float) -> dict:
    return {
        "event_time": timestamp_at(seconds),
        "event_received": timestamp_at(seconds + rng.choice(_LAG_SECONDS)),
        "event_type": rng.choice(("player_action", "")),
        "position_y": rng.choice((0.0, 0.0, 0.0, 0.0, 9.99, 9.99, 9.99, -0.01, 5000.0)),
        "position_z": 0.0,
        "weapon_id": rng.choice(("rifle", "rifle", "Rifle", "弓", "")),
        "is_alive": rng.random() < 0.7,
        "deaths": rng.randint(0, 2),
        "assists": rng.randint(0, 3),
        "damage_dealt": rng.choice((0, 0, 40, -5)),
        "client_version": rng.choice(("1.0", "1.0", "1.1", "x" * 3000)),
        "region": rng.choice(("eu", "EU", "")),
        **{
            name: rng.choice(
                (
                    _SUSPICIOUS_VALUES
                    if rng.random() < anomaly_rate
                    else _NORMAL_METRIC_VALUES
                )[name]
            )
            for name in METRICS
        },
    }


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    edge_cases = (
        {"accuracy": "0.99"},
        {"kills": 1.5, "is_alive": 1},
        {"ammo": 2**31, "movement_speed": 40},
        {
            "client_version": 2,
            "Accuracy": 1.0,
            "device": {"accuracy": 1.0},
            "perks": [],
        },
        {"event_time": "2025-03-16T01:00:00.250+02:00"},
        {"event_time": "2025-02-30T00:00:00Z"},
        {"event_time": 1742000000},
    )
    values = [
        payload(row | (rng.choice(edge_cases) if rng.random() < 0.15 else {})).encode()
        for row in events
    ]
    rows, offset = [], 100
    for value in values + MALFORMED_PAYLOADS:
        offset += rng.choice((1, 1, 1, 1, 1, 5))
        key = rng.choice((_random_player_id(rng).encode(), None, b"\xff"))
        position = {
            "msg_partition": int(len(rows) > 60),
            "msg_offset": offset,
            "broker_time": _random_timestamp(rng),
        }
        rows.append(position | {"msg_key": key, "msg_value": value})
    return rows


def _generate_profile_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in range(150):
        change = {
            "change_id": change_id,
            "player_id": _random_player_id(rng),
            "is_deleted": rng.random() < 0.25,
        }
        change |= {
            "changed_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
        }
        device = rng.choice((None, None, None, "", "", f"d{rng.randint(0, 25)}"))
        profile = (
            {}
            if change["is_deleted"]
            else {"nickname": rng.choice(("n", None)), "device_id": device}
        )
        rows.append(change | profile)
    return rows + rng.choices(rows, k=30)


def _generate_reviews(rng: random.Random, events: list[dict]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "player_id": row.get("player_id") or "stranger",
            "session_id": row.get("session_id") or "unplayed",
            "reviewed_at": _random_timestamp(rng),
            "is_cheater": (verdict := rng.choice((True, False, False, None))),
            "cheat_type": rng.choice(("aimbot", "other", None)) if verdict else None,
        }
        for review_id, row in enumerate(rng.sample(events, 70))
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "player_id": _random_player_id(rng),
            "requested_at": _random_timestamp(rng),
        }
        for request_id in range(120)
    ]
    return [
        *rows,
        *rows[:9],
        {"request_id": -1, "player_id": "ann"},
        {"request_id": -2, "requested_at": timestamp_at(0)},
    ]


def _generate_rules(rng: random.Random) -> list[dict]:
    return [
        {
            "rule_id": rule_id,
            "rule_set": (
                rule_set := rng.choice(("eager", "Eager", "it's ${new}", "retired"))
            ),
            "rule_rank": rng.randint(1, 2),
            "metric": (metric := rng.choice((*METRICS, "Accuracy", "health"))),
            "comparator": rng.choice((">", ">", "<", ">=")),
            "threshold": float(rng.choice(_NORMAL_METRIC_VALUES.get(metric, (0,)))),
            "anomaly_type": rng.choice(("aimbot", "wallhack")),
            "is_enabled": rule_set != "retired" and rng.random() < 0.9,
        }
        for rule_id in range(20)
    ]


def _generate_models(rng: random.Random) -> list[dict]:
    invalid_terms = [
        None,
        {"metric": "accuracy", "center": None, "weight": 1.0},
        {"metric": "x", "center": 0.0, "weight": 1.0},
    ]
    return [
        {
            "model_id": model_id,
            "deployed_at": deployed_at,
            "intercept": rng.uniform(-2, 0),
            "cutoff": 0.6,
            "terms": invalid_terms
            + [
                {"metric": name, "center": 0.3, "weight": rng.uniform(-2, 2)}
                for name in metrics
            ],
        }
        for model_id, (deployed_at, metrics) in enumerate(
            [
                (timestamp_at(-4 * DAY), METRICS[:1]),
                (timestamp_at(0), METRICS),
                (timestamp_at(0), METRICS[2:]),
                (None, ()),
            ]
        )
    ]
