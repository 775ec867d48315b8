"""Message and table schemas, as ``{name: SQL type}`` mappings in column order."""

Columns = dict[str, str]

# Fields that a game client sends in each event, excluding the event ID and timestamp.
_EVENT_BODY_SCHEMA: Columns = {
    "player_id": "string",
    "session_id": "string",
    "match_id": "string",
    "event_type": "string",
    "position_x": "double",
    "position_y": "double",
    "position_z": "double",
    "rotation_yaw": "double",
    "rotation_pitch": "double",
    "health": "int",
    "ammo": "int",
    "weapon_id": "string",
    "team_id": "int",
    "is_alive": "boolean",
    "kills": "int",
    "deaths": "int",
    "assists": "int",
    "damage_dealt": "int",
    "damage_taken": "int",
    "movement_speed": "double",
    "reaction_time_ms": "int",
    "accuracy": "double",
    "headshot_ratio": "double",
    "view_angle_change": "double",
    "distance_traveled": "double",
    "client_version": "string",
    "region": "string",
}

WIRE_SCHEMA: Columns = {
    "event_id": "string",
    "event_time": "string",
    **_EVENT_BODY_SCHEMA,
}
REQUIRED_FIELDS = (
    "event_id",
    "event_time",
    "player_id",
    "session_id",
    "match_id",
    "event_type",
)

# Metric columns used by rules, baselines and models.
METRICS = (
    "accuracy",
    "reaction_time_ms",
    "movement_speed",
    "headshot_ratio",
    "view_angle_change",
)

# Session IDs are short and collide across players, so sessions need a composite key.
SESSION_KEYS = ["player_id", "session_id"]
PLAYER_DAY_KEYS = ["feature_date", "player_id"]
PROFILE_ATTRIBUTES = ("nickname", "home_region", "rank_tier", "device_id")

RAW_EVENTS_SCHEMA: Columns = {
    "event_id": "string",
    "event_time": "timestamp",
    "event_received": "timestamp",
    **_EVENT_BODY_SCHEMA,
}

EVENT_IDENTITY_COLUMNS = (
    "event_id",
    "event_time",
    "player_id",
    "session_id",
    "match_id",
)

ANOMALY_EVENTS_SCHEMA: Columns = {
    **{name: RAW_EVENTS_SCHEMA[name] for name in EVENT_IDENTITY_COLUMNS},
    "anomaly_type": "string",
    "anomaly_reason": "string",
    "severity": "string",
    **{f"original_{metric}": RAW_EVENTS_SCHEMA[metric] for metric in METRICS},
}

PLAYER_FEATURES_SCHEMA: Columns = {
    "feature_date": "date",
    "player_id": "string",
    "total_sessions": "int",
    "total_matches": "int",
    "total_events": "int",
    "total_kills": "int",
    "total_deaths": "int",
    "total_assists": "int",
    "kd_ratio": "double",
    "avg_accuracy": "double",
    "avg_reaction_time_ms": "double",
    "avg_movement_speed": "double",
    "avg_headshot_ratio": "double",
    "max_accuracy": "double",
    "min_reaction_time_ms": "int",
    "max_movement_speed": "double",
    "total_anomalies": "int",
    "anomaly_types": "array<string>",
    "risk_score": "double",
    "last_updated": "timestamp",
}

MESSAGES_SCHEMA: Columns = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "broker_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
BROKER_POSITION_COLUMNS = ("msg_partition", "msg_offset", "broker_time")

PROFILE_CHANGES_SCHEMA: Columns = {
    "change_id": "bigint",
    "player_id": "string",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    "is_deleted": "boolean",
    **dict.fromkeys(PROFILE_ATTRIBUTES, "string"),
}

SESSION_REVIEWS_SCHEMA: Columns = {
    "review_id": "bigint",
    "player_id": "string",
    "session_id": "string",
    "reviewed_at": "timestamp",
    "is_cheater": "boolean",
    "cheat_type": "string",
}

FEATURE_REQUESTS_SCHEMA: Columns = {
    "request_id": "bigint",
    "player_id": "string",
    "requested_at": "timestamp",
}

DETECTION_RULES_SCHEMA: Columns = {
    "rule_id": "bigint",
    "rule_set": "string",
    "rule_rank": "int",
    "metric": "string",
    "comparator": "string",
    "threshold": "double",
    "anomaly_type": "string",
    "is_enabled": "boolean",
}

SCORING_MODELS_SCHEMA: Columns = {
    "model_id": "bigint",
    "deployed_at": "timestamp",
    "intercept": "double",
    "cutoff": "double",
    "terms": "array<struct<metric: string, center: double, weight: double>>",
}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def subset_schema(schema: Columns, *names: str) -> Columns:
    """Return a schema with only the named columns, in the given order."""
    return {name: schema[name] for name in names}
