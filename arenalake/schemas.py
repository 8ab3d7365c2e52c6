"""The wire format of match events and the schemas of the raw inputs."""

from collections.abc import Mapping

# Event type names and payload fields exactly as game servers send them.
MATCH_START = "LogMatchStart"
MATCH_END = "LogMatchEnd"
KILL = "LogPlayerKillV2"
DAMAGE = "LogPlayerTakeDamage"
PICKUP = "LogItemPickup"

PAYLOAD_FIELDS = {
    MATCH_START: {"map_name": "string", "mode": "string", "team_size": "int"},
    MATCH_END: {"duration_seconds": "int", "survivor_count": "int"},
    KILL: {
        "attacker_account_id": "string",
        "attacker_nickname": "string",
        "victim_account_id": "string",
        "victim_nickname": "string",
        "weapon": "string",
        "distance": "double",
    },
    DAMAGE: {
        "attacker_account_id": "string",
        "victim_account_id": "string",
        "damage": "double",
        "damage_type": "string",
    },
    PICKUP: {
        "account_id": "string",
        "nickname": "string",
        "item_id": "string",
        "category": "string",
    },
}

KNOWN_TYPES = tuple(PAYLOAD_FIELDS)
LIFECYCLE_TYPES = (MATCH_START, MATCH_END)
GAMEPLAY_TYPES = (KILL, DAMAGE, PICKUP)
FACT_TABLES = {"kills": KILL, "damages": DAMAGE, "pickups": PICKUP}
ACCOUNT_FIELDS = ("account_id", "attacker_account_id", "victim_account_id")

# Ranked tiers from lowest to highest.
TIERS = ("Bronze", "Silver", "Gold", "Platinum", "Diamond", "Master")

REQUIRED_FIELDS = ("event_id", "event_type", "match_id", "event_time")
ENVELOPE_FIELDS = (*REQUIRED_FIELDS, "payload")
CONTENT_FIELDS = ("event_type", "match_id", "event_time", "payload")
RECORD_ID = ("kafka_partition", "kafka_offset")
LINEAGE_FIELDS = (*RECORD_ID, "kafka_timestamp")
DELIVERY_ORDER = ("kafka_timestamp", *RECORD_ID)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


def payload_fields(*event_types: str) -> dict[str, str]:
    """Return the combined payload fields declared for the given event types."""
    return {
        name: dtype
        for event_type in event_types
        for name, dtype in PAYLOAD_FIELDS[event_type].items()
    }


ENVELOPE_SCHEMA = to_ddl(dict.fromkeys(ENVELOPE_FIELDS, "string"))
LINEAGE_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp"
RECORD_SCHEMA = f"record_key binary, record_value binary, {LINEAGE_SCHEMA}"
BRONZE_SCHEMA = f"{ENVELOPE_SCHEMA}, {LINEAGE_SCHEMA}, ingestion_date date"
SNAPSHOT_SCHEMA = "account_id string, nickname string, season string, tier string, snapshot_date string"
RUN_METRICS_SCHEMA = (
    "duplicate_count bigint, incomplete_matches bigint, loss_ratio double, "
    "total_events bigint, total_matches bigint, run_timestamp timestamp"
)
QUALITY_LIMIT_SCHEMA = "rule_name string, metric string, max_value double"
