"""Silver layer: deduplicated events with payloads parsed into typed columns.

`typed_events` is the only step that scans all of Bronze. Fact tables, matches and most reports
are cheap selections from its result, which the codebase calls `events`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions import json_text
from arenalake.operators.joins import null_safe_join
from arenalake.operators.ranking import first_per_key
from arenalake.schemas import (
    CONTENT_FIELDS,
    DAMAGE,
    DELIVERY_ORDER,
    MATCH_END,
    KILL,
    KNOWN_TYPES,
    PAYLOAD_FIELDS,
    PICKUP,
    MATCH_START,
)

ROLES = {
    "attacker": "attacker_account_id",
    "victim": "victim_account_id",
    "picker": "account_id",
}


def is_type(*event_types: str) -> Column:
    """Check whether `event_type` exactly matches one of the given types. A null type yields null."""
    return F.col("event_type").isin(*event_types)


def deduplicate(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event id. All null ids are treated as one key."""
    return first_per_key(deliveries, ["event_id"], DELIVERY_ORDER)


def with_payload_fields(envelopes: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Replace `payload` with the schema fields of the given event types, parsing each payload once.

    A field is null in rows whose type does not declare it. Rows with malformed payloads are retained.
    """
    if not event_types:
        return envelopes.drop("payload")
    fields = schemas.payload_fields(*event_types)
    payload = F.expr(_null_unless_type_sql(event_types, "payload"))
    parsed = json_text.expand_struct(
        json_text.parse_object(payload, schemas.to_ddl(fields))
    )
    event_types_by_field = {
        name: [t for t in event_types if name in PAYLOAD_FIELDS[t]] for name in fields
    }
    return envelopes.select("*", parsed).selectExpr(
        *[name for name in envelopes.columns if name != "payload"],
        *[
            f"{_null_unless_type_sql(event_types_by_field[name], name)} AS {name}"
            for name in fields
        ],
    )


def _null_unless_type_sql(event_types: Sequence[str], column: str) -> str:
    """Build a SQL expression that returns `column` for the given event types and null otherwise."""
    type_literals = ", ".join(f"'{event_type}'" for event_type in event_types)
    return f"CASE WHEN event_type IN ({type_literals or 'NULL'}) THEN {column} END"


def nullify_other_types(
    envelopes: DataFrame,
    event_types: Sequence[str],
    columns: Sequence[str] = CONTENT_FIELDS,
) -> DataFrame:
    """Set `columns` to null for other event types, whose rows must still be shuffled for deduplication."""
    return envelopes.withColumns(
        {name: F.expr(_null_unless_type_sql(event_types, name)) for name in columns}
    )


def typed_events(
    deliveries: DataFrame, parsed_types: Sequence[str] = KNOWN_TYPES
) -> DataFrame:
    """Return the earliest delivery of each event, with the payload fields of `parsed_types` as columns."""
    deduped = deduplicate(nullify_other_types(deliveries, parsed_types, ["payload"]))
    return with_payload_fields(deduped, parsed_types)


def events_of_types(deliveries: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Return the deduplicated, parsed events of the given types.

    Deduplication runs before the type filter, since a redelivery may have a different event type.
    """
    deduped = deduplicate(nullify_other_types(deliveries, event_types))
    return with_payload_fields(deduped.filter(is_type(*event_types)), event_types)


def fact_columns(event_type: str) -> dict[str, str]:
    """Return the column names and data types of an event type's fact table."""
    common_cols = dict.fromkeys(("event_id", "match_id", "event_time"), "string")
    return {**common_cols, **PAYLOAD_FIELDS[event_type]}


def facts(events: DataFrame, event_type: str) -> DataFrame:
    """Return the fact table for one event type."""
    return events.filter(is_type(event_type)).select(*fact_columns(event_type))


def kills(events: DataFrame) -> DataFrame:
    """Return kill facts: attacker, victim, weapon and distance."""
    return facts(events, KILL)


def damages(events: DataFrame) -> DataFrame:
    """Return damage facts: attacker, victim and damage dealt."""
    return facts(events, DAMAGE)


def pickups(events: DataFrame) -> DataFrame:
    """Return pickup facts: account and item."""
    return facts(events, PICKUP)


def match_starts(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the time and settings of each match start event, plus `extra_cols`."""
    start_time = F.col("event_time").alias("match_start_time")
    return events.filter(is_type(MATCH_START)).select(
        "match_id", start_time, *PAYLOAD_FIELDS[MATCH_START], *extra_cols
    )


def match_ends(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the time and outcome of each match end event, plus `extra_cols`."""
    end_time = F.col("event_time").alias("match_end_time")
    return events.filter(is_type(MATCH_END)).select(
        "match_id", end_time, *PAYLOAD_FIELDS[MATCH_END], *extra_cols
    )


def pair_matches(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Left join starts to ends on `match_id`; `is_complete` is true when the end time is not null.

    Unmatched starts are retained because they indicate data loss. Unmatched ends are dropped.
    """
    joined = null_safe_join(
        starts, ends.filter(F.col("match_id").isNotNull()), ["match_id"]
    )
    return joined.withColumn("is_complete", F.col("match_end_time").isNotNull())


def matches(events: DataFrame) -> DataFrame:
    """Build the match table. This scans `events` twice, so pass a materialized table."""
    return pair_matches(match_starts(events), match_ends(events))


def match_pairing_aggs() -> list[Column]:
    """Return per-match aggregates that compute the row counts of `pair_matches` without the join.

    Each start yields `rows_per_start` rows in the match table, of which `lost_per_start` are
    incomplete. Reports that only need these counts scale linearly even when starts and ends repeat.
    """
    is_end = is_type(MATCH_END) & F.col("match_id").isNotNull()
    row_count = F.greatest(F.count_if(is_end), F.lit(1))
    complete_count = F.count_if(is_end & F.col("event_time").isNotNull())
    return [
        row_count.alias("rows_per_start"),
        (row_count - complete_count).alias("lost_per_start"),
    ]


def participants(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode gameplay events into one row per non-null attacker, victim or picker, as `account_id`."""
    accounts = F.explode(F.array(*schemas.ACCOUNT_FIELDS)).alias("account_id")
    return events.select(accounts, *extra_cols).filter(F.col("account_id").isNotNull())


def with_roles(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode events like `participants`, adding each account's `role` in the event."""
    roles = [
        F.struct(F.lit(role).alias("role"), F.col(column).alias("account_id"))
        for role, column in ROLES.items()
    ]
    return events.select(F.inline(F.array(*roles)), *extra_cols).filter(
        F.col("account_id").isNotNull()
    )


def is_role(role: str) -> Column:
    """Check whether a row from `with_roles` has the given role."""
    return F.col("role") == role
