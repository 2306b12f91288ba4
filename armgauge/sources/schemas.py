"""Input table schemas. `value`, `selected` and `launch_count` hold JSON text."""

from pyspark.sql import DataFrame

from armgauge.functions.columns import conform_columns, as_json_text, normalize_keys

DEVICE_TYPE = "struct<platform: string, app_version: string>"
ACTIVITIES_TYPE = "array<struct<activity_id: string, kind: string, minutes: int>>"
TOPICS_TYPE = (
    f"array<struct<topic_id: string, title: string, activities: {ACTIVITIES_TYPE}>>"
)

LEARNERS_SCHEMA = (
    "_id string, recommendation_method string, selected string, launch_count string, "
    f"created_at timestamp, locale string, device {DEVICE_TYPE}"
)
EVENTS_SCHEMA = "log_id bigint, learner_id string, activity_id string, value string, event_time timestamp"
LOGS_SCHEMA = f"{EVENTS_SCHEMA}, received_at timestamp"
LOG_ID_COLUMNS = ("learner_id", "activity_id")
IMPRESSIONS_SCHEMA = (
    "impression_id bigint, learner_id string, item_id string, position int, "
    "shown_at timestamp, received_at timestamp"
)
LEARNER_UPDATES_SCHEMA = (
    "update_id bigint, learner_id string, deleted boolean, recommendation_method string, "
    "selected string, launch_count string, changed_at timestamp, received_at timestamp"
)
OUTCOMES_SCHEMA = (
    "outcome_id string, outcome_id_2 string, outcome_id_3 string, outcome string, "
    "parent string, promotes string, assesses string"
)
APP_STRUCTURE_SCHEMA = (
    f"unit_id string, title string, unit_order int, topics {TOPICS_TYPE}"
)
FILES_SCHEMA = "file_path string, content string, delivered_at timestamp"

# Mapping from catalogue CSV headers to column names. The ID header has three variants, listed in
# order of precedence.
OUTCOME_ID_HEADERS = {
    "Outcome ID": "outcome_id",
    "Outcome_ID": "outcome_id_2",
    "OutcomeID": "outcome_id_3",
}
OUTCOME_HEADERS = {
    **OUTCOME_ID_HEADERS,
    "Outcome": "outcome",
    "Parent": "parent",
    "Promotes": "promotes",
    "Assesses": "assesses",
}


def conform_logs(logs: DataFrame) -> DataFrame:
    """Normalize IDs to strings and `value` to JSON text, adding a null `value` if it is missing."""
    logs = normalize_keys(
        conform_columns(logs, LOG_ID_COLUMNS, defaults={"value": None}), LOG_ID_COLUMNS
    )
    if dict(logs.dtypes)["value"] == "string":
        return logs
    return logs.withColumn("value", as_json_text(logs, "value"))


def conform_outcomes(outcomes: DataFrame) -> DataFrame:
    """Map CSV headers to column names and ensure every catalogue column exists as a string."""
    columns = list(OUTCOME_HEADERS.values())
    renamed = outcomes.toDF(
        *(OUTCOME_HEADERS.get(name, name) for name in outcomes.columns)
    )
    return normalize_keys(
        conform_columns(renamed, defaults=dict.fromkeys(columns)), columns
    )
