"""Column, event, arm and metric names used in the learning app's data and in the report."""

# The learner column that holds the experiment arm.
GROUP_COLUMN = "recommendation_method"

# Event names that the app logs as `activity_id`.
LAUNCH_ACTIVITY = "launch"
CLICK_ACTIVITY = "recommended_item_selected"

# The arms in the experiment design and their display labels, in chart order.
ARM_LABELS = {"cf": "CF", "fixed": "Fixed", "kb": "KB"}
CONTROL_ARM = "fixed"

METRICS = ("retention", "engagement", "ctr", "mastery_rate")
EVENT_COUNT_COLUMNS = ("events", "launches", "clicks")

# Deduplication key: log rows that match on these columns are deliveries of the same event.
EVENT_KEY_COLUMNS = ("log_id", "learner_id", "activity_id", "value", "event_time")
