"""A synthetic export of 11 learners and 24 events, with a hand-computed expected report."""

import json

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

CLICK_ACTIVITY = "recommended_item_selected"

LEARNERS = [
    {"_id": "u1", "recommendation_method": "cf", "selected": 0, "launch_count": 3},
    {
        "_id": "u2",
        "recommendation_method": "cf",
        "selected": "0",
        "launch_count": "2.9",
    },
    {"_id": "u3", "recommendation_method": "cf", "launch_count": "x"},
    {"_id": "u4", "recommendation_method": "fixed", "selected": 0.9},
    {
        "_id": "u5",
        "recommendation_method": "fixed",
        "selected": "n/a",
        "launch_count": -1.5,
    },
    {"_id": "u6", "recommendation_method": "kb", "selected": 1, "launch_count": 7},
    {
        "_id": "u7",
        "recommendation_method": "kb",
        "selected": False,
        "launch_count": None,
    },
    {"_id": "u8", "recommendation_method": None, "selected": 0, "launch_count": 1},
    {"_id": "u9", "recommendation_method": "CF", "selected": None, "launch_count": 0},
    {
        "_id": "u10",
        "recommendation_method": "fixed",
        "selected": True,
        "launch_count": 4,
    },
    {
        "_id": "u11",
        "recommendation_method": "hybrid",
        "selected": "true",
        "launch_count": 2,
    },
]

LOGS = [
    dict(zip(("learner_id", "activity_id", "value"), row))
    for row in [
        ("u1", "launch"),
        ("u1", "launch"),
        ("u1", CLICK_ACTIVITY, "q1"),
        ("u1", "q1", 0),
        ("u1", "q1", "0.5"),
        ("u1", "q2", 1),
        ("u1", "q3", "-1"),
        ("u2", CLICK_ACTIVITY),
        ("u2", "q3", "0"),
        ("u2", None, 5),
        ("u4", "launch"),
        ("u4", "q4", "5."),
        ("u4", "q3", ".5"),
        ("u5", "launch"),
        ("u5", "launch"),
        ("u5", "q1", "1e3"),
        ("u5", "q2", True),
        ("u6", "launch"),
        ("u8", "launch"),
        ("ghost", "q1", 1),
        ("u9", CLICK_ACTIVITY),
        ("u9", CLICK_ACTIVITY),
        ("u9", "lesson", 12),
        ("u11", "q1", " 1"),
    ]
]

OUTCOMES_CSV = "\r\n".join(
    [
        "Outcome ID,Outcome,Parent,Promotes,Assesses",
        'o1,"Basics, ""one""",-,"a, b","q1, q2"',
        'o2,Letter ß,o1,a ,"q2, q3, "',
        "o3,Third,gone,c,q4",
        "o3,Third again,o1,c,q5",
        "o4,Unassessed,o1,d,",
    ]
)
ASSESSES = [
    ("o1", "q1, q2"),
    ("o2", "q2, q3, "),
    ("o3", "q4"),
    ("o3", "q5"),
    ("o4", ""),
]

EXPORT_FILES = {
    "learners.json": LEARNERS,
    "logs_1.json": "\N{BYTE ORDER MARK}" + json.dumps(LOGS[:10], indent=2),
    "logs_2.json": LOGS[10:],
    "outcomes.csv": OUTCOMES_CSV,
    "app_structure.json": {"unit_id": "unit", "colour": {"hue": [1, 2]}},
}

EXPECTED_REPORT = [
    ("CF", 1, 0.0, 3.0, 2.0, 0.0),
    ("cf", 3, 2.0, 5.0, 2 / 3, 1.0),
    ("fixed", 2, 1.5, 3.5, 0.0, 2.0),
    ("hybrid", 1, 0.0, 1.0, 0.0, 0.0),
    ("kb", 1, 0.0, 0.0, 0.0, 0.0),
]


def _json_encode_mixed_fields(records: list[dict]) -> list[dict]:
    mixed_type_fields = ("selected", "launch_count", "value")
    return [
        {
            name: json.dumps(value) if name in mixed_type_fields else value
            for name, value in record.items()
        }
        for record in records
    ]


def make_input_dfs(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the learners, logs and outcomes DataFrames with only the columns the report needs."""
    learners_schema = (
        "_id string, recommendation_method string, selected string, launch_count string"
    )
    return (
        make_df(spark, learners_schema, _json_encode_mixed_fields(LEARNERS)),
        make_df(
            spark,
            "learner_id string, activity_id string, value string",
            _json_encode_mixed_fields(LOGS),
        ),
        make_df(spark, "`Outcome ID` string, Assesses string", ASSESSES),
    )
