"""A small synthetic edge-case dataset with many nulls, ties, duplicates, boundary values and malformed text."""

import random
from datetime import datetime, timedelta, timezone

from tests import golden
from tests.builders import at, make_file_rows

GROUP_LABELS = (
    ["cf"] * 4
    + ["fixed"] * 4
    + ["kb"] * 3
    + ["CF", "Fixed", "kb ", "", "é", "😀", None]
)
COUNTER_VALUES = ["0"] * 9 + [
    *(
        None,
        "null",
        "1",
        "-1",
        "0.9",
        "-1.5",
        "1e30",
        "2E1",
        "true",
        "false",
        "NaN",
        "1 2",
        "[1]",
    ),
    *('"true"', '"1d"', '" 2 "', '"+.5"', '"1e0"', '"\\u0031"', '""', "01", " 0 "),
]
VALUES = ["0", "1", "1", '"1"', "0.5", None] * 4 + [
    *(
        "null",
        "-1",
        "-0.0",
        "1e3",
        "1e16",
        "10000000000000000",
        "0.00001",
        "true",
        "NaN",
        " 7 ",
    ),
    *(
        '"5."',
        '".5"',
        '"."',
        '"1e3"',
        '" 1"',
        '"1\\n"',
        '"\\u0035"',
        '"٣"',
        '"😀"',
        '""',
        "",
    ),
    *(
        "[1]",
        "[1]]",
        "[1,]",
        '{"a":1,"a":2}',
        '{"a":NaN}',
        "{'a':1}",
        '"a"b',
        "1.",
        "+1",
    ),
]
CONTENT_ACTIVITIES = [
    "q1",
    "q2",
    "q3",
    "Q1",
    "q1 ",
    "ｑ",
    "😀",
    "l1",
    "l2",
    "l3",
    "l4",
    "retired",
]
ACTIVITIES = (
    CONTENT_ACTIVITIES
    + ["q1", "q2"] * 3
    + ["launch", golden.CLICK_ACTIVITY] * 5
    + ["Launch", "", None]
)
CLICK_VALUES = ['"q1"'] * 4 + [
    '"q2"',
    '"\\u0071\\u0032"',
    '"l1"',
    '"launch"',
    '"😀"',
    '""',
    "5",
    None,
]
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 50, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)
ARRIVAL_DELAYS = [
    timedelta(0),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    timedelta(days=1),
    timedelta(days=1) + ONE_MICROSECOND,
    timedelta(days=9),
]

OUTCOMES = [
    ("root", None, None, "The root", "-", "l1", "q1"),
    ("root", None, None, "The root", "-", "l1", "q1"),
    (
        "",
        "second",
        "ignored",
        None,
        "root",
        "l1,\N{NO-BREAK SPACE}l2 ,",
        "q1,\tq2, ,q2",
    ),
    (None, "", "third", None, "second", None, "q3,never"),
    ("third", None, None, None, "root", "q3", "ｑ"),
    (None, None, None, "No id", "third", "launch", "😀"),
    ("", None, None, "No id either", None, "", "Q1"),
    ("loop", None, None, None, "loop", None, "q2"),
    ("ring1", None, None, None, "ring2", None, "l3"),
    ("ring2", None, None, None, "ring3", None, None),
    ("ring3", None, None, None, "ring1", None, "launch"),
    ("root ", None, None, None, "undefined", "gone", " , "),
    *((f"deep{n}", None, None, None, f"deep{n - 1}", None, "l4") for n in range(1, 10)),
]


def _make_topic(topic_id: str | None, *activity_ids: str | None) -> dict:
    activities = [
        {"activity_id": activity_id, "kind": "quiz", "minutes": 5}
        for activity_id in activity_ids
    ]
    return {"topic_id": topic_id, "activities": activities}


APP_STRUCTURE = [
    (
        "one",
        "One",
        1,
        [_make_topic("a", "q1", "l1", "q1", None), None, _make_topic(None, "q2")],
    ),
    (
        "one",
        "One again",
        1,
        [_make_topic("b", "l2"), _make_topic("empty"), {"topic_id": "unset"}],
    ),
    (
        "two",
        None,
        None,
        [_make_topic("c", "q1"), {"topic_id": "d", "activities": [None]}],
    ),
    (None, None, None, [_make_topic("e", "q3", "l3", "l4", "ｑ", "😀", "unused")]),
    ("planned", None, 4, []),
    ("hidden", None, 5, None),
]

FILES = {
    **{f"export/{name}": content for name, content in golden.EXPORT_FILES.items()},
    "export/learners_2.json": [
        {"_id": 9100000000000001, "recommendation_method": "kb", "goal": 'say "hi"\n'},
        {"recommendation_method": "kb", "created_at": "2025-03-03T02:00:00+02:00"},
        {
            "recommendation_method": "kb",
            "created_at": "soon",
            "device": {"platform": "web"},
        },
    ],
    "export/logs_3.json": [
        {
            "log_id": 1,
            "learner_id": "9100000000000001",
            "activity_id": "q1",
            "value": 1e3,
        },
        {
            "log_id": 2,
            "learner_id": 9100000000000001,
            "value": {"a": [1]},
            "extra": [True],
        },
        {
            "activity_id": "launch",
            "event_time": "2025-03-03T00:00:00.123Z",
            "value": None,
        },
    ],
    "export/logs_4.json": "[]",
    "export/logs_5.json.tmp": "[{",
    "export/old/learners.json": [{"_id": "u1"}],
    "inbox/learners_1.json": [
        {"_id": "u1", "selected": 1},
        {"_id": 17},
        {},
        {"_id": "u1"},
    ],
    "inbox/learners_2.json": [{"_id": "17", "launch_count": "4"}, {"_id": None}],
    "inbox/learners_3.json": [{"_id": "new"}],
    "inbox/learners_4.json": '\N{BYTE ORDER MARK}[{"_id": "new"}]',
    "inbox/learners_5.json": [{"_id": "new"}, None],
    "inbox/logs_1.json": '[{"learner_id": "u1", "value": 1}, {"learner_id"',
    "inbox/logs_2.json": '[{"value": 1}] [{"value": 2}]',
    "inbox/logs_3.json": '[{"value": NaN}]',
    "inbox/logs_4.json": {"error": "timed out"},
    "inbox/logs_5.json": ["{}"],
    "inbox/logs_6.json": "",
    "inbox/logs_7.json": [
        {"learner_id": 17, "value": "7"},
        {"learner_id": "17", "value": -7},
    ],
    "inbox/app_structure.json": "42",
    "inbox/outcomes.csv": "",
    "other/outcomes.csv": "Outcome ID\n\n",
}


def generate_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    learner_ids = ["busy0", ""] + [f"id{n:x}" for n in range(46)]
    event_learner_ids = learner_ids[:40] + ["busy0"] * 20 + ["ghost", "BUSY0", None]

    def random_timestamp() -> datetime:
        """Return a timestamp on a coarse grid, so that ties and exact intervals are common."""
        grid_time = at(
            days=rng.choice([0, 0, 0, 6, 7, 28, 45]), minutes=15 * rng.randrange(-4, 6)
        )
        return grid_time + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND

    def random_log_row() -> tuple:
        activity_id = rng.choice(ACTIVITIES)
        base_time = random_timestamp()
        value = rng.choice(
            CLICK_VALUES if activity_id == golden.CLICK_ACTIVITY else VALUES
        )
        event_time = rng.choice([base_time] * 20 + [None, PRE_EPOCH_TIME])
        event = (
            rng.randrange(400),
            rng.choice(event_learner_ids),
            activity_id,
            value,
            event_time,
        )
        return (*event, base_time + rng.choice(ARRIVAL_DELAYS))

    def random_profile() -> tuple:
        return (
            rng.choice(GROUP_LABELS),
            rng.choice(COUNTER_VALUES),
            rng.choice(COUNTER_VALUES),
        )

    devices = [None, {}, {"platform": "web"}, {"platform": "Web", "app_version": "1"}]
    learners = [
        ("busy0", "cf", "0", "3", at(), "en", None),
        ("", "fixed"),
        ("idle", "lonely"),
    ] + [
        (
            learner_id,
            *random_profile(),
            rng.choice([random_timestamp(), at(), None]),
            rng.choice(["en", "", None]),
            device,
        )
        for learner_id, device in zip(
            learner_ids[2:], rng.choices(devices, k=len(learner_ids))
        )
    ]
    logs = [random_log_row() for _ in range(1800)]
    logs += [
        (*row[:5], row[5] + rng.choice(ARRIVAL_DELAYS))
        for row in rng.choices(logs, k=200)
    ]
    updates = [
        (
            update_id,
            rng.choice(event_learner_ids[:-1]),
            rng.random() < 0.2,
            *random_profile(),
            random_timestamp(),
            random_timestamp(),
        )
        for update_id in rng.sample(range(1000), 200)
    ]
    updates += rng.choices(updates, k=20)
    rng.shuffle(logs)
    items = ["q1"] * 4 + ["q2", "l1", "😀", "", None]
    positions = [1, 1, 2, 2, 3, 0, None]
    impressions = [
        (
            impression_id,
            *map(
                rng.choice,
                (
                    event_learner_ids,
                    items,
                    positions,
                    [random_timestamp()] * 9 + [None],
                ),
            ),
            random_timestamp(),
        )
        for impression_id in rng.sample(range(-500, 5000), 1500)
    ]
    return {
        "learners": learners,
        "learner_logs": logs,
        "learner_updates": updates,
        "recommendation_impressions": impressions + rng.choices(impressions, k=100),
        "outcomes": OUTCOMES,
        "app_structure": APP_STRUCTURE,
        "export_files": make_file_rows(FILES),
    }
