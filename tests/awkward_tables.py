"""Generators for small test tables that cover edge cases. All data is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskflow.functions.cells import MISSING_MARKERS
from riskflow.schemas import APPLICATION_COLUMNS, FEATURES, NUMERIC_COLUMNS

EDGE_CASE_NUMBERS = [
    *[
        " 12 ",
        "+12",
        "012",
        "1.2e1",
        "4500.",
        ".5",
        "-0.9",
        "\t7\n",
        "7\r\n",
        "1E3",
        "1e-400",
    ],
    *[
        "inf",
        "-Infinity",
        "+INF",
        "1e400",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
    ],
    *[
        "2147487297",
        "11000",
        "11000.5",
        "1.0d",
        "1f",
        "1,250",
        "1_000",
        "0x1A",
        "0x1p3",
        "True",
    ],
    *["１２", "١٢", "$", " ", ".", "e5", "1e", "--1", "1 2", "\u00a012", "na", "NAN"],
]
EDGE_CASE_EDUCATION_LEVELS = [
    *["Secondary", "POST GRAD", "Graduation dropout", "junior_secondary", "Graduation"],
    *[
        " Secondary",
        "Post  Grad",
        "Post\u00a0Grad",
        "Doctorate",
        "ÉCOLE NORMALE",
        "N/A",
        None,
    ],
]
EDGE_CASE_STRINGS = [
    *['say "hi"', '"', '""', "a,b", "back\\slash", "ends in \\", '\\"', "two\nlines"],
    *[
        "mac\rlines",
        "\n",
        "\r",
        "  padded  ",
        "\ttab",
        "#hash",
        "Zoë 漢字 🙂",
        "007",
        "x" * 9000,
    ],
    *["\ufeffmark", "a\u2028b", "nul\x00byte", "dos\r\nlines"],
]
EDGE_CASE_LABELS = ["1.0", " 0 ", "-0", "1e0", "2", "0.5", "yes", "inf", "NA", None]

EDGE_CASE_JSON_VALUES = [
    *[
        '"12"',
        '" 1e2\\n"',
        '"\\u0031"',
        "true",
        "false",
        "-0.0",
        "1E2",
        "1" + "0" * 30,
        "1e-400",
    ],
    *[
        "null",
        '"true"',
        '"null"',
        '""',
        '"1.0d"',
        '"NaN"',
        '"inf"',
        "1e400",
        '"1e400"',
        "[1]",
    ],
    *['{"age_days": 1}', '"{}"', '"1\\"2"', "1" + "0" * 400],
]

START = datetime(2025, 5, 1, tzinfo=UTC)
PRODUCTION_CUTOFF = date(2025, 9, 15)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TREE_NODE_TYPE = pa.struct(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "yes_node": pa.int32(),
        "no_node": pa.int32(),
        "leaf_value": pa.float64(),
    }
)


def write_all_tables(folder, **row_limits):
    """Write all ten tables as Parquet. ``row_limits`` truncates a table to its first N rows."""
    rng = random.Random(7)
    train, test, labels = _make_applications(rng)
    tables = {
        "applications_train": train,
        "applications_test": test,
        "application_labels": labels,
        "training_rows": training_rows(1500, rng),
        "api_requests": _make_requests(rng),
        "prediction_logs": _make_prediction_logs(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "training_runs": _make_runs(),
        "model_versions": _make_model_versions(rng),
        "alias_events": _make_alias_events(),
    }
    for name, rows in tables.items():
        indices = list(range(row_limits.get(name, len(rows))))
        rng.shuffle(indices)
        table = pa.Table.from_pylist(rows).take(pa.array(indices, pa.int64()))
        int32_columns = (
            {"label", *FEATURES} if name in ("training_rows", "holdout_scores") else ()
        )
        type_overrides = dict.fromkeys(int32_columns, pa.int32()) | {
            "nodes": pa.list_(_TREE_NODE_TYPE),
            "ended_at": _TIMESTAMP_TYPE,
        }
        schema = pa.schema(
            [(f.name, type_overrides.get(f.name, f.type)) for f in table.schema]
        )
        pq.write_table(table.cast(schema), folder / f"{name}.parquet")


def make_applicant(rng):
    """Generate features with a constant, many ties, negatives and values inexact in float32."""
    return {name: rng.randrange(1000) for name in FEATURES} | {
        "client_income": rng.choice([2**31 - 1, 2**24 + 1, *range(0, 1000, 25)]),
        "age_days": rng.randrange(7000, 20000),
        "id_days": rng.randrange(-500, 500),
        "credit_bureau": rng.choice([0, 0, 0, 0, 0, 1, 2, 9]),
        "education_days": 4380,
    }


def training_rows(count, rng):
    """Generate skewed training rows, with about a third sharing one loan date.

    Row IDs are independent of date order, and younger applicants have a higher default rate.
    """
    hot_date = date(2026, 3, 31)
    boundary_dates = [date(2026, 4, 1), date(2025, 6, 1), PRODUCTION_CUTOFF]
    rows = []
    for row_id in rng.sample(range(-(2**40), 2**40), count):
        features = make_applicant(rng)
        random_date = date(2024, 6, 1) + timedelta(rng.randrange(690))
        (loan_date,) = rng.choices(
            [hot_date, rng.choice(boundary_dates), random_date], [33, 5, 62]
        )
        label = int(rng.random() < (0.6 if features["age_days"] < 9855 else 0.05))
        rows.append(
            {"row_id": row_id, **features, "label": label, "loan_date": loan_date}
        )
    return rows


def make_instance_json(rng, **overrides):
    """Build a JSON object of all features. Overrides are raw JSON text; None omits the key."""
    fields = make_applicant(rng) | overrides
    return (
        "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"
    )


def _make_applications(rng):
    def make_application(**overrides):
        defaults = dict.fromkeys(APPLICATION_COLUMNS, "1") | {
            "client_education": "Secondary"
        }
        return {"id": rng.randrange(150), **defaults, **overrides}

    edge_cases = [
        *[{rng.choice(NUMERIC_COLUMNS): value} for value in [*MISSING_MARKERS, None]],
        *[
            {name: value}
            for value in EDGE_CASE_NUMBERS
            for name in ("age_days", "car_owned", "id_days")
        ],
        *[{"client_education": value} for value in EDGE_CASE_EDUCATION_LEVELS],
        *[{"client_income_type": value} for value in ("null", " ", None, "\n")],
        *[{"type_organization": value} for value in EDGE_CASE_STRINGS],
        {"phone_change": "x", "client_income": "1e10", "client_education": None},
    ]
    train = [
        make_application(**case, defaulted=rng.choice("01")) for case in edge_cases
    ]
    train += [
        make_application(defaulted=value)
        for value in [*EDGE_CASE_LABELS, *EDGE_CASE_STRINGS]
    ]
    test = [make_application(**case) for case in edge_cases]
    labels = [
        {"id": rng.randrange(170), "defaulted": value}
        for value in [*EDGE_CASE_LABELS, *"01" * 70]
    ]
    train.append(make_application(id=1000, defaulted="0"))
    test.append(make_application(id=1001))
    labels.append({"id": 1001, "defaulted": "1"})
    return [
        [{"line_no": 3 * i, **row} for i, row in enumerate([*rows, rows[0]])]
        for rows in (train, test, labels)
    ]


def _make_requests(rng):
    valid = make_instance_json(rng)
    instances = [
        *[make_instance_json(rng, age_days=value) for value in EDGE_CASE_JSON_VALUES],
        make_instance_json(rng, credit_bureau=None),
        make_instance_json(rng, age_days=None, Age_Days=1, id_days="null"),
        make_instance_json(rng, age_days=None, **{" age_days": 1}),
        make_instance_json(rng, age_days=None, **{"\\u0061ge_days": 1}),
        make_instance_json(
            rng, note='"a \\"quoted\\" {brace}, NaN \\\\"', unreadable=1, last="true"
        ),
        valid[:-1] + ', "age_days": null}',
        '{"age_days": "junk", ' + valid[1:],
        f" \n{valid}\t",
        *["{}", "null", "7", "[]", f"[{valid}]", json.dumps(valid), '"text"', "true"],
    ]
    malformed = [
        *[
            None,
            "",
            " ",
            "not json",
            valid[:-1],
            valid + "x",
            valid + valid,
            f"{valid},{valid}",
        ],
        *[
            valid + "]}",
            valid[:-1] + ",}",
            valid.replace('"', "'"),
            valid + ',{"last":true}',
        ],
        *[
            make_instance_json(rng, id_days=value)
            for value in ("NaN", "01", "+1", ".5", '"a\nb"')
        ],
    ]
    batches = [
        *[f'{{"instances": [{valid}, {instance}, {valid}]}}' for instance in instances],
        *[
            f'{{"instances": {value}}}'
            for value in ("[]", "null", valid, "3", '"[{}]"')
        ],
        f'{{"Instances": [{valid}]}}',
        f'{{"instances": [], "instances": [{valid}]}}',
        f'{{"instances": [{valid}], "instances": 1}}',
        f'{{"meta": {{"instances": [{valid}]}}}}',
        f'{{"instances": [{", ".join(make_instance_json(rng) for _ in range(1100))}]}}',
    ]
    requests = [("single", body) for body in [*instances, *malformed, batches[0]]]
    requests += [("batch", body) for body in [*batches, *malformed, valid]]
    timestamped_requests = [
        (START + timedelta(hours=rng.randrange(8000)), *request) for request in requests
    ]
    for event in _make_alias_events():
        for offset in (timedelta(0), timedelta(microseconds=-1)):
            timestamped_requests.append(
                (event["changed_at"] + offset, "single", make_instance_json(rng))
            )
    rows = [
        {
            "request_no": request_no,
            "received_at": received_at,
            "endpoint": endpoint,
            "body": body,
        }
        for request_no, (received_at, endpoint, body) in enumerate(timestamped_requests)
    ]
    return [*rows, *rng.sample(rows, 30), *[rows[0]] * 80]


def _make_prediction_logs(rng):
    payloads = [
        *[
            make_instance_json(rng, age_days=value)
            for value in EDGE_CASE_JSON_VALUES
            if len(value) < 50
        ],
        *[
            make_instance_json(rng, loan_annuity=value)
            for value in ('"Infinity"', "-1e9", None)
        ],
        make_instance_json(rng, age_days=None, AGE_DAYS=5),
        '{"a": {"b": {"c": 1, "d": {}}, "e": [{"f": 1}]}, "a.b.c": "twice", "": {"": null}}',
        '{"note": "{ not nested {", "unreadable": 3, "list": [1, [2]], "big": 1e300}',
        "{}",
    ]
    payloads = [payload for payload in payloads if ": 1e400" not in payload] * 3
    payloads += [
        make_instance_json(rng, phone_change=rng.randrange(700)) for _ in range(4000)
    ]
    midnights = [datetime(2025, 10, 1, tzinfo=UTC), datetime(2025, 9, 15, tzinfo=UTC)]
    boundary_times = [
        *midnights,
        *[event["changed_at"] for event in _make_alias_events()],
    ]
    rows = []
    for log_id, features in enumerate(payloads):
        is_hot_key = rng.random() < 1 / 3
        logged_at = START + timedelta(
            minutes=300_000 if is_hot_key else rng.randrange(520_000)
        )
        if rng.random() < 0.05:
            logged_at = rng.choice(boundary_times) + timedelta(
                microseconds=rng.choice([-1, 0, 1])
            )
        rows.append(
            {
                "log_id": 5 * log_id - 100,
                "request_id": (
                    "hot"
                    if is_hot_key
                    else rng.choice([None, "", "Hot", str(log_id // 4)])
                ),
                "logged_at": logged_at,
                "model_version": (
                    "9" if is_hot_key else rng.choice(["2", "9", "09", "unknown"])
                ),
                "probability": rng.choice([0.0, 1.0, 0.25, rng.random(), rng.random()]),
                "features": features,
                "endpoint": rng.choice(["single", "batch"]),
            }
        )
    return rows


def _make_holdout_scores(rng):
    def sample_score(label):
        return rng.betavariate(2 + label, 3)

    run_specs = {
        "run-2": (900, lambda label: (round(sample_score(label), 1), None)),
        "run-9": (
            4500,
            lambda label: (sample_score(label), round(sample_score(label), 2)),
        ),
        "run-10": (300, lambda label: (sample_score(label),) * 2),
        "run-11": (
            200,
            lambda label: (rng.choice([0.0, 1.0]), rng.choice([None, 0.5])),
        ),
        "broken": (1, lambda label: (0.5, 0.25)),
    }
    scores = [
        (run_id, label, *make_scores(label))
        for run_id, (size, make_scores) in run_specs.items()
        for label in rng.choices([0, 1], [9, 1], k=size)
    ]
    scores += [("no-positives", 0, 0.3, 0.3)] * 4
    columns = ("example_id", "run_id", "label", "score", "champion_score")
    return [dict(zip(columns, (i, *row), strict=True)) for i, row in enumerate(scores)]


def _make_runs():
    cutoffs = {
        "run-1": date(2020, 1, 1),
        "run-2": date(2025, 5, 1),
        "run-9": PRODUCTION_CUTOFF,
        "run-10": PRODUCTION_CUTOFF,
        "run-11": date(2026, 4, 1),
        "no-positives": date(2025, 7, 1),
        "broken": date(2025, 8, 1),
    }
    return [
        {
            "run_id": run_id,
            "started_at": START,
            "ended_at": None if run_id == "broken" else START,
            "run_state": "FAILED" if run_id == "broken" else "FINISHED",
            "training_cutoff": cutoff,
        }
        for run_id, cutoff in cutoffs.items()
    ]


def _make_model_versions(rng):
    def make_tree(tree_no, features, max_threshold, node_no=0, depth=0):
        node = dict.fromkeys(_TREE_NODE_TYPE.names) | {
            "tree_no": tree_no,
            "node_no": node_no,
        }
        if depth == 4 or rng.random() < 0.2:
            return [node | {"leaf_value": rng.uniform(-1, 1)}]
        yes_node = 2 * node_no + 2
        no_node = 2 * node_no + 1
        threshold = (
            float(rng.randrange(max_threshold)) if max_threshold else rng.uniform(-1, 1)
        )
        split = {"feature": rng.choice(features), "threshold": threshold}
        subtrees = [
            make_tree(tree_no, features, max_threshold, child, depth + 1)
            for child in (yes_node, no_node)
        ]
        return [
            *subtrees[0],
            node | split | {"yes_node": yes_node, "no_node": no_node},
            *subtrees[1],
        ]

    def make_version(version, features, scaled):
        scaler = [
            {"mean": rng.uniform(0, 900), "scale": rng.uniform(1, 500)}
            for _ in features
        ]
        return {
            "model_version": str(version),
            "run_id": f"run-{version}",
            "created_at": START,
            "feature_names": features,
            "scaler": scaler if scaled else None,
            "nodes": [
                node
                for i in range(6)
                for node in make_tree(i, features, 0 if scaled else 1000)
            ],
        }

    features_without_bureau = [
        name for name in reversed(FEATURES) if name != "credit_bureau"
    ]
    version_9 = make_version(9, features_without_bureau, scaled=True)
    return [
        make_version(1, ["age_days"], scaled=True),
        make_version(2, list(FEATURES), scaled=False),
        version_9,
        version_9 | {"model_version": "10", "run_id": "run-10"},
        make_version(11, ["id_days", "credit_bureau"], scaled=True),
    ]


def _make_alias_events():
    """Build alias events where event 7 predates event 6 and version 11 serves before its cutoff."""
    events = [
        (3, "production", "1"),
        (20, "production", "2"),
        (140, "deprecated", "2"),
        (140, "production", None),
        (140, "production", "9"),
        (230, "production", "2"),
        (220, "production", "10"),
        (250.5, "production", None),
        (260.25, "production", "11"),
        (280, "production", "9"),
        (290, "Production", "11"),
        (291, "staging", "10"),
        (292, "canary", "10"),
        (293, "staging", None),
    ]
    return [
        {
            "event_seq": seq,
            "changed_at": START + timedelta(days),
            "alias_name": alias,
            "model_version": version,
        }
        for seq, (days, alias, version) in enumerate(events, start=1)
    ]
