"""Fuzz tests comparing the parsers with Python's on randomly generated and corrupted text."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql.functions import col

from riskflow import schemas
from riskflow.functions.cells import MISSING_MARKERS, parse_numeric_cell
from riskflow.operators import log_analysis
from riskflow.schemas import FEATURES
from riskflow.sources.application_files import read_csv, write_csv
from riskflow.workspace import create_local_dataframe
from tests.awkward_tables import EDGE_CASE_JSON_VALUES
from tests.support import get_physical_plan

NUM_CASES = 10_000
DECIMAL = re.compile(
    r"[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*", re.ASCII
)
KEYS = [
    *FEATURES[:3] * 4,
    "instances",
    "last",
    "parts",
    "unreadable",
    "a",
    "a.a",
    ":1",
    'q\\":2',
]


def any_value(chance, depth):
    type_selector = chance.random()
    if depth and type_selector < 0.15:
        return any_object(chance, depth - 1)
    if depth and type_selector < 0.2:
        return f"[{', '.join(any_value(chance, depth - 1) for _ in range(chance.randrange(3)))}]"
    return (
        chance.choice(EDGE_CASE_JSON_VALUES)
        if type_selector < 0.45
        else repr(chance.uniform(-9, 9))
    )


def any_object(chance, depth=2):
    colon = chance.choice([":", ": ", " :\n"])
    keys = chance.choices(KEYS, k=chance.randrange(5))
    return (
        "{"
        + ",".join(f'"{key}"{colon}{any_value(chance, depth)}' for key in keys)
        + "}"
    )


def generate_request_body(rng):
    instances = [
        rng.choice([any_object, any_value])(rng, 1) for _ in range(rng.randrange(3))
    ]
    body = rng.choice([any_object(rng), f'{{"instances": [{",".join(instances)}]}}'])
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randrange(len(body) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ \n-.e0'])
        n_removed = rng.randrange(2)
        body = body[:position] + inserted + body[position + n_removed :]
    return body


def parse_strict_json(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_constant=reject_constant, parse_int=float, **options
        )
    except ValueError:
        return None


def get_valid_feature_value(instance, feature):
    value = instance.get(feature) if isinstance(instance, dict) else None
    if isinstance(value, bool) or (isinstance(value, str) and DECIMAL.fullmatch(value)):
        value = float(value)
    return value if isinstance(value, float) and math.isfinite(value) else None


def parse_instances(body, endpoint):
    document = parse_strict_json(body)
    if not isinstance(document, dict):
        return None
    instances = [document] if endpoint == "single" else document.get("instances")
    if not isinstance(instances, list):
        return []
    return [
        [get_valid_feature_value(instance, feature) for feature in FEATURES]
        for instance in instances
    ]


def without_repeated_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def iter_leaf_fields(fields, prefix=""):
    for key, value in fields.items():
        if isinstance(value, dict):
            yield from iter_leaf_fields(value, f"{prefix}{key}.")
        else:
            yield prefix + key, isinstance(value, float)


def test_logged_feature_parsing_and_profiling_match_python(spark):
    rng = random.Random(2)
    documents = {
        text: fields
        for text in (any_object(rng) for _ in range(NUM_CASES))
        if (fields := parse_strict_json(text, object_pairs_hook=without_repeated_keys))
        is not None
    }
    now = datetime.now(UTC)
    rows = [
        {"features": text, "request_id": text, "logged_at": now} for text in documents
    ]
    logs_df = create_local_dataframe(spark, rows, schemas.PREDICTION_LOGS)

    for row in log_analysis.with_parsed_features(logs_df).collect():
        numeric_fields = {
            k: v for k, v in documents[row.request_id].items() if isinstance(v, float)
        }
        assert [row[name] for name in FEATURES] == list(
            map(numeric_fields.get, FEATURES)
        ), row.request_id

    row_counts, numeric_counts = Counter(), Counter()
    for fields in documents.values():
        row_counts.update({path for path, _ in iter_leaf_fields(fields)})
        numeric_counts.update(
            {path for path, is_number in iter_leaf_fields(fields) if is_number}
        )
    profile = log_analysis.profile_logged_fields(logs_df).collect()
    actual = {row.field_path: (row.row_count, row.number_count) for row in profile}
    assert actual == {
        path: (count, numeric_counts[path]) for path, count in row_counts.items()
    }


def test_numeric_cell_parsing_matches_python(spark):
    rng = random.Random(3)
    fragments = [*"0019..eE+- \t\r\n\x0bdf_,x", "inf", "Infinity", "nan"]
    rows = [
        {"cell": "".join(rng.choices(fragments, k=rng.randrange(6)))}
        for _ in range(NUM_CASES)
    ]
    cells_df = create_local_dataframe(spark, rows, "cell string")
    for cell, number in cells_df.withColumn(
        "number", parse_numeric_cell(col("cell"))
    ).collect():
        is_number = DECIMAL.fullmatch(cell) or re.fullmatch("[+-]?(inf|Infinity)", cell)
        assert number == (float(cell) if is_number else None), cell


def test_csv_round_trip(spark, tmp_path):
    rng, fragments = random.Random(4), [*'""\\\\,\r\n\t  #\'aé\x00\ufeff', "NA", "\r\n"]
    rows = [
        {"no": i}
        | {name: "".join(rng.choices(fragments, k=rng.randrange(5))) for name in "ab"}
        for i in range(NUM_CASES)
    ]
    schema = "no bigint, a string, b string"
    csv_dir = str(tmp_path / "csv")
    write_csv(create_local_dataframe(spark, rows, schema), csv_dir)
    actual = read_csv(spark, csv_dir, schema).orderBy("no").collect()
    for actual_row, input_row in zip(actual, rows, strict=True):
        assert actual_row.asDict() == {
            k: None if v in MISSING_MARKERS else v for k, v in input_row.items()
        }


def profile_json_fields(spark, documents):
    rows = [{"model_version": "1", "features": document} for document in documents]
    return log_analysis.profile_logged_fields(
        create_local_dataframe(spark, rows, schemas.PREDICTION_LOGS)
    )


def test_profiles_distinct_rows_without_python_operators(spark):
    rows = [
        {"ids": [n, {"a": n}], "note": f'"{n}\\{{', "x": {"y": n}} for n in range(500)
    ]
    nested_json = '{"a":' * 900 + "1" + "}" * 900
    large_number_json = f'{{"big": {"9" * 1200}}}'
    profile_df = profile_json_fields(
        spark, [*map(json.dumps, rows), nested_json, large_number_json]
    )
    assert {
        row.field_path: (row.row_count, row.number_count)
        for row in profile_df.collect()
    } == {
        "ids": (500, 0),
        "note": (500, 0),
        "x.y": (500, 500),
        ".".join("a" * 900): (1, 1),
        "big": (1, 1),
    }
    assert "Python" not in get_physical_plan(profile_df)
