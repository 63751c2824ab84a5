"""Check row-level expressions against explicit expected values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from riskflow.functions import cells, dates, trees
from riskflow.model import Model, TreeNode, FeatureScale
from riskflow.workspace import create_local_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return dict(
        zip(values, [row[0] for row in df.select(expression).collect()], strict=True)
    )


def test_parses_only_decimals_and_infinities_as_numbers(spark):
    valid_cases = {
        " 12 ": 12,
        "+012": 12,
        "1.2e1": 12,
        "4500.": 4500,
        ".5": 0.5,
        "-INF": -math.inf,
    }
    invalid_inputs = [
        "1.0d",
        "1f",
        "NaN",
        "$",
        "",
        "0x1A",
        "1,000",
        "1_000",
        "True",
        "１２",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate(spark, cells.parse_numeric_cell(col("value")), list(expected))
        == expected
    )


def test_missing_markers_require_exact_case_sensitive_match(spark):
    expected = {
        None: True,
        "": True,
        "NA": True,
        "#N/A N/A": True,
        "na": False,
        " NA": False,
    }
    assert evaluate(spark, cells.is_missing("value"), list(expected)) == expected


def test_education_matching_ignores_case_but_not_whitespace(spark):
    expected = {
        "POST Grad": 6570,
        "secondary": 4380,
        "Secondary ": None,
        "JUNİOR SECONDARY": None,
    }
    days = cells.education_days(cells.normalize_education_level(col("value")))
    assert evaluate(spark, days, list(expected)) == expected


def test_converts_to_utc_date_before_and_after_epoch(spark):
    expected = {
        datetime(2025, 5, 1, tzinfo=UTC): date(2025, 5, 1),
        datetime(2025, 4, 30, 23, 59, 59, 999_999, UTC): date(2025, 4, 30),
        datetime(1969, 12, 31, 12, tzinfo=UTC): date(1969, 12, 31),
    }
    assert (
        evaluate(spark, dates.to_utc_date("value"), list(expected), "timestamp")
        == expected
    )


@pytest.mark.parametrize("text", [None, "", "yesterday", "2025-13-01"])
def test_missing_or_invalid_cutoff_defaults_to_today(text):
    before = datetime.now(UTC).date()
    assert before <= dates.resolve_cutoff(text) <= datetime.now(UTC).date()


def test_value_at_split_threshold_routes_to_no_node(spark):
    nodes = (
        TreeNode(0, 0, "value", 1.0, yes_node=1, no_node=2),
        TreeNode(0, 1, leaf_value=-1.0),
        TreeNode(0, 2, leaf_value=2.0),
        TreeNode(1, 0, leaf_value=1.0),
    )
    model = Model(("value",), (FeatureScale(mean=10.0, scale=2.0),), nodes)
    actual = evaluate(
        spark, trees.predict_probability(model), [11.9, 12.0, None], "double"
    )
    assert actual == {
        11.9: 0.5,
        12.0: pytest.approx(1 / (1 + math.exp(-3))),
        None: None,
    }


def test_supports_trees_with_hundreds_of_leaves(spark):
    n_splits = 300
    nodes = [
        TreeNode(0, 2 * i, "value", i + 1.0, 2 * i + 1, 2 * i + 2)
        for i in range(n_splits)
    ]
    nodes += [TreeNode(0, 2 * i + 1, leaf_value=i / 100) for i in range(n_splits)]
    model = Model(
        ("value",), None, (*nodes, TreeNode(0, 2 * n_splits, leaf_value=n_splits / 100))
    )
    values = [0.0, 255.0, 256.0, 300.0]
    expected = {
        value: pytest.approx(1 / (1 + math.exp(-value / 100))) for value in values
    }
    assert (
        evaluate(spark, trees.predict_probability(model), values, "double") == expected
    )
