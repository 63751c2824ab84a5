import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from riskflow.operators import ordering
from riskflow.workspace import create_local_dataframe
from tests.support import assert_same_rows, get_column_values, collect_records

SCHEMA = "grp string, place double, amount bigint"


@pytest.fixture(autouse=True)
def tiny_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 2)


def generate_skewed_rows(n_rows):
    rng = random.Random(1)
    groups = ["hot", "hot", None, "", 'quote " and \\', "é"]
    return [
        {
            "grp": rng.choice([*groups, str(rng.randrange(200))]),
            "place": sort_key / 7,
            "amount": rng.randrange(-5, 50),
        }
        for sort_key in rng.sample(range(-n_rows, n_rows), n_rows)
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_running_and_overall_totals_match_reference(spark, partitions):
    rows = generate_skewed_rows(3000)
    group_totals = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: row["place"]):
        group_totals[row["grp"]] += row["amount"]
        expected.append(row | {"running": group_totals[row["grp"]]})
    totals_df = ordering.with_running_totals(
        create_local_dataframe(spark, rows, SCHEMA).repartition(partitions),
        order_by=["place"],
        running={"running": col("amount")},
        overall={"overall": col("amount")},
        group_by=["grp"],
    )
    assert_same_rows(
        collect_records(totals_df),
        [row | {"overall": group_totals[row["grp"]]} for row in expected],
    )


def test_hot_key_is_split_across_ranges(spark):
    df = create_local_dataframe(spark, generate_skewed_rows(6000), SCHEMA)
    assignments = collect_records(
        ordering.KeyRanges.balanced(df, ["grp", "place"], 6000).assign(df)
    )
    assert max(Counter(get_column_values(assignments, "range_no")).values()) < 6000 / 12
    assert len({row["range_no"] for row in assignments if row["grp"] == "hot"}) >= 6


def test_running_totals_scale_to_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", 4)
    df = spark.range(20_000).selectExpr("id % 2 AS grp", "id")
    counts_df = ordering.with_running_totals(
        df, ["id"], {"seen": lit(1)}, group_by=["grp"]
    )
    assert counts_df.filter("seen = id DIV 2 + 1").count() == 20_000


@pytest.mark.parametrize("count", [0, 1, 500])
def test_ordinals_have_no_gaps(spark, count):
    df = create_local_dataframe(spark, generate_skewed_rows(count), SCHEMA)
    numbered_df = ordering.with_ordinal(df, "no", ["place"])
    assert get_column_values(
        collect_records(numbered_df.orderBy("place")), "no"
    ) == list(range(count))


def test_insertion_point_is_right_of_equal_boundaries(spark):
    df = create_local_dataframe(
        spark, [{"value": value} for value in (0, 1, 3, 4, 9, None)], "value int"
    )
    actual_df = ordering.with_insertion_point(
        df, "at", col("value"), lit([1, 3, 3, 3, 8]), 5
    )
    assert get_column_values(collect_records(actual_df), "at") == [0, 1, 4, 4, 5, 0]
