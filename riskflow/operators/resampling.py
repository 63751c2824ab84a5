"""Exact-size resampling and generation of a mock period to simulate drift."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, date_add, lit

from riskflow.functions.draws import DEFAULT_SEED, sample_bernoulli, sample_uniform_int
from riskflow.operators.ordering import with_ordinal
from riskflow.schemas import FEATURES
from riskflow.workspace import stage


@dataclass(frozen=True)
class MockPeriod:
    """Settings for extending a base table with mock data. Shares are samples per base row."""

    first_day: date = date(2025, 1, 1)
    last_day: date = date(2026, 4, 30)
    resampled_share: Fraction = Fraction(87000, 106990)
    young_share: Fraction = Fraction(20000, 106990)
    young_below_days: int = 9855
    young_label_rate: float = 0.5
    seed: int = DEFAULT_SEED

    def is_young(self) -> Column:
        return col("age_days") < self.young_below_days

    def random_day(self, stream: str) -> Column:
        """Sample a date uniformly from the period for each ``draw_no``."""
        day_count = (self.last_day - self.first_day).days + 1
        offset = sample_uniform_int(day_count, "draw_no", self.seed, f"{stream} day")
        return date_add(lit(self.first_day), offset.cast("int"))


def sample_with_replacement(
    df: DataFrame,
    row_count: int,
    sample_size: int,
    seed: int,
    stream: str = "resampled",
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly with replacement from ``row_count`` rows.

    Each draw picks a row number and fetches that row with an equi-join, so gaps in ``row_id`` do
    not bias the sample. The result has ``draw_no``, ``source_row_id``, the features and the label,
    and is empty if the input is empty.
    """
    population_df = df.select(col("row_id").alias("source_row_id"), *FEATURES, "label")
    draws_df = df.sparkSession.range(sample_size if row_count else 0).select(
        col("id").alias("draw_no"),
        sample_uniform_int(max(row_count, 1), "id", seed, stream).alias("position"),
    )
    numbered_df = with_ordinal(population_df, "position", ["source_row_id"], row_count)
    return draws_df.join(numbered_df, "position").drop("position")


def sample_young_cohort(base_df: DataFrame, period: MockPeriod) -> DataFrame:
    """Sample from the base table's young cohort and assign new random labels and dates."""
    return _sample_young_cohort(
        base_df, period, *_count_base_and_young_rows(base_df, period)
    )


def extend_with_mock_period(base_df: DataFrame, period: MockPeriod) -> DataFrame:
    """Union the base, resampled and young cohort rows, and reassign ``row_id`` in date order."""
    base_count, young_count = _count_base_and_young_rows(base_df, period)
    sample_size = int(base_count * period.resampled_share)
    resampled_df = sample_with_replacement(
        base_df, base_count, sample_size, period.seed
    )
    dfs_by_origin = {
        "base": base_df.withColumns(
            {"draw_no": col("row_id"), "source_row_id": col("row_id")}
        ),
        "resampled": resampled_df.withColumn(
            "loan_date", period.random_day("resampled")
        ),
        "young": _sample_young_cohort(base_df, period, base_count, young_count),
    }
    common_cols = ["source_row_id", *FEATURES, "label", "loan_date"]
    tagged_dfs = [
        df.select(lit(origin).alias("origin"), "draw_no", *common_cols)
        for origin, df in dfs_by_origin.items()
    ]
    extended_df = stage(reduce(DataFrame.unionByName, tagged_dfs))
    numbered_df = with_ordinal(
        extended_df, "row_id", ["loan_date", "origin", "draw_no"]
    )
    return numbered_df.select("row_id", "origin", *common_cols)


def _count_base_and_young_rows(
    base_df: DataFrame, period: MockPeriod
) -> tuple[int, int]:
    return tuple(base_df.agg(count("*"), count_if(period.is_young())).first())


def _sample_young_cohort(
    base_df: DataFrame, period: MockPeriod, base_count: int, young_count: int
) -> DataFrame:
    young_df = base_df.filter(period.is_young())
    sample_size = int(base_count * period.young_share)
    return sample_with_replacement(
        young_df, young_count, sample_size, period.seed, "young"
    ).withColumns(
        {
            "label": sample_bernoulli(
                period.young_label_rate, "draw_no", period.seed, "young label"
            ),
            "loan_date": period.random_day("young"),
        }
    )
