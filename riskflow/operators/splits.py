"""Time-based holdout splits and folds, computed without sorting or shuffling the full table.

Rows are ordered by ``loan_date``, then ``row_id``. Daily counts identify the date that contains
each target rank, and only the keys on those dates are ranked. The boundary row is then turned into
a simple filter, which Spark pushes down to the scan.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from riskflow.errors import UnusableTrainingData
from riskflow.operators.ordering import with_running_totals
from riskflow.workspace import collect_bounded

# The most recent 1 / HOLDOUT_DIVISOR of the rows form the holdout set.
HOLDOUT_DIVISOR = 10
FOLD_COUNT = 3
MAX_DAYS = 1_000_000


class DayCount(NamedTuple):
    """Row count and positive label count for one day."""

    day: date
    size: int
    positives: int


class TimelinePosition(NamedTuple):
    """A row's sort key, with counts of the rows and positives before it on the same day."""

    day: date
    row_id: int
    rows_before: int
    positives_before: int

    def reached(self) -> Column:
        """Return a predicate matching rows at or after this position."""
        loan_date = col("loan_date")
        return (loan_date > self.day) | (
            (loan_date == self.day) & (col("row_id") >= self.row_id)
        )


@dataclass(frozen=True)
class Timeline:
    """A labelled DataFrame with its daily counts in ascending date order."""

    rows: DataFrame
    days: Sequence[DayCount]

    @classmethod
    def of(cls, df: DataFrame) -> Timeline:
        """Build a timeline by computing daily counts in one pass over two columns."""
        counts_df = df.groupBy("loan_date").agg(F.count("*"), F.sum("label"))
        daily_counts = collect_bounded(counts_df, MAX_DAYS, "distinct loan dates")
        return cls(df, sorted(DayCount(*row) for row in daily_counts))

    @property
    def size(self) -> int:
        return sum(day.size for day in self.days)

    @property
    def positives(self) -> int:
        return sum(day.positives for day in self.days)

    @property
    def positive_ratio(self) -> float | None:
        return self.positives / self.size if self.size else None

    @property
    def positive_weight(self) -> float | None:
        """The positive class weight that balances the classes (negatives / positives)."""
        return (self.size - self.positives) / self.positives if self.positives else None

    def before(self, cutoff: date) -> Timeline:
        """Filter to rows dated strictly before ``cutoff``."""
        daily_counts = [count for count in self.days if count.day < cutoff]
        return Timeline(self.rows.filter(col("loan_date") < cutoff), daily_counts)

    def of_label(self, label: int) -> Timeline:
        """Filter to rows with the given label."""
        daily_counts = [
            (
                DayCount(day, positives, positives)
                if label
                else DayCount(day, size - positives, 0)
            )
            for day, size, positives in self.days
        ]
        return Timeline(self.rows.filter(col("label") == label), daily_counts)

    def cut_at(self, position: TimelinePosition | None) -> tuple[Timeline, Timeline]:
        """Split into rows before ``position`` and rows at or after it. None splits at the end."""
        if position is None:
            return self, Timeline(self.rows.filter(lit(False)), [])
        index = bisect_left(self.days, position.day, key=lambda count: count.day)
        day, size, positives = self.days[index]
        left_count = DayCount(day, position.rows_before, position.positives_before)
        right_count = DayCount(
            day, size - left_count.size, positives - left_count.positives
        )
        is_at_or_after = position.reached()
        return (
            Timeline(
                self.rows.filter(~is_at_or_after), [*self.days[:index], left_count]
            ),
            Timeline(
                self.rows.filter(is_at_or_after), [right_count, *self.days[index + 1 :]]
            ),
        )

    def positions(self, ranks: Iterable[int]) -> dict[int, TimelinePosition]:
        """Map each 0-based rank to its row's position, omitting ranks past the end."""
        day_offsets = [0, *accumulate(day.size for day in self.days)]
        day_index_by_rank = {
            rank: bisect_right(day_offsets, rank) - 1
            for rank in ranks
            if rank < day_offsets[-1]
        }
        if not day_index_by_rank:
            return {}
        target_days = {self.days[index] for index in day_index_by_rank.values()}
        rank_by_key = {
            (self.days[i].day, rank - day_offsets[i]): rank
            for rank, i in day_index_by_rank.items()
        }

        ranked_df = with_running_totals(
            self.rows.filter(
                col("loan_date").isin([count.day for count in target_days])
            ),
            order_by=["row_id"],
            running={"seen": lit(1), "positives_seen": col("label")},
            group_by=["loan_date"],
            row_count=sum(count.size for count in target_days),
        ).selectExpr(
            "loan_date", "row_id", "seen - 1 AS place", "positives_seen - label"
        )
        predicate = " OR ".join(
            f"loan_date = DATE '{day}' AND place = {offset}"
            for day, offset in rank_by_key
        )
        # Exactly one row matches each key. A limit would make Spark rank the ranges in successive jobs.
        matched_rows = ranked_df.filter(predicate).collect()
        return {
            rank_by_key[row.loan_date, row.place]: TimelinePosition(*row)
            for row in matched_rows
        }

    def require_both_classes(self) -> None:
        if not 0 < self.positives < self.size:
            raise UnusableTrainingData(
                f"both labels are needed, but {self.positives} of {self.size} rows are positive"
            )


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split of the rows before a cutoff, holding out the most recent 10%."""

    cutoff: date
    whole: Timeline
    train: Timeline
    test: Timeline
    test_start: TimelinePosition | None

    def is_test(self) -> Column:
        """Return a predicate matching holdout rows, valid for rows of any date."""
        if self.test_start is None:
            return lit(False)
        return self.test_start.reached() & (col("loan_date") < self.cutoff)

    def named_rows(self) -> DataFrame:
        """Return all rows in the split, with ``split_name`` set to 'train' or 'test'."""
        split_name = when(self.is_test(), "test").otherwise("train")
        return self.whole.rows.withColumn("split_name", split_name)

    def overlap(self, features: Sequence[str]) -> DataFrame:
        """Count the holdout rows per label whose features duplicate those of a training row.

        A model can memorize these rows, so this leakage inflates its holdout score. Duplicates are
        counted per distinct feature vector, without a pairwise join.
        """
        count_exprs = [
            expr(
                f"count_if(split_name = '{split_name}' AND label = {label}) AS {split_name}_{label}"
            )
            for split_name in ("train", "test")
            for label in (0, 1)
        ]
        counts_df = self.named_rows().groupBy(*features).agg(*count_exprs)
        label_counts_df = counts_df.selectExpr(
            "stack(2, 0, test_0, train_0, 1, test_1, train_1) AS (label, held_out, agreeing)",
            "train_0 + train_1 AS twins",
        )
        return (
            label_counts_df.filter("held_out > 0")
            .groupBy("label")
            .agg(
                F.sum("held_out").alias("test_size"),
                expr("sum(IF(twins > 0, held_out, 0)) AS with_twin"),
                expr("sum(IF(agreeing > 0, held_out, 0)) AS with_agreeing_twin"),
            )
        )

    def require_holdout(self) -> None:
        if self.test_start is None:
            raise UnusableTrainingData(
                f"a hold-out needs {HOLDOUT_DIVISOR} rows; {self.whole.size} precede {self.cutoff}"
            )

    def require_trainable(self) -> None:
        """Raise unless a holdout set exists and the training set contains both classes."""
        self.require_holdout()
        self.train.require_both_classes()


def build_holdout_splits(
    df: DataFrame, cutoffs: Iterable[date]
) -> dict[date, HoldoutSplit]:
    """Build a holdout split for each cutoff, sharing the same scans across all cutoffs."""
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        return {}
    timeline = Timeline.of(df.filter(col("loan_date") < cutoffs[-1]))
    timelines_by_cutoff = {cutoff: timeline.before(cutoff) for cutoff in cutoffs}
    train_sizes = {
        cutoff: cutoff_timeline.size - cutoff_timeline.size // HOLDOUT_DIVISOR
        for cutoff, cutoff_timeline in timelines_by_cutoff.items()
        if cutoff_timeline.size >= HOLDOUT_DIVISOR
    }
    positions = timeline.positions(train_sizes.values())
    splits = {}
    for cutoff, cutoff_timeline in timelines_by_cutoff.items():
        test_start = positions[train_sizes[cutoff]] if cutoff in train_sizes else None
        splits[cutoff] = HoldoutSplit(
            cutoff, cutoff_timeline, *cutoff_timeline.cut_at(test_start), test_start
        )
    return splits


def build_holdout_split(df: DataFrame, cutoff: date) -> HoldoutSplit:
    """Build a holdout split from the rows dated strictly before ``cutoff``."""
    return build_holdout_splits(df, [cutoff])[cutoff]


def assign_stratified_fold(timeline: Timeline, fold_count: int = FOLD_COUNT) -> Column:
    """Return each row's fold index: ``fold_count * i // m`` for row ``i`` of ``m`` in its class."""
    fold_by_label = {}
    for label in (0, 1):
        class_timeline = timeline.of_label(label)
        start_ranks = [
            -(-fold * class_timeline.size // fold_count)
            for fold in range(1, fold_count)
        ]
        fold_starts = class_timeline.positions(start_ranks)
        boundary_flags = [
            fold_starts[rank].reached().cast("int")
            for rank in start_ranks
            if rank in fold_starts
        ]
        fold_by_label[label] = sum(boundary_flags, lit(0))
    return when(col("label") == 1, fold_by_label[1]).otherwise(fold_by_label[0])
