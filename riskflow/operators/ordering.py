"""Row numbers and running totals that scale to large or skewed groups.

A standard window sorts each group in a single task. This module first range-partitions the rows by
sort key into ranges of similar size, so a skewed group spans many ranges. Totals are computed
within each range, then adjusted with a small table of offsets from the other ranges.

Range boundaries are sampled, but they only affect load balancing: results are always exact.
The boundaries are embedded in the plan as literals, so a retried task sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

MIN_ROWS_PER_RANGE = 2_000
MAX_ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 50_000
_RANGES_PER_TASK = 4
_SAMPLE_PER_RANGE = 20


def with_insertion_point(
    df: DataFrame, name: str, value: Column, boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Add the number of entries in the sorted array ``boundaries`` that are at most ``value``."""

    def get_boundary(step: int) -> Column:
        return get(boundaries, expr(f"{name} + {step - 1}"))

    return _binary_search(df, name, value, get_boundary, max_boundaries)


@dataclass(frozen=True)
class KeyRanges:
    """Up to ``MAX_RANGES`` contiguous key ranges, with ascending JSON boundaries in ``cuts``."""

    key_type: StructType
    cuts: Sequence[str]

    @classmethod
    def balanced(cls, df: DataFrame, keys: Sequence[str], row_count: int) -> KeyRanges:
        """Build ranges that split the ``row_count`` rows of ``df`` roughly evenly."""
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_count = max(
            shuffle_partitions * _RANGES_PER_TASK, row_count // MAX_ROWS_PER_RANGE
        )
        range_count = min(target_count, row_count // MIN_ROWS_PER_RANGE, MAX_RANGES)
        keys_df = df.select(*keys)
        return cls(
            keys_df.schema,
            (
                _sample_range_boundaries(keys_df, range_count, row_count)
                if range_count > 1
                else []
            ),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``range_no``, a 0-based range index that is non-decreasing in sort order."""

        def get_boundary(step: int) -> Column:
            # Embed only the boundaries reachable at this step, so each appears once in the plan.
            candidates = _parse_json_array(
                self.cuts[step - 1 :: 2 * step], self.key_type
            )
            return get(candidates, expr(f"shiftright(range_no, {step.bit_length()})"))

        sort_key = struct(*self.key_type.names)
        return _binary_search(df, "range_no", sort_key, get_boundary, len(self.cuts))

    def continues_before(self, prefix: Sequence[str]) -> Column:
        """Check whether the previous range may contain rows with this row's key prefix."""
        return self._matches_cut("range_no - 1", prefix)

    def continues_after(self, prefix: Sequence[str]) -> Column:
        """Check whether the next range may contain rows with this row's key prefix."""
        return self._matches_cut("range_no", prefix)

    def _matches_cut(self, index_expr: str, prefix: Sequence[str]) -> Column:
        if not prefix:
            return lit(True)
        boundary_prefixes = _parse_json_array(self.cuts, self.key_type[: len(prefix)])
        return get(boundary_prefixes, expr(index_expr)).eqNullSafe(struct(*prefix))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    running: Mapping[str, Column],
    *,
    overall: Mapping[str, Column] | None = None,
    group_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add integer sums: ``running`` totals including the current row, and ``overall`` group totals.

    ``order_by`` must be unique within each group. The input is scanned several times, so
    materialize it if it is expensive to compute. Passing ``row_count`` saves one scan.
    """
    overall = overall or {}
    measures = {**running, **overall}
    row_count = df.count() if row_count is None else row_count
    ranges = KeyRanges.balanced(df, [*group_by, *order_by], row_count)
    ranged_df = ranges.assign(df)

    partition_window = Window.partitionBy("range_no", *group_by)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_totals_df = ranged_df.withColumns(
        {name: F.sum(measure).over(running_window) for name, measure in running.items()}
        | {
            name: F.sum(measure).over(partition_window)
            for name, measure in overall.items()
        }
    )
    if not ranges.cuts:
        return partial_totals_df.drop("range_no")

    # Only the first and last group in a range can cross its boundaries, so the offsets table has
    # at most 2 * MAX_RANGES rows regardless of the number of groups and is safe to broadcast.
    group_window = Window.partitionBy(*group_by or [lit(0)])
    offset_window = group_window.orderBy("range_no")
    join_key = struct("range_no", *group_by)
    offsets_df = (
        ranged_df.filter(
            ranges.continues_before(group_by) | ranges.continues_after(group_by)
        )
        .groupBy("range_no", *group_by)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            join_key.alias("piece"),
            struct(
                *[
                    (F.sum(name).over(offset_window) - col(name)).alias(name)
                    for name in running
                ],
                *[
                    (F.sum(name).over(group_window) - col(name)).alias(name)
                    for name in overall
                ],
            ).alias("elsewhere"),
        )
    )
    return (
        partial_totals_df.join(broadcast(offsets_df), join_key == col("piece"), "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"elsewhere.{name}") for name in measures}
        )
        .drop("range_no", "piece", "elsewhere")
    )


def with_ordinal(
    df: DataFrame, name: str, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add a consecutive, 0-based row number ordered by ``order_by``."""
    numbered_df = with_running_totals(df, order_by, {name: lit(1)}, row_count=row_count)
    return numbered_df.withColumn(name, col(name) - 1)


def _binary_search(
    df: DataFrame,
    name: str,
    value: Column,
    get_boundary: Callable[[int], Column],
    size: int,
) -> DataFrame:
    """Count the boundaries <= ``value`` with an unrolled binary search that supports codegen.

    ``get_boundary(step)`` returns the boundary at the current index plus ``step - 1``, or null if
    that is out of bounds.
    """
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(size.bit_length())):
        next_index = when(get_boundary(1 << bit) <= value, expr(f"{name} + {1 << bit}"))
        df = df.withColumn(name, coalesce(next_index, name))
    # Block predicate pushdown with a generator: a pushed filter would triple in size at each step.
    return df.withColumn(name, expr(f"explode(array({name}))"))


def _parse_json_array(json_strings: Sequence[str], element_type: StructType) -> Column:
    return from_json(lit(f"[{','.join(json_strings)}]"), ArrayType(element_type))


def _sample_range_boundaries(
    keys_df: DataFrame, range_count: int, row_count: int
) -> list[str]:
    """Return ascending JSON keys that split the rows into ``range_count`` roughly equal ranges."""
    fraction = min(1.0, range_count * _SAMPLE_PER_RANGE / row_count)
    sample_df = keys_df.sample(fraction, seed=0)
    sorted_keys_df = sample_df.agg(sort_array(collect_list(struct("*"))).alias("keys"))
    key_expr = f"to_json(get(keys, int(cut_no / {range_count} * size(keys))))"
    boundaries_expr = f"array_compact(transform(sequence(1, {range_count - 1}), cut_no -> {key_expr}))"
    return sorted_keys_df.selectExpr(boundaries_expr).first()[0]
