"""Bootstrap confidence interval for the challenger's gain in average precision.

Uses the Poisson bootstrap: in each resample, every example gets a Poisson(1) weight. The weight is
derived from a hash of the seed, resample and ``example_id``, so it is the same for both models and
can be recomputed on any executor. Resamples are never materialized or shuffled.

The ranking is range-partitioned into blocks of bounded size. A first pass computes block totals
per resample, a window turns them into running totals by descending score, and a second pass sums
each block's contribution to the average precision. Tied scores that span several blocks are
grouped separately from the other scores in those blocks, and all use the running totals at the
end of the tie.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
)

from riskflow.functions.draws import DEFAULT_SEED
from riskflow.operators.comparison import by_contender
from riskflow.operators.ordering import KeyRanges

RESAMPLES = 400
CONFIDENCE = 0.95

# Precisions are summed in fixed point with this unit, so totals do not depend on partitioning.
_PRECISION_UNIT = 2.0**-36
# Resample 0 is the original, unweighted data.
_OBSERVED_RESAMPLE_ID = 0

_WeightGenerator = Callable[[pd.DataFrame], Iterator[np.ndarray]]


def compute_gain_interval(
    paired_scores: DataFrame,
    group_by: Sequence[str],
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``row_count``, observed ``gain`` and bounds ``gain_low`` and ``gain_high`` per group.

    ``paired_scores`` must have ``example_id``, ``label``, ``score`` and ``champion_score``. Rows
    with a null ``champion_score`` are excluded.
    """
    hashed_examples = paired_scores.where(col("champion_score").isNotNull()).withColumn(
        "ticket", xxhash64(lit(seed), "example_id")
    )
    ranking_key = [*group_by, "is_champion"]
    precisions = _compute_resampled_precision(
        by_contender(hashed_examples, [*group_by, "ticket"]),
        ranking_key,
        _make_poisson_weight_generator(resamples, seed),
    )
    precision = col("average_precision")
    gains = precisions.groupBy(*group_by, "resample").agg(
        F.max("size").alias("size"),
        F.sum(when(col("is_champion"), -precision).otherwise(precision)).alias("gain"),
    )
    is_observed = col("resample") == _OBSERVED_RESAMPLE_ID
    tail_prob = (1 - confidence) / 2
    resampled_gain = when(~is_observed, col("gain"))
    return gains.groupBy(*group_by).agg(
        F.max(when(is_observed, col("size"))).alias("row_count"),
        F.max(when(is_observed, col("gain"))).alias("gain"),
        percentile(resampled_gain, tail_prob).alias("gain_low"),
        percentile(resampled_gain, 1 - tail_prob).alias("gain_high"),
    )


def _compute_resampled_precision(
    scores: DataFrame, ranking_key: list[str], generate_weights: _WeightGenerator
) -> DataFrame:
    """Compute ``size`` and ``average_precision`` per ranking key and ``resample``."""
    tie_key = [*ranking_key, "score"]
    ranges = KeyRanges.balanced(scores, [*tie_key, "ticket"], scores.count())
    boundary_side = when(ranges.continues_before(tie_key), -1).when(
        ranges.continues_after(tie_key), 1
    )
    block_key = [*ranking_key, "range_no", "part"]
    blocks = ranges.assign(scores).withColumn("part", boundary_side.otherwise(0))
    key_schema = blocks.select(*block_key).schema.toNullable().toDDL()

    def build_resample_frame(key: tuple, **columns: object) -> pd.DataFrame:
        result = pd.DataFrame(columns).rename_axis("resample").reset_index()
        return result.assign(**dict(zip(block_key, key, strict=True)))

    def compute_block_totals(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        positive_idx = np.flatnonzero(block["label"])
        totals = np.array(
            [
                (weights.sum(), weights[positive_idx].sum())
                for weights in generate_weights(block)
            ]
        )
        return build_resample_frame(
            key, lowest=block["score"].min(), size=totals[:, 0], hits=totals[:, 1]
        )

    def sum_block_precision(
        key: tuple, block: pd.DataFrame, totals: pd.DataFrame
    ) -> pd.DataFrame:
        block = block.sort_values("score", ascending=False)
        totals = totals.sort_values("resample", ignore_index=True)
        negated_scores = -block["score"].to_numpy()
        positive_idx = np.flatnonzero(block["label"])
        last_tied_idx = (
            np.searchsorted(negated_scores, negated_scores[positive_idx], side="right")
            - 1
        )
        last_tied_positive_idx = (
            np.searchsorted(positive_idx, last_tied_idx, side="right") - 1
        )
        precision_units = []
        for weights, resample_totals in zip(
            generate_weights(block), totals.itertuples(), strict=True
        ):
            positive_weights = weights[positive_idx]
            predicted_positives = (
                resample_totals.size_above + weights.cumsum()[last_tied_idx]
            )
            true_positives = (
                resample_totals.hits_above
                + positive_weights.cumsum()[last_tied_positive_idx]
            )
            precision = true_positives / np.maximum(predicted_positives, 1)
            precision_units.append(
                positive_weights @ np.rint(precision / _PRECISION_UNIT).astype(np.int64)
            )
        return build_resample_frame(
            key, size=totals["size"], hits=totals["hits"], units=precision_units
        )

    # The range frame includes all blocks with the same lowest score, so it covers the whole tie.
    cumulative_window = Window.partitionBy(*ranking_key, "resample").orderBy(
        desc("lowest")
    )
    counts_schema = f"{key_schema}, resample int, size bigint, hits bigint"
    totals = (
        blocks.groupBy(*block_key)
        .applyInPandas(compute_block_totals, f"{counts_schema}, lowest double")
        .withColumns(
            {
                f"{name}_above": F.sum(name).over(cumulative_window) - col(name)
                for name in ("size", "hits")
            }
        )
    )
    precision_sum = (
        F.sum(col("units").cast("decimal(38, 0)")).cast("double") * _PRECISION_UNIT
    )
    return (
        blocks.groupBy(*block_key)
        .cogroup(totals.groupBy(*block_key))
        .applyInPandas(sum_block_precision, f"{counts_schema}, units bigint")
        .groupBy(*ranking_key, "resample")
        .agg(
            F.sum("size").alias("size"),
            coalesce(try_divide(precision_sum, F.sum("hits")), lit(0.0)).alias(
                "average_precision"
            ),
        )
    )


def _make_poisson_weight_generator(resamples: int, seed: int) -> _WeightGenerator:
    """Return a function that yields a block's row weights for each resample."""
    bits = 16
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    quantiles = np.searchsorted(cdf, (np.arange(2**bits) + 0.5) / 2**bits).astype(
        np.int8
    )
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=resamples, dtype=np.uint64) | 1
    )

    def generate_weights(block: pd.DataFrame) -> Iterator[np.ndarray]:
        example_hashes = block["ticket"].to_numpy().astype(np.uint64)
        yield np.ones(len(block), dtype=np.int8)
        for multiplier in multipliers:
            # Multiply-shift hashing: multiply by a random odd number and keep the top bits.
            yield quantiles.take(
                ((example_hashes * multiplier) >> np.uint64(64 - bits)).view(np.int64)
            )

    return generate_weights
