"""Backtests of registered model versions: performance decay and champion/challenger comparisons."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from riskflow.operators.scoring import evaluate_by_version
from riskflow.operators.splits import (
    HoldoutSplit,
    build_holdout_split,
    build_holdout_splits,
)
from riskflow.sources.registry import PRODUCTION, Registry
from riskflow.sources.tables import between
from riskflow.workspace import collect_bounded, create_local_dataframe

# Each comparison depends on the previous winner. Scoring several holdout sets per pass with every
# potential champion adds some redundant scoring but requires far fewer Spark jobs.
_CHALLENGERS_PER_PASS = 4


def evaluate_by_month(training_df: DataFrame, registry: Registry) -> DataFrame:
    """Compute each version's metrics per ``loan_month`` on rows dated on or after its cutoff."""
    cutoffs = registry.cutoffs()
    eligible_versions = [
        when(col("loan_date") >= cutoff, version) for version, cutoff in cutoffs.items()
    ]
    evaluation_df = between(
        training_df, "loan_date", since=min(cutoffs.values(), default=None)
    )
    return evaluate_by_version(
        evaluation_df.withColumn("loan_month", trunc("loan_date", "month")),
        registry.load_many(cutoffs),
        array_compact(array(*eligible_versions)),
        ["loan_month"],
    )


def compare_aliases(
    training_df: DataFrame, registry: Registry, cutoff: date
) -> DataFrame:
    """Compare each aliased version with production on the holdout set for ``cutoff``."""
    split = build_holdout_split(training_df, cutoff)
    split.require_holdout()
    aliases = registry.aliases()
    models = registry.load_many(aliases.values())
    metrics_df = evaluate_by_version(split.test.rows, models, lit(list(models)))
    metrics_by_version = {
        row.model_version: row
        for row in collect_bounded(metrics_df, len(models), "versions")
    }
    production_metrics = metrics_by_version.get(aliases.get(PRODUCTION))
    return create_local_dataframe(
        registry.spark,
        [
            {
                "alias_name": alias,
                "model_version": version,
                "test_size": metrics_by_version[version].row_count,
                "mean_probability": metrics_by_version[version].mean_score,
                "average_precision": metrics_by_version[version].average_precision,
                "beats_production": production_metrics
                and metrics_by_version[version].average_precision
                > production_metrics.average_precision,
            }
            for alias, version in aliases.items()
        ],
        "alias_name string, model_version string, test_size bigint, mean_probability double, "
        "average_precision double, beats_production boolean",
    )


def replay_champion_challenger(training_df: DataFrame, registry: Registry) -> DataFrame:
    """Replay promotion decisions in numeric version order, using each challenger's holdout set."""
    cutoffs = registry.cutoffs()
    splits = build_holdout_splits(training_df, cutoffs.values())
    champion, comparisons = None, []
    for versions in batched(cutoffs, _CHALLENGERS_PER_PASS):
        holdouts = {version: splits[cutoffs[version]] for version in versions}
        ap_scores = _evaluate_challengers(training_df, registry, champion, holdouts)
        for version, split in holdouts.items():
            challenger_ap = ap_scores.get((version, version))
            champion_ap = ap_scores.get((version, champion))
            promoted = challenger_ap is not None and (
                champion_ap is None or challenger_ap > champion_ap
            )
            comparisons.append(
                {
                    "model_version": version,
                    "test_size": split.test.size,
                    "average_precision": challenger_ap,
                    "champion_version": champion,
                    "champion_precision": champion_ap,
                    "promoted": promoted,
                }
            )
            if promoted:
                champion = version
    return create_local_dataframe(
        registry.spark,
        comparisons,
        "model_version string, test_size bigint, average_precision double, "
        "champion_version string, champion_precision double, promoted boolean",
    )


def _evaluate_challengers(
    training_df: DataFrame,
    registry: Registry,
    champion: str | None,
    holdouts: dict[str, HoldoutSplit],
) -> dict[tuple[str, str], float]:
    """Return average precision on each challenger's holdout set, keyed by (challenger, version).

    Each holdout set is scored with its challenger, the champion and all earlier challengers.
    """
    candidate_versions = [champion] if champion else []
    comparison_exprs = []
    in_any_holdout = lit(False)
    for version, split in holdouts.items():
        candidate_versions.append(version)
        comparison = struct(
            lit(version).alias("challenger"),
            lit(candidate_versions).alias("contenders"),
        )
        comparison_exprs.append(when(split.is_test(), comparison))
        in_any_holdout |= split.is_test()
    holdout_df = training_df.filter(in_any_holdout).select(
        "*", inline(array_compact(array(*comparison_exprs)))
    )
    models = registry.load_many(candidate_versions)
    metrics_df = evaluate_by_version(
        holdout_df, models, col("contenders"), ["challenger"]
    )
    return {
        (row.challenger, row.model_version): row.average_precision
        for row in collect_bounded(
            metrics_df, len(holdouts) * len(candidate_versions), "contest measures"
        )
    }
