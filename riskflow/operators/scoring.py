"""Batch scoring and evaluation of stored models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, posexplode

from riskflow.functions.trees import (
    predict_probabilities_by_version,
    predict_probability,
    predict_staged_probabilities,
)
from riskflow.model import Model
from riskflow.operators.checks import require_columns
from riskflow.operators.precision import compute_score_metrics


def with_probability(
    df: DataFrame, model: Model, output_col: str = "probability"
) -> DataFrame:
    """Add the model's predicted probability. Features are matched by name and must be unscaled."""
    require_columns(df, model.feature_names, "the model's input")
    return df.withColumn(output_col, predict_probability(model))


def evaluate_by_version(
    df: DataFrame,
    models: Mapping[str, Model],
    versions: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Run ``compute_score_metrics`` per ``model_version`` and group in one pass over labelled rows.

    ``versions`` is an array column listing the model versions to score each row with.
    """
    scored_df = (
        df.withColumn("model_version", versions.cast("array<string>"))
        .withColumn("score", predict_probabilities_by_version(models, "model_version"))
        .select("label", *group_by, inline(arrays_zip("model_version", "score")))
    )
    return compute_score_metrics(scored_df, ["model_version", *group_by])


def evaluate_by_tree_count(df: DataFrame, model: Model) -> DataFrame:
    """Run ``compute_score_metrics`` on the model's first ``n_trees`` trees, for each tree count."""
    staged_scores_df = df.select(
        "label", posexplode(predict_staged_probabilities(model)).alias("stage", "score")
    )
    return compute_score_metrics(
        staged_scores_df.withColumn("n_trees", col("stage") + 1), ["n_trees"]
    )
