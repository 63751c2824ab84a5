"""Vectorized tree ensemble inference over Arrow batches.

A single SQL expression for a hundred trees generates a method too large for the JVM to compile,
which runs several times slower than these UDFs. The functions sent to executors are closures over
plain data, so executors need NumPy and Arrow but not this package.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from riskflow.model import Model

# A subtree is a leaf index or a (feature, threshold, yes subtree, no subtree) tuple.
_Subtree = int | tuple


def predict_probability(model: Model) -> Column:
    """Predict a probability from the model's feature columns, or null if any feature is null."""
    predict = _build_predictor(model, stages=[model.tree_count])

    @arrow_udf("double")
    def model_probability(inputs: pa.Array) -> pa.Array:
        return pa.array(predict(inputs)[0], from_pandas=True)

    return model_probability(_build_feature_struct(model.feature_names))


def predict_probabilities_by_version(
    models: Mapping[str, Model], versions: Column | str
) -> Column:
    """Return an array with one probability per model version in the row's ``versions`` array.

    Each row is sent to Python once, regardless of the model count. Unknown versions return null.
    """
    predictors = {
        version: _build_predictor(model, [model.tree_count])
        for version, model in models.items()
    }
    feature_names = sorted(
        {name for model in models.values() for name in model.feature_names}
    )

    @arrow_udf("array<double>")
    def version_probabilities(
        requested_versions: pa.Array, inputs: pa.Array
    ) -> pa.Array:
        encoded_versions = requested_versions.flatten().dictionary_encode(
            null_encoding="encode"
        )
        codes = encoded_versions.indices.to_numpy()
        row_indices = requested_versions.value_parent_indices().to_numpy()
        probabilities = np.full(len(encoded_versions), np.nan)
        for code, version in enumerate(encoded_versions.dictionary.to_pylist()):
            if version in predictors:
                positions = np.flatnonzero(codes == code)
                probabilities[positions] = predictors[version](
                    inputs.take(row_indices[positions])
                )[0]
        offsets = np.searchsorted(
            row_indices, np.arange(len(requested_versions) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(probabilities, from_pandas=True)
        )

    return version_probabilities(versions, _build_feature_struct(feature_names))


def predict_staged_probabilities(model: Model) -> Column:
    """Return an array with the predicted probability after each boosting iteration."""
    predict = _build_predictor(model, stages=range(1, model.tree_count + 1))

    @arrow_udf("array<double>")
    def probability_per_stage(inputs: pa.Array) -> pa.Array:
        probabilities = predict(inputs)
        offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(probabilities)
        return pa.ListArray.from_arrays(
            offsets, pa.array(probabilities.T.ravel(), from_pandas=True)
        )

    return probability_per_stage(_build_feature_struct(model.feature_names))


def _build_feature_struct(feature_names: Sequence[str]) -> Column:
    """Pack the features into a struct of doubles.

    Arrow requires at least one field, so a placeholder is used when there are no features.
    """
    fields = [f"CAST(`{name}` AS double) AS `{name}`" for name in feature_names]
    return expr(f"struct({', '.join(fields or ['0'])})")


def _build_predictor(
    model: Model, stages: Sequence[int]
) -> Callable[[pa.StructArray], np.ndarray]:
    """Build a predictor that returns one row of probabilities per tree count in ``stages``.

    Inputs with a missing feature value produce NaN.
    """
    scaler_params = model.scaler or [(0.0, 1.0)] * len(model.feature_names)
    feature_scaling = [
        (name, *params)
        for name, params in zip(model.feature_names, scaler_params, strict=True)
    ]
    trees = _build_nested_trees(model)
    stages = list(stages)

    def find_leaf_indices(
        subtree: _Subtree, features: dict[str, np.ndarray], index_type: type
    ) -> np.ndarray:
        if isinstance(subtree, int):
            return index_type(subtree)
        feature, threshold, yes_subtree, no_subtree = subtree
        yes_indices = find_leaf_indices(yes_subtree, features, index_type)
        no_indices = find_leaf_indices(no_subtree, features, index_type)
        return no_indices - (features[feature] < threshold) * (no_indices - yes_indices)

    def predict(inputs: pa.StructArray) -> np.ndarray:
        margins = np.zeros((len(trees) + 1, len(inputs)))
        features = {}
        with np.errstate(over="ignore"):
            for name, mean, scale in feature_scaling:
                features[name] = (
                    inputs.field(name).to_numpy(zero_copy_only=False) - mean
                ) / scale
                margins[0, np.isnan(features[name])] = np.nan
            for tree_index, (root, leaf_values) in enumerate(trees):
                leaf_indices = find_leaf_indices(
                    root, features, np.min_scalar_type(len(leaf_values)).type
                )
                np.add(
                    margins[tree_index],
                    leaf_values.take(leaf_indices),
                    out=margins[tree_index + 1],
                )
            return 1 / (1 + np.exp(-margins[stages]))

    return predict


def _build_nested_trees(model: Model) -> list[tuple[_Subtree, np.ndarray]]:
    """Return each tree as (root, leaf values). Leaves are indexed depth-first, yes branch first."""
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}

    def build_subtree(
        tree_index: int, node_index: int, leaf_values: list[float]
    ) -> _Subtree:
        node = nodes[tree_index, node_index]
        if node.feature is None:
            leaf_values.append(node.leaf_value)
            return len(leaf_values) - 1
        children = [
            build_subtree(tree_index, child, leaf_values)
            for child in (node.yes_node, node.no_node)
        ]
        return (node.feature, node.threshold, *children)

    trees = []
    for tree_index in range(model.tree_count):
        leaf_values: list[float] = []
        root = build_subtree(tree_index, 0, leaf_values)
        trees.append((root, np.array(leaf_values)))
    return trees
