"""A serializable risk model that bundles the feature order, scaler and trees."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Row


class FeatureScale(NamedTuple):
    """Standardization parameters for one feature: ``(value - mean) / scale``."""

    mean: float
    scale: float


class TreeNode(NamedTuple):
    """A split, which sends values below ``threshold`` to ``yes_node``, or a leaf (no feature)."""

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class Model:
    """A boosted tree ensemble over standardized features, or raw values if there is no scaler.

    The predicted probability is the sigmoid of the sum of the leaf values an input reaches.
    """

    feature_names: tuple[str, ...]
    scaler: tuple[FeatureScale, ...] | None
    nodes: tuple[TreeNode, ...]
    importances: dict[str, float] | None = None

    @property
    def tree_count(self) -> int:
        return 1 + max((node.tree_no for node in self.nodes), default=-1)

    @classmethod
    def from_row(cls, row: Row) -> Model:
        """Deserialize a model from a row matching ``schemas.MODEL``."""
        return cls(
            feature_names=tuple(row.feature_names),
            scaler=(
                None
                if row.scaler is None
                else tuple(FeatureScale(*entry) for entry in row.scaler)
            ),
            nodes=tuple(TreeNode(*node) for node in row.nodes),
            importances=(
                None if row.importances is None else json.loads(row.importances)
            ),
        )

    def to_record(self) -> dict[str, Any]:
        """Serialize the model to a dict matching ``schemas.MODEL``."""
        return {
            "feature_names": self.feature_names,
            "scaler": self.scaler,
            "nodes": self.nodes,
            "importances": (
                None if self.importances is None else json.dumps(self.importances)
            ),
        }
