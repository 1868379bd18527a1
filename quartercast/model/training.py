"""Fitting, saving and loading the gradient-boosted EPS model.

Company is an unordered categorical feature: any node can split on a single company from the
training data, as with one-hot encoding. Unseen companies never match a company split.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import LABEL
from quartercast.model.boosting import (
    ModelSettings,
    compute_bin_bounds,
    boost,
    residual_unit,
)
from quartercast.model.ensemble import (
    COMPANY_INPUT,
    Node,
    Tree,
    TreeEnsemble,
    read_node_table,
)
from quartercast.model.splits import TrainingTree
from quartercast.sources.files import SharedPath

NODES_FOLDER = "nodes"


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True, kw_only=True)
class EpsModel(TreeEnsemble):
    """A tree ensemble with its training metadata.

    ``importances`` holds each feature's share of the total reduction in squared error.
    """

    settings: ModelSettings
    importances: Mapping[str, float]
    train_rows: int
    train_mean: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> EpsModel:
        """Fit a model. All labels and features must be finite.

        The result is independent of row order, partitioning and cluster configuration.
        ``train_df`` is scanned several times, so it should be materialized.
        """
        return cls.fit_lengths(train_df, [settings.trees], settings)[settings.trees]

    @classmethod
    def fit_lengths(
        cls,
        train_df: DataFrame,
        tree_counts: Sequence[int],
        settings: ModelSettings = ModelSettings(),
    ) -> dict[int, EpsModel]:
        """Return the result of ``fit`` for each tree count, training only the largest ensemble."""
        label = F.col(LABEL)
        summary = train_df.agg(
            F.count("*"), F.avg(label), F.max(F.abs(label)), F.sum(label * label)
        )
        row_count, mean, max_abs_label, sum_of_squares = summary.first()
        if not row_count:
            raise NoTrainingRowsError("No row has a finite label and finite features")
        bounds = compute_bin_bounds(train_df, row_count, settings)
        unit = residual_unit(row_count, max_abs_label, sum_of_squares)
        raw_trees = boost(
            train_df, row_count, bounds, unit, replace(settings, trees=max(tree_counts))
        )
        trees = [
            _finalize_tree(tree, index, bounds, unit, settings)
            for index, tree in enumerate(raw_trees)
        ]
        return {
            count: cls(
                tuple(trees[:count]),
                settings.features,
                settings=replace(settings, trees=count),
                importances=_compute_importances(raw_trees[:count], settings),
                train_rows=row_count,
                train_mean=mean,
            )
            for count in tree_counts
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EpsModel:
        """Load a saved model from its self-contained folder."""
        metadata = json.loads(SharedPath(spark, f"{path}/model.json").read_text())
        features = tuple(metadata["settings"]["features"])
        metadata["settings"] = ModelSettings(
            **{**metadata["settings"], "features": features}
        )
        nodes = read_node_table(spark, f"{path}/{NODES_FOLDER}")
        return cls(TreeEnsemble.from_table(nodes, features).trees, features, **metadata)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table, settings and feature order to a new folder."""
        metadata = {
            "settings": asdict(self.settings),
            "importances": self.importances,
            "train_rows": self.train_rows,
            "train_mean": self.train_mean,
        }
        self.to_table(spark).write.parquet(f"{path}/{NODES_FOLDER}")
        SharedPath(spark, f"{path}/model.json").create_text(
            json.dumps(metadata, indent=2)
        )


def _finalize_tree(
    raw_tree: TrainingTree,
    index: int,
    bounds: Sequence[Sequence[float]],
    unit: float,
    settings: ModelSettings,
) -> Tree:
    """Convert bin indices to thresholds and residual sums to node values."""
    weight, multiplier = settings.tree_factors(index)
    nodes = {}
    for slot, node in sorted(raw_tree.items()):
        value = float(multiplier * node.total / node.count * unit)
        if not node.gain:
            nodes[slot] = Node.leaf(value)
        elif node.symbol is not None:
            nodes[slot] = Node.company_test(node.symbol, value)
        else:
            threshold = bounds[node.feature][node.cut]
            nodes[slot] = Node(settings.features[node.feature], threshold, value)
    return Tree(index + 1, weight, nodes)


def _compute_importances(
    raw_trees: Sequence[TrainingTree], settings: ModelSettings
) -> dict[str, float]:
    gains = dict.fromkeys([*settings.features, COMPANY_INPUT], 0.0)
    for index, tree in enumerate(raw_trees):
        rate = math.prod(settings.tree_factors(index))
        for _, node in sorted(tree.items()):
            name = (
                COMPANY_INPUT
                if node.feature is None
                else settings.features[node.feature]
            )
            gains[name] += rate * (2 - rate) * float(node.gain)
    total = sum(gains.values()) or 1.0
    return {name: gain / total for name, gain in gains.items()}
