"""Regression tree ensembles, stored as a node table and scored with Spark expressions.

Each tree compiles to one nested conditional, so scoring is a projection with no shuffle or UDF.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, FEATURES, KEY_COLUMNS, LABEL, PREDICTION
from quartercast.functions.literals import create_literal_df
from quartercast.functions.numbers import (
    as_double,
    is_finite,
    mean_absolute,
    root_mean_square,
)
from quartercast.operators.features import is_scorable
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import SCHEMAS

# Trees are embedded in the query plan, so larger models are scored in multiple passes. For scale,
# 50 full trees of depth 5 have 3,150 nodes.
NODES_PER_PASS = 20_000

COMPANY_INPUT = "company"

_LEAF = "leaf"
_COMPANY_SPLIT_PREFIX = "company="
_ROOT = 1
_TERMS_PER_BRACKET = 100


class Node(NamedTuple):
    """A leaf, or a split that routes a row left if the feature is at most the threshold."""

    feature: str
    threshold: float
    value: float

    @classmethod
    def leaf(cls, value: float) -> Node:
        """Create a leaf node."""
        return cls(_LEAF, 0.0, value)

    @classmethod
    def company_test(cls, symbol: str, value: float) -> Node:
        """Create a split that routes one company right and all others left."""
        return cls(_COMPANY_SPLIT_PREFIX + symbol, 0.5, value)


@dataclass(frozen=True)
class Tree:
    """A regression tree. The root is in slot 1, and slot s has children in 2s and 2s + 1."""

    number: int
    weight: float
    nodes: dict[int, Node]

    def leaves(self, slot: int = _ROOT) -> Iterator[int]:
        """Yield the leaf slots from left to right."""
        if self.nodes[slot].feature == _LEAF:
            yield slot
        else:
            yield from self.leaves(2 * slot)
            yield from self.leaves(2 * slot + 1)

    def contributions(self, slot: int) -> Counter[str]:
        """Return each feature's weighted contribution along the decision path to a leaf."""
        by_feature: Counter[str] = Counter(base=self.weight * self.nodes[_ROOT].value)
        while slot > _ROOT:
            child = self.nodes[slot]
            parent = self.nodes[slot // 2]
            name = (
                COMPANY_INPUT
                if parent.feature.startswith(_COMPANY_SPLIT_PREFIX)
                else parent.feature
            )
            by_feature[name] += self.weight * (child.value - parent.value)
            slot //= 2
        return by_feature

    def output_sql(self, slot: int) -> str:
        """Return a leaf's weighted value as a SQL literal."""
        return f"{self.weight * self.nodes[slot].value!r}D"

    def walk_sql(
        self, leaf_sql: LeafSql, column_prefix: str = "", slot: int = _ROOT
    ) -> str:
        """Compile the tree to SQL, rendering each leaf with ``leaf_sql``.

        ``column_prefix`` is prepended to every column name.
        """
        feature, threshold, _ = self.nodes[slot]
        if feature == _LEAF:
            return leaf_sql(self, slot)
        if feature.startswith(_COMPANY_SPLIT_PREFIX):
            # Hex-encode the symbol so it needs no SQL escaping.
            symbol_hex = feature.removeprefix(_COMPANY_SPLIT_PREFIX).encode().hex()
            feature_sql = (
                f"IF({column_prefix}{COMPANY} = STRING(X'{symbol_hex}'), 1D, 0D)"
            )
        else:
            feature_sql = column_prefix + feature
        left, right = (
            self.walk_sql(leaf_sql, column_prefix, child)
            for child in (2 * slot, 2 * slot + 1)
        )
        return f"IF({feature_sql} <= {threshold!r}D, {left}, {right})"


LeafSql = Callable[[Tree, int], str]


@dataclass(frozen=True)
class TreeEnsemble:
    """A model that predicts the weighted sum of its trees' leaf values."""

    trees: tuple[Tree, ...]
    features: tuple[str, ...] = FEATURES

    @staticmethod
    def from_table(
        nodes_df: DataFrame, features: tuple[str, ...] = FEATURES
    ) -> TreeEnsemble:
        """Load an ensemble from a ``model_nodes`` table, rejecting splits on unknown features."""
        columns = (
            "tree_no",
            "tree_weight",
            "slot",
            "feature",
            "threshold",
            "node_value",
        )
        trees: dict[int, Tree] = {}
        for tree_no, weight, slot, feature, threshold, value in nodes_df.select(
            *columns
        ).collect():
            if feature not in (_LEAF, *features) and not feature.startswith(
                _COMPANY_SPLIT_PREFIX
            ):
                raise ValueError(
                    f"Tree {tree_no} tests the unknown feature {feature!r}"
                )
            tree = trees.setdefault(tree_no, Tree(tree_no, weight, {}))
            tree.nodes[slot] = Node(feature, threshold, value)
        if not trees:
            raise ValueError("A saved model must have at least one tree")
        return TreeEnsemble(
            tuple(trees[tree_no] for tree_no in sorted(trees)), features
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the trees to a DataFrame with the ``model_nodes`` schema."""
        nodes = [
            (tree.number, slot, *node, tree.weight)
            for tree in self.trees
            for slot, node in sorted(tree.nodes.items())
        ]
        rows = [(node_id, *node) for node_id, node in enumerate(nodes, start=1)]
        return create_literal_df(spark, rows, SCHEMAS["model_nodes"])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction`` column, dropping rows with a null or NaN feature."""
        partial_sums = (
            F.expr(_sum_sql(chunk._walks(Tree.output_sql))) for chunk in self._passes()
        )
        scored_df = df.filter(is_scorable(self.features)).withColumn(
            PREDICTION, next(partial_sums)
        )
        for partial_sum in partial_sums:
            scored_df = materialize(scored_df).withColumn(
                PREDICTION, F.col(PREDICTION) + partial_sum
            )
        return scored_df

    def predict_values(self, company: Column, values: Mapping[str, Column]) -> Column:
        """Predict from expressions instead of named columns, for use inside array functions."""
        feature_cols = [as_double(values[name]).alias(name) for name in self.features]
        row = F.array(F.struct(company.alias(COMPANY), *feature_cols))
        prediction_sql = _sum_sql(
            [tree.walk_sql(Tree.output_sql, "r.") for tree in self.trees]
        )
        return F.call_function("transform", row, F.expr(f"r -> {prediction_sql}"))[0]

    def explain(self, df: DataFrame) -> DataFrame:
        """Decompose each prediction into ``base`` and one ``contribution`` per ``feature``."""
        names = ["base", *self.features, COMPANY_INPUT]
        leaves = [(tree, slot) for tree in self.trees for slot in tree.leaves()]
        leaf_ids = {
            (tree.number, slot): leaf_id for leaf_id, (tree, slot) in enumerate(leaves)
        }
        leaf_contributions = [tree.contributions(slot) for tree, slot in leaves]
        # One row per leaf, so the broadcast size depends on the model, not on the input data.
        contributions_df = create_literal_df(
            df.sparkSession,
            enumerate(
                [by_feature[name] for name in names]
                for by_feature in leaf_contributions
            ),
            "_leaf int, _moves array<double>",
        )
        leaf_ids_sql = ", ".join(
            self._walks(lambda tree, slot: str(leaf_ids[tree.number, slot]))
        )
        return (
            df.filter(is_scorable(self.features))
            .select(*KEY_COLUMNS, F.expr(f"array({leaf_ids_sql})").alias("_leaves"))
            .select(*KEY_COLUMNS, F.explode_outer("_leaves").alias("_leaf"))
            .join(F.broadcast(contributions_df), "_leaf", "left")
            .groupBy(*KEY_COLUMNS)
            .agg(
                *[F.expr(f"sum(_moves[{i}]) AS {name}") for i, name in enumerate(names)]
            )
            .unpivot(list(KEY_COLUMNS), names, "feature", "contribution")
        )

    def staged_errors(self, df: DataFrame) -> DataFrame:
        """Compute RMSE and MAE on the labelled rows after each boosting stage (``tree_no``)."""
        stages = [f"_stage_{index}" for index in range(len(self.trees))]
        outputs = [
            f"{sql} AS {name}"
            for sql, name in zip(self._walks(Tree.output_sql), stages)
        ]
        staged_df = df.filter(is_scorable(self.features) & is_finite(LABEL)).selectExpr(
            LABEL, *outputs
        )
        # Prefix sums by recursive doubling need far fewer additions than a separate sum per stage.
        for power in range((len(stages) - 1).bit_length()):
            pairs = zip(stages, stages[2**power :])
            staged_df = staged_df.withColumns(
                {
                    current: F.expr(f"{current} + {earlier}")
                    for earlier, current in pairs
                }
            )
        error = F.col(PREDICTION) - F.col(LABEL)
        metrics_df = (
            staged_df.select(
                LABEL, F.posexplode(F.array(*stages)).alias("_stage", PREDICTION)
            )
            .groupBy("_stage")
            .agg(
                F.count("*").alias("row_count"),
                root_mean_square(error).alias("rmse"),
                mean_absolute(error).alias("mae"),
            )
        )
        tree_numbers = enumerate(tree.number for tree in self.trees)
        return (
            create_literal_df(df.sparkSession, tree_numbers, "_stage int, tree_no int")
            .join(metrics_df, "_stage", "left")
            .fillna(0, "row_count")
            .drop("_stage")
        )

    def _passes(self) -> Iterator[TreeEnsemble]:
        """Yield the trees in order as sub-ensembles of about ``NODES_PER_PASS`` nodes each."""
        node_offsets = accumulate((len(tree.nodes) for tree in self.trees), initial=0)
        for _, group in groupby(
            zip(self.trees, node_offsets), lambda pair: pair[1] // NODES_PER_PASS
        ):
            yield TreeEnsemble(tuple(tree for tree, _ in group), self.features)

    def _walks(self, leaf_sql: LeafSql) -> list[str]:
        """Build one SQL expression per tree, to be used together in a single projection.

        Whole-stage code generation would put all trees into one Java method too large to compile.
        Spark skips it for projections containing a lambda and splits their code into small methods
        instead, so the first tree is wrapped in an identity lambda.
        """
        tree_exprs = [tree.walk_sql(leaf_sql) for tree in self.trees]
        return [
            f"transform(array({expr}), same -> same)[0]" for expr in tree_exprs[:1]
        ] + tree_exprs[1:]


def read_node_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the ``model_nodes`` schema."""
    return spark.read.schema(SCHEMAS["model_nodes"]).parquet(path)


def _sum_sql(terms: list[str]) -> str:
    """Build an ordered SQL sum, in parenthesized chunks to avoid a stack overflow in Spark."""
    starts = range(0, len(terms), _TERMS_PER_BRACKET)
    return " + ".join(
        f"({' + '.join(terms[start : start + _TERMS_PER_BRACKET])})" for start in starts
    )
