"""Gradient-boosted decision trees for binary classification, trained with aggregations and scored as an expression.

Features are integers of any magnitude, binned by their leading bits. The gradients of all examples therefore sum into
a bounded-size histogram that determines each node's best split. Trees are grown level-wise, with one aggregation
per level, using the second-order gain of the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.logistic import sigmoid
from tallyhouse.scratch import materialize

# Number of leading bits that define a bin. Values up to 255 get their own bin; larger ones are binned to within 1%.
_LEADING_BITS = 8

# Gradients are summed in fixed point so that splits do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-24


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops early when no split's log-likelihood gain exceeds ``min_gain``."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass
class Node:
    """A leaf with a ``value``, or a split that routes rows with ``feature <= bound`` to the left child."""

    value: float = 0.0
    feature: str | None = None
    bound: int = 0
    children: tuple["Node", ...] = ()

    def sql(
        self, render_leaf: Callable[["Node"], str] = lambda node: f"{node.value!r}D"
    ) -> str:
        """Compile this subtree to a SQL expression, using ``render_leaf`` to generate the SQL for each leaf."""
        if not self.children:
            return render_leaf(self)
        left, right = (child.sql(render_leaf) for child in self.children)
        return f"if(`{self.feature}` <= {self.bound}, {left}, {right})"

    def column(self, features: Column) -> Column:
        """Return the predicted leaf value for a struct of features."""
        if not self.children:
            return F.lit(self.value)
        left, right = (child.column(features) for child in self.children)
        return F.when(features[self.feature] <= self.bound, left).otherwise(right)


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings = BoostingSettings(),
) -> list[Node]:
    """Fit trees whose outputs sum to the log odds of a boolean ``label``. Features must be non-null.

    Rows with a null label are ignored. The first tree is a single leaf with the smoothed prior, so an empty
    training set gives a probability of 0.5.
    """
    bins = [_bin_upper_bound(F.col(name).cast("long")).alias(name) for name in features]
    counts = [F.count(label).alias("_rows"), F.count_if(label).alias("_positives")]
    binned_df = materialize(examples.groupBy(*bins).agg(*counts))
    num_rows, num_positives = (
        total or 0
        for total in binned_df.agg(F.sum("_rows"), F.sum("_positives")).first()
    )
    trees = [Node(math.log((num_positives + 1) / (num_rows - num_positives + 1)))]
    for _ in range(settings.trees):
        tree = _grow_tree(
            binned_df, features, " + ".join(tree.sql() for tree in trees), settings
        )
        if not tree.children:
            break
        trees.append(tree)
    return trees


def probability(trees: Sequence[Node], features: Column) -> Column:
    """Return the positive-class probability for a struct of features."""
    return sigmoid(sum((tree.column(features) for tree in trees), F.lit(0.0)))


def _bin_upper_bound(value: Column) -> Column:
    magnitude = F.greatest(value, F.bitwise_not(value))
    num_low_bits = F.greatest(F.length(F.bin(magnitude)) - _LEADING_BITS, F.lit(0))
    return value.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), num_low_bits) - 1
    )


def _bin_lower_bound(value: int) -> int:
    num_low_bits = max(max(value, ~value).bit_length() - _LEADING_BITS, 0)
    return value >> num_low_bits << num_low_bits


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    log_odds_sql: str,
    settings: BoostingSettings,
) -> Node:
    gradients_df = binned_df.withColumn(
        "_chance", sigmoid(F.expr(log_odds_sql))
    ).selectExpr(
        *(f"`{name}`" for name in features),
        f"bigint((_positives - _rows * _chance) / {_FIXED_POINT_UNIT!r}D) AS _gradient",
        f"bigint(_rows * _chance * (1 - _chance) / {_FIXED_POINT_UNIT!r}D) AS _hessian",
    )
    root = Node()
    frontier = [root]
    for _ in range(settings.depth):
        node_indices = {
            id(node): str(node_index) for node_index, node in enumerate(frontier)
        }
        node = F.expr(root.sql(lambda leaf: node_indices.get(id(leaf), "-1"))).alias(
            "node"
        )
        histogram_df = (
            gradients_df.select(
                node,
                "_gradient",
                "_hessian",
                F.posexplode(F.array(*features)).alias("feature", "bin"),
            )
            .where("node >= 0")
            .groupBy("node", "feature", "bin")
            .sum("_gradient", "_hessian")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node_index, feature, value, gradient, hessian in sorted(
            histogram_df.collect()
        ):
            histograms[node_index][features[feature]].append(
                (value, gradient * _FIXED_POINT_UNIT, hessian * _FIXED_POINT_UNIT)
            )
        for node_index, by_feature in histograms.items():
            splits = (
                split
                for feature, bins in by_feature.items()
                for split in _splits(feature, bins, settings)
            )
            gain, best = max(splits, key=lambda split: split[0], default=(0.0, None))
            if gain > settings.min_gain:
                parent = frontier[node_index]
                parent.feature, parent.bound, parent.children = (
                    best.feature,
                    best.bound,
                    best.children,
                )
        if not (frontier := [child for node in frontier for child in node.children]):
            break
    return root


def _splits(
    feature: str, bins: list[tuple[int, float, float]], settings: BoostingSettings
) -> Iterator[tuple[float, Node]]:
    """Yield ``(gain, node)`` for each candidate split of a feature's sorted bins."""

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + settings.l2) / 2

    total_gradient = sum(row[1] for row in bins)
    total_hessian = sum(row[2] for row in bins)
    left_gradient = left_hessian = 0.0
    for (value, gradient, hessian), (next_value, _, _) in pairwise(bins):
        left_gradient = left_gradient + gradient
        left_hessian = left_hessian + hessian
        child_stats = [
            (left_gradient, left_hessian),
            (total_gradient - left_gradient, total_hessian - left_hessian),
        ]
        leaves = tuple(
            Node(settings.learning_rate * grad / (hess + settings.l2))
            for grad, hess in child_stats
        )
        gain = sum(score_leaf(*stats) for stats in child_stats) - score_leaf(
            total_gradient, total_hessian
        )
        yield gain, Node(
            feature=feature,
            bound=(value + _bin_lower_bound(next_value)) // 2,
            children=leaves,
        )
