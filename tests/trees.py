"""Pure-Python reference implementation of tree ensemble prediction from a node table."""

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Row


def build_reference_predictor(node_rows: list[Row]) -> Callable[[dict], float]:
    """Return a function that traverses each tree for a feature row and sums weighted leaf values."""
    nodes = {(node.tree_no, node.slot): node for node in node_rows}
    tree_ids = sorted({tree_id for tree_id, _ in nodes})

    def predict(row: dict) -> float:
        features = {**row, f"company={row['company_symbol']}": 1}
        prediction = 0.0
        for tree_id in tree_ids:
            node = nodes[tree_id, 1]
            while node.feature != "leaf":
                exceeds_threshold = (
                    float(features.get(node.feature, 0)) > node.threshold
                )
                node = nodes[tree_id, 2 * node.slot + exceeds_threshold]
            prediction += node.tree_weight * node.node_value
        return prediction

    return predict


def round_to_cents(value: float) -> float:
    """Round to two decimal places, with ties rounded away from zero."""
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
