"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.session import checkpoint_with_metrics, save

LEVELS_PER_PLAN = 8


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with its ``component``.

    Each iteration maps every node to the node with the lowest hash among itself and its
    neighbours. Rehashing per iteration shrinks any graph by a constant factor, so a chain of n
    nodes takes about log n iterations, and a hub's cost is linear in its degree. Labels are
    opaque. Nodes with only self-loops are omitted.
    """
    edges = input_edges.selectExpr(
        "inline(array(struct(node, other), named_struct('node', other, 'other', node)))"
    )
    mappings = []
    for level in count():
        edges = edges.filter("node != other").distinct()
        edges, metrics = checkpoint_with_metrics(edges, "count(*) AS n", keep=save)
        if not metrics["n"]:
            break
        node_key, other_key = (
            f"struct(xxhash64({level}, {c}), {c} AS to)" for c in edges.columns
        )
        mapping = summarize(
            edges, ["node"], f"min(least({node_key}, {other_key})).to AS target"
        )
        mappings.append(mapping)
        for _ in range(2):
            edges = lookup_join(edges, mapping, "node").selectExpr(
                "other AS node", "target AS other"
            )

    # Propagate labels back through the levels. A target with no remaining edges is a complete
    # component. Its label includes the level because the same node id may represent a different
    # component at a later level.
    labels = edges.selectExpr(
        "node", "struct(0 AS level, node AS target) AS component"
    ).limit(0)
    for level, mapping in reversed(list(enumerate(mappings))):
        labels = lookup_join(
            mapping, labels.withColumnRenamed("node", "target"), "target"
        ).selectExpr(
            "node",
            f"coalesce(component, struct({level} AS level, target)) AS component",
        )
        if level and level % LEVELS_PER_PLAN == 0:
            labels = save(labels)
    return labels
