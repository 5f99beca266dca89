"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the smallest hash. The graph shrinks
by a constant factor regardless of topology, so even long chains need only a logarithmic number of iterations,
each consisting of aggregations and equi-joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list (a, b) with a `component`, the id of its component's representative node."""
    merge_mappings = []
    while not (edges := _normalize_edges(edges)).isEmpty():
        merge_mappings.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = _contract_edges(edges, merge_mappings[-1])

    labels = (merge_mappings.pop() if merge_mappings else edges).toDF(
        "node", "component"
    )
    for mapping in reversed(merge_mappings):
        joined = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS winner"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(winner, xxhash64({seed}, winner))").alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    partially_mapped = edges.join(mapping, F.col("a") == F.col("node")).selectExpr(
        "target AS a", "b"
    )
    return partially_mapped.join(mapping, F.col("b") == F.col("node")).selectExpr(
        "a", "target AS b"
    )
