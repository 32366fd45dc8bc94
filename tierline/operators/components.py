"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Edges point from a larger ``node`` to a smaller ``root``. Every step preserves connectivity and
redirects edges towards the component's minimum node, until each component is a star centred on it.
The number of iterations is logarithmic in the length of a chain.
"""

from pyspark.sql import DataFrame

from tierline.operators.aggregate import summarize
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace, materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` is a two-column undirected edge list. Root nodes have no row in the result.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    with ScratchSpace() as scratch:
        stars = scratch.store(directed_edges.filter("node != root").distinct())
        # The edge count never grows, so cap tasks and output files at the initial partition count.
        num_partitions = max(stars.rdd.getNumPartitions(), 1)
        while not _has_converged(stars, num_partitions):
            previous, large_stars = stars, scratch.store(
                _large_star(stars, num_partitions).coalesce(num_partitions)
            )
            stars = scratch.store(
                _small_star(large_stars, num_partitions).coalesce(num_partitions)
            )
            scratch.release(previous, large_stars)
        return materialize(stars)


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its root."""
    min_neighbours = summarize(edges, ["node AS root"], least="min(root)").coalesce(
        num_partitions
    )
    joined = lookup_join(edges, min_neighbours, "root")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Link each node and its other roots to its minimum root."""
    min_roots = summarize(edges, ["node"], least="min(root)").coalesce(num_partitions)
    joined = lookup_join(edges, min_roots, "node", "inner")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame, num_partitions: int) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, has_root)"
    )
    degrees = summarize(
        endpoints, ["vertex"], degree="count(*)", has_root="bool_or(has_root)"
    )
    return (
        degrees.filter("has_root AND degree > 1").coalesce(num_partitions).count() == 0
    )
