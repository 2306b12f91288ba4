"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.operators.joins import lookup_join
from armgauge.sources.scratch import materialize, release

# Edge rows are narrow, so smaller partitions don't justify the overhead of a task and a file.
LINKS_PER_TASK = 200_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to its smallest reachable `root`, given `edges(doc, root)` with `root < doc`.

    The smallest document in each component has no output row. The number of iterations is
    logarithmic in the length of the longest path. A document's neighbours are only ever aggregated
    or joined, and the joins handle skew by spreading high-degree nodes across tasks.
    """
    edges = materialize(edges.distinct())
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    while True:
        nodes = materialize(_get_min_neighbours(edges).coalesce(num_partitions))
        # Converged: every component is a star once no node with a smaller neighbour has degree > 1.
        if nodes.filter(
            (F.col("least") < F.col("node")) & (F.col("neighbours") > 1)
        ).isEmpty():
            release(nodes)
            return edges
        previous_edges = edges
        edges = _contract_stars(edges, nodes, num_partitions)
        release(previous_edges, nodes)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = (
        edges.select("doc", "root")
        .union(edges.select("root", "doc"))
        .toDF("node", "other")
    )
    neighbours = symmetric_edges.groupBy("node")
    return neighbours.agg(
        F.min("other").alias("least"), F.count("*").alias("neighbours")
    )


def _contract_stars(
    edges: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Connect each node's larger, then smaller, neighbours to the minimum of its neighbourhood."""
    joined = lookup_join(
        edges, nodes.select(F.col("node").alias("root"), "least"), "root"
    )
    large_star = joined.select("doc", F.least("root", "least").alias("root")).distinct()
    large_star = materialize(large_star.coalesce(num_partitions))
    min_roots = materialize(
        large_star.groupBy("doc")
        .agg(F.min("root").alias("least"))
        .coalesce(num_partitions)
    )
    child = F.when(F.col("root") == F.col("least"), F.col("doc")).otherwise(
        F.col("root")
    )
    small_star = (
        lookup_join(large_star, min_roots, "doc")
        .select(child, "least")
        .toDF("doc", "root")
    )
    contracted = materialize(small_star.distinct().coalesce(num_partitions))
    release(large_star, min_roots)
    return contracted
