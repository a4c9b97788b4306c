"""Graph algorithms over regions, with an iteration count that grows logarithmically with graph depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
)

from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize


def find_ancestor_paths(directory: DataFrame) -> DataFrame:
    """Return the transitive closure of `parent_id` as `region_id`, `ancestor_id` and `distance` in hops.

    A path stops at a parent missing from the directory or at a cycle. Each iteration doubles the search
    depth by extending every maximum-length path with all paths from its last region.
    """
    edges = directory.filter(directory.parent_id != directory.region_id).select(
        "region_id", directory.parent_id.alias("ancestor_id"), lit(1).alias("distance")
    )
    known_ids = directory.select(directory.region_id.alias("ancestor_id"))
    paths = materialize(lookup_join(edges, known_ids, ["ancestor_id"], "left_semi"))
    depth = 1
    while not (frontier := paths.filter(paths.distance == depth)).isEmpty():
        endpoints = frontier.select("region_id", col("ancestor_id").alias("via"))
        extended = lookup_join(
            endpoints, paths.withColumnRenamed("region_id", "via"), ["via"]
        ).select(
            "region_id", "ancestor_id", (col("distance") + depth).alias("distance")
        )
        all_paths = paths.unionByName(
            extended.filter(extended.region_id != extended.ancestor_id)
        )
        paths = materialize(
            all_paths.groupBy("region_id", "ancestor_id").agg(
                F.min("distance").alias("distance")
            )
        )
        depth *= 2
    return paths


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest id in its connected component.

    Root nodes have no row of their own. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    while True:
        edges = materialize(edges.filter(col("node") != col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        max_nodes = 2 * edges.count()
        edges = _small_star(materialize(_large_star(edges, max_nodes)), max_nodes)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    nodes = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return nodes.filter((nodes.side == 0) & (nodes.edges > 1)).isEmpty()


def _large_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(edges.node.alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"),
        min_neighbours,
        ["via"],
        "left",
        max_nodes,
    )
    return joined.select("node", coalesce("smallest", "via").alias("root")).distinct()


def _small_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbours = lookup_join(
        edges, min_neighbours, ["node"], "inner", max_nodes
    ).select("root", "smallest")
    return neighbours.union(min_neighbours).toDF("node", "root")
