"""Connected components of an undirected graph, scaling to long paths and high-degree nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and the number
of steps grows with the logarithm of a component's size rather than with its diameter.

Adjacency lists are never collected: the minimum neighbour is computed by partial aggregation, and
high-degree nodes are salted in proportion to their degree when it is joined back. Each step
releases the data materialized by the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.skew import salted_join
from starledger.storage.scratch import discard_materialized, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for each node in a two-column edge list.

    Self-loops are ignored. Each component is identified by its smallest node.
    """
    src, dst = edges_df.columns
    graph = _Graph(
        edges_df.filter(F.col(src) != F.col(dst)).select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
    )
    while graph.has_chains or graph.has_forks:
        if graph.has_chains:
            graph = graph.large_star()
        if graph.has_forks:
            graph = graph.small_star()
    return graph.members()


class _Graph:
    """Materialized edges, directed from higher to lower node, with per-node neighbour statistics.

    ``has_chains`` is true if any node has both a higher and a lower neighbour, and ``has_forks``
    if any node has multiple lower neighbours.
    """

    def __init__(self, edges_df: DataFrame) -> None:
        self.edges = materialize(edges_df.distinct())
        endpoints_df = self.edges.select(
            F.explode(F.array("high", "low")).alias("node"), "low"
        )
        is_lower_neighbour = F.col("low") < F.col("node")
        self.nodes = materialize(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("smallest"),
                F.count_if(is_lower_neighbour).alias("lower"),
                F.count_if(~is_lower_neighbour).alias("higher"),
            )
        )
        self.has_chains, self.has_forks = self.nodes.agg(
            F.bool_or((F.col("lower") > 0) & (F.col("higher") > 0)),
            F.bool_or(F.col("lower") > 1),
        ).first()

    def large_star(self) -> _Graph:
        """Reconnect each node's higher neighbours to the smallest node in its neighbourhood."""
        joined_df = self._with_summary_of("low", "high")
        return self._replaced_by(
            joined_df.select("high", F.col("smallest").alias("low"))
        )

    def small_star(self) -> _Graph:
        """Connect each node and its other lower neighbours to its smallest neighbour."""
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        joined_df = self._with_summary_of("high", "low")
        return self._replaced_by(
            joined_df.select(new_high, "smallest").toDF("high", "low")
        )

    def members(self) -> DataFrame:
        """Return ``node, component, size`` for a converged graph.

        Once no chains or forks remain, each component is a star centred on its smallest node.
        """
        component_size = F.col("higher") + 1
        leaves_df = self._with_summary_of("low", "high").select(
            "high", "low", component_size
        )
        roots_df = self.nodes.filter(F.col("higher") > 0).select(
            "node", "smallest", component_size
        )
        return leaves_df.union(roots_df).toDF("node", "component", "size")

    def _with_summary_of(self, endpoint: str, other_endpoint: str) -> DataFrame:
        return salted_join(
            self.edges,
            self.nodes.withColumnRenamed("node", endpoint),
            endpoint,
            other_endpoint,
        )

    def _replaced_by(self, edges_df: DataFrame) -> _Graph:
        next_graph = _Graph(edges_df)
        discard_materialized(self.edges, self.nodes)
        return next_graph
