"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.workspace import materialize, drop_scratch_tables

# Per step: the endpoint whose minimum neighbour the edge is reattached to, and the retained endpoint.
_STEPS = (("low", "high"), ("high", "if(low = smallest, high, low)"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest reachable node.

    Edges must satisfy ``low`` < ``high``. The edge count never grows, and long chains converge in
    a logarithmic number of iterations. Each iteration is materialized to shared storage, so losing
    an executor requires recomputing at most one iteration.
    """
    edges = materialize(edges, "links")
    for pivot_col, retained_endpoint in cycle(_STEPS):
        nodes = materialize(
            edges.select("low", explode(array("low", "high")).alias("node"))
            .groupBy("node")
            .agg(F.min("low").alias("smallest"), count("*").alias("degree")),
            "nodes",
        )
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            drop_scratch_tables(edges)
            return nodes.selectExpr("node", "smallest AS component")
        keyed_edges = edges.withColumn("node", col(pivot_col))
        updated_edges = join_spreading_hot_keys(
            keyed_edges, nodes, ["node"], "degree", "low ^ high"
        )
        updated_edges = updated_edges.selectExpr(
            "smallest AS low", f"{retained_endpoint} AS high"
        ).distinct()
        previous_edges = edges
        edges = materialize(updated_edges, "links")
        drop_scratch_tables(previous_edges, nodes)
