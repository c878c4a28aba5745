"""Connected components for graphs of any diameter.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Large-star and
small-star alternate until every node links directly to the minimum node of its component. The
iteration count is polylogarithmic in the longest path, and the edge count never grows.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from flatlake.operators.lookup import Lookup, join_lookup
from flatlake.sources.scratch import RotatingScratch, materialize


def _build_neighbourhood_lookup(edges: DataFrame) -> Lookup:
    """Map each node to the minimum of itself and its neighbours, with a convergence flag."""
    adjacency_df = edges.select(
        inline(
            array(
                struct(col("high").alias("node"), col("low").alias("other")),
                struct(col("low").alias("node"), col("high").alias("other")),
            )
        )
    )
    is_centre = F.min("other") > col("node")
    summary_df = adjacency_df.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("least"),
        (is_centre | (count("*") == 1)).alias("settled"),
    )
    return Lookup(summary_df, ["node"])


def _large_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = nodes.join(edges.withColumnRenamed("low", "node"))
    return joined_df.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined_df = nodes.join(edges.withColumnRenamed("high", "node"))
    new_high = when(col("low") == col("least"), col("node")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("least").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``member`` with its component's minimum node as ``root``.

    Every edge must satisfy ``high`` > ``low``.
    """
    scratch = RotatingScratch(edges.sparkSession)
    for step in cycle((_large_star, _small_star)):
        with scratch.step():
            edges = materialize(edges.distinct(), "edges")
            nodes = _build_neighbourhood_lookup(edges)
        if nodes.table.filter(~col("settled")).isEmpty():
            return nodes.table.select(
                col("node").alias("member"), col("least").alias("root")
            )
        edges = step(edges, nodes)


def group_by_shared_keys(member_keys_df: DataFrame) -> DataFrame:
    """Connect all ``member`` values that share a ``link_key``; see ``connected_components``.

    Each member is linked only to the key's minimum member, so a key with n members yields n - 1
    edges rather than all pairs. Members that share no key are omitted. The input is read twice.
    """
    shared_keys_df = (
        member_keys_df.groupBy("link_key")
        .agg(F.min("member").alias("low"), F.max("member").alias("greatest"))
        .filter(col("low") < col("greatest"))
        .drop("greatest")
    )
    edges = join_lookup(member_keys_df, shared_keys_df, ["link_key"]).filter(
        col("member") > col("low")
    )
    return connected_components(edges.select(col("member").alias("high"), "low"))
