"""Graph operators using a logarithmic number of joins. Iterations are checkpointed, so executor loss repeats only one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import IterationState


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step over edges directed from the higher to the lower id."""
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    large_star = lookup_join(edges, _min_neighbours(edges, "low"), "low").select(
        "high", coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
    )
    small_star = lookup_join(
        large_star, _min_neighbours(large_star, "high"), "high", keys_like=edges
    ).select(
        when(low == lowest, high).otherwise(low).alias("high"),
        lowest.alias("low"),
        (col("moved") | (low != lowest)).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with the lowest id in its ``component``.

    The lowest node of each component is omitted from the output. Uses the alternating star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), in which the number of edges never grows.
    """
    state = IterationState("components")
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = state.save(edges.filter(col("high") != col("low")))
    while True:
        edges = state.save(_contract_stars(edges))
        if edges.filter("moved").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _pointer_jump(nodes: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping step, doubling the ``stride`` levels covered above and below each node.

    ``ancestor`` is the node exactly ``stride`` levels up. It is null once the root is closer than that, at which point
    ``root`` and ``depth`` are set. ``size`` counts the node and its descendants fewer than ``stride`` levels down.
    """
    unresolved = nodes.filter(col("ancestor").isNotNull()).select(
        "node", "ancestor", "size"
    )
    ancestors = nodes.select(
        col("node").alias("ancestor"), col("ancestor").alias("further"), "root", "depth"
    )
    advanced = lookup_join(unresolved, ancestors, "ancestor").select(
        "node",
        col("further").alias("ancestor"),
        "root",
        (col("depth") + stride).alias("depth"),
        "size",
    )
    descendant_counts = unresolved.groupBy(col("ancestor").alias("node")).agg(
        F.sum("size").alias("deeper")
    )
    nodes = (
        nodes.filter(col("ancestor").isNull())
        .unionByName(advanced)
        .join(descendant_counts, "node", "left")
    )
    return nodes.withColumn("size", col("size") + zeroifnull("deeper")).drop("deeper")


def roll_up_forest(edges: DataFrame) -> DataFrame:
    """Compute ``root``, ``depth`` and the number of ``descendants`` from one row per ``node`` with its ``parent``.

    A node whose parent is null or unknown is a root. All three results are null for nodes in or below a cycle. Pointer
    jumping keeps one row per node throughout, so neither deep hierarchies nor high fan-out increase the row count.
    """
    valid_parents = edges.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    is_root = col("ancestor").isNull()
    nodes = lookup_join(edges, valid_parents, "parent").select(
        "node",
        "ancestor",
        when(is_root, col("node")).alias("root"),
        when(is_root, 0).alias("depth"),
        lit(1).cast("long").alias("size"),
    )
    state, stride = IterationState("forest"), 1
    nodes = state.save(nodes)
    # Depths are contiguous, so once the deepest level covered is empty, any unresolved nodes are in or below a cycle.
    while not nodes.filter(col("depth") == stride - 1).isEmpty():
        nodes = state.save(_pointer_jump(nodes, stride))
        stride *= 2
    descendants = when(col("root").isNotNull(), col("size") - 1)
    return nodes.select("node", "root", "depth", descendants.alias("descendants"))
