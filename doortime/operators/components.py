"""Connected components, by the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).

The number of edges never grows, and a chain converges in a number of iterations logarithmic in its
length, whereas minimum-label propagation would need one iteration per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.operators.frames import explode_variants, null_safe_join
from doortime.sources.workspace import materialize, replace_materialized


def group_by_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Group the ``node`` values that share a token, directly or transitively.

    A token is the combination of all other columns. Returns ``node`` and ``root``, the smallest
    node in its group, for every non-root node. Nodes are linked to the token's smallest node rather
    than pairwise, so a token shared by a million nodes produces only a million edges.
    """
    token_columns = [name for name in tokens.columns if name != "node"]
    tokens = materialize(tokens, "tokens")
    token_parents = (
        tokens.groupBy(*token_columns)
        .agg(F.min("node").alias("parent"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = null_safe_join(tokens, token_parents, token_columns, "inner").filter(
        F.col("node") != F.col("parent")
    )
    return _contract_to_roots(
        replace_materialized(tokens, edges.select("node", "parent").distinct(), "edges")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each non-root ``node``. Edges must point to a smaller ``parent``."""
    return _contract_to_roots(materialize(edges.distinct(), "edges"))


def _contract_to_roots(edges: DataFrame) -> DataFrame:
    while not is_star_forest(edges):
        edges = replace_materialized(
            edges, _small_star(large_star(edges)).distinct(), "edges"
        )
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest ``parent`` of each ``node``. Parents are always smaller than the node."""
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return null_safe_join(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return null_safe_join(edges, _min_parents(edges), ["node"], "inner").select(
        node.alias("node"), F.col("lowest").alias("parent")
    )


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = explode_variants(
        {"end": F.col(name), "child": name == "node"} for name in ("node", "parent")
    )
    unconverged = F.bool_or("child") & (F.count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("end")
        .agg(unconverged.alias("open"))
        .filter("open")
        .isEmpty()
    )
