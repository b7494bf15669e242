"""Join-based connected components for graphs with numeric node IDs.

Each iteration sets every node's parent to its smallest neighbour with a lower ID, flattens the
resulting trees by pointer jumping, and rewrites the edges to connect their roots. A root with an
edge is merged within two iterations, so the iteration count is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from carestrata.llm.common.storing import store
from carestrata.operators.frames import create_local_df
from carestrata.operators.joins import lookup_join


def find_component_roots(
    edges_df: DataFrame, known_roots_df: DataFrame | None = None
) -> DataFrame:
    """Return ``node`` and ``root`` for every node except the smallest in each component.

    ``edges_df`` has the columns ``node`` and ``other``. Pass a previous result as
    ``known_roots_df`` to extend it incrementally, in which case the edges must connect its roots.
    """
    roots_df = known_roots_df
    edges_df = _materialize_edges(edges_df)
    while not edges_df.isEmpty():
        parents_df = _compress_paths(
            store(edges_df.groupBy("node").agg(F.min("other").alias("root")))
        )
        roots_df = (
            parents_df
            if roots_df is None
            else store(
                replace_with_roots(roots_df, "root", parents_df).unionByName(parents_df)
            )
        )
        edges_df = _materialize_edges(
            replace_with_roots(
                replace_with_roots(edges_df, "node", parents_df), "other", parents_df
            )
        )
    if roots_df is None:
        return create_local_df(edges_df.sparkSession, [], "node bigint, root bigint")
    return roots_df.select("node", "root")


def replace_with_roots(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node ID in ``node_col`` with its component root."""
    return (
        _join_root(df, node_col, roots_df)
        .withColumn(node_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _join_root(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, roots_df.select("node", "root").toDF(node_col, "_root"), node_col
    )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_endpoints = greatest("node", "other").alias("node"), least(
        "node", "other"
    ).alias("other")
    return store(
        edges_df.filter(col("node") != col("other"))
        .select(*ordered_endpoints)
        .distinct()
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node in a forest directly at the root of its tree."""
    while True:
        grandparents_df = store(_join_root(parents_df, "root", parents_df))
        if grandparents_df.filter(col("_root").isNotNull()).isEmpty():
            return parents_df
        parents_df = grandparents_df.select(
            "node", coalesce("_root", "root").alias("root")
        )
