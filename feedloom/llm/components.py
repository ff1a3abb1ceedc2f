"""Connected components of an edge list, computed by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tasks import materialise
from feedloom.operators.skew import lookup_join

# Number of pointer jumps between materialisations.
_POINTER_JUMPS = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in the edges (a, b), except the smallest node of each component.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees, which at
    least halves a component every two iterations. All steps are partial aggregations or joins that Spark
    can split, so nodes can have any degree. Each iteration is materialised in the shared directory.
    """
    edges = materialise(_normalise_edges(edges))
    root_maps = []
    while not edges.isEmpty():
        root_maps.append(
            _compress_paths(
                edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
            )
        )
        edges = materialise(
            _normalise_edges(
                map_to_roots(
                    map_to_roots(edges, "a", root_maps[-1]), "b", root_maps[-1]
                )
            )
        )
    roots = root_maps.pop() if root_maps else edges.toDF("node", "root")
    for root_map in reversed(root_maps):
        roots = materialise(map_to_roots(root_map, "root", roots).unionByName(roots))
    return roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        roots.select(F.col("node").alias(column), F.col("root").alias("_root")),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _compress_paths(roots: DataFrame) -> DataFrame:
    """Apply path compression so that every node in the forest points directly to its root."""
    roots = materialise(roots)
    while not lookup_join(
        roots, roots.select(F.col("node").alias("root")), ["root"], "left_semi"
    ).isEmpty():
        compressed = roots
        for _ in range(_POINTER_JUMPS):
            compressed = map_to_roots(compressed, "root", roots)
        roots = materialise(compressed)
    return roots
