"""Compute the mean vector of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's codegen compiles an aggregation of this many sums into one tight loop, but can't for a hundred.
_DIMENSIONS_PER_BATCH = 10


def compute_centroids(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    vector_size: int,
    weight_expr: str = "1D",
) -> DataFrame:
    """Return each group's row count as `members` and sum(weight * vector) / count as `centroid`.

    Each task shuffles only its partial sums, so large groups don't cause skew.
    """
    mean_exprs = ", ".join(
        f"sum({weight_expr} * get({vector_col}, start + {i})) / count(*)"
        for i in range(_DIMENSIONS_PER_BATCH)
    )
    centroid_slices = (
        df.withColumn(
            "start",
            F.explode(
                F.expr(f"sequence(0, {vector_size - 1}, {_DIMENSIONS_PER_BATCH})")
            ),
        )
        .groupBy(*keys, "start")
        .agg(
            F.count("*").alias("members"), F.expr(f"array({mean_exprs})").alias("part")
        )
    )
    padded_centroid = F.flatten(
        F.sort_array(F.collect_list(F.struct("start", "part")))["part"]
    )
    return centroid_slices.groupBy(*keys, "members").agg(
        F.slice(padded_centroid, 1, vector_size).alias("centroid")
    )
