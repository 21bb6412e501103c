"""Connected components, with a salted join to handle skew from high-degree nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from loopwatch.runtime import materialize


def salted_left_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left join `skewed_df`, which may be skewed on `join_key`, to `lookup_df`, which has one row per key.

    Rows are salted with a hash of `salt_by`. A lookup row is replicated only for the salts its key occurs with, so
    hot keys are spread across all tasks without extra replication for rare keys.
    """
    num_salts = 4 * int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = skewed_df.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    return salted.join(
        salted.select(join_key, "salt").distinct().join(lookup_df, join_key),
        [join_key, "salt"],
        "left",
    ).drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in the two-column `edges`, except the smallest in each component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases, the number of iterations is logarithmic in the component size,
    and each iteration is checkpointed.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node <> root")
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return salted_left_join(edges, min_neighbours, "root", col("node")).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour, keeping only its own edge to that minimum."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    with_smallest = salted_left_join(edges, _min_neighbours(edges), "node", col("root"))
    return with_smallest.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, larger)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(larger) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
