"""Group values and connected components that no hot key can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skora.session import cut_lineage

SALTS = 8


def with_group_value(df: DataFrame, key: str, value: Column, spread: str, name: str) -> DataFrame:
    """Add ``name``, the aggregate ``value`` over all rows with the same ``key``.

    It is computed per task before the shuffle, and returns with a copy for each
    salt of ``spread``, so a key with a third of all rows is dealt to ``SALTS`` tasks.
    """
    groups = df.groupBy(key).agg(value.alias(name))
    copies = groups.select(key, name, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    return (df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
            .join(copies, [key, "_salt"]).drop("_salt"))


def with_group_min(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the smallest ``value`` among rows with the same ``key``."""
    return with_group_value(df, key, F.min(value), value, name)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the edges (a, b); the component is its
    smallest id.

    Alternates large-star steps, which hang larger neighbours on the smallest
    neighbour of a node, and small-star steps, which do the same for smaller
    ones, until each component is a star around its smallest id. Loops and
    repeated edges do no harm. Each step is written to the checkpoint folder.
    """
    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    while True:
        ends = stars.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
                            .alias("e")).select("e.*")
        # in a star every id is either the centre or has one edge
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (with_group_min(both, "a", "b", "low").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        small = with_group_min(large, "a", "b", "low")
        stars = cut_lineage(small.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").where("a > b").distinct())
