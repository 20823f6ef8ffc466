"""Row positions in a stated order without a single-partition window.

The rows are range-partitioned on the order key and sorted within each
partition; ``monotonically_increasing_id`` then carries (partition, local
index). The result is checkpointed so the range bounds are fixed, and a
running sum over the per-partition counts (one row per partition, a proven
bound) gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skora.operators.lookup import spread_lookup
from skora.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_position(df: DataFrame, order_by: list, name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``name`` column following ``order_by``.

    ``order_by`` must end in a unique column so positions are a total order.
    Hot key values spread over many range partitions, so no task holds more
    than its share of rows.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)) \
                   .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_mid", "_pid", "_local", "_offset")


def with_group_rank(df: DataFrame, group_cols: list[str], order_by: list, name: str = "rank",
                    position_name: str | None = None) -> DataFrame:
    """Add a 0-based rank within each group, following ``order_by``.

    Computed from global positions over ``group_cols + order_by``, minus the
    group's first position; a group holding a third of all rows is still
    split over many tasks.
    """
    pos = "_gpos" if position_name is None else position_name
    positioned = with_position(df, [*group_cols, *order_by], pos)
    starts = positioned.groupBy(*group_cols).agg(F.min(pos).alias("_start"))
    out = spread_lookup(positioned, starts, group_cols, [pos]).withColumn(name, F.col(pos) - F.col("_start")).drop("_start")
    return out if position_name is not None else out.drop(pos)
