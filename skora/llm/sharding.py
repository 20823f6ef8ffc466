"""Contiguous sharding that keeps equal groups whole and the largest shard as
small as possible.

Groups of rows that must stay together (by default: rows with equal text) are
laid out in the order of their group key, and each shard takes a contiguous
run of groups. A binary search finds the smallest capacity at which a greedy
fill of the shards succeeds. A large group can make that capacity so generous
that the fill leaves shards empty, so the cuts are then moved, within the
capacity, to where the smallest shard is largest.

Everything runs on DataFrame functions. Rows are range-partitioned by (group
key, row key), so a group with a third of all rows spreads over many tasks,
and running sums are taken within each range partition. The search itself
needs only sums at group ends. It reads them through summaries of at most
``SUMMARY_BUCKETS`` entries per open cut, and narrows the summarised ranges
until the capacity is exact, so what reaches the driver never depends on the
size of the table.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skora.session import cut_lineage

SUMMARY_BUCKETS = 4096


def _running_sums(df: DataFrame, order_by: list[str], size: str) -> DataFrame:
    """Add ``_end`` (sum of sizes up to and with the row) and ``_position``
    (rows before it) in the given order."""
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order_by)
                         .withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes0"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0"))
    within = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", F.sum(size).over(within).alias("_sum"), F.count(F.lit(1)).over(within).alias("_nth"))
    # one row per range partition, so the broadcast side is bounded by the partition count
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("_end", F.col("_bytes0") + F.col("_sum"))
            .withColumn("_position", F.col("_rows0") + F.col("_nth") - 1)
            .drop("_part", "_bytes0", "_rows0", "_sum", "_nth"))


def _summary(ends: DataFrame, windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(smallest, largest) group end of every non-empty bucket, where each
    window (low, high] is split into ``SUMMARY_BUCKETS`` equal buckets."""
    window, bucket = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (low, high) in enumerate(windows):
        width = max(1, -(-(high - low) // SUMMARY_BUCKETS))
        inside = (F.col("_end") > low) & (F.col("_end") <= high)
        window = F.when(inside, F.lit(i)).otherwise(window)
        bucket = F.when(inside, F.expr(f"(_end - {low} - 1) div {width}")).otherwise(bucket)
    rows = (ends.select("_end", window.alias("w"), bucket.alias("b")).where("w is not null")
            .groupBy("w", "b").agg(F.min("_end").alias("low"), F.max("_end").alias("high")).collect())
    return sorted((r["low"], r["high"]) for r in rows)


class _Ends:
    """What is known of the group ends: runs (low, high) whose two borders are
    group ends, with unknown ends between them where low < high."""

    def __init__(self, runs: list[tuple[int, int]]):
        self.low = [r[0] for r in runs]
        self.high = [r[1] for r in runs]

    def last(self, limit: int, hopeful: bool) -> int:
        """The last group end <= limit; inside a run with unknown ends, the
        best (hopeful) or the worst possible one."""
        i = bisect_right(self.low, limit) - 1
        if i < 0:
            return 0
        if self.high[i] <= limit:
            return self.high[i]
        return limit if hopeful else self.low[i]

    def fill(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where a greedy fill ends each shard."""
        cuts, at = [], 0
        for _ in range(shards):
            at = max(at, self.last(at + capacity, hopeful))
            cuts.append(at)
        return cuts

    def smallest(self, total: int, shards: int, low: int, high: int, hopeful: bool) -> int:
        """Binary search for the least capacity whose greedy fill takes all."""
        return low + bisect_left(range(low, high), True,
                                 key=lambda c: self.fill(c, shards, hopeful)[-1] >= total)

    def refined(self, windows: list[tuple[int, int]], runs: list[tuple[int, int]]) -> _Ends:
        """Replace the runs that touch a window by the finer runs found there."""
        kept = [(a, b) for a, b in zip(self.low, self.high)
                if not any(low < b and a <= high for low, high in windows)]
        return _Ends(sorted({*kept, *runs}))


def _even_cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Of the cuts at the given group ends (from 0 to the total) that keep to
    the capacity, those whose smallest shard is largest.

    The ends are those that the search for the capacity has read, thousands
    for each table, and include the cuts of its greedy fill.
    """

    def reached(least: int) -> list[np.ndarray]:
        """Which ends each number of shards of at least this size can reach."""
        low, high = np.searchsorted(ends, ends - capacity), np.searchsorted(ends, ends - least, side="right")
        sets = [ends == 0]
        for _ in range(shards):
            before = np.concatenate([[0], np.cumsum(sets[-1])])
            sets.append((before[high] > before[np.minimum(low, high)]) & (ends > 0))
        return sets

    least = bisect_left(range(1, int(ends[-1]) // shards + 1), True, key=lambda size: not reached(size)[-1][-1])
    sets, cuts = reached(least), [int(ends[-1])]
    for shard in range(shards - 1, 0, -1):
        open_ends = ends[sets[shard] & (ends >= cuts[-1] - capacity) & (ends <= cuts[-1] - least)]
        cuts.append(int(open_ends[np.argmin(np.abs(open_ends - cuts[-1] * shard / (shard + 1)))]))
    return cuts[:0:-1]


def _cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """Group ends after which a new shard begins: no layout has a smaller largest shard."""
    known = _Ends(_summary(ends, [(0, total)]))
    low, high = -(-total // shards), total
    while True:
        low = known.smallest(total, shards, low, high, hopeful=True)
        high = known.smallest(total, shards, low, high, hopeful=False)
        least, most = known.fill(low, shards, False), known.fill(high, shards, True)
        open_runs = sorted({(a, b) for a, b in zip(known.low, known.high) if a < b
                            for x, y in zip(least, most) if a <= y and x < b})
        if low == high and known.fill(low, shards, True) == known.fill(low, shards, False):
            return _even_cuts(np.array(sorted({0, *known.low, *known.high})), shards, low)
        # at most a few runs per cut stay open; neighbours are read as one window
        windows: list[tuple[int, int]] = []
        for a, b in open_runs:
            if windows and a - 1 <= windows[-1][1] or len(windows) >= 4 * shards:
                windows[-1] = (windows[-1][0], b)
            else:
                windows.append((a - 1, b))
        known = known.refined(windows, _summary(ends, windows))


def contiguous_shards(df: DataFrame, shards: int, group: str, row_key: str, size: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows with an equal ``group`` share a shard; no other contiguous layout of
    the groups, in group-key order, has a smaller largest shard. ``size`` must
    be a positive long. Rows with null keys sort first and are placed like any
    other. Repeated rows each get a slot of their own. With fewer groups than
    shards some shards stay empty; an empty table gives an empty result. Columns
    called shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    # the row travels as one value, so its column names cannot meet those used here
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(group).alias("group"),
                     F.col(row_key).alias("key"), F.col(size).cast("long").alias("size"))
    group = "group"
    summed = _running_sums(rows, ["group", "key"], "size")
    ends = cut_lineage(summed.groupBy(group).agg(F.max("_end").alias("_end"), F.count(F.lit(1)).alias("_rows")))
    total = ends.agg(F.max("_end")).first()[0]
    if total is None:
        return summed.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    cuts = _cuts(ends, total, shards)

    def shard_of(end: Column) -> Column:
        return sum((F.when(end > cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")

    # the group that holds each cut is known by its key, which places rows without a join
    borders = {r["_end"]: r[group] for r in ends.where(F.col("_end").isin(cuts)).select("_end", group).collect()}
    later = [F.when(F.col(group).isNotNull() if borders[cut] is None else F.col(group) > F.lit(borders[cut]), 1)
             .otherwise(0) for cut in cuts]
    placed = summed.withColumn("shard", sum(later, F.lit(0)).cast("int"))
    counts = {r["shard"]: r["n"] for r in
              ends.groupBy(shard_of(F.col("_end")).alias("shard")).agg(F.sum("_rows").alias("n")).collect()}
    first, before = F.lit(0).cast("long"), 0
    for shard in range(shards):
        first = F.when(F.col("shard") == shard, F.lit(before).cast("long")).otherwise(first)
        before += counts.get(shard, 0)
    return placed.withColumn("slot", F.col("_position") - first).select("row.*", "shard", "slot")


def text_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), text_crc32 and a digest that equal
    texts share; a null text counts as an empty one."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                       F.sha2(data, 256).alias("text_digest"))


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shard all documents so that shards are near equal in bytes and equal
    texts stay together."""
    sizes = text_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    placed = contiguous_shards(sizes, shards, "text_digest", "doc_id", "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
