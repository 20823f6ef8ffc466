"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, over and over if its
target is larger than the source. A document is due at its virtual finish time:
the words its source has sent up to its end, divided by the source's target. All
sources reach their targets at time one, when the budget is spent. Sorting by
that time interleaves the sources evenly from the first document to the last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skora.operators.positions import with_position
from skora.session import cut_lineage

#: sources up to this number are sent to every task; beyond it they are joined by shuffling
BROADCAST_SOURCES = 100_000


def source_targets(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """From source and size: source, source_size and target, one row per source.

    ``weights`` are dealt to the sources in code point order, null last, again
    and again. The targets add up to the size of all sources and follow the
    weights, but stop at ``repeats`` times their source's size; the rest goes to
    the other sources by weight until no target is above its limit.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    place = F.col("_place") % len(weights) + 1
    table = with_position(sizes, [F.col("source").asc_nulls_last()], "_place").withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    limit = repeats * F.col("source_size")
    budget, share = table.agg(F.sum("source_size"), F.sum("_weight")).first()
    level, full = (budget or 0) / (share or 1), -1
    while True:  # each pass fills at least one more source, so the level only rises
        over = limit <= level * F.col("_weight")
        filled, free = table.agg(F.coalesce(F.sum(F.when(over, limit)), F.lit(0)), F.sum(F.when(~over, F.col("_weight")))).first()
        if filled == full or not free:
            break
        level, full = (budget - filled) / free, filled
    return table.select("source", "source_size", F.least(limit.cast("double"), level * F.col("_weight")).alias("target"))


def _running_totals(docs: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add _total: the sizes of all rows up to and with this one, in an order
    that spreads over all tasks. One row per task is broadcast."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            total = before + np.cumsum(batch["size"].to_numpy())
            before = int(total[-1]) if len(total) else before
            yield batch.append_column("_part", pa.array(np.full(batch.num_rows, part))).append_column("_sum", pa.array(total))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(docs.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        add, f"{fields}, _part long, _sum long"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.max("_sum").alias("_all")).select(
        "_part", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), "_part").withColumn("_total", F.col("_before") + F.col("_sum")).drop(
        "_part", "_sum", "_before")


def schedule(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, seed: int = 0) -> DataFrame:
    """Queue each document (doc_id, source, size) in its source.

    Adds source_size, target, sent (words of the source up to the end of this
    document in its first pass) and row, a number of its own for each row.
    Columns of these names are replaced. The order within a source is a shuffle
    that depends on ``seed`` and the row's values alone, so reruns agree; equal
    rows follow each other. A null size counts as 0, a null source is a source,
    and an empty table gives no rows.
    """
    docs = docs.drop("source_size", "target", "sent", "row").withColumn(
        "size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
    shuffled = F.xxhash64(F.lit(seed), *[c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))])
    docs = cut_lineage(docs.withColumn("_turn", shuffled).withColumn("row", F.monotonically_increasing_id()))
    sources = cut_lineage(source_targets(docs, weights, repeats))
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    queued = _running_totals(docs, [F.col("source").asc_nulls_last(), "_turn", "row"])
    # a source's first document in the common order tells what the sources before it sent
    starts = queued.groupBy(F.col("source").alias("_source")).agg(F.min(F.col("_total") - F.col("size")).alias("_start"))
    sources = sources.join(starts, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return queued.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "sent", F.col("_total") - F.col("_start")).drop("_turn", "_total", "_start", "_source")


def mixture(queued: DataFrame, repeats: int = 3) -> DataFrame:
    """The mix: the scheduled rows that it takes, each with copy (from 0), taken
    (words) and position, its place in the mix from 0.

    Rows are sorted by virtual finish time over all tasks. The mix ends at time
    one, when every source has sent its target; a document that runs across
    that line is cut there, at most one for each source. Documents without
    words never appear.
    """
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    end = F.col("copy") * F.col("source_size") + F.col("sent")
    taken = F.least("size", F.floor("target") - end + F.col("size"))
    due = copies.withColumn("taken", taken).where(F.col("taken") > 0).withColumn(
        "_finish", F.least(end / F.col("target"), F.lit(1.0)))
    return with_position(due, ["_finish", "source", "copy", "sent", "row"], "position").drop("_finish")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2 and 3 takes, and
    where the document first appears in it (null if it doesn't)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("size"))
    queued = cut_lineage(schedule(docs))
    shares = mixture(queued).groupBy("row").agg(F.sum("taken").alias("taken"), F.min("position").alias("position"))
    return queued.join(shares, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "position")
