"""Repeatable stratified splits, batch plans and mixing partners.

Randomness comes from a seeded hash of each row's id, so a split does not
depend on partitioning and replays exactly when a task is retried. Ranks
inside a class come from global positions over ``(class, hash, id)``, so a
class holding a third of all rows is still ranked by many tasks.

The quota step works on the class-count table (one row per class, bounded
by the label space), never on sample rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skora.functions.keys import seeded_hash
from skora.operators.lookup import spread_lookup
from skora.operators.positions import with_group_rank, with_position


def _exact(fraction: float):
    """The fraction as an exact decimal literal, so ``ceil(0.2 * 35)`` is 7."""
    return F.lit(Decimal(str(fraction))).cast("decimal(20,10)")


def holdout_quotas(class_sizes: DataFrame, fraction: float, label_col: str = "target",
                   min_count: int = 2) -> DataFrame:
    """Per class, how many rows to hold out.

    Classes below ``min_count`` rows are not eligible. ``T = ceil(f * n)`` of
    the ``n`` eligible rows are held out; a class of size ``n_c`` gets
    ``floor(f * n_c)`` and the rest of ``T`` goes one each to the classes with
    the largest remainder, the smaller label first on ties.
    """
    f = _exact(fraction)
    sizes = class_sizes.withColumn("_eligible", F.col("_n") >= min_count) \
        .withColumn("_share", F.when(F.col("_eligible"), F.col("_n") * f).otherwise(F.lit(0).cast("decimal(30,10)"))) \
        .withColumn("_base", F.floor("_share").cast("bigint")) \
        .withColumn("_rem", F.col("_share") - F.col("_base"))
    # one partition over the class table only: its size is the number of classes
    whole = Window.partitionBy()
    order = Window.orderBy(F.desc("_rem"), F.asc(label_col))
    ranked = sizes.withColumn(
        "_total", F.ceil(F.sum(F.when(F.col("_eligible"), F.col("_n")).otherwise(0)).over(whole) * f).cast("bigint")
    ).withColumn("_floors", F.sum("_base").over(whole)).withColumn("_rrank", F.row_number().over(order))
    return ranked.select(
        label_col, "_n", "_eligible",
        (F.col("_base") + F.when(F.col("_eligible") & (F.col("_rrank") <= F.col("_total") - F.col("_floors")), 1)
         .otherwise(0)).alias("_quota"))


def stratified_holdout(df: DataFrame, fraction: float = 0.2, seed: int = 42, id_col: str = "sample_id",
                       label_col: str = "target", min_count: int = 2) -> DataFrame:
    """``id, label, split, rare``: exactly the quota of each class is 'valid'.

    Classes with fewer than ``min_count`` rows are rare and stay in 'train'.
    """
    rows = df.select(id_col, label_col).dropDuplicates([id_col])
    sizes = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    quotas = holdout_quotas(sizes, fraction, label_col, min_count)
    hashed = rows.withColumn("_h", seeded_hash(seed, "holdout", id_col))
    ranked = with_group_rank(hashed, [label_col], ["_h", id_col], "_rank")
    joined = spread_lookup(ranked, quotas, [label_col], [id_col])
    return joined.select(
        id_col, label_col,
        F.when(F.col("_rank") < F.col("_quota"), "valid").otherwise("train").alias("split"),
        (~F.col("_eligible")).alias("rare"))


def protect_rare_classes(df: DataFrame, fraction: float = 0.2, seed: int = 42, id_col: str = "sample_id",
                         label_col: str = "target", min_count: int = 2) -> DataFrame:
    """Set aside classes with fewer than ``min_count`` rows, hold out a
    stratified fraction of the rest and append the rare rows to 'train'."""
    rows = df.select(id_col, label_col).dropDuplicates([id_col])
    sizes = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    rare_labels = sizes.where(F.col("_n") < min_count).select(label_col)
    rare_rows = rows.join(rare_labels, label_col, "left_semi")
    common_rows = rows.join(rare_labels, label_col, "left_anti")
    split = stratified_holdout(common_rows, fraction, seed, id_col, label_col, min_count) \
        .select(id_col, label_col, F.lit(False).alias("rare"), "split")
    rare = rare_rows.select(id_col, label_col, F.lit(True).alias("rare"), F.lit("train").alias("split"))
    return split.unionByName(rare)


def stratified_kfold(df: DataFrame, k: int = 5, seed: int = 42, id_col: str = "sample_id",
                     label_col: str = "target") -> DataFrame:
    """``id, label, fold``: fold sizes differ by at most one within every class
    and over the whole table.

    Rows are laid out class by class in hash order and dealt round-robin, so
    each class takes consecutive positions (balanced within the class) and
    the whole table takes positions ``0..n-1`` (balanced overall).
    """
    rows = df.select(id_col, label_col).dropDuplicates([id_col]) \
        .withColumn("_h", seeded_hash(seed, "kfold", id_col))
    positioned = with_position(rows, [label_col, "_h", id_col], "_pos")
    return positioned.select(id_col, label_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias("fold"))


def assign_positions(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """0-based positions in a stated total order, the key a row-order
    pipeline would take from file order."""
    return with_position(df, order_by, name)


def assign_batches(df: DataFrame, size: int = 64, epochs: int = 1, shuffle: bool = True, seed: int = 42,
                   id_col: str = "sample_id") -> DataFrame:
    """``epoch, id, position, batch`` for every epoch.

    With ``shuffle`` each epoch is its own repeatable permutation; without it
    every epoch keeps ascending id order. The last batch may be short.
    """
    rows = df.select(id_col).dropDuplicates([id_col])
    per_epoch = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    if shuffle:
        keyed = per_epoch.withColumn("_h", seeded_hash(seed, "batches", "epoch", id_col))
        ranked = with_group_rank(keyed, ["epoch"], ["_h", id_col], "position")
    else:
        ranked = with_group_rank(per_epoch, ["epoch"], [id_col], "position")
    return ranked.select("epoch", id_col, "position",
                         F.floor(F.col("position") / F.lit(size)).cast("bigint").alias("batch"))


def mix_pairs(batches: DataFrame, labels: DataFrame, size: int, ratio: float = 0.2, seed: int = 42,
              id_col: str = "sample_id", label_col: str = "target") -> DataFrame:
    """Anchors and partners for CutMix and MixUp inside each batch.

    A batch of ``B >= 2`` rows gets exactly ``max(1, int(B * ratio))``
    distinct anchors, the rows with the smallest hash; each anchor's partner
    is another row of the batch, drawn uniformly (repeats allowed). A batch
    of one row gives no pair. A plan of several epochs is paired per epoch
    (and keeps its ``epoch`` column), with fresh draws in each. Windows here
    span one batch, at most ``size`` rows.
    """
    keys = [c for c in ("epoch",) if c in batches.columns] + ["batch"]
    rows = batches.select(*keys, id_col, (F.col("position") - F.col("batch") * F.lit(size)).alias("_slot"))
    by_batch = Window.partitionBy(*keys)
    sized = rows.withColumn("_b", F.count(F.lit(1)).over(by_batch)) \
        .withColumn("_h", seeded_hash(seed, "anchor", *keys[:-1], id_col))
    anchors_per_batch = F.greatest(F.floor(F.col("_b") * _exact(ratio)), F.lit(1))
    ranked = sized.withColumn("_r", F.row_number().over(by_batch.orderBy("_h", id_col)))
    anchors = ranked.where((F.col("_b") >= 2) & (F.col("_r") <= anchors_per_batch))
    draw = F.pmod(seeded_hash(seed, "partner", *keys[:-1], id_col), F.col("_b") - 1)
    anchors = anchors.withColumn("_pslot", F.pmod(F.col("_slot") + 1 + draw, F.col("_b")))
    partners = rows.select(*keys, F.col("_slot").alias("_pslot"), F.col(id_col).alias("partner_id"))
    lab = labels.select(id_col, label_col).dropDuplicates([id_col])
    out = anchors.join(partners, [*keys, "_pslot"]) \
        .join(lab.select(F.col(id_col), F.col(label_col).alias("target_a")), id_col, "left") \
        .join(lab.select(F.col(id_col).alias("partner_id"), F.col(label_col).alias("target_b")), "partner_id", "left")
    return out.select(*keys, F.col(id_col).alias("anchor_id"), "partner_id", "target_a", "target_b")
