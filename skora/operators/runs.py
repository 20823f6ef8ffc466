"""Comparison of training runs: agreement between submissions, accuracy
bounds for unscored runs, and epoch-level views of step logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["valid_loss", "val_acc", "val_f1"]


def run_agreement(preds: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidate, run_id, n, equal, unequal, rate`` for every other run that
    predicted every path of the candidate.

    ``preds`` holds distinct ``run_id, image_path, target``; ``candidates``
    one ``run_id`` per candidate. Rows are matched on the path, never on
    position. Each path meets only the runs that predicted it, so the join
    grows with runs x rows, not with rows squared.
    """
    cand = preds.join(F.broadcast(candidates.select("run_id").distinct()), "run_id", "left_semi") \
        .select(F.col("run_id").alias("candidate"), "image_path", F.col("target").alias("_tc"))
    sizes = cand.groupBy("candidate").agg(F.count(F.lit(1)).alias("n"))
    other = preds.select("run_id", "image_path", F.col("target").alias("_tr"))
    pairs = cand.join(other, "image_path").where(F.col("run_id") != F.col("candidate"))
    agree = pairs.groupBy("candidate", "run_id").agg(
        F.count(F.lit(1)).alias("_covered"),
        F.count_if(F.col("_tc") == F.col("_tr")).alias("equal"))
    out = agree.join(sizes, "candidate").where(F.col("_covered") == F.col("n"))
    return out.select("candidate", "run_id", "n", "equal", (F.col("n") - F.col("equal")).alias("unequal"),
                      (F.col("equal") / F.col("n")).alias("rate"))


def accuracy_bounds(agreement: DataFrame, registry: DataFrame) -> DataFrame:
    """Bounds on each candidate's accuracy from scored runs it agrees with.

    For a run with accuracy ``a`` and disagreement ``d``: ``lo = max(0, a-d)``
    and ``hi = a+d``, or ``2-(a+d)`` above 1. The bounds are the largest lo
    and the smallest hi, starting from [0, 1]. The nearest run has the
    highest agreement above 0, the earlier run on ties.
    """
    scored = registry.where(F.col("acc").isNotNull()).select("run_id", "run_order", "acc")
    rows = agreement.join(scored, "run_id")
    d = F.lit(1.0) - F.col("rate")
    a = F.col("acc")
    rows = rows.withColumn("_lo", F.greatest(F.lit(0.0), a - d)) \
        .withColumn("_hi", F.when(a + d > 1, F.lit(2.0) - (a + d)).otherwise(a + d))
    nearest = F.max_by(F.struct("run_id", "acc"),
                       F.when(F.col("rate") > 0, F.struct(F.col("rate"), -F.col("run_order"))))
    return rows.groupBy("candidate").agg(
        F.greatest(F.lit(0.0), F.coalesce(F.max("_lo"), F.lit(0.0))).alias("acc_low"),
        F.least(F.lit(1.0), F.coalesce(F.min("_hi"), F.lit(1.0))).alias("acc_high"),
        nearest.alias("_nearest"))


def prediction_spread(preds: DataFrame, by: str = "run_id") -> DataFrame:
    """Sample standard deviation of rows per predicted class (classes never
    predicted are left out; null below two classes)."""
    counts = preds.groupBy(by, "target").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(by).agg(F.stddev_samp("_n").alias("pred_spread"))


def epoch_metrics(steps: DataFrame) -> DataFrame:
    """Step logs rolled up to ``run_id, fold, epoch``.

    Rows repeated for a step count once, whatever their arrival order.
    Train loss and accuracy are means weighted by batch rows over non-null
    values; the learning rate and the validation metrics are the values at
    the epoch's highest step that carries one.
    """
    rows = steps.dropDuplicates(["run_id", "fold", "step"])
    return epoch_rollup(rows)


def epoch_rollup(rows: DataFrame) -> DataFrame:
    """The aggregation of :func:`epoch_metrics` over already distinct steps;
    every function here is also valid in a streaming aggregation."""
    n = F.col("batch_rows").cast("double")

    def weighted(col):
        return (F.sum(F.col(col) * n) / F.sum(F.when(F.col(col).isNotNull(), n))).alias(col)

    def at_last_step(col):
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("step"))).alias(col)

    return rows.groupBy("run_id", "fold", "epoch").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum(F.col("batch_rows").cast("bigint")).alias("rows"),
        F.max_by("learning_rate", "step").alias("learning_rate"),
        weighted("train_loss"), weighted("train_acc"),
        *[at_last_step(c) for c in METRICS])


def best_epochs(epochs: DataFrame) -> DataFrame:
    """Per run and fold: the epoch with the best validation accuracy (the
    earliest on ties, null without any) and the last epoch."""
    best = F.max_by(F.struct("epoch", "val_acc"),
                    F.when(F.col("val_acc").isNotNull(), F.struct(F.col("val_acc"), -F.col("epoch"))))
    last = F.max_by(F.struct("epoch", "val_acc"), "epoch")
    agg = epochs.groupBy("run_id", "fold").agg(best.alias("_b"), last.alias("_l"))
    return agg.select("run_id", "fold", F.col("_b.epoch").alias("best_epoch"), F.col("_b.val_acc").alias("best_val_acc"),
                      F.col("_l.epoch").alias("last_epoch"), F.col("_l.val_acc").alias("last_val_acc"))


def early_stop_epochs(epochs: DataFrame, patience: int = 5) -> DataFrame:
    """Per run and fold, the epoch at which early stopping on validation loss
    would end training, and the best epoch up to it.

    Epochs without a validation loss are skipped. An epoch improves when its
    loss is below every earlier one; training stops at the first epoch whose
    run of non-improving epochs reaches ``patience`` (never when
    ``patience <= 0``). Windows span one run and fold.
    """
    keys = epochs.select("run_id", "fold").distinct()
    logged = epochs.where(F.col("valid_loss").isNotNull()).select("run_id", "fold", "epoch", "valid_loss")
    w = Window.partitionBy("run_id", "fold").orderBy("epoch")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = logged.withColumn("_idx", F.row_number().over(w)) \
        .withColumn("_prev_best", F.min("valid_loss").over(earlier))
    marked = marked.withColumn("_improves", F.col("_prev_best").isNull() | (F.col("valid_loss") < F.col("_prev_best")))
    marked = marked.withColumn("_last_idx", F.max(F.when(F.col("_improves"), F.col("_idx"))).over(upto)) \
        .withColumn("_last_epoch", F.max(F.when(F.col("_improves"), F.col("epoch"))).over(upto))
    stalled = (F.col("_idx") - F.col("_last_idx")) >= F.lit(patience)
    stop = F.min_by(F.struct(F.col("epoch").alias("e"), F.col("_last_epoch").alias("b")),
                    F.when(stalled, F.col("epoch"))) if patience > 0 else F.lit(None).cast("struct<e:int,b:int>")
    agg = marked.groupBy("run_id", "fold").agg(
        stop.alias("_stop"), F.max(F.when(F.col("_improves"), F.col("epoch"))).alias("_overall"))
    out = keys.join(agg, ["run_id", "fold"], "left")
    return out.select("run_id", "fold", F.col("_stop.e").cast("int").alias("stop_epoch"),
                      F.coalesce(F.col("_stop.b"), F.col("_overall")).cast("int").alias("best_epoch"))
