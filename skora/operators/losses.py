"""Training losses over score tables, as native column expressions.

Every loss is computed per row from a logits array and integer labels and
reduced with ordinary aggregates, so a whole table (or any grouping of it,
such as training batches) is scored without leaving the JVM. Per-row
scalars (maximum, log-sum-exp) are computed once in their own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skora.functions.scores import apply_steps, drop_helpers, log_softmax_steps


def with_log_probs(df: DataFrame, logits_col: str, out: str) -> DataFrame:
    """Add ``out = logits - logsumexp(logits)`` in double precision."""
    return drop_helpers(apply_steps(df, log_softmax_steps(logits_col, out, prefix=f"_ls_{out}")), f"_ls_{out}")


def ce(log_probs: str, label: str | Column) -> Column:
    """Cross-entropy of one row: ``-lp[label]``."""
    lab = F.col(label) if isinstance(label, str) else label
    return -F.get(F.col(log_probs), lab.cast("int"))


def smoothed_ce(log_probs: str, label: str, smoothing: float) -> Column:
    """``(1 - e) * CE(y) - e * mean(lp)``."""
    mean_lp = F.aggregate(F.col(log_probs), F.lit(0.0), lambda a, x: a + x) / F.size(log_probs)
    return F.lit(1.0 - smoothing) * ce(log_probs, label) - F.lit(smoothing) * mean_lp


def cross_entropy(df: DataFrame, logits_col: str, label_col: str, smoothing: list[float]) -> DataFrame:
    """Mean (label-smoothed) cross-entropy and row count, one row per
    smoothing value."""
    lp = with_log_probs(df, logits_col, "_lp")
    aggs = [F.avg(smoothed_ce("_lp", label_col, e)).alias(f"_l{i}") for i, e in enumerate(smoothing)]
    totals = lp.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(float(e)).alias("smoothing"), F.col("rows"), F.col(f"_l{i}").alias("loss"))
        for i, e in enumerate(smoothing)])).alias("_r")).select("_r.*")


def focal(log_probs: str, label: str, alpha: float, gamma: float) -> Column:
    """``alpha * (1 - exp(-CE))^gamma * CE`` with one alpha for all classes."""
    c = ce(log_probs, label)
    return F.lit(alpha) * F.pow(F.lit(1.0) - F.exp(-c), F.lit(gamma)) * c


def focal_loss(df: DataFrame, logits_col: str, label_col: str, alpha: float = 0.25, gamma: float = 2.0,
               reductions: tuple[str, ...] = ("mean", "sum")) -> DataFrame:
    """Focal loss reduced by each of ``reductions`` ('mean' or 'sum')."""
    lp = with_log_probs(df, logits_col, "_lp").withColumn("_f", focal("_lp", label_col, alpha, gamma))
    reducers = {"mean": F.avg, "sum": F.sum}
    totals = lp.agg(*[reducers[r]("_f").alias(f"_{r}") for r in reductions])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reduction"), F.col(f"_{r}").alias("loss")) for r in reductions])).alias("_r")) \
        .select("_r.*")


def hierarchical_loss(df: DataFrame, levels: list[tuple[str, str, float]]) -> DataFrame:
    """Mean of ``sum(weight * CE(logits, label))`` over levels given as
    ``(logits_col, label_col, weight)``, and the row count."""
    total = F.lit(0.0)
    for i, (logits_col, label_col, weight) in enumerate(levels):
        df = with_log_probs(df, logits_col, f"_lp{i}")
        total = total + F.lit(weight) * ce(f"_lp{i}", label_col)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(total).alias("loss"))


def one_hot(label: Column, num_classes: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)))


def blend(label_a: Column, label_b: Column, lam: float | Column, num_classes: int) -> Column:
    """``lam * onehot(a) + (1 - lam) * onehot(b)``."""
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda i: (
        F.when(i == label_a, lam_c).otherwise(F.lit(0.0)) + F.when(i == label_b, F.lit(1.0) - lam_c)
        .otherwise(F.lit(0.0))))


def soft_labels(df: DataFrame, label_col: str, second_col: str, lam: float, num_classes: int) -> DataFrame:
    """One-hot labels and two-label blends for mixed samples."""
    return df.withColumn("onehot", one_hot(F.col(label_col), num_classes)) \
        .withColumn("blend", blend(F.col(label_col), F.col(second_col), lam, num_classes))


def bce(logits_col: str, targets: Column) -> Column:
    """Class mean of ``max(z, 0) - z * t + log1p(exp(-|z|))``."""
    z = F.transform(F.col(logits_col), lambda x: x.cast("double"))
    terms = F.zip_with(z, targets, lambda x, t: F.greatest(x, F.lit(0.0)) - x * t + F.log1p(F.exp(-F.abs(x))))
    return F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / F.size(terms)


def mixed_label_losses(df: DataFrame, logits_col: str, label_col: str, second_col: str,
                       cutmix_lambda: float, mixup_lambda: float) -> DataFrame:
    """Per-row CutMix loss (``lam * CE(a) + (1 - lam) * CE(b)``) and MixUp loss
    (``lam * BCE(z, onehot(a)) + (1 - lam) * BCE(z, blend)``)."""
    n = F.size(logits_col)
    lp = with_log_probs(df, logits_col, "_lp")
    cutmix = F.lit(cutmix_lambda) * ce("_lp", label_col) + F.lit(1.0 - cutmix_lambda) * ce("_lp", second_col)
    hard = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(i == F.col(label_col), 1.0).otherwise(0.0))
    soft = F.transform(F.sequence(F.lit(0), n - 1), lambda i: (
        F.when(i == F.col(label_col), F.lit(mixup_lambda)).otherwise(0.0)
        + F.when(i == F.col(second_col), F.lit(1.0 - mixup_lambda)).otherwise(0.0)))
    mixup = F.lit(mixup_lambda) * bce(logits_col, hard) + F.lit(1.0 - mixup_lambda) * bce(logits_col, soft)
    return lp.withColumn("cutmix", cutmix).withColumn("mixup", mixup).drop("_lp")


BLEND_WEIGHTS = {
    # per-batch recipe weights of (plain, cutmix, mixup)
    "cutmix": (0.6, 0.4, 0.0),
    "mixup": (0.6, 0.0, 0.4),
    "both": (0.4, 0.3, 0.3),
    "none": (1.0, 0.0, 0.0),
}


def blended_loss(rows: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Per batch and mode, the plain loss blended with the mixed losses by
    the recipe weights; ``rows`` holds per-row ``plain, cutmix, mixup``."""
    means = rows.groupBy(batch_col).agg(F.avg("plain").alias("_p"), F.avg("cutmix").alias("_c"),
                                        F.avg("mixup").alias("_m"))
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(w[0]).alias("wp"), F.lit(w[1]).alias("wc"),
                               F.lit(w[2]).alias("wm")) for m, w in BLEND_WEIGHTS.items()])
    out = means.select(batch_col, "_p", "_c", "_m", F.explode(modes).alias("_w"))
    return out.select(F.col(batch_col).cast("bigint").alias("batch"), F.col("_w.mode").alias("mode"),
                      (F.col("_w.wp") * F.col("_p") + F.col("_w.wc") * F.col("_c") + F.col("_w.wm") * F.col("_m"))
                      .alias("loss"))
