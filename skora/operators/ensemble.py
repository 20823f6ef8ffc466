"""Turning checkpoint logits into probabilities, predictions and a soft vote.

The vote groups by image: each group holds one score vector per
checkpoint, so its size is bounded by the number of checkpoints, and the
logits (float) are shuffled rather than the wider double probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skora.functions.scores import apply_steps, argmax, drop_helpers, elementwise_mean, softmax_steps


def distinct_scores(logits: DataFrame, model_col: str = "checkpoint", key_col: str = "image_path") -> DataFrame:
    """One row per (model, image); rows sharing both are copies."""
    return logits.dropDuplicates([model_col, key_col])


def predict_labels(logits: DataFrame, model_col: str = "checkpoint", key_col: str = "image_path",
                   scores_col: str = "logits") -> DataFrame:
    """``probs`` (softmax in double), ``pred`` (argmax, lowest index on ties)
    and ``max_prob`` for every distinct (model, image)."""
    rows = distinct_scores(logits, model_col, key_col)
    rows = apply_steps(rows, softmax_steps(scores_col, "probs"))
    rows = rows.withColumn("pred", argmax(scores_col)) \
        .withColumn("max_prob", F.element_at(F.col("probs"), F.col("pred") + 1))
    return drop_helpers(rows, "_sm").select(model_col, key_col, "probs", "pred", "max_prob")


def _softmax_each(vectors: Column, cast_double: bool) -> tuple[list[tuple[str, Column]], str]:
    """Steps turning an array of score vectors into an array of softmax vectors."""
    def d(x):
        return x.cast("double") if cast_double else x

    steps = [
        ("_v_zm", F.transform(vectors, lambda z: F.struct(z.alias("z"), F.array_max(F.transform(z, d)).alias("m")))),
        ("_v_e", F.transform(F.col("_v_zm"), lambda t: F.transform(t["z"], lambda x: F.exp(d(x) - t["m"])))),
        ("_v_es", F.transform(F.col("_v_e"), lambda v: F.struct(
            v.alias("v"), F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x).alias("s")))),
        ("_v_p", F.transform(F.col("_v_es"), lambda t: F.transform(t["v"], lambda x: x / t["s"]))),
    ]
    return steps, "_v_p"


def _mean_softmax(grouped: DataFrame, key_col: str) -> DataFrame:
    """Mean softmax of each group's score vectors: one log-normaliser
    ``c = max + log(sum(exp(z - max)))`` per model, then the running sum of
    ``exp(z - c)`` over models, divided by their count. Every per-model
    scalar is a field of the lambda's own element, so no expression is
    re-evaluated per class."""
    def d(x):
        return x.cast("double")

    with_max = F.transform(F.col("_runs"), lambda r: F.struct(r["z"].alias("z"), d(F.array_max(r["z"])).alias("mx")))
    normalised = F.transform(with_max, lambda t: F.struct(t["z"].alias("z"), (t["mx"] + F.log(F.aggregate(
        t["z"], F.lit(0.0), lambda acc, x: acc + F.exp(d(x) - t["mx"])))).alias("c")))
    width = F.size(F.col("_runs")[0]["z"])
    sums = F.aggregate(normalised, F.array_repeat(F.lit(0.0), width),
                       lambda acc, t: F.zip_with(acc, t["z"], lambda a, z: a + F.exp(d(z) - t["c"])))
    n = F.size(F.col("_runs"))
    mean = F.zip_with(sums, F.array_repeat(n.cast("double"), width), lambda total, k: total / k)
    out = grouped.withColumn("probs", mean).withColumn("pred", argmax("probs"))
    return out.select(key_col, n.cast("int").alias("n_models"), "probs", "pred")


def soft_vote(logits: DataFrame, resoftmax: bool = False, model_col: str = "checkpoint",
              key_col: str = "image_path", scores_col: str = "logits") -> DataFrame:
    """``key, n_models, probs, pred``: the unweighted mean of the models'
    softmax vectors and its argmax (lowest index on ties).

    With ``resoftmax`` the softmax is applied a second time to each model's
    probability vector before averaging, as a fold vote over stored
    probabilities does.
    """
    grouped = logits.groupBy(key_col).agg(
        F.array_sort(F.collect_set(F.struct(F.col(model_col).alias("m"), F.col(scores_col).alias("z")))).alias("_runs"))
    if not resoftmax:
        return _mean_softmax(grouped, key_col)
    steps, probs = _softmax_each(F.transform(F.col("_runs"), lambda r: r["z"]), True)
    out = apply_steps(grouped, steps)
    if resoftmax:
        out = out.withColumn("_p1", F.col(probs))
        steps2, probs = _softmax_each(F.col("_p1"), False)
        out = apply_steps(out, steps2)
    out = out.withColumn("_n", F.size(probs))
    mean = elementwise_mean(F.col(probs), F.size(F.get(F.col(probs), 0)))
    out = out.withColumn("probs", mean).withColumn("pred", argmax("probs"))
    return out.select(key_col, F.col("_n").cast("int").alias("n_models"), "probs", "pred")


def checkpoint_agreement(preds: DataFrame, model_col: str = "checkpoint", key_col: str = "image_path") -> DataFrame:
    """Share of commonly scored images on which two models predict the same
    class, for every pair of models ``a < b``. Each image meets only the
    models that scored it, so the join is bounded by models squared per
    image."""
    a = preds.select(F.col(model_col).alias("checkpoint_a"), key_col, F.col("pred").alias("_pa"))
    b = preds.select(F.col(model_col).alias("checkpoint_b"), key_col, F.col("pred").alias("_pb"))
    pairs = a.join(b, key_col).where(F.col("checkpoint_a") < F.col("checkpoint_b"))
    return pairs.groupBy("checkpoint_a", "checkpoint_b").agg(
        F.count(F.lit(1)).alias("common"), F.count_if(F.col("_pa") == F.col("_pb")).alias("agree")) \
        .withColumn("rate", F.col("agree") / F.col("common"))
