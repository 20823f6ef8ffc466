"""Softmax, prediction, soft vote and training losses over score tables,
checked against worked examples and for staying inside the JVM."""

import math

import pytest
from pyspark.sql import functions as F

from skora.operators import ensemble, losses

LOG = math.log


def scores(spark, rows):
    return spark.createDataFrame(rows, "checkpoint string, image_path string, logits array<float>")


def test_predict_labels_softmax_and_ties(spark):
    df = scores(spark, [("m0", "a.png", [2.0, 1.0, 0.0]), ("m0", "b.png", [1.0, 3.0, 3.0]),
                        ("m0", "c.png", [1000.0, -1000.0, -1000.0]), ("m0", "a.png", [2.0, 1.0, 0.0])])
    out = {r.image_path: r for r in ensemble.predict_labels(df).collect()}
    assert len(out) == 3
    assert out["a.png"].probs == pytest.approx([0.665241, 0.244728, 0.090031], abs=1e-6)
    assert out["a.png"].pred == 0
    assert out["b.png"].pred == 1
    assert out["c.png"].probs == pytest.approx([1.0, 0.0, 0.0])
    for r in out.values():
        assert sum(r.probs) == pytest.approx(1.0)


def test_soft_vote_worked_example(spark):
    vectors = [[.90, .09, .01], [.05, .55, .40], [.15, .50, .35]]
    df = scores(spark, [(f"m{i}", "x.png", [LOG(p) for p in v]) for i, v in enumerate(vectors)])
    once = ensemble.soft_vote(df).collect()[0]
    assert once.probs == pytest.approx([.366667, .38, .253333], abs=1e-5)
    assert once.pred == 1 and once.n_models == 3
    twice = ensemble.soft_vote(df, resoftmax=True).collect()[0]
    assert twice.probs == pytest.approx([.353153, .344955, .301893], abs=1e-5)
    assert twice.pred == 0


def test_checkpoint_agreement_is_pairwise(spark):
    preds = spark.createDataFrame(
        [("a", "1", 0), ("a", "2", 1), ("a", "3", 2), ("b", "1", 0), ("b", "2", 2), ("c", "1", 0)],
        "checkpoint string, image_path string, pred int")
    got = {(r.checkpoint_a, r.checkpoint_b): (r.common, r.agree) for r in ensemble.checkpoint_agreement(preds).collect()}
    assert got == {("a", "b"): (2, 1), ("a", "c"): (1, 1), ("b", "c"): (1, 1)}


def one_row(spark, label=0, second=1):
    return spark.createDataFrame([([2.0, 1.0, 0.0], label, second)], "z array<double>, y int, y2 int")


def test_cross_entropy_worked_example(spark):
    out = {r.smoothing: r.loss for r in losses.cross_entropy(one_row(spark), "z", "y", [0.0, 0.1]).collect()}
    assert out[0.0] == pytest.approx(0.407606, abs=1e-6)
    assert out[0.1] == pytest.approx(0.507606, abs=1e-6)


def test_focal_loss_worked_example(spark):
    out = {r.reduction: r.loss for r in losses.focal_loss(one_row(spark), "z", "y").collect()}
    assert out["mean"] == pytest.approx(0.011419, abs=1e-6)


def test_mixed_losses_worked_example(spark):
    cut = losses.mixed_label_losses(one_row(spark), "z", "y", "y2", 0.75, 0.6).collect()[0]
    assert cut.cutmix == pytest.approx(0.657606, abs=1e-6)
    assert cut.mixup == pytest.approx(0.764446, abs=1e-6)


def test_hierarchical_loss_weights(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.0], 0, [0.0, 0.0], 1, [1.0, 1.0, 1.0, 1.0], 3)],
                               "big array<double>, yb int, mid array<double>, ym int, fine array<double>, yf int")
    out = losses.hierarchical_loss(df, [("big", "yb", 0.5), ("mid", "ym", 0.3), ("fine", "yf", 0.2)]).collect()[0]
    assert out.loss == pytest.approx(0.5 * 0.407606 + 0.3 * LOG(2) + 0.2 * LOG(4), abs=1e-6)


def test_soft_labels_sum_to_one(spark):
    df = spark.createDataFrame([(1, 3)], "y int, y2 int")
    r = losses.soft_labels(df, "y", "y2", 0.7, 5).collect()[0]
    assert r.onehot == [0.0, 1.0, 0.0, 0.0, 0.0]
    assert r.blend == pytest.approx([0.0, 0.7, 0.0, 0.3, 0.0])


def test_blended_loss_recipe_weights(spark):
    rows = spark.createDataFrame([(0, 1.0, 2.0, 3.0), (0, 3.0, 4.0, 5.0)], "batch int, plain double, cutmix double, "
                                                                             "mixup double")
    got = {r.mode: r.loss for r in losses.blended_loss(rows).collect()}
    assert got["none"] == pytest.approx(2.0)
    assert got["cutmix"] == pytest.approx(0.6 * 2 + 0.4 * 3)
    assert got["mixup"] == pytest.approx(0.6 * 2 + 0.4 * 4)
    assert got["both"] == pytest.approx(0.4 * 2 + 0.3 * 3 + 0.3 * 4)


def test_score_expressions_need_no_python_stage(spark):
    df = scores(spark, [("m0", "a.png", [2.0, 1.0, 0.0])])
    for out in (ensemble.predict_labels(df), ensemble.soft_vote(df),
                losses.cross_entropy(df.withColumn("y", F.lit(0)), "logits", "y", [0.0])):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_score_expressions_stay_linear_in_the_class_count(spark):
    """Per-row scalars must not be re-evaluated for every element: with
    5,000 classes a quadratic plan would take minutes, a linear one seconds."""
    import time

    wide = spark.range(0, 100).select(
        F.lit("m").alias("checkpoint"), F.col("id").cast("string").alias("image_path"),
        F.transform(F.sequence(F.lit(0), F.lit(4999)), lambda i: (i % 17).cast("float")).alias("logits"))
    start = time.time()
    ensemble.predict_labels(wide).write.format("noop").mode("overwrite").save()
    ensemble.soft_vote(wide).write.format("noop").mode("overwrite").save()
    assert time.time() - start < 60
