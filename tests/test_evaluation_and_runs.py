"""Held-out evaluation and the comparison of training runs, on worked
examples with odd rows (null predictions, classes only predicted)."""

import pytest
from pyspark.sql import functions as F

from skora.operators import runs
from skora.sources import sinks

PRED_SCHEMA = "run_id string, fold int, image_path string, target int, pred int"


def preds(spark, targets, predicted, run="r", fold=0):
    rows = [(run, fold, f"{i}.png", t, p) for i, (t, p) in enumerate(zip(targets, predicted))]
    return spark.createDataFrame(rows, PRED_SCHEMA)


def test_run_agreement_bounds_nearest_and_spread(spark):
    candidate = [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
    run_a = [0, 0, 0, 0, 1, 1, 1, 2, 2, 0]
    run_b = [1, 1, 0, 0, 1, 1, 1, 2, 2, 0]
    rows = []
    for name, values in (("cand", candidate), ("A", run_a), ("B", run_b)):
        rows += [(name, f"{i}.png", v) for i, v in enumerate(values)]
    predictions = spark.createDataFrame(rows, "run_id string, image_path string, target int")
    cands = spark.createDataFrame([("cand",)], "run_id string")
    agreement = runs.run_agreement(predictions, cands)
    rates = {r.run_id: r.rate for r in agreement.collect()}
    assert rates == pytest.approx({"A": 0.9, "B": 0.7})
    registry = spark.createDataFrame([("A", 1, 0.8), ("B", 2, 0.9), ("cand", 3, None)],
                                     "run_id string, run_order int, acc double")
    bounds = runs.accuracy_bounds(agreement, registry).collect()[0]
    assert (bounds.acc_low, bounds.acc_high) == pytest.approx((0.7, 0.8))
    assert bounds._nearest.run_id == "A"
    spread = runs.prediction_spread(predictions.where("run_id = 'cand'")).collect()[0]
    assert spread.pred_spread == pytest.approx(0.577350, abs=1e-6)


def test_upper_bound_folds_back_above_one(spark):
    predictions = spark.createDataFrame([("c", "1", 0), ("c", "2", 1), ("s", "1", 0), ("s", "2", 0)],
                                        "run_id string, image_path string, target int")
    agreement = runs.run_agreement(predictions, spark.createDataFrame([("c",)], "run_id string"))
    registry = spark.createDataFrame([("s", 1, 0.9)], "run_id string, run_order int, acc double")
    b = runs.accuracy_bounds(agreement, registry).collect()[0]
    # a = 0.9, d = 0.5: lo = 0.4, hi = 2 - 1.4 = 0.6
    assert (b.acc_low, b.acc_high) == pytest.approx((0.4, 0.6))


STEP_SCHEMA = ("run_id string, fold int, epoch int, step bigint, batch_rows int, learning_rate double, "
               "train_loss double, train_acc double, valid_loss double, val_acc double, val_f1 double")


def test_epoch_metrics_weight_by_batch_rows_and_skip_repeats(spark):
    rows = [("r", 0, 0, 0, 64, 0.1, 1.0, 0.5, None, None, None),
            ("r", 0, 0, 1, 32, 0.1, 4.0, 0.8, 2.0, 0.7, 0.6),
            ("r", 0, 0, 1, 32, 0.1, 4.0, 0.8, 2.0, 0.7, 0.6),
            ("r", 0, 1, 2, 64, 0.05, None, 0.9, 1.5, 0.8, 0.7)]
    out = {r.epoch: r for r in runs.epoch_metrics(spark.createDataFrame(rows, STEP_SCHEMA)).collect()}
    assert out[0].steps == 2 and out[0].rows == 96
    assert out[0].train_loss == pytest.approx((64 * 1.0 + 32 * 4.0) / 96)
    assert out[0].val_acc == 0.7
    assert out[1].train_loss is None and out[1].learning_rate == 0.05


def epochs_table(spark, losses_by_epoch, accs=None):
    accs = accs or [None] * len(losses_by_epoch)
    rows = [("r", 0, e, loss, acc) for e, (loss, acc) in enumerate(zip(losses_by_epoch, accs))]
    return spark.createDataFrame(rows, "run_id string, fold int, epoch int, valid_loss double, val_acc double")


def test_early_stop_worked_example(spark):
    out = runs.early_stop_epochs(epochs_table(spark, [1.0, .8, .8, .9, .7]), patience=2).collect()[0]
    assert out.stop_epoch == 3 and out.best_epoch == 1


def test_early_stop_off_without_patience(spark):
    out = runs.early_stop_epochs(epochs_table(spark, [1.0, .8, .8, .9, .7]), patience=0).collect()[0]
    assert out.stop_epoch is None and out.best_epoch == 4


def test_best_epoch_takes_the_earliest_tie(spark):
    out = runs.best_epochs(epochs_table(spark, [1.0, .9, .8], [0.5, 0.7, 0.7])).collect()[0]
    assert (out.best_epoch, out.best_val_acc, out.last_epoch) == (1, 0.7, 2)


def test_validation_files_round_trip(spark, tmp_path):
    df = preds(spark, [0, 1, 2], [0, 1, 1]).unionByName(preds(spark, [3], [3], fold=1)) \
        .withColumn("class_name", F.concat(F.lit("class "), F.col("target").cast("string")))
    sinks.write_validation(df, str(tmp_path / "val"))
    back = sinks.read_validation(spark, str(tmp_path / "val")).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_submission_round_trip_in_id_order(spark, tmp_path):
    df = spark.createDataFrame([(10, "10.png", 3), (2, "2.png", 1), (None, "cat.png", 0)],
                               "ID bigint, image_path string, target int")
    sinks.write_submission(df, str(tmp_path / "sub"))
    back = sinks.read_submission(spark, str(tmp_path / "sub")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bounds_contain_the_true_accuracy(spark, seed):
    """Made-up truth, scored runs and a candidate: the bounds drawn from
    agreement with the scored runs always hold the candidate's accuracy."""
    import numpy as np

    rng = np.random.default_rng(seed)
    n, classes = 200, 4
    truth = rng.integers(0, classes, n)

    def noisy(rate):
        keep = rng.random(n) < rate
        return np.where(keep, truth, rng.integers(0, classes, n))

    runs_preds = {f"r{i}": noisy(rate) for i, rate in enumerate([0.9, 0.6, 0.3])}
    runs_preds["cand"] = noisy(0.7)
    rows = [(run, f"{i}.png", int(p)) for run, preds_ in runs_preds.items() for i, p in enumerate(preds_)]
    predictions = spark.createDataFrame(rows, "run_id string, image_path string, target int")
    registry = spark.createDataFrame(
        [(run, i, float((p == truth).mean()) if run != "cand" else None) for i, (run, p) in enumerate(runs_preds.items())],
        "run_id string, run_order int, acc double")
    agreement = runs.run_agreement(predictions, spark.createDataFrame([("cand",)], "run_id string"))
    b = runs.accuracy_bounds(agreement, registry).collect()[0]
    true_acc = float((runs_preds["cand"] == truth).mean())
    assert b.acc_low - 1e-12 <= true_acc <= b.acc_high + 1e-12


def test_result_tree_reads_back_what_the_sinks_wrote(spark, tmp_path):
    tree = tmp_path / "runs"
    held = preds(spark, [0, 1, 2], [0, 1, 1], run="r1").unionByName(preds(spark, [3], [3], run="r1", fold=1)) \
        .withColumn("class_name", F.concat(F.lit("class "), F.col("target").cast("string")))
    sinks.write_validation(held, str(tree / "r1" / "valid"))
    submission = spark.createDataFrame([(10, "10.png", 3), (None, "cat.png", 0)],
                                       "ID bigint, image_path string, target int")
    sinks.write_submission(submission, str(tree / "r2"))
    # a made-up training log, which the reader must skip
    (tree / "r2" / "log").mkdir(parents=True)
    (tree / "r2" / "log" / "steps.csv").write_text("epoch,train_loss\n0,1.5\n")
    rows = sinks.read_result_tree(spark, str(tree)).collect()
    train = sorted((r.run, r.fold, r.class_name, r.image_path, r.target, r.pred) for r in rows if r.kind == "train")
    want = sorted(("r1", r.fold, r.class_name, r.image_path, r.target, r.pred) for r in held.collect())
    assert train == want
    test = sorted(((r.ID, r.image_path, r.pred) for r in rows if r.kind == "test"), key=repr)
    assert test == sorted(((10, "10.png", 3), (None, "cat.png", 0)), key=repr)
    assert {r.run for r in rows if r.kind == "test"} == {"r2"}
    assert not any("steps.csv" in r.file for r in rows)
