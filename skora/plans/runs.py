"""Jobs over earlier training runs: agreement, accuracy bounds, result
gathering and epoch-level views of step logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.functions.keys import first_digits_id
from skora.operators import runs
from skora.session import output_dir
from skora.sources import sinks
from skora.tables import read_table

RUN_AGREEMENT_SQL = """
WITH p AS (SELECT DISTINCT run_id, image_path, target FROM run_predictions),
c AS (SELECT p.* FROM p JOIN run_registry g USING (run_id) WHERE g.acc IS NULL),
n AS (SELECT run_id AS candidate, count(*) AS n FROM c GROUP BY run_id),
j AS (SELECT c.run_id AS candidate, p.run_id, count(*) AS covered, count(*) FILTER (WHERE c.target = p.target) AS equal
      FROM c JOIN p ON p.image_path = c.image_path AND p.run_id <> c.run_id GROUP BY c.run_id, p.run_id)
SELECT j.candidate, j.run_id, n.n::BIGINT AS n, j.equal::BIGINT AS equal, (n.n - j.equal)::BIGINT AS unequal,
       j.equal::DOUBLE / n.n AS rate
FROM j JOIN n USING (candidate) WHERE j.covered = n.n
"""

SUBMISSION_CHECK_SQL = """
WITH t AS (SELECT DISTINCT image_path FROM sketch_test),
p AS (SELECT p.*, t.image_path IS NOT NULL AS known, TRY_CAST(nullif(regexp_extract(p.image_path, '[0-9]+'), '') AS BIGINT) AS want
      FROM run_predictions p LEFT JOIN t USING (image_path)),
r AS (SELECT run_id FROM run_registry UNION SELECT run_id FROM run_predictions),
c AS (SELECT run_id, count(image_path)::BIGINT AS n_rows,
             (SELECT count(*) FROM t) - count(DISTINCT image_path) FILTER (WHERE known) AS n_missing,
             count(*) FILTER (WHERE NOT known) AS n_unknown, count(*) FILTER (WHERE known IS NOT NULL AND ID IS DISTINCT FROM want) AS n_bad_id,
             count(*) FILTER (WHERE target NOT BETWEEN 0 AND 499) AS n_bad_class
      FROM r LEFT JOIN p USING (run_id) GROUP BY run_id)
SELECT *, n_missing + n_unknown + n_bad_id + n_bad_class = 0 AS ready FROM c
"""

COMPARE_WITH_SCORED_RUNS_SQL = """
WITH p AS (SELECT DISTINCT run_id, image_path, target FROM run_predictions),
c AS (SELECT p.* FROM p JOIN run_registry g USING (run_id) WHERE g.acc IS NULL),
n AS (SELECT run_id AS candidate, count(*) AS n FROM c GROUP BY run_id),
j AS (SELECT c.run_id AS candidate, p.run_id, count(*) AS covered, count(*) FILTER (WHERE c.target = p.target) AS equal
      FROM c JOIN p ON p.image_path = c.image_path AND p.run_id <> c.run_id GROUP BY c.run_id, p.run_id),
a AS (SELECT j.candidate, j.run_id, j.equal::DOUBLE / n.n AS rate, g.acc, g.run_order
      FROM j JOIN n USING (candidate) JOIN run_registry g ON g.run_id = j.run_id
      WHERE j.covered = n.n AND g.acc IS NOT NULL),
b AS (SELECT candidate, greatest(0.0, acc - (1 - rate)) AS lo,
             CASE WHEN acc + (1 - rate) > 1 THEN 2 - (acc + (1 - rate)) ELSE acc + (1 - rate) END AS hi FROM a),
bb AS (SELECT candidate, max(lo) AS lo, min(hi) AS hi FROM b GROUP BY candidate),
nr AS (SELECT candidate, arg_max(run_id, [rate, -run_order]) AS nearest_run, arg_max(acc, [rate, -run_order]) AS nearest_acc
       FROM a WHERE rate > 0 GROUP BY candidate),
s AS (SELECT run_id AS candidate, stddev_samp(k) AS pred_spread FROM (
        SELECT run_id, target, count(*) AS k FROM c GROUP BY run_id, target) GROUP BY run_id)
SELECT n.candidate AS run_id, n.n::BIGINT AS n_rows, greatest(0.0, coalesce(bb.lo, 0.0)) AS acc_low,
       least(1.0, coalesce(bb.hi, 1.0)) AS acc_high, nr.nearest_run, coalesce(nr.nearest_acc, 0.0) AS nearest_acc,
       s.pred_spread
FROM n LEFT JOIN bb USING (candidate) LEFT JOIN nr USING (candidate) LEFT JOIN s USING (candidate)
"""

EPOCH_METRICS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, fold, step) * FROM run_steps)
SELECT run_id, fold, epoch, count(DISTINCT step)::BIGINT AS steps, sum(batch_rows)::BIGINT AS rows,
       arg_max(learning_rate, step) AS learning_rate,
       sum(train_loss * batch_rows) / sum(batch_rows) FILTER (WHERE train_loss IS NOT NULL) AS train_loss,
       sum(train_acc * batch_rows) / sum(batch_rows) FILTER (WHERE train_acc IS NOT NULL) AS train_acc,
       arg_max(valid_loss, step) FILTER (WHERE valid_loss IS NOT NULL) AS valid_loss,
       arg_max(val_acc, step) FILTER (WHERE val_acc IS NOT NULL) AS val_acc,
       arg_max(val_f1, step) FILTER (WHERE val_f1 IS NOT NULL) AS val_f1
FROM r GROUP BY run_id, fold, epoch
"""

BEST_EPOCHS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, fold, step) * FROM run_steps),
e AS (SELECT run_id, fold, epoch, arg_max(val_acc, step) FILTER (WHERE val_acc IS NOT NULL) AS val_acc
      FROM r GROUP BY run_id, fold, epoch)
SELECT run_id, fold,
       arg_max(epoch, [val_acc, -epoch]) FILTER (WHERE val_acc IS NOT NULL) AS best_epoch,
       max(val_acc) AS best_val_acc, max(epoch) AS last_epoch, arg_max(val_acc, epoch) AS last_val_acc
FROM e GROUP BY run_id, fold
"""

# early stopping on validation loss with patience 5, over epochs that log a loss
EARLY_STOP_EPOCHS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, fold, step) * FROM run_steps),
e AS (SELECT run_id, fold, epoch, arg_max(valid_loss, step) FILTER (WHERE valid_loss IS NOT NULL) AS valid_loss
      FROM r GROUP BY run_id, fold, epoch),
k AS (SELECT DISTINCT run_id, fold FROM e),
l AS (SELECT run_id, fold, epoch, valid_loss,
             row_number() OVER (PARTITION BY run_id, fold ORDER BY epoch) AS idx,
             min(valid_loss) OVER (PARTITION BY run_id, fold ORDER BY epoch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM e WHERE valid_loss IS NOT NULL),
m AS (SELECT *, prev_best IS NULL OR valid_loss < prev_best AS improves FROM l),
n AS (SELECT *,
             max(CASE WHEN improves THEN idx END) OVER (PARTITION BY run_id, fold ORDER BY epoch
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_idx,
             max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id, fold ORDER BY epoch
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_epoch
      FROM m),
s AS (SELECT run_id, fold, min(epoch) FILTER (WHERE idx - last_idx >= 5) AS stop_epoch,
             max(epoch) FILTER (WHERE improves) AS overall FROM n GROUP BY run_id, fold),
b AS (SELECT n.run_id, n.fold, n.last_epoch AS best_at_stop
      FROM n JOIN s ON n.run_id = s.run_id AND n.fold = s.fold AND n.epoch = s.stop_epoch)
SELECT k.run_id, k.fold, s.stop_epoch::INT AS stop_epoch, coalesce(b.best_at_stop, s.overall)::INT AS best_epoch
FROM k LEFT JOIN s USING (run_id, fold) LEFT JOIN b USING (run_id, fold)
"""

# rows where an unscored run's submission differs from the best scored run's
SUBMISSION_DIFF_SQL = """
WITH p AS (SELECT DISTINCT run_id, image_path, target FROM run_predictions),
best AS (SELECT run_id FROM run_registry WHERE acc IS NOT NULL ORDER BY acc DESC, run_order LIMIT 1),
c AS (SELECT run_id FROM run_registry WHERE acc IS NULL)
SELECT c.run_id, b.run_id AS best_run, x.image_path, x.target AS pred, y.target AS best_pred
FROM c CROSS JOIN best b
JOIN p x ON x.run_id = c.run_id
JOIN p y ON y.run_id = b.run_id AND y.image_path = x.image_path
WHERE x.target <> y.target
"""

SCAN_RESULTS_SQL = """
SELECT 'train' AS kind, run_id, image_path, fold, class_name, target, pred FROM (SELECT DISTINCT * FROM oof_predictions)
UNION ALL
SELECT 'test', run_id, image_path, NULL::INT, NULL::VARCHAR, NULL::INT, target FROM (SELECT DISTINCT * FROM run_predictions)
"""

WRITE_VALIDATION_SQL = "SELECT DISTINCT run_id, fold, class_name, image_path, target, pred FROM oof_predictions"


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_predictions").select("run_id", "image_path", "target").distinct()


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_registry").where(F.col("acc").isNull()).select("run_id")


def run_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Equal and unequal predictions of each unscored run against every other run."""
    return runs.run_agreement(_predictions(spark, root), _candidates(spark, root))


def compare_with_scored_runs(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy bounds, nearest scored run and prediction spread of each unscored run."""
    preds = _predictions(spark, root)
    cands = _candidates(spark, root)
    registry = read_table(spark, root, "run_registry")
    agreement = runs.run_agreement(preds, cands)
    bounds = runs.accuracy_bounds(agreement, registry).withColumnRenamed("candidate", "run_id")
    cand_preds = preds.join(F.broadcast(cands), "run_id", "left_semi")
    sizes = cand_preds.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    spread = runs.prediction_spread(cand_preds)
    out = sizes.join(bounds, "run_id", "left").join(spread, "run_id", "left")
    return out.select("run_id", "n_rows",
                      F.coalesce("acc_low", F.lit(0.0)).alias("acc_low"),
                      F.coalesce("acc_high", F.lit(1.0)).alias("acc_high"),
                      F.col("_nearest.run_id").alias("nearest_run"),
                      F.coalesce(F.col("_nearest.acc"), F.lit(0.0)).alias("nearest_acc"),
                      "pred_spread")


def epoch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Step logs rolled up per run, fold and epoch."""
    return runs.epoch_metrics(read_table(spark, root, "run_steps"))


def best_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Best-accuracy epoch and last epoch per run and fold."""
    return runs.best_epochs(runs.epoch_metrics(read_table(spark, root, "run_steps")))


def early_stop_epochs(spark: SparkSession, root: str, patience: int = 5) -> DataFrame:
    """Where early stopping on validation loss would have ended each run and fold."""
    return runs.early_stop_epochs(runs.epoch_metrics(read_table(spark, root, "run_steps")), patience)


def scan_results(spark: SparkSession, root: str) -> DataFrame:
    """Every run's prediction outputs in one table, training-image results
    (held-out rows) told apart from test-image results (submissions)."""
    oof = read_table(spark, root, "oof_predictions").distinct().select(
        F.lit("train").alias("kind"), "run_id", "image_path", "fold", "class_name", "target", "pred")
    sub = read_table(spark, root, "run_predictions").distinct().select(
        F.lit("test").alias("kind"), "run_id", "image_path", F.lit(None).cast("int").alias("fold"),
        F.lit(None).cast("string").alias("class_name"), F.lit(None).cast("int").alias("target"),
        F.col("target").alias("pred"))
    return oof.unionByName(sub)


def result_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class of every run, counted over the result files under
    ``folder``: ``kind`` 'train' for files that name classes, 'test' for
    submissions. Logs are left out; column order and further columns don't matter."""
    rows = sinks.read_result_tree(spark, folder, train_column="class_name")
    target = F.when(F.col("kind") == "train", F.col("target")).otherwise(F.col("pred"))
    return rows.groupBy(F.col("run").alias("run_id"), "kind", target.alias("target")).agg(F.count(F.lit(1)).alias("n"))


def write_validation(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write held-out predictions as CSV, one folder per run and fold, and
    return what was written, read back from the folders."""
    path = path or output_dir(spark, "validation")
    rows = read_table(spark, root, "oof_predictions").distinct()
    sinks.write_validation(rows, path)
    return sinks.read_validation(spark, path).select("run_id", "fold", "class_name", "image_path", "target", "pred")


def submission_diff(spark: SparkSession, root: str) -> DataFrame:
    """Test images on which each unscored run's submission differs from the
    best scored run's (highest accuracy, the earlier run on ties), with both
    predictions, for reviewing a new submission before scoring it.

    The best run is a scalar subquery over the registry; the comparison is an
    equi-join on the image path, so each image meets one row per side.
    """
    preds = _predictions(spark, root)
    registry = read_table(spark, root, "run_registry")
    best = registry.where(F.col("acc").isNotNull()) \
        .agg(F.min_by("run_id", F.struct(-F.col("acc"), F.col("run_order")))).scalar()
    cand = preds.join(F.broadcast(_candidates(spark, root)), "run_id", "left_semi")
    reference_rows = preds.where(F.col("run_id") == best) \
        .select(F.col("run_id").alias("best_run"), "image_path", F.col("target").alias("best_pred"))
    return cand.join(reference_rows, "image_path").where(F.col("target") != F.col("best_pred")) \
        .select("run_id", "best_run", "image_path", F.col("target").alias("pred"), "best_pred")


def submission_check(spark: SparkSession, root: str, classes: int = 500) -> DataFrame:
    """Faults of every run's submission before it is uploaded: test images left
    out, unknown images, wrong IDs and classes that don't exist.

    A run that is registered but predicted nothing misses every image.
    """
    images = read_table(spark, root, "sketch_test").select("image_path").distinct()
    preds = read_table(spark, root, "run_predictions").join(images.withColumn("known", F.lit(True)), "image_path", "left")
    known = F.col("known").isNotNull()
    counts = preds.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.when(known, F.col("image_path"))).alias("_found"),
        F.count_if(~known).alias("n_unknown"), F.count_if(~F.col("ID").eqNullSafe(first_digits_id("image_path"))).alias("n_bad_id"),
        F.count_if(~F.coalesce(F.col("target").between(0, classes - 1), F.lit(False))).alias("n_bad_class"))
    names = read_table(spark, root, "run_registry").select("run_id").union(counts.select("run_id")).distinct()
    faults = ["n_missing", "n_unknown", "n_bad_id", "n_bad_class"]
    total = images.agg(F.count(F.lit(1))).scalar()
    return names.join(counts, "run_id", "left").fillna(0).withColumn("n_missing", total - F.col("_found")).select(
        "run_id", "n_rows", *faults, (sum(F.col(c) for c in faults) == 0).alias("ready"))
