"""Jobs that fit classifier heads on stored embeddings and predict with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.functions.keys import first_digits_id, seeded_hash
from skora.operators import dedup, evaluate, models, splits
from skora.operators.lookup import spread_lookup
from skora.operators.positions import with_group_rank
from skora.session import cut_lineage, output_dir
from skora.sources import sinks
from skora.tables import read_table

NUM_CLASSES = 500


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sketch_embeddings").dropDuplicates(["sample_id"])


def fit_linear_head(spark: SparkSession, root: str) -> DataFrame:
    """Fit a multinomial linear head on all embeddings and score the same rows."""
    emb = _embeddings(spark, root).cache()
    try:
        model = models.fit_linear_head(emb, num_classes=NUM_CLASSES)
    finally:
        emb.unpersist()
    return models.score(model, emb.select("sample_id", "target", "embedding")) \
        .select("sample_id", "target", "pred", "probs")


def fit_hierarchical_heads(spark: SparkSession, root: str) -> DataFrame:
    """Linear heads for the large group, small group and class of each
    sample, scored by the weighted hierarchical cross-entropy."""
    labels = read_table(spark, root, "sketch_train").select("sample_id", "large_label", "small_label") \
        .dropDuplicates(["sample_id"])
    emb = _embeddings(spark, root).join(labels, "sample_id")
    out = models.fit_hierarchical_heads(
        emb, {"pred_large": "large_label", "pred_small": "small_label", "pred": "target"},
        {"pred_large": 0.5, "pred_small": 0.3, "pred": 0.2})
    return out.select("sample_id", "pred_large", "pred_small", "pred", "loss")


def _test_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "test_embeddings").dropDuplicates(["image_path"])


def _submission(preds: DataFrame) -> DataFrame:
    return preds.select(first_digits_id("image_path").alias("ID"), "image_path", F.col("pred").alias("target"))


def holdout_train_predict(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42,
                          path: str | None = None) -> DataFrame:
    """Hold out a stratified fifth, fit a linear head on the rest, write the
    held-out rows with predictions and the test submission in ID order, and
    return the submission."""
    out = path or output_dir(spark, "holdout")
    emb = _embeddings(spark, root)
    split = splits.protect_rare_classes(emb, fraction, seed).select("sample_id", "split")
    data = emb.join(split, "sample_id").cache()
    try:
        model = models.fit_linear_head(data.where(F.col("split") == "train"), num_classes=NUM_CLASSES)
        held = models.score(model, data.where(F.col("split") == "valid").select("sample_id", "target", "embedding"))
        sinks.write_table(held.select("sample_id", "target", "pred", F.array_max("probs").alias("max_prob")),
                          f"{out}/valid_predictions")
    finally:
        data.unpersist()
    test = models.score(model, _test_embeddings(spark, root))
    sinks.write_submission(_submission(test), f"{out}/submission")
    return sinks.read_submission(spark, f"{out}/submission")


def kfold_train_predict(spark: SparkSession, root: str, k: int = 5, seed: int = 42,
                        path: str | None = None) -> DataFrame:
    """One linear head per stratified fold: write out-of-fold predictions by
    fold and the soft-voted test submission, and return the submission."""
    out = path or output_dir(spark, "kfold")
    emb = _embeddings(spark, root)
    folds = splits.stratified_kfold(emb, k, seed).select("sample_id", "fold")
    data = emb.join(folds, "sample_id").cache()
    test = _test_embeddings(spark, root).cache()
    try:
        for fold in range(k):
            model = models.fit_linear_head(data.where(F.col("fold") != fold), num_classes=NUM_CLASSES)
            held = models.score(model, data.where(F.col("fold") == fold)
                                .select("sample_id", "target", "embedding", "fold"))
            sinks.write_table(held.select("sample_id", "target", "pred", "fold"), f"{out}/oof/fold={fold}")
            scored = models.score(model, test).select("image_path", F.lit(fold).alias("model"), "probs")
            sinks.write_table(scored, f"{out}/test_probs/fold={fold}")
    finally:
        data.unpersist()
        test.unpersist()
    # each fold's probabilities are written once; the vote reads them back
    probs = spark.read.parquet(f"{out}/test_probs")
    voted = models.average_probabilities(probs, "image_path", "model")
    sinks.write_submission(_submission(voted), f"{out}/submission")
    return sinks.read_submission(spark, f"{out}/submission")


def hyperparameter_sweep(spark: SparkSession, root: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Validation log loss of a grid of head settings under stratified folds."""
    emb = _embeddings(spark, root)
    folds = splits.stratified_kfold(emb, k, seed)
    grid = {"regParam": [1e-4, 1e-2], "elasticNetParam": [0.0, 0.5]}
    return models.sweep(emb, folds, grid, num_classes=NUM_CLASSES)


def halving_sweep(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42, max_iter: int = 32) -> DataFrame:
    """Search a grid of head settings on a stratified hold-out, stopping weak
    settings early."""
    emb = _embeddings(spark, root)
    split = splits.stratified_holdout(emb, fraction, seed).select("sample_id", "split")
    rows = emb.join(split, "sample_id")
    grid = {"regParam": [1e-4, 1e-3, 1e-2, 1e-1], "elasticNetParam": [0.0, 0.5]}
    return models.halving_sweep(rows.where("split = 'train'"), rows.where("split = 'valid'"), grid, max_iter=max_iter,
                                num_classes=NUM_CLASSES)


def calibration_table(spark: SparkSession, root: str, bins: int = 10, fraction: float = 0.2, seed: int = 42,
                      path: str | None = None) -> DataFrame:
    """How well the linear head's confidence matches its held-out accuracy:
    the hold-out job runs (split, fit, write), and its held-out rows are
    binned by their top-class probability."""
    out = path or output_dir(spark, "calibration")
    holdout_train_predict(spark, root, fraction, seed, out)
    held = spark.read.parquet(f"{out}/valid_predictions")
    return evaluate.calibration(held, "max_prob", bins)


def curation_effect(spark: SparkSession, root: str, threshold: float = 0.97, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Whether removing near-duplicates helps: one head fitted on the curated
    training rows, one on these and the removed copies, both compared on the same
    held-out rows. Copies of held-out rows are left out of both."""
    emb = _embeddings(spark, root)
    pairs = cut_lineage(dedup.similar_pairs(emb, threshold).select("id_a", "id_b", "target_a", "target_b"))
    removed = pairs.where("target_a = target_b").select(F.col("id_b").alias("sample_id")).distinct()
    sides = cut_lineage(splits.protect_rare_classes(emb.join(removed, "sample_id", "left_anti"), fraction, seed).select("sample_id", "split"))
    held_out = sides.where("split = 'valid'").select("sample_id")
    near = [pairs.join(held_out.withColumnRenamed("sample_id", a), a, "left_semi").select(F.col(b).alias("sample_id"))
            for a, b in (("id_a", "id_b"), ("id_b", "id_a"))]
    copies = removed.join(near[0].union(near[1]).distinct(), "sample_id", "left_anti")
    data = emb.join(sides.union(copies.withColumn("split", F.lit("copy"))), "sample_id").cache()
    out = output_dir(spark, "curation-effect")
    try:
        for name, used in (("curated", ["train"]), ("full", ["train", "copy"])):
            rows = data.where(F.col("split").isin(used))
            scored = models.score(models.fit_linear_head(rows, num_classes=NUM_CLASSES), data.where("split = 'valid'"))
            sinks.write_table(scored.select("target", "pred", F.lit(rows.count()).alias("n_train")), f"{out}/training_set={name}")
    finally:
        data.unpersist()
    scored = spark.read.parquet(out)
    right = scored.groupBy("training_set", "n_train").agg(
        F.count(F.lit(1)).alias("n_valid"), F.avg((F.col("target") == F.col("pred")).cast("int")).alias("accuracy"))
    return right.join(evaluate.macro_f1(scored, ["training_set"]), "training_set") \
        .select("training_set", "n_train", "n_valid", "accuracy", "macro_f1")


def learning_curve(spark: SparkSession, root: str, percents: tuple[int, ...] = (10, 25, 50, 100), threshold: float = 0.97,
                   fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Whether more labelled images would help: heads fitted on growing parts of
    every class, each part within the next, and compared on the same held-out rows."""
    emb = _embeddings(spark, root)
    kept = cut_lineage(dedup.drop_near_duplicates(emb, threshold).select("sample_id", "target"))
    sides = splits.protect_rare_classes(kept, fraction, seed).select("sample_id", "target", "split") \
        .withColumn("_order", seeded_hash(seed, "learning-curve", "sample_id"))
    ranked = with_group_rank(sides, ["split", "target"], ["_order", "sample_id"], "_rank")
    sizes = ranked.groupBy("split", "target").agg(F.count(F.lit(1)).alias("_n"))
    ranked = spread_lookup(ranked, sizes, ["split", "target"], ["sample_id"])
    # the smallest of the percents whose part of the class holds the row: rank < ceil(percent * n / 100)
    parts = [F.when(F.col("_rank") * 100 < F.col("_n") * percent, percent) for percent in sorted(percents)]
    data = emb.join(ranked.select("sample_id", "split", F.coalesce(*parts).alias("_from")), "sample_id").cache()
    out = output_dir(spark, "learning-curve")
    try:
        for percent in percents:
            used = (F.col("split") == "train") & (F.col("_from") <= percent)
            model = models.fit_linear_head(data.where(used), num_classes=NUM_CLASSES)
            scored = models.score(model, data.where(used | (F.col("split") == "valid")))
            sinks.write_table(scored.select("split", (F.col("target") == F.col("pred")).alias("right")), f"{out}/percent={percent}")
    finally:
        data.unpersist()
    valid, right = F.col("split") == "valid", F.col("right").cast("int")
    return spark.read.parquet(out).groupBy("percent").agg(
        F.count_if(~valid).alias("n_train"), F.count_if(valid).alias("n_valid"),
        F.avg(F.when(~valid, right)).alias("train_accuracy"), F.avg(F.when(valid, right)).alias("valid_accuracy"))
