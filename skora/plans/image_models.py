"""From image files to predictions: train a classifier on the labelled images,
submit its answers for the test images, and classify new ones as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.functions.keys import first_digits_id
from skora.operators import splits
from skora.operators.image_classifier import classify, fit_image_classifier
from skora.operators.images import colour_grid
from skora.plans.images import labelled_files, path_exists, read_status, test_files
from skora.plans.streams import table_pattern
from skora.session import output_dir
from skora.sources import sinks
from skora.streaming import classify as stream
from skora.streaming.ingest import file_stream


def train_image_classifier(spark: SparkSession, root: str, out: str, fraction: float = 0.2, seed: int = 42) -> PipelineModel:
    """Fit a classifier on four fifths of the readable labelled images.

    Written under ``out``: ``labelled`` (colour grids by status; 'missing' and
    'undecodable' are the quarantine), ``valid_predictions`` and ``model``. A
    model that is already there is loaded, not fitted again.
    """
    if path_exists(spark, f"{out}/model/metadata/_SUCCESS"):
        return PipelineModel.load(f"{out}/model")
    sinks.write_table(colour_grid(labelled_files(spark, root)).select("*", read_status("grid")), f"{out}/labelled", ["status"])
    grids = spark.read.parquet(f"{out}/labelled").where("status = 'ok'")
    sides = splits.stratified_holdout(grids, fraction, seed).select("sample_id", "split")
    data = grids.join(sides, "sample_id").select("sample_id", "target", "grid", "split").cache()
    try:
        model = fit_image_classifier(data.where("split = 'train'"))
        sinks.write_table(classify(model, data.where("split = 'valid'").drop("split")), f"{out}/valid_predictions")
    finally:
        data.unpersist()
    model.write().overwrite().save(f"{out}/model")
    return model


def images_to_submission(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Train on the labelled image files, predict every test image and write the
    submission. A test image that is missing or can't be read has no prediction
    and is listed with the reason in ``test_quarantine``."""
    out = path or output_dir(spark, "images-to-submission")
    model = train_image_classifier(spark, root, out)
    sinks.write_table(classify(model, colour_grid(test_files(spark, root))).select("*", read_status("pred")), f"{out}/test_predictions")
    scored = spark.read.parquet(f"{out}/test_predictions")
    sinks.write_table(scored.where("status <> 'ok'").select("image_path", F.col("status").alias("reason")), f"{out}/test_quarantine")
    sinks.write_submission(scored.select(first_digits_id("image_path").alias("ID"), "image_path", F.col("pred").alias("target")),
                           f"{out}/submission")
    return sinks.read_submission(spark, f"{out}/submission")


def stream_classify_images(spark: SparkSession, root: str, path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify the image files under ``test/`` as they arrive. The first run
    fits and saves the model; a run on the same ``path`` loads it and goes on
    where the last one stopped."""
    out = path or output_dir(spark, "stream-classify")
    model = train_image_classifier(spark, root, out)
    files = file_stream(spark, table_pattern(root, "sketch_files"), None, max_files_per_trigger)
    stream.classify_images(files, model, f"{out}/stream").awaitTermination()
    return stream.read_predictions(spark, f"{out}/stream")
