"""Classify image files as they land.

A file counts once per path and content. Each micro-batch is written to a
folder named by its batch id, which a repeated batch overwrites, so a restart
neither loses nor doubles a prediction.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skora.operators.image_classifier import classify
from skora.operators.images import colour_grid


def classify_images(files: DataFrame, model: PipelineModel, out: str, folder: str = "test") -> StreamingQuery:
    """Start the stream over the files present now; other folders than ``folder``
    are skipped. Results go to ``out/predictions``, by ``status`` 'ok' or
    'undecodable', progress to ``out/_checkpoint``."""
    place = r"^.*?/(train|test)/((?s).*)$"
    wanted = files.where(F.regexp_extract("path", place, 1) == folder).withColumn("image_path", F.regexp_extract("path", place, 2))
    once = wanted.withColumn("_digest", F.sha2("content", 256)).dropDuplicates(["path", "_digest"])

    def write_batch(batch: DataFrame, number: int) -> None:
        scored = classify(model, colour_grid(batch.select("image_path", "modification_time", "content")))
        scored.withColumn("status", F.when(F.col("pred").isNull(), "undecodable").otherwise("ok")) \
            .write.mode("overwrite").partitionBy("status").parquet(f"{out}/predictions/batch={number}")

    return once.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    """``image_path, target, confidence`` of every image; of a path that came
    with several contents, the latest that is an image."""
    rows = spark.read.schema("image_path string, modification_time timestamp, pred int, confidence double, batch int, status string") \
        .parquet(f"{out}/predictions").where("status = 'ok'")
    latest = Window.partitionBy("image_path").orderBy(F.desc("modification_time"), F.desc("batch"), "pred", "confidence")
    return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1") \
        .select("image_path", F.col("pred").alias("target"), "confidence")
