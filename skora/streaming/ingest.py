"""Streaming image ingest: decode files as they land, against the manifest.

Files arrive through a file stream (Spark's ``binaryFile`` source for a
landing folder of images, or Parquet files shaped like it). Each file is
kept once per (path, content digest) in streaming state, and every
micro-batch is joined to the static manifest, decoded and written to a
folder named by its batch id with ``overwrite``: a batch replayed after a
restart rewrites the same folder, so rows are neither lost nor doubled.
Undecodable and unlisted files go to a quarantine folder beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skora.functions.keys import slash_path
from skora.operators import images as ops
from skora.tables import SCHEMAS

# the fixed schema of Spark's binaryFile source, which a stream must state
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def file_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                fmt: str = "parquet", recursive: bool = False) -> DataFrame:
    """A stream of store files landing in ``folder`` (only names matching
    ``glob`` when given; sub-folders too with ``recursive``)."""
    reader = spark.readStream.format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "parquet":
        reader = reader.schema(SCHEMAS["sketch_files"])
    elif fmt == "binaryFile":
        reader = reader.schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    if fmt == "binaryFile":
        df = df.withColumnRenamed("modificationTime", "modification_time")
    return df


def _rel_after(marker: str):
    pos = F.locate(marker, F.col("path"))
    return F.when(pos > 0, F.expr(f"substring(path, locate('{marker}', path) + {len(marker)})"))


def ingest_images(files: DataFrame, manifest: DataFrame, out: str, marker: str = "/train/",
                  trigger_once: bool = True):
    """Start the ingest stream; returns the running query.

    ``manifest`` is the static labelled manifest (``sample_id, target,
    image_path``). Output: ``out/images`` (``sample_id, target, height,
    width, channels, data`` plus the file's path and time) and
    ``out/quarantine``; progress lives in ``out/_checkpoint``.
    """
    keyed = files.withColumn("_digest", F.sha2(F.col("content"), 256)).dropDuplicates(["path", "_digest"])
    listed = manifest.select("sample_id", "target", slash_path("image_path").alias("_rel"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_rel", _rel_after(marker)).join(listed, "_rel", "left")
        decoded = ops.decode(rows.select("sample_id", "target", "path", "modification_time", "content"))
        decoded = decoded.withColumn(
            "reason", F.when(F.col("sample_id").isNull(), "unlisted")
            .when(F.col("data").isNull(), "undecodable"))
        decoded.where(F.col("reason").isNull()).drop("reason") \
            .write.mode("overwrite").parquet(f"{out}/images/batch={batch_id}")
        decoded.where(F.col("reason").isNotNull()).select("path", "sample_id", "reason") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    writer = keyed.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The image table written by :func:`ingest_images`: one row per
    sample_id (a file that landed twice is kept once). Rows are compared without
    their pixels, which are read once and not sorted."""
    rows = spark.read.parquet(f"{out}/images").withColumns({"_file": F.col("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
    latest = Window.partitionBy("sample_id").orderBy(F.desc("modification_time"), F.asc("path"), F.desc("batch"))
    older = rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") > 1).select("_file", "_at")
    return rows.join(older, ["_file", "_at"], "left_anti") \
        .select("sample_id", "target", "height", "width", "channels", "data")
