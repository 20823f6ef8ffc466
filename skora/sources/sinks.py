"""Writers for submissions, held-out predictions and curation tables.

All writers are idempotent: a job that is retried overwrites its own
output folder instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skora.sources.csv_files import CSV_OPTIONS, read_by_header, unescaped

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("target", T.IntegerType()),
])


def write_submission(df: DataFrame, path: str) -> None:
    """``ID, image_path, target`` as CSV with a header, in ID order with null
    IDs last. A global sort range-partitions the rows; the part files are in
    order."""
    (df.select("ID", "image_path", "target")
       .orderBy(F.asc_nulls_last("ID"), F.asc("image_path"))
       .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBMISSION_SCHEMA).options(**CSV_OPTIONS).csv(path)


VALIDATION_SCHEMA = T.StructType([
    T.StructField("class_name", T.StringType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("pred", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fold", T.IntegerType()),
])


def write_validation(df: DataFrame, path: str, by: tuple[str, ...] = ("run_id", "fold"),
                     files_per_folder: int = 16) -> None:
    """Held-out rows with ``pred`` as CSV, one folder per run and fold.

    Rows are shuffled on the folder keys plus a hash of the path, so a fold
    holding a fifth of all rows is written by up to ``files_per_folder``
    tasks instead of one, and no folder gets more files than that.
    """
    salt = F.pmod(F.xxhash64("image_path"), F.lit(files_per_folder))
    (df.select("class_name", "image_path", "target", "pred", *by)
       .repartition(*[F.col(c) for c in by], salt)
       .write.mode("overwrite").partitionBy(*by).options(**CSV_OPTIONS).csv(path))


def read_validation(spark: SparkSession, path: str) -> DataFrame:
    """Read back written held-out rows; run and fold come from folder names."""
    return spark.read.schema(VALIDATION_SCHEMA).options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_result_tree(spark: SparkSession, folder: str, train_column: str = "pred") -> DataFrame:
    """Every result CSV under ``folder``, recursively, as one table:
    ``kind, run, fold, class_name, image_path, target, pred, ID, file``.

    Columns are matched by name; what a file lacks is null. Files with an
    ``epoch`` column are training logs and are skipped. Files with a column
    ``train_column`` are held-out rows ('train'), all others submissions
    ('test'), whose ``target`` is the prediction. ``run`` is the ``run_id=``
    folder of the path when there is one, else the folder holding the file;
    ``fold`` the ``fold=`` folder.
    """
    rows = read_by_header(spark, folder, {"class_name": "string", "image_path": "string", "target": "int", "pred": "int",
                                          "ID": "bigint"}).where(~F.array_contains("header", "epoch"))
    run_folder = F.regexp_extract("file", r"/run_id=([^/]+)/", 1)
    parent = F.regexp_extract("file", r"/([^/]+)/[^/]+$", 1)
    fold = F.regexp_extract("file", r"/fold=(-?\d+)/", 1)
    is_test = ~F.array_contains("header", train_column)
    return rows.select(
        F.when(is_test, "test").otherwise("train").alias("kind"),
        # Spark escapes the values in its folder names, and paths are escaped once more
        F.when(run_folder != "", unescaped(unescaped(run_folder))).otherwise(unescaped(parent)).alias("run"),
        F.when(fold != "", fold.cast("int")).alias("fold"), "class_name", "image_path",
        F.when(~is_test, F.col("target")).alias("target"), F.when(is_test, F.col("target")).otherwise(F.col("pred")).alias("pred"),
        "ID", "file")
