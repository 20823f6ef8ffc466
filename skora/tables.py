"""Explicit schemas of the tables the jobs read, and a reader for a folder of
Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # labelled manifest: one row per listed training image
    "sketch_train": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("large_label", T.IntegerType()),
        T.StructField("small_label", T.IntegerType()),
    ]),
    # unlabelled manifest
    "sketch_test": T.StructType([
        T.StructField("image_path", T.StringType()),
    ]),
    # image store in the shape of Spark's binaryFile source
    "sketch_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "sketch_embeddings": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "test_embeddings": T.StructType([
        T.StructField("image_path", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "model_logits": T.StructType([
        T.StructField("checkpoint", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
    ]),
    "run_registry": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("run_order", T.IntegerType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("acc", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("loss", T.StringType()),
        T.StructField("n_folds", T.IntegerType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "run_predictions": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("ID", T.LongType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]),
    "oof_predictions": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("pred", T.IntegerType()),
    ]),
    "run_steps": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("step", T.LongType()),
        T.StructField("batch_rows", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("train_acc", T.DoubleType()),
        T.StructField("valid_loss", T.DoubleType()),
        T.StructField("val_acc", T.DoubleType()),
        T.StructField("val_f1", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema, columns in
    declared order. Column pruning and filters still reach the scan."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())
