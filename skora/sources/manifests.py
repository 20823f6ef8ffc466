"""Manifest readers and ingestion: explicit schemas, path normalisation,
validation with a quarantine, and submission IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skora.functions.keys import first_digits_id, slash_path
from skora.sources.csv_files import read_by_header
from skora.tables import SCHEMAS

CSV_SCHEMAS = {
    "labelled": T.StructType([f for f in SCHEMAS["sketch_train"].fields if f.name in
                              ("sample_id", "class_name", "image_path", "target")]),
    "hierarchical": SCHEMAS["sketch_train"],
    "unlabelled": SCHEMAS["sketch_test"],
}


def read_manifest(spark: SparkSession, path: str, kind: str = "labelled") -> DataFrame:
    """Read a manifest CSV by its header.

    Columns are matched by name, in any order. A column that the file lacks and
    a value that does not parse are null; columns beyond the schema are left out.
    """
    raw = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return raw.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in raw.columns
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in CSV_SCHEMAS[kind].fields])


def import_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """All labelled manifests under ``folder`` in one table, plain ones (class
    name, path and target) and hierarchical ones (with two coarser labels).

    Columns are matched by name. Texts stay as they are, with spaces, quotes and
    line breaks; the coarse labels of a plain manifest are null.
    """
    fields = {"class_name": "string", "image_path": "string", "target": "int", "large_label": "int", "small_label": "int"}
    return read_by_header(spark, folder, fields, multi_line=True).select(*fields)


def clean_train_manifest(raw: DataFrame, num_classes: int = 500) -> DataFrame:
    """Validate and normalise a labelled manifest.

    Adds ``status`` ('ok', or the quarantine reason 'no_folder' /
    'bad_target'), the normalised ``image_path``, the folder ``class_name``,
    the untouched ``raw_class_name``, ``name_mismatch`` (trimmed raw name
    differs from the folder; case matters) and ``repeat_of`` (the smallest
    id listing the same path, when it is not the row's own).
    """
    rows = raw.distinct().withColumn("_p", slash_path("image_path"))
    ok_target = F.col("target").isNotNull() & F.col("target").between(0, num_classes - 1)
    status = F.when(~F.col("_p").contains("/") | F.col("_p").isNull(), "no_folder") \
        .when(~F.coalesce(ok_target, F.lit(False)), "bad_target").otherwise("ok")
    rows = rows.withColumn("status", status)
    firsts = rows.where(F.col("status") == "ok").groupBy("_p").agg(F.min("sample_id").alias("_first"))
    folder = F.split("_p", "/").getItem(0)
    trimmed = F.regexp_replace("class_name", r"^\s+|\s+$", "")
    out = rows.join(firsts, "_p", "left")
    return out.select(
        "sample_id", F.col("_p").alias("image_path"), folder.alias("class_name"),
        F.col("class_name").alias("raw_class_name"), "target", "large_label", "small_label",
        (trimmed != folder).alias("name_mismatch"),
        F.when((F.col("status") == "ok") & (F.col("_first") != F.col("sample_id")), F.col("_first"))
        .alias("repeat_of"),
        "status")


def clean_test_manifest(raw: DataFrame) -> DataFrame:
    """One row per distinct path with its submission ID; null paths get the
    quarantine status 'null_path'."""
    rows = raw.select("image_path").distinct()
    return rows.select("image_path", first_digits_id("image_path").alias("ID"),
                       F.when(F.col("image_path").isNull(), "null_path").otherwise("ok").alias("status"))
