"""Manifest jobs: ingestion, selection, sampling, paging and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.functions.keys import seeded_hash
from skora.functions.keys import slash_path
from skora.operators import profile
from skora.operators.topk import page as top_k_page
from skora.session import output_dir
from skora.sources import manifests, sinks
from skora.tables import read_table

SELECT_SAMPLES_SQL = "SELECT sample_id, image_path, target FROM sketch_train WHERE target IN (0, 137, 499)"

FIRST_CLASSES_SQL = """
WITH t AS (SELECT DISTINCT target FROM sketch_train WHERE target IS NOT NULL ORDER BY target LIMIT 10)
SELECT DISTINCT sample_id, class_name, image_path, target FROM sketch_train WHERE target IN (SELECT target FROM t)
"""

PAGINATE_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY target, run_id, image_path)::BIGINT AS position, run_id, ID, image_path,
                  target FROM run_predictions)
SELECT position, run_id, ID, image_path, target, ceil((SELECT count(*) FROM run_predictions) / 25.0)::BIGINT AS pages
FROM r WHERE position BETWEEN 26 AND 50
"""

INGEST_TEST_MANIFEST_SQL = r"""
SELECT image_path, TRY_CAST(NULLIF(regexp_extract(image_path, '([0-9]+)', 1), '') AS BIGINT) AS ID
FROM (SELECT DISTINCT image_path FROM sketch_test WHERE image_path IS NOT NULL)
"""

INGEST_TRAIN_MANIFEST_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM sketch_train),
n AS (SELECT *, replace(image_path, '\', '/') AS p FROM r),
v AS (SELECT * FROM n WHERE strpos(p, '/') > 0 AND target BETWEEN 0 AND 499),
f AS (SELECT p, min(sample_id) AS first_id FROM v GROUP BY p)
SELECT v.sample_id, v.p AS image_path, split_part(v.p, '/', 1) AS class_name, v.class_name AS raw_class_name,
       v.target, v.large_label, v.small_label,
       regexp_replace(v.class_name, '^\s+|\s+$', '', 'g') <> split_part(v.p, '/', 1) AS name_mismatch,
       CASE WHEN f.first_id <> v.sample_id THEN f.first_id END AS repeat_of
FROM v JOIN f USING (p)
"""

PROFILE_TABLE_SQL = """
WITH s AS (SELECT * FROM sketch_train),
num AS (
  SELECT 'sample_id' AS c, 'bigint' AS dtype, count(sample_id) AS nn, count(DISTINCT sample_id) AS d,
         avg(sample_id) AS mean, stddev_samp(sample_id) AS std, min(sample_id)::DOUBLE AS mn,
         quantile_cont(sample_id, 0.25) AS q25, quantile_cont(sample_id, 0.5) AS q50,
         quantile_cont(sample_id, 0.75) AS q75, max(sample_id)::DOUBLE AS mx FROM s
  UNION ALL SELECT 'target', 'int', count(target), count(DISTINCT target), avg(target), stddev_samp(target), min(target),
         quantile_cont(target, 0.25), quantile_cont(target, 0.5), quantile_cont(target, 0.75), max(target) FROM s
  UNION ALL SELECT 'large_label', 'int', count(large_label), count(DISTINCT large_label), avg(large_label),
         stddev_samp(large_label), min(large_label), quantile_cont(large_label, 0.25), quantile_cont(large_label, 0.5),
         quantile_cont(large_label, 0.75), max(large_label) FROM s
  UNION ALL SELECT 'small_label', 'int', count(small_label), count(DISTINCT small_label), avg(small_label),
         stddev_samp(small_label), min(small_label), quantile_cont(small_label, 0.25), quantile_cont(small_label, 0.5),
         quantile_cont(small_label, 0.75), max(small_label) FROM s),
str AS (
  SELECT 'class_name' AS c, count(class_name) AS nn, count(DISTINCT class_name) AS d,
         (SELECT class_name FROM s WHERE class_name IS NOT NULL GROUP BY class_name ORDER BY count(*) DESC, class_name LIMIT 1) AS top,
         (SELECT count(*) FROM s WHERE class_name IS NOT NULL GROUP BY class_name ORDER BY count(*) DESC, class_name LIMIT 1) AS freq
  FROM s
  UNION ALL SELECT 'image_path', count(image_path), count(DISTINCT image_path),
         (SELECT image_path FROM s WHERE image_path IS NOT NULL GROUP BY image_path ORDER BY count(*) DESC, image_path LIMIT 1),
         (SELECT count(*) FROM s WHERE image_path IS NOT NULL GROUP BY image_path ORDER BY count(*) DESC, image_path LIMIT 1)
  FROM s)
SELECT c AS "column", dtype, (SELECT count(*) FROM s) AS rows, nn AS non_null, d AS "distinct", NULL::VARCHAR AS top,
       NULL::BIGINT AS freq, mean, std, mn AS min, q25, q50, q75, mx AS max FROM num
UNION ALL
SELECT c, 'string', (SELECT count(*) FROM s), nn, d, top, freq, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM str
"""


def ingest_train_manifest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Validate and normalise the labelled manifest; write the clean table
    (status 'ok') and the quarantine (other statuses) as one table
    partitioned by status, and return the clean rows."""
    cleaned = manifests.clean_train_manifest(read_table(spark, root, "sketch_train"))
    path = path or output_dir(spark, "train_manifest")
    sinks.write_table(cleaned, path, ["status"])
    return spark.read.parquet(path).where(F.col("status") == "ok").drop("status") \
        .select("sample_id", "image_path", "class_name", "raw_class_name", "target", "large_label", "small_label",
                "name_mismatch", "repeat_of")


def ingest_test_manifest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Give every test image its submission ID; write the test manifest
    table, with null paths quarantined."""
    cleaned = manifests.clean_test_manifest(read_table(spark, root, "sketch_test"))
    path = path or output_dir(spark, "test_manifest")
    sinks.write_table(cleaned, path, ["status"])
    return spark.read.parquet(path).where(F.col("status") == "ok").select("image_path", "ID")


def select_samples(spark: SparkSession, root: str, targets: tuple[int, ...] = (0, 137, 499), path: str | None = None,
                   columns: tuple[str, ...] = ("sample_id", "image_path", "target")) -> DataFrame:
    """The chosen columns of the rows of some classes, or of one image if
    ``path`` is given; either slash separates folders. Repeats are kept."""
    rows = read_table(spark, root, "sketch_train")
    chosen = F.col("target").isin(list(targets)) if path is None else slash_path("image_path") == path.replace("\\", "/")
    return rows.where(chosen).select(*columns)


def first_classes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """All manifest rows of the first ``n`` classes in label order."""
    rows = read_table(spark, root, "sketch_train").select("sample_id", "class_name", "image_path", "target").distinct()
    first = rows.where(F.col("target").isNotNull()).select("target").distinct().orderBy("target").limit(n)
    return rows.join(F.broadcast(first), "target", "left_semi") \
        .select("sample_id", "class_name", "image_path", "target")


def random_samples(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` independent uniform draws of manifest rows, with replacement.

    Draw ``d`` takes the row with the smallest seeded hash of ``(d, row)``:
    uniform over rows, independent of partitioning, and found by a partial
    aggregation (``min_by``) without sorting the table.
    """
    rows = read_table(spark, root, "sketch_train").select("sample_id", "image_path", "target").distinct()
    fanned = rows.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n))))
    key = F.struct(seeded_hash(seed, "draw", "draw", "sample_id", "image_path", "target").alias("h"),
                   F.col("sample_id"))
    picked = fanned.groupBy("draw").agg(F.min_by(F.struct("sample_id", "image_path", "target"), key).alias("_r"))
    return picked.select(F.col("draw").cast("int"), "_r.sample_id", "_r.image_path", "_r.target")


def paginate(spark: SparkSession, root: str, size: int = 25, page: int = 2) -> DataFrame:
    """One page of the submissions sorted by target, run and path, with the
    page count (rounded up, so a short last page is reachable)."""
    rows = read_table(spark, root, "run_predictions")
    out = top_k_page(rows, ["target", "run_id", "image_path"], size, page)
    return out.select("position", "run_id", "ID", "image_path", "target", "pages")


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Describe every column of the labelled manifest with exact statistics."""
    return profile.profile_table(read_table(spark, root, "sketch_train"), "sample_id")


def profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """The numeric profile with approximate quartiles and distinct counts."""
    train = profile.profile_approx(read_table(spark, root, "sketch_train"), ["target", "large_label", "small_label"])
    files = profile.profile_approx(read_table(spark, root, "sketch_files").select("length"), ["length"])
    return train.unionByName(files)
