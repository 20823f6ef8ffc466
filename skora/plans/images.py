"""Jobs over the image store: listing, auditing, decoding, statistics,
model inputs and augmentation.

The store has the shape of Spark's ``binaryFile`` source (``path,
modification_time, length, content``); a folder of image files can be
loaded with :func:`skora.sources.image_store.read_image_folder` and passed
to the same operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skora.functions.keys import path_keys, seeded_hash, slash_path
from skora.operators import evaluate
from skora.operators import images as ops
from skora.operators.models import run_models
from skora.operators import profile
from skora.operators.positions import with_group_rank, with_position
from skora.plans import splits as split_jobs
from skora.session import cut_lineage, output_dir
from skora.sources import sinks
from skora.tables import read_table

STAT_COLUMNS = ["size", "height", "width", "img_aspect_ratio", "mean_red", "mean_green", "mean_blue"]

NORMALIZE_PATHS_SQL = r"""
WITH s AS (SELECT path, regexp_replace(replace(path, '\', '/'), '^file:', '') AS p FROM sketch_files),
g AS (SELECT path, p, string_split(p, '/') AS segs FROM s)
SELECT path,
       CASE WHEN list_position(segs, 'train') IS NOT NULL AND list_position(segs, 'train') < len(segs)
            THEN segs[list_position(segs, 'train') + 1] END AS class_folder,
       array_to_string(segs[4:], '/') AS rel,
       array_to_string(segs[greatest(len(segs) - 1, 1):], '/') AS last_two,
       segs[-1] AS base,
       CASE WHEN strpos(segs[-1], '.') > 0 THEN upper(regexp_extract(segs[-1], '\.([^.]*)$', 1)) END AS ext
FROM g
"""

SCAN_IMAGE_STORE_SQL = r"""
WITH f AS (SELECT DISTINCT path FROM sketch_files
           WHERE strpos(path, '/train/') > 0
             AND regexp_matches(lower(path), '\.(jpg|jpeg|png|ppm|bmp|pgm|tif|tiff|webp)$')),
c AS (SELECT path, string_split(path, '/')[-2] AS class_name FROM f),
k AS (SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_index
      FROM (SELECT DISTINCT class_name FROM c))
SELECT c.path, c.class_name, k.class_index FROM c JOIN k USING (class_name)
"""


# The aggregations over the image feature table, stated in DuckDB SQL over a
# view ``image_features`` of image_feature_table's output (decoding has no
# SQL form) and the manifest. Tests compare the jobs with them.
_STAT_VALUES = """
v AS (SELECT * FROM (
  SELECT 'size' AS "column", size::DOUBLE AS value FROM image_features
  UNION ALL SELECT 'height', height::DOUBLE FROM image_features
  UNION ALL SELECT 'width', width::DOUBLE FROM image_features
  UNION ALL SELECT 'img_aspect_ratio', img_aspect_ratio FROM image_features
  UNION ALL SELECT 'mean_red', mean_red FROM image_features
  UNION ALL SELECT 'mean_green', mean_green FROM image_features
  UNION ALL SELECT 'mean_blue', mean_blue FROM image_features) WHERE value IS NOT NULL)"""

HISTOGRAM_SQL = "WITH" + _STAT_VALUES + """,
b AS (SELECT "column", min(value) AS mn, max(value) AS mx FROM v GROUP BY "column"),
g AS (SELECT "column", i AS bin, mn, mx FROM b, range(0, 30) t(i) WHERE mx > mn
      UNION ALL SELECT "column", 0, mn, mx FROM b WHERE mx = mn),
c AS (SELECT v.column, CASE WHEN b.mx = b.mn THEN 0
                            ELSE least(floor((v.value - b.mn) / (b.mx - b.mn) * 30), 29) END AS bin, count(*) AS n
      FROM v JOIN b USING ("column") GROUP BY ALL)
SELECT g.column, g.bin::INT AS bin, g.mn + g.bin * ((g.mx - g.mn) / 30) AS lo,
       CASE WHEN g.bin = 29 OR g.mx = g.mn THEN g.mx ELSE g.mn + (g.bin + 1) * ((g.mx - g.mn) / 30) END AS hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c USING ("column", bin)
"""

DENSITY_SQL = "WITH" + _STAT_VALUES + """,
s AS (SELECT "column", count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx FROM v GROUP BY "column"
      HAVING count(*) >= 2 AND stddev_samp(value) > 0),
b AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS bw FROM s),
p AS (SELECT "column", i AS point, (mn - 3 * bw) + i * ((mx + 3 * bw - (mn - 3 * bw)) / 199) AS x, bw
      FROM b, range(0, 200) t(i))
SELECT p.column, p.point::INT AS point, p.x,
       avg(exp(-0.5 * ((p.x - v.value) / p.bw) ^ 2) / (p.bw * sqrt(2 * pi()))) AS density
FROM p JOIN v USING ("column") GROUP BY p.column, p.point, p.x
"""

CLASS_MEANS_SQL = r"""
WITH m AS (SELECT DISTINCT sample_id, replace(image_path, '\', '/') AS image_path, target FROM sketch_train),
j AS (SELECT * FROM image_features f JOIN m USING (image_path)),
a AS (SELECT target, count(*) AS n, avg(mean_red) AS mean_red, avg(mean_green) AS mean_green,
             avg(mean_blue) AS mean_blue, avg(height) AS height, avg(width) AS width FROM j GROUP BY target)
SELECT target, n::BIGINT AS n, mean_red, mean_green, mean_blue, height, width,
       (row_number() OVER (ORDER BY height DESC NULLS LAST, target))::INT AS rank_height,
       (row_number() OVER (ORDER BY width DESC NULLS LAST, target))::INT AS rank_width
FROM a
"""

CLASS_BOX_STATS_SQL = r"""
WITH m AS (SELECT DISTINCT sample_id, replace(image_path, '\', '/') AS image_path, target FROM sketch_train),
j AS (SELECT * FROM image_features f JOIN m USING (image_path)),
v AS (SELECT target, 'height' AS "column", height::DOUBLE AS value FROM j
      UNION ALL SELECT target, 'width', width::DOUBLE FROM j
      UNION ALL SELECT target, 'img_aspect_ratio', img_aspect_ratio FROM j),
q AS (SELECT target, "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v WHERE value IS NOT NULL GROUP BY target, "column"),
w AS (SELECT q.*, min(v.value) FILTER (WHERE v.value >= q1 - 1.5 * (q3 - q1)) AS low,
             max(v.value) FILTER (WHERE v.value <= q3 + 1.5 * (q3 - q1)) AS high
      FROM q JOIN v USING (target, "column") WHERE v.value IS NOT NULL GROUP BY ALL)
SELECT w.target, w.column, w.n::BIGINT AS n, w.q1, w.median, w.q3, w.low, w.high,
       (count(*) FILTER (WHERE v.value < w.low OR v.value > w.high))::BIGINT AS outliers
FROM w JOIN v USING (target, "column") WHERE v.value IS NOT NULL
GROUP BY w.target, w.column, w.n, w.q1, w.median, w.q3, w.low, w.high
"""

ATTACH_FEATURES_SQL = r"""
WITH m AS (SELECT sample_id, replace(image_path, '\', '/') AS image_path, target FROM sketch_train)
SELECT m.sample_id, image_path, m.target, f.height, f.width, f.size, f.img_aspect_ratio,
       row_number() OVER (ORDER BY m.target, m.sample_id) AS rank
FROM image_features f JOIN m USING (image_path)
"""

EXTREME_SAMPLES_SQL = """
WITH d AS (SELECT f.path, s.length, f.img_aspect_ratio FROM image_features f JOIN sketch_files s USING (path)
           WHERE f.height IS NOT NULL)
SELECT 'largest' AS kind, (row_number() OVER (ORDER BY length DESC, path))::INT AS rank, path, length, img_aspect_ratio
FROM d QUALIFY rank <= 1
UNION ALL
SELECT 'smallest', (row_number() OVER (ORDER BY length, path))::INT AS rank, path, length, img_aspect_ratio
FROM d QUALIFY rank <= 4
UNION ALL
SELECT 'widest', (row_number() OVER (ORDER BY img_aspect_ratio DESC, path))::INT AS rank, path, length,
       img_aspect_ratio FROM d QUALIFY rank <= 1
"""

def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sketch_files")


def store_root_of(files: DataFrame) -> Column:
    """The store's root folder (the part of a path before ``train/`` or
    ``test/``) as a scalar subquery over the path column only."""
    folder = F.regexp_extract("path", r"^(.*/)(train|test)/", 1)
    return files.select(folder.alias("_root")).where(F.col("_root") != "").agg(F.min("_root")).scalar()


def _after(col: str, marker: str):
    """Text after the first ``marker`` (null when absent)."""
    pos = F.locate(marker, F.col(col))
    return F.when(pos > 0, F.expr(f"substring({col}, locate('{marker}', {col}) + {len(marker)})"))


def normalize_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every path-derived join key of every store file."""
    keys = path_keys("path")
    return _files(spark, root).select("path", *[keys[k].alias(k) for k in
                                                ("class_folder", "rel", "last_two", "base", "ext")])


def scan_image_store(spark: SparkSession, root: str) -> DataFrame:
    """Labelled image files with their class folder and class index, as a
    folder-based loader would number them."""
    files = _files(spark, root).select("path").where(F.col("path").contains("/train/") & ops.is_image_name("path")) \
        .distinct().withColumn("class_name", F.element_at(F.split("path", "/"), -2))
    classes = files.select("class_name").distinct()
    # one row per class: the dense rank runs over the class list only
    indexed = with_position(classes, ["class_name"], "class_index")
    return files.join(indexed, "class_name").select("path", "class_name", F.col("class_index").cast("int"))


def _train_files(files: DataFrame) -> DataFrame:
    """Store files under ``/train/`` keyed by the path after it."""
    return files.where(F.col("path").contains("/train/")).withColumn("_rel", _after("path", "/train/"))


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-file statistics of labelled image files, with the file length."""
    # store paths are unique, so no de-duplication (which would shuffle the bytes) is needed
    files = _train_files(_files(spark, root)).where(ops.is_image_name("path")) \
        .select("path", F.col("_rel").alias("image_path"), "length", "content")
    stats = ops.image_statistics(files)
    ok = F.col("height").isNotNull()
    ext = F.upper(F.element_at(F.split(F.element_at(F.split("path", "/"), -1), r"\."), -1))
    return stats.select(
        "path", "image_path", "length", "height", "width",
        F.when(ok, F.lit("RGB")).alias("mode"), F.when(ok, ext).alias("format"),
        F.when(ok, F.round(F.col("length") / 1e6, 2)).alias("size"),
        "mean_red", "mean_green", "mean_blue",
        F.when(ok, F.col("width") / F.col("height")).alias("img_aspect_ratio"))


def image_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Size, shape, colour means and aspect ratio of every labelled image file."""
    return feature_rows(spark, root).drop("length")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sketch_train").distinct() \
        .withColumn("image_path", slash_path("image_path"))


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Image statistics beside each manifest row, ranked by target then id."""
    feats = image_feature_table(spark, root)
    manifest = read_table(spark, root, "sketch_train").select("sample_id", slash_path("image_path").alias("image_path"),
                                                              "target")
    joined = feats.join(manifest, "image_path")
    ranked = with_position(joined, ["target", "sample_id"], "_pos")
    return ranked.select("sample_id", "image_path", "target", "height", "width", "size", "img_aspect_ratio",
                         (F.col("_pos") + 1).alias("rank"))


def _features_by_class(spark: SparkSession, root: str) -> DataFrame:
    feats = image_feature_table(spark, root)
    manifest = _manifest(spark, root).select("sample_id", "image_path", "target")
    return feats.join(manifest, "image_path")


def class_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean colour channels, height and width per class, ranked by size."""
    joined = _features_by_class(spark, root)
    means = joined.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mean_red").alias("mean_red"), F.avg("mean_green").alias("mean_green"),
        F.avg("mean_blue").alias("mean_blue"), F.avg("height").alias("height"), F.avg("width").alias("width"))
    means = profile.rank_by(means, "height", "rank_height", "target")
    return profile.rank_by(means, "width", "rank_width", "target")


def class_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per class for height, width
    and aspect ratio."""
    joined = _features_by_class(spark, root).withColumn("_tie", F.concat_ws("|", "path", F.col("sample_id").cast("string")))
    # the statistics read these values several times: checkpoint them so the
    # images are decoded once
    longs = cut_lineage(profile.long_format(joined, ["height", "width", "img_aspect_ratio"], "_tie", keep=["target"])
                        .select("target", "column", "value"))
    out = profile.box_stats(longs, ["target", "column"])
    return out.select(F.col("target").cast("int"), "column", F.col("n").cast("bigint"), "q1", "median", "q3",
                      "low", "high", F.col("outliers").cast("bigint"))


def _stat_values(spark: SparkSession, root: str) -> DataFrame:
    """``column, value`` rows of the image statistics, checkpointed: the
    histogram and density read them more than once, and decoding is the
    costly step."""
    return cut_lineage(profile.long_format(image_feature_table(spark, root), STAT_COLUMNS, "path")
                       .select("column", "value"))


def histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """30-bin equal-width histograms of the image statistics."""
    return profile.histogram(_stat_values(spark, root), bins)


def density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density curves of the image statistics."""
    return profile.density(_stat_values(spark, root), points)


def extreme_samples(spark: SparkSession, root: str) -> DataFrame:
    """The largest file, the four smallest and the widest aspect ratio,
    among decodable files. The narrow (path, length, ratio) table is decoded
    once and checkpointed; each pick is a top-k (``orderBy`` + ``limit``, k
    rows per task before the merge) ranked by a window over its k rows."""
    rows = cut_lineage(feature_rows(spark, root).where(F.col("height").isNotNull())
                       .select("path", "length", "img_aspect_ratio"))

    def top(kind, order, k):
        picked = rows.orderBy(*order).limit(k)
        return picked.select(F.lit(kind).alias("kind"), F.row_number().over(Window.orderBy(*order)).cast("int")
                             .alias("rank"), "path", "length", "img_aspect_ratio")

    return top("largest", [F.desc("length"), F.asc("path")], 1) \
        .unionByName(top("smallest", [F.asc("length"), F.asc("path")], 4)) \
        .unionByName(top("widest", [F.desc("img_aspect_ratio"), F.asc("path")], 1))


def labelled_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows beside the compressed bytes of their files; ``path`` is null
    when the file is missing.

    Each manifest row names its store path (root, ``train/``, the path with
    ``/`` separators); store paths are unique, so one outer equi-join on the
    path fetches the bytes with no de-duplication step.
    """
    files = _files(spark, root)
    manifest = read_table(spark, root, "sketch_train").select("sample_id", "target", "image_path") \
        .dropDuplicates(["sample_id"]) \
        .select("sample_id", "target", F.concat(store_root_of(files), F.lit("train/"), slash_path("image_path"))
                .alias("_path"))
    stored = files.select(F.col("path").alias("_path"), "path", "content")
    return manifest.join(stored, "_path", "left").select("sample_id", "target", "path", "content")


def read_status(seen: str) -> Column:
    """Whether a file was found and read; ``seen`` is null for bytes that are no image."""
    return F.when(F.col("path").isNull(), "missing").when(F.col(seen).isNull(), "undecodable").otherwise("ok").alias("status")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows with the pixels of their files; ``status`` is 'ok',
    'missing' or 'undecodable'. Pixels are decoded after the join, so only
    compressed bytes are shuffled."""
    return ops.decode(ops.spread(labelled_files(spark, root))).select("*", read_status("data"))


def _readable(spark: SparkSession, root: str) -> DataFrame:
    """The decodable labelled images. Pixels exist only in the task that reads them."""
    return _decoded(spark, root).where(F.col("status") == "ok")


def file_status(spark: SparkSession, root: str) -> DataFrame:
    """``sample_id, target, status`` of every labelled row, by its file."""
    return ops.image_statistics(labelled_files(spark, root)).select("sample_id", "target", read_status("height"))


def decode_images(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Decode the labelled images into an image table.

    Writes one table partitioned by ``status``: the 'ok' partition is the
    image table, 'missing' and 'undecodable' form the quarantine. The write
    cuts lineage, so later jobs read pixels instead of decoding again.
    """
    path = path or output_dir(spark, "images")
    sinks.write_table(_decoded(spark, root), path, ["status"])
    return read_decoded(spark, path)


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "ok") \
        .select("sample_id", "target", "height", "width", "channels", "data")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") != "ok") \
        .select("sample_id", "target", "path", F.col("status").alias("reason"))


def shrink_images(spark: SparkSession, root: str, factor: float = 0.5) -> DataFrame:
    """The decodable labelled images scaled by one factor, for a smaller image store."""
    return ops.scale(_readable(spark, root), ["sample_id", "target"], factor)


def equalize_images(spark: SparkSession, root: str) -> DataFrame:
    """The decodable labelled images with their local contrast evened out."""
    return ops.equalize(_readable(spark, root), ["sample_id", "target"])


def preprocess_images(spark: SparkSession, root: str) -> DataFrame:
    """224x224 normalised model-input tensors of the decodable labelled images."""
    return ops.preprocess(_readable(spark, root), ["sample_id", "target"])


def pad_images(spark: SparkSession, root: str) -> DataFrame:
    """Square, white-padded, centred copies of the decodable labelled images."""
    return ops.pad(_readable(spark, root), ["sample_id"])


def augment_images(spark: SparkSession, root: str, copies: int = 2, seed: int = 42,
                   recipe: str = "torchvision") -> DataFrame:
    """Augmented copies of the training images (flips, rotation, jitter) by
    one of the fixed recipes."""
    return ops.augment(_readable(spark, root), "sample_id", copies, seed, recipe)


def _mix_inputs(spark: SparkSession, root: str):
    """The pairs, and the compressed files that their images are read from."""
    return split_jobs.mix_pairs(spark, root), labelled_files(spark, root).where(F.col("content").isNotNull())


def cutmix_images(spark: SparkSession, root: str, alpha: float = 0.9, seed: int = 42) -> DataFrame:
    """CutMix rows for the batch anchors, with lambda and the kept area."""
    pairs, images = _mix_inputs(spark, root)
    return ops.cutmix(pairs, images, "sample_id", alpha, seed)


def mixup_images(spark: SparkSession, root: str, alpha: float = 0.8, seed: int = 42) -> DataFrame:
    """MixUp rows for the batch anchors: blended tensors and labels."""
    pairs, images = _mix_inputs(spark, root)
    return ops.mixup(pairs, images, "sample_id", 500, alpha, seed)


def class_contact_sheets(spark: SparkSession, root: str, columns: int = 5, per_sheet: int = 100) -> DataFrame:
    """Thumbnail montages per class, split into bounded sheets."""
    thumbnails = ops.resize(_readable(spark, root), ["sample_id", "target"], (32, 32))
    ranked = with_group_rank(thumbnails, ["target"], ["sample_id"], "_slot")
    return ops.contact_sheets(ranked, "_slot", "target", columns, per_sheet)


def image_store_audit(spark: SparkSession, root: str, root_folder: str | None = None) -> DataFrame:
    """Files missing, files unlisted, files unreadable and paths listed twice.

    Manifest paths become store paths under ``root_folder`` (by default the
    folder above ``train/`` and ``test/`` in the store listing, found by a
    scalar subquery).
    """
    files = _files(spark, root).select("path", "content")
    base = store_root_of(files) if root_folder is None else F.lit(root_folder)
    train = read_table(spark, root, "sketch_train").select("sample_id", slash_path("image_path").alias("_p"))
    test = read_table(spark, root, "sketch_test").select(F.lit(None).cast("bigint").alias("sample_id"),
                                                         F.col("image_path").alias("_p"))
    listed = train.withColumn("_dir", F.lit("train/")).unionByName(test.withColumn("_dir", F.lit("test/"))) \
        .where(F.col("_p").isNotNull()) \
        .select("sample_id", F.concat(base, "_dir", "_p").alias("path"), "_dir")
    named = listed.groupBy("path", "_dir").agg(F.count(F.lit(1)).alias("n"),
                                               F.count_distinct("sample_id").alias("_ids"))
    in_store = files.where(F.col("path").rlike("/(train|test)/"))
    missing = named.join(in_store.select("path"), "path", "left_anti") \
        .select(F.lit("missing").alias("problem"), "path", "n")
    unlisted = in_store.select("path").join(named, "path", "left_anti") \
        .select(F.lit("unlisted").alias("problem"), "path", F.lit(0).cast("bigint").alias("n"))
    present = named.join(in_store, "path")
    checked = ops.image_statistics(present.select("path", "n", "content"))
    unreadable = checked.where(F.col("height").isNull()).select(F.lit("unreadable").alias("problem"), "path", "n")
    relisted = named.where((F.col("_dir") == "train/") & (F.col("_ids") > 1)) \
        .select(F.lit("relisted").alias("problem"), "path", "n")
    return missing.unionByName(unlisted).unionByName(unreadable).unionByName(relisted)


def test_files(spark: SparkSession, root: str) -> DataFrame:
    """Test manifest paths beside the compressed bytes of their files (under
    ``test/``), as in :func:`labelled_files`."""
    files = _files(spark, root)
    manifest = read_table(spark, root, "sketch_test").select("image_path").where(F.col("image_path").isNotNull()) \
        .distinct().withColumn("_path", F.concat(store_root_of(files), F.lit("test/"), F.col("image_path")))
    stored = files.select(F.col("path").alias("_path"), "path", "content")
    return manifest.join(stored, "_path", "left").drop("_path")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def embed_images(spark: SparkSession, root: str, model, path: str | None = None, buckets: int = 8,
                 batch_size: int = 64) -> DataFrame:
    """Embed every decodable labelled image with a caller-supplied frozen
    model and write the embedding table.

    The work is split into ``buckets`` by a hash of ``sample_id``; each
    bucket is written atomically and skipped when the job is run again on
    the same ``path``, so a stopped job resumes without gaps or duplicates.
    """
    out = path or output_dir(spark, "embeddings")
    images_path = f"{out}/_images"
    if not path_exists(spark, f"{images_path}/_SUCCESS"):
        # compressed files staged by bucket, so each bucket's job reads only its own folder
        staged = labelled_files(spark, root).where(F.col("content").isNotNull()).withColumn(
            "bucket", F.pmod(seeded_hash(0, "embed", "sample_id"), F.lit(buckets)).cast("int"))
        sinks.write_table(staged, images_path, ["bucket"])
    staged = spark.read.parquet(images_path)
    for bucket in range(buckets):
        target = f"{out}/table/bucket={bucket}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            continue
        part = ops.decode(staged.where(F.col("bucket") == bucket).select("sample_id", "target", "content")) \
            .where(F.col("data").isNotNull())
        embedded = ops.apply_model(part, ["sample_id", "target"], model, "embedding", T.ArrayType(T.FloatType()),
                                   batch_size)
        sinks.write_table(embedded, target)
    return spark.read.parquet(f"{out}/table").select("sample_id", "target", "embedding")


def score_models(spark: SparkSession, root: str, models: dict, path: str | None = None,
                 batch_size: int = 64) -> DataFrame:
    """Score every decodable test image with each caller-supplied model;
    undecodable and missing images are written to a quarantine. Each batch
    is decoded and preprocessed once for all models."""
    out = path or output_dir(spark, "scores")
    sinks.write_table(ops.decode(test_files(spark, root)).select("*", read_status("data")), f"{out}/_images", ["status"])
    decoded = spark.read.parquet(f"{out}/_images")
    images = decoded.where(F.col("status") == "ok")
    scored = run_models(images, ["image_path"], models, "scores", batch_size)
    sinks.write_table(scored, f"{out}/table")
    return spark.read.parquet(f"{out}/table").select("model_id", "image_path", "scores")


def train_test_shift(spark: SparkSession, root: str) -> DataFrame:
    """Size, shape and colour of training and test images side by side: rows and
    mean on each side, and the largest gap between the two distributions."""
    files = _files(spark, root)
    base = store_root_of(files)
    sides = files.select("path", "content", F.col("length").cast("double").alias("length"), F.when(
        F.startswith("path", F.concat(base, F.lit("train/"))), True).when(
        F.startswith("path", F.concat(base, F.lit("test/"))), False).alias("is_train")).where(F.col("is_train").isNotNull())
    seen = ops.image_statistics(sides).where(F.col("height").isNotNull()) \
        .withColumn("img_aspect_ratio", F.col("width") / F.col("height"))
    names = ["height", "width", "img_aspect_ratio", "mean_red", "mean_green", "mean_blue", "length"]
    values = seen.select("is_train", F.explode(F.create_map(*[x for name in names for x in (F.lit(name), F.col(name).cast("double"))]))
                         .alias("statistic", "value"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("statistic"))
    return every.join(profile.distribution_gaps(values, "statistic", "is_train"), "statistic", "left").select(
        "statistic", F.coalesce("n_a", F.lit(0)).alias("n_train"), F.coalesce("n_b", F.lit(0)).alias("n_test"),
        F.col("mean_a").alias("mean_train"), F.col("mean_b").alias("mean_test"), "max_gap")


def misclassified_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images of held-out misses (``run_id, image_path, target,
    pred`` beside the pixels); the filter runs before any decoding."""
    misses = evaluate.misclassified(read_table(spark, root, "oof_predictions")) \
        .select("run_id", slash_path("image_path").alias("image_path"), "target", "pred").distinct()
    files = _train_files(_files(spark, root)).select(F.col("_rel").alias("image_path"), "content") \
        .dropDuplicates(["image_path"])
    decoded = ops.decode(misses.join(files, "image_path"))
    return decoded.where(F.col("data").isNotNull())
