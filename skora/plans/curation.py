"""Near-duplicate curation jobs over the stored training embeddings.

Each job reads a folder of tables (``root``) and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skora.functions.keys import slash_path
from skora.functions.vectors import l2_norm, unit_vector
from skora.operators import dedup, evaluate, splits
from skora.operators.nearest import nearest_rows
from skora.plans.images import file_status
from skora.session import cut_lineage, output_dir
from skora.sources import sinks
from skora.tables import read_table

# DuckDB SQL stating the same pair list as an exhaustive self-join.
SIMILAR_PAIRS_SQL = r"""
WITH e AS (
  SELECT sample_id, any_value(target) AS target, any_value(embedding)::DOUBLE[] AS v
  FROM sketch_embeddings GROUP BY sample_id),
p AS (
  SELECT a.sample_id AS id_a, b.sample_id AS id_b, a.target AS target_a, b.target AS target_b,
         CASE WHEN list_dot_product(a.v, a.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN 0.0
              ELSE list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v))
         END AS similarity
  FROM e a JOIN e b ON a.sample_id < b.sample_id)
SELECT p.id_a, p.id_b, replace(ta.image_path, '\', '/') AS path_a, replace(tb.image_path, '\', '/') AS path_b,
       p.similarity, p.target_a, p.target_b
FROM p LEFT JOIN sketch_train ta ON ta.sample_id = p.id_a LEFT JOIN sketch_train tb ON tb.sample_id = p.id_b
WHERE p.similarity > 0.97
"""

LABEL_CONFLICTS_SQL = r"""
WITH e AS (
  SELECT sample_id, any_value(target) AS target, any_value(embedding)::DOUBLE[] AS v
  FROM sketch_embeddings GROUP BY sample_id),
p AS (
  SELECT a.sample_id AS id_a, b.sample_id AS id_b, a.target AS target_a, b.target AS target_b,
         CASE WHEN list_dot_product(a.v, a.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN 0.0
              ELSE list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v))
         END AS similarity
  FROM e a JOIN e b ON a.sample_id < b.sample_id AND a.target <> b.target)
SELECT id_a, id_b, similarity, target_a, target_b FROM p WHERE similarity > 0.97
"""

# Survivors of same-label duplicate removal at 0.97.
DROP_NEAR_DUPLICATES_SQL = r"""
WITH e AS (
  SELECT sample_id, any_value(target) AS target, any_value(embedding) AS embedding
  FROM sketch_embeddings GROUP BY sample_id),
d AS (
  SELECT DISTINCT b.sample_id
  FROM e a JOIN e b ON a.target = b.target AND a.sample_id < b.sample_id
  WHERE list_dot_product(a.embedding::DOUBLE[], a.embedding::DOUBLE[]) > 0
    AND list_dot_product(b.embedding::DOUBLE[], b.embedding::DOUBLE[]) > 0
    AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) > 0.97)
SELECT e.sample_id, e.target, e.embedding FROM e WHERE e.sample_id NOT IN (SELECT sample_id FROM d)
"""

NEAR_DUPLICATE_CURATION_SQL = r"""
WITH e AS (
  SELECT sample_id, any_value(target) AS target, any_value(embedding)::DOUBLE[] AS v
  FROM sketch_embeddings GROUP BY sample_id),
d AS (
  SELECT DISTINCT b.sample_id
  FROM e a JOIN e b ON a.target = b.target AND a.sample_id < b.sample_id
  WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0
    AND list_cosine_similarity(a.v, b.v) > 0.97)
SELECT e.sample_id, e.target FROM e WHERE e.sample_id NOT IN (SELECT sample_id FROM d)
"""

DUPLICATE_SUMMARY_SQL = r"""
WITH e AS (
  SELECT sample_id, any_value(target) AS target, any_value(embedding)::DOUBLE[] AS v
  FROM sketch_embeddings GROUP BY sample_id),
p AS (
  SELECT a.sample_id AS id_a, b.sample_id AS id_b, a.target AS target_a, b.target AS target_b
  FROM e a JOIN e b ON a.sample_id < b.sample_id
  WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0
    AND list_cosine_similarity(a.v, b.v) > 0.97),
t AS (SELECT target_a AS target FROM p UNION SELECT target_b FROM p)
SELECT t.target,
       count(*) AS pairs,
       count(*) FILTER (WHERE p.target_a = p.target_b) AS same_label,
       count(*) FILTER (WHERE p.target_a <> p.target_b) AS cross_label,
       count(DISTINCT p.id_b) FILTER (WHERE p.target_a = p.target_b) AS to_drop
FROM t JOIN p ON p.target_a = t.target OR p.target_b = t.target
GROUP BY t.target
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE target_a = target_b), count(*) FILTER (WHERE target_a <> target_b),
       count(DISTINCT id_b) FILTER (WHERE target_a = target_b)
FROM p
"""

NORMALIZE_EMBEDDINGS_SQL = r"""
SELECT sample_id, target,
       list_transform(embedding::DOUBLE[], lambda x: x / greatest(sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])), 1e-12)) AS embedding,
       sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
FROM sketch_embeddings
"""

# per target: rows before and after same-label removal at 0.97, and class shares
SURVIVOR_CLASS_SHIFT_SQL = r"""
WITH e AS (
  SELECT sample_id, any_value(target) AS target, any_value(embedding)::DOUBLE[] AS v
  FROM sketch_embeddings GROUP BY sample_id),
d AS (
  SELECT DISTINCT b.sample_id
  FROM e a JOIN e b ON a.target = b.target AND a.sample_id < b.sample_id
  WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0
    AND list_cosine_similarity(a.v, b.v) > 0.97),
c AS (SELECT e.target, count(*) AS before, count(*) FILTER (WHERE d.sample_id IS NULL) AS after
      FROM e LEFT JOIN d USING (sample_id) GROUP BY e.target)
SELECT target, before::BIGINT AS before, after::BIGINT AS after, (before - after)::BIGINT AS dropped,
       before / sum(before) OVER () AS share_before, after / sum(after) OVER () AS share_after
FROM c
"""

# the three labelled images most like each test image; a file listed twice counts once
NEAREST_TRAINING_IMAGES_SQL = r"""
WITH e AS (SELECT sample_id, any_value(target) AS target, any_value(embedding)::DOUBLE[] AS v FROM sketch_embeddings GROUP BY sample_id),
i AS (SELECT e.*, replace(m.image_path, '\', '/') AS train_path FROM e LEFT JOIN sketch_train m USING (sample_id)),
b AS (SELECT * FROM i
      QUALIFY train_path IS NULL OR row_number() OVER (PARTITION BY train_path ORDER BY sample_id) = 1),
t AS (SELECT image_path, any_value(embedding)::DOUBLE[] AS v FROM test_embeddings GROUP BY image_path),
s AS (SELECT t.image_path, b.sample_id, b.train_path, b.target,
             CASE WHEN list_dot_product(t.v, t.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN 0
                  ELSE list_cosine_similarity(t.v, b.v) END AS similarity FROM t, b)
SELECT image_path, (row_number() OVER (PARTITION BY image_path ORDER BY similarity DESC, sample_id))::INT AS rank,
       sample_id, train_path, target, similarity
FROM s QUALIFY rank <= 3
"""


def with_paths(pairs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach both sides' manifest paths (``/`` separators, null if absent)."""
    paths = manifest.select(F.col("sample_id"), slash_path("image_path").alias("path"))
    a = paths.select(F.col("sample_id").alias("id_a"), F.col("path").alias("path_a"))
    b = paths.select(F.col("sample_id").alias("id_b"), F.col("path").alias("path_b"))
    return (pairs.join(a, "id_a", "left").join(b, "id_b", "left")
            .select("id_a", "id_b", "path_a", "path_b", "similarity", "target_a", "target_b"))


def similar_pairs(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Every near-identical pair of training samples with both paths and targets."""
    emb = read_table(spark, root, "sketch_embeddings")
    manifest = read_table(spark, root, "sketch_train").select("sample_id", "image_path")
    return with_paths(dedup.similar_pairs(emb, threshold), manifest)


def label_conflicts(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Near-identical pairs whose labels differ, for review."""
    emb = read_table(spark, root, "sketch_embeddings")
    return dedup.label_conflicts(dedup.similar_pairs(emb, threshold))


def drop_near_duplicates(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Training embeddings left after removing later same-label copies."""
    emb = read_table(spark, root, "sketch_embeddings")
    return dedup.drop_near_duplicates(emb, threshold).select("sample_id", "target", "embedding")


def duplicate_summary(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Pair counts per target and overall. The summary reads the pair table
    twice (per target and overall), so the pairs are checkpointed first and
    the quadratic search runs once."""
    emb = read_table(spark, root, "sketch_embeddings")
    return dedup.duplicate_summary(cut_lineage(dedup.similar_pairs(emb, threshold)))


def normalize_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length embeddings beside the input norm; repeated rows kept."""
    emb = read_table(spark, root, "sketch_embeddings")
    return normalize_vectors(emb.select("sample_id", "target", "embedding"))


def normalize_vectors(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Replace ``col`` by its unit vector and add ``norm``; the norm is
    computed once per row in its own projection, not per element."""
    with_norm = df.withColumn("norm", l2_norm(col))
    return with_norm.withColumn(col, unit_vector(col, F.col("norm")))


def curate(emb: DataFrame, out: str, threshold: float = 0.97) -> dict[str, DataFrame]:
    """Near-duplicate curation as written tables under ``out``: the pair
    table, the cross-target pairs, the survivors and survivor counts per
    target. The pair table is written once and the rest is derived from
    the written copy, so the quadratic step runs once."""
    rows = dedup.distinct_embeddings(emb)
    sinks.write_table(dedup.similar_pairs(rows, threshold), f"{out}/pairs")
    pairs = emb.sparkSession.read.parquet(f"{out}/pairs")
    sinks.write_table(dedup.label_conflicts(pairs), f"{out}/cross_target_pairs")
    losers = pairs.where(F.col("target_a") == F.col("target_b")).select(F.col("id_b").alias("sample_id")).distinct()
    sinks.write_table(rows.join(losers, "sample_id", "left_anti").select("sample_id", "target"), f"{out}/survivors")
    survivors = emb.sparkSession.read.parquet(f"{out}/survivors")
    sinks.write_table(evaluate.class_counts(survivors, "target").withColumnRenamed("class", "target"),
                      f"{out}/survivor_counts")
    spark = emb.sparkSession
    return {name: spark.read.parquet(f"{out}/{name}")
            for name in ("pairs", "cross_target_pairs", "survivors", "survivor_counts")}


def near_duplicate_curation(spark: SparkSession, root: str, threshold: float = 0.97,
                            path: str | None = None) -> DataFrame:
    """Find near-identical samples, write the curation tables and return the
    survivors (``sample_id, target``)."""
    out = path or output_dir(spark, "curation")
    return curate(read_table(spark, root, "sketch_embeddings"), out, threshold)["survivors"]


def near_duplicates_approx(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Near-identical pairs by hyperplane LSH with exact verification."""
    emb = read_table(spark, root, "sketch_embeddings")
    return dedup.approx_similar_pairs(emb, threshold).select("id_a", "id_b", "similarity", "target_a", "target_b")


def survivors_with_paths(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Curation survivors beside their normalised manifest paths."""
    survivors = dedup.drop_near_duplicates(read_table(spark, root, "sketch_embeddings"), threshold) \
        .select("sample_id")
    manifest = read_table(spark, root, "sketch_train").select("sample_id", slash_path("image_path").alias("image_path"),
                                                              "target")
    return manifest.join(survivors, "sample_id", "left_semi")


def survivor_class_shift(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    """Per target, rows before and after same-label near-duplicate removal
    and the target's share of all rows on each side, to check that curation
    does not thin out small classes. Shares come from a window over the
    class table (one row per target)."""
    emb = read_table(spark, root, "sketch_embeddings")
    before = dedup.distinct_embeddings(emb).groupBy("target").agg(F.count(F.lit(1)).alias("before"))
    after = dedup.drop_near_duplicates(emb, threshold).groupBy("target").agg(F.count(F.lit(1)).alias("after"))
    counts = before.join(after, "target", "left").withColumn("after", F.coalesce("after", F.lit(0)))
    whole = Window.partitionBy()
    return counts.select(
        F.col("target").cast("int"), F.col("before").cast("bigint"), F.col("after").cast("bigint"),
        (F.col("before") - F.col("after")).cast("bigint").alias("dropped"),
        (F.col("before") / F.sum("before").over(whole)).alias("share_before"),
        (F.col("after") / F.sum("after").over(whole)).alias("share_after"))


def first_of_each_path(vectors: DataFrame, paths: DataFrame) -> DataFrame:
    """The vectors with their ``train_path``: of those that share a path the one
    with the smallest ``sample_id``, and every one without a path. Both tables hold
    one row per ``sample_id``. Only ids and paths are grouped, so no vector is moved
    by its path."""
    listed = vectors.select("sample_id").join(paths, "sample_id", "left")
    no_path = F.when(F.col("train_path").isNull(), F.col("sample_id"))
    first = listed.groupBy("train_path", no_path).agg(F.min("sample_id").alias("sample_id"))
    return vectors.join(first.select("sample_id", "train_path"), "sample_id")


def nearest_training_images(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For every test image the ``k`` labelled images most like it, to review
    predictions and to find test images that copy training images.

    An image listed under several ids counts once, by its smallest id with an
    embedding.
    """
    paths = read_table(spark, root, "sketch_train").groupBy("sample_id").agg(F.min(slash_path("image_path")).alias("train_path"))
    images = cut_lineage(first_of_each_path(dedup.distinct_embeddings(read_table(spark, root, "sketch_embeddings")), paths))
    queries = dedup.distinct_embeddings(read_table(spark, root, "test_embeddings"), "image_path")
    found = nearest_rows(queries, images, "image_path", "sample_id", k=k)
    return found.join(images.select("sample_id", "train_path", "target"), "sample_id") \
        .select("image_path", "rank", "sample_id", "train_path", "target", "similarity")


def prepare_training_set(spark: SparkSession, root: str, threshold: float = 0.97, fraction: float = 0.2, seed: int = 42,
                         path: str | None = None) -> DataFrame:
    """From the raw manifest and its image files to a clean, split training list.

    Every labelled row gets a ``status``: 'missing' or 'undecodable' by its file,
    'duplicate' for a later copy of a readable row with the same label, else
    'kept'. Kept rows get a ``split``, 'train' or 'valid'. Written as one table with
    a folder for each list: ``list=train``, ``list=valid`` and ``list=left_out``.
    """
    out = path or output_dir(spark, "training-set")
    files = cut_lineage(file_status(spark, root))
    readable = files.where(F.col("status") == "ok").select("sample_id")
    vectors = read_table(spark, root, "sketch_embeddings").join(readable, "sample_id", "left_semi")
    copies = dedup.same_label_pairs(vectors, threshold).select(F.col("id_b").alias("sample_id"), F.lit("duplicate").alias("_copy")).distinct()
    judged = cut_lineage(files.join(copies, "sample_id", "left").select(
        "sample_id", "target", F.when(F.col("status") != "ok", F.col("status")).otherwise(F.coalesce("_copy", F.lit("kept"))).alias("status")))
    sides = splits.stratified_holdout(judged.where(F.col("status") == "kept"), fraction, seed).select("sample_id", "split")
    rows = judged.join(sides, "sample_id", "left")
    sinks.write_table(rows.withColumn("list", F.coalesce("split", F.lit("left_out"))), out, ["list"])
    return spark.read.parquet(out).select("sample_id", "target", "status", "split")


def split_leakage(spark: SparkSession, root: str, threshold: float = 0.97, fraction: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Near-identical pairs whose two rows a plain stratified hold-out (made
    without removing copies first) puts on different sides: the copies that
    would leak between training and validation. The pair table is small;
    each side's split is found by an equi-join on its id."""
    emb = read_table(spark, root, "sketch_embeddings")
    pairs = dedup.similar_pairs(emb, threshold)
    split = splits.protect_rare_classes(emb, fraction, seed).select("sample_id", "split")
    a = split.select(F.col("sample_id").alias("id_a"), F.col("split").alias("split_a"))
    b = split.select(F.col("sample_id").alias("id_b"), F.col("split").alias("split_b"))
    return pairs.join(a, "id_a").join(b, "id_b").where(F.col("split_a") != F.col("split_b")) \
        .select("id_a", "id_b", "similarity", "target_a", "target_b", "split_a", "split_b")


def fold_leakage(spark: SparkSession, root: str, threshold: float = 0.97, k: int = 5, seed: int = 42) -> DataFrame:
    """Near-identical pairs whose two rows a plain stratified k-fold split
    (made without removing copies first) puts in different folds: the
    copies that would sit on both sides of some fold's validation."""
    emb = read_table(spark, root, "sketch_embeddings")
    pairs = dedup.similar_pairs(emb, threshold)
    folds = splits.stratified_kfold(emb, k, seed).select("sample_id", "fold")
    a = folds.select(F.col("sample_id").alias("id_a"), F.col("fold").alias("fold_a"))
    b = folds.select(F.col("sample_id").alias("id_b"), F.col("fold").alias("fold_b"))
    return pairs.join(a, "id_a").join(b, "id_b").where(F.col("fold_a") != F.col("fold_b")) \
        .select("id_a", "id_b", "similarity", "target_a", "target_b", "fold_a", "fold_b")
