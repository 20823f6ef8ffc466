"""Jobs over the saved checkpoints' logits on the test images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.functions.keys import first_digits_id
from skora.operators import ensemble
from skora.session import output_dir
from skora.sources import sinks
from skora.tables import read_table

PREDICT_LABELS_SQL = """
WITH r AS (SELECT DISTINCT ON (checkpoint, image_path) checkpoint, image_path, logits::DOUBLE[] AS z FROM model_logits),
e AS (SELECT checkpoint, image_path, z, list_transform(z, lambda x: exp(x - list_max(z))) AS ez FROM r),
p AS (SELECT checkpoint, image_path, z, list_transform(ez, lambda x: x / list_sum(ez)) AS probs FROM e)
SELECT checkpoint, image_path, probs, (list_position(z, list_max(z)) - 1)::INT AS pred,
       probs[list_position(z, list_max(z))] AS max_prob
FROM p
"""

CHECKPOINT_AGREEMENT_SQL = """
WITH r AS (SELECT DISTINCT ON (checkpoint, image_path) checkpoint, image_path, logits FROM model_logits),
p AS (SELECT checkpoint, image_path, list_position(logits, list_max(logits)) AS pred FROM r)
SELECT a.checkpoint AS checkpoint_a, b.checkpoint AS checkpoint_b, count(*)::BIGINT AS common,
       count(*) FILTER (WHERE a.pred = b.pred)::BIGINT AS agree,
       (count(*) FILTER (WHERE a.pred = b.pred))::DOUBLE / count(*) AS rate
FROM p a JOIN p b ON a.image_path = b.image_path AND a.checkpoint < b.checkpoint
GROUP BY a.checkpoint, b.checkpoint
"""

# Vote without re-applying softmax: mean probability per class, then argmax.
SOFT_VOTE_SQL = """
WITH r AS (SELECT DISTINCT ON (checkpoint, image_path) checkpoint, image_path, logits::DOUBLE[] AS z FROM model_logits),
e AS (SELECT checkpoint, image_path, list_transform(z, lambda x: exp(x - list_max(z))) AS ez FROM r),
p AS (SELECT checkpoint, image_path, list_transform(ez, lambda x: x / list_sum(ez)) AS probs FROM e),
u AS (SELECT image_path, checkpoint, unnest(probs) AS v, generate_subscripts(probs, 1) AS i FROM p),
m AS (SELECT image_path, i, avg(v) AS v, count(*) AS k FROM u GROUP BY image_path, i),
l AS (SELECT image_path, list(v ORDER BY i) AS probs, max(k)::INT AS n_models FROM m GROUP BY image_path)
SELECT image_path, n_models, probs, (list_position(probs, list_max(probs)) - 1)::INT AS pred FROM l
"""


def _logits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_logits")


def predict_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities and predicted class per checkpoint and test image."""
    return ensemble.predict_labels(_logits(spark, root))


def soft_vote(spark: SparkSession, root: str, resoftmax: bool = False) -> DataFrame:
    """Mean of the checkpoints' softmax vectors per test image and its winner."""
    return ensemble.soft_vote(_logits(spark, root), resoftmax)


def checkpoint_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Share of common test images on which two checkpoints agree."""
    preds = ensemble.predict_labels(_logits(spark, root)).select("checkpoint", "image_path", "pred")
    return ensemble.checkpoint_agreement(preds)


def ensemble_submission(logits: DataFrame, test_manifest: DataFrame) -> DataFrame:
    """``ID, image_path, target`` for every distinct test path: the soft-vote
    winner (null when no checkpoint scored it) and the path's digits as ID."""
    vote = ensemble.soft_vote(logits).select("image_path", F.col("pred").alias("target"))
    paths = test_manifest.select("image_path").where(F.col("image_path").isNotNull()).distinct()
    return paths.join(vote, "image_path", "left") \
        .select(first_digits_id("image_path").alias("ID"), "image_path", "target")


def ensemble_checkpoints(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Soft-vote the checkpoints for every test image and write the
    submission CSV in ID order; returns the submission rows."""
    sub = ensemble_submission(_logits(spark, root), read_table(spark, root, "sketch_test"))
    path = path or output_dir(spark, "submission")
    sinks.write_submission(sub, path)
    return sinks.read_submission(spark, path)


ENSEMBLE_CHECKPOINTS_SQL = """
WITH r AS (SELECT DISTINCT ON (checkpoint, image_path) checkpoint, image_path, logits::DOUBLE[] AS z FROM model_logits),
e AS (SELECT checkpoint, image_path, list_transform(z, lambda x: exp(x - list_max(z))) AS ez FROM r),
p AS (SELECT checkpoint, image_path, list_transform(ez, lambda x: x / list_sum(ez)) AS probs FROM e),
u AS (SELECT image_path, unnest(probs) AS v, generate_subscripts(probs, 1) AS i FROM p),
m AS (SELECT image_path, i, avg(v) AS v FROM u GROUP BY image_path, i),
l AS (SELECT image_path, list(v ORDER BY i) AS probs FROM m GROUP BY image_path),
t AS (SELECT DISTINCT image_path FROM sketch_test WHERE image_path IS NOT NULL)
SELECT TRY_CAST(NULLIF(regexp_extract(t.image_path, '([0-9]+)', 1), '') AS BIGINT) AS ID, t.image_path,
       (list_position(l.probs, list_max(l.probs)) - 1)::INT AS target
FROM t LEFT JOIN l USING (image_path)
"""
