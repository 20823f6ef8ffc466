"""Head-fitting jobs on the stored embeddings, held to the accuracy of a
nearest-class-mean rule computed here by brute force."""

import math
import os

import numpy as np
import pytest
from skora.plans import models as model_jobs
from skora.tables import read_table


def embeddings(spark, root):
    rows = read_table(spark, root, "sketch_embeddings").dropDuplicates(["sample_id"]).collect()
    ids = np.array([r.sample_id for r in rows])
    labels = np.array([r.target for r in rows])
    mat = np.array([r.embedding for r in rows], dtype=np.float64)
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    return ids, labels, mat / np.maximum(norms, 1e-12)


def ncm_accuracy(train_x, train_y, test_x, test_y):
    classes = np.unique(train_y)
    centroids = np.stack([train_x[train_y == c].mean(axis=0) for c in classes])
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    pred = classes[np.argmax(test_x @ centroids.T, axis=1)]
    return float((pred == test_y).mean())


def test_linear_head_beats_nearest_class_mean(spark, root01):
    ids, labels, unit = embeddings(spark, root01)
    out = model_jobs.fit_linear_head(spark, root01).collect()
    assert len(out) == len(ids)
    acc = np.mean([r.pred == r.target for r in out])
    assert acc >= ncm_accuracy(unit, labels, unit, labels) - 0.05
    log_loss = -np.mean([math.log(max(r.probs[r.target], 1e-300)) for r in out])
    assert log_loss < math.log(500)
    assert all(len(r.probs) == 500 and abs(sum(r.probs) - 1) < 1e-6 for r in out)


def test_holdout_job_learns_and_writes_its_outputs(spark, root01, tmp_path):
    out = str(tmp_path / "holdout")
    submission = model_jobs.holdout_train_predict(spark, root01, path=out).collect()
    test_paths = read_table(spark, root01, "test_embeddings").select("image_path").distinct().count()
    assert len(submission) == test_paths
    held = spark.read.parquet(f"{out}/valid_predictions").collect()
    ids, labels, unit = embeddings(spark, root01)
    held_ids = {r.sample_id for r in held}
    mask = np.array([i in held_ids for i in ids])
    acc = np.mean([r.pred == r.target for r in held])
    assert acc >= 0.5 * ncm_accuracy(unit[~mask], labels[~mask], unit[mask], labels[mask])
    assert acc > np.bincount(labels).max() / len(labels)


@pytest.mark.parametrize("k", [2])
def test_kfold_job_covers_every_training_row(spark, root01, tmp_path, k):
    out = str(tmp_path / "kfold")
    submission = model_jobs.kfold_train_predict(spark, root01, k=k, path=out).collect()
    assert len({r.image_path for r in submission}) == len(submission)
    oof = spark.read.parquet(f"{out}/oof").collect()
    ids, labels, _ = embeddings(spark, root01)
    assert sorted(r.sample_id for r in oof) == sorted(ids.tolist())
    acc = np.mean([r.pred == r.target for r in oof])
    assert acc > np.bincount(labels).max() / len(labels)


def test_sweep_ranks_every_setting(spark, root001):
    out = model_jobs.hyperparameter_sweep(spark, root001).collect()
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
    best = min(out, key=lambda r: r["rank"])
    assert best.log_loss == min(r.log_loss for r in out)


def test_hierarchical_heads_beat_each_levels_majority(spark, root01):
    out = model_jobs.fit_hierarchical_heads(spark, root01).collect()
    labels = {r.sample_id: r for r in read_table(spark, root01, "sketch_train").collect()}
    assert len({r.sample_id for r in out}) == len(out)
    for pred_col, label_col in (("pred_large", "large_label"), ("pred_small", "small_label"), ("pred", "target")):
        pairs = [(getattr(r, pred_col), getattr(labels[r.sample_id], label_col)) for r in out
                 if r.sample_id in labels and getattr(labels[r.sample_id], label_col) is not None]
        truth = np.array([t for _, t in pairs])
        acc = np.mean([p == t for p, t in pairs])
        assert acc > np.bincount(truth).max() / len(truth)
    with_levels = [r for r in out if r.sample_id in labels and labels[r.sample_id].large_label is not None]
    assert all(r.loss is not None and r.loss > 0 for r in with_levels)


def test_calibration_table_matches_a_direct_count(spark, root01, tmp_path):
    out = str(tmp_path / "calibration")
    table = {r.bin: r for r in model_jobs.calibration_table(spark, root01, path=out).collect()}
    held = spark.read.parquet(f"{out}/valid_predictions").collect()
    conf = np.array([r.max_prob for r in held])
    hit = np.array([r.pred == r.target for r in held], dtype=float)
    bins = np.minimum(np.floor(conf * 10).astype(int), 9)
    assert sorted(table) == list(range(10)) and sum(r.rows for r in table.values()) == len(held)
    ece = 0.0
    for b in range(10):
        mask = bins == b
        assert table[b].rows == mask.sum()
        if mask.any():
            assert table[b].accuracy == pytest.approx(hit[mask].mean())
            assert table[b].mean_confidence == pytest.approx(conf[mask].mean())
            ece += mask.sum() * abs(hit[mask].mean() - conf[mask].mean())
    assert table[0].ece == pytest.approx(ece / len(held))


def test_embedding_job_resumes_without_gaps_or_repeats(spark, root001, tmp_path):
    import shutil

    from skora.plans import images

    def channel_means(batch):
        """A made-up frozen model: the mean of each channel of the tensor."""
        return batch.reshape(len(batch), 3, -1).mean(axis=2).astype(np.float32)

    out = str(tmp_path / "embed")
    first = {r.sample_id: r.embedding for r in images.embed_images(spark, root001, channel_means, path=out,
                                                                     buckets=4).collect()}
    # a stop before the last bucket finished: its folder is gone
    shutil.rmtree(tmp_path / "embed" / "table" / "bucket=3")
    resumed = images.embed_images(spark, root001, channel_means, path=out, buckets=4).collect()
    assert len({r.sample_id for r in resumed}) == len(resumed) == len(first)
    assert all(r.embedding == pytest.approx(first[r.sample_id]) for r in resumed)
