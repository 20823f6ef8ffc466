"""From image files to predictions, on images made up for the tests: ten
classes, each with a flat colour of its own."""

import datetime

import numpy as np
import pytest

from skora.functions.png import encode_png
from skora.plans import curation, image_models
from skora.tables import SCHEMAS

COLOURS = [(20, 20, 20), (240, 240, 240), (220, 30, 30), (30, 200, 40), (40, 50, 220), (230, 220, 40), (30, 210, 210), (200, 40, 200),
           (130, 130, 130), (250, 150, 60)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    root, day = str(tmp_path_factory.mktemp("flat")), datetime.datetime(2024, 3, 1)

    def image(k):
        size = (*rng.integers(20, 50, 2), 3)
        return encode_png(np.clip(np.array(COLOURS[k]) + rng.integers(-12, 13, 3) + np.zeros(size), 0, 255).astype(np.uint8))

    train = [(i, f"c{i % 10}", f"c{i % 10}/{i}.png", 10 * (i % 10), 0, 0) for i in range(120)]
    files = [(f"file:/store/train/{r[2]}", day, 1, image(r[0] % 10)) for r in train[:118]]
    files[5] = (*files[5][:3], files[5][3][:50])
    files += [(f"file:/store/test/{i}.png", day, 1, image(i % 10)) for i in range(50)]
    files += [("file:/store/test/cut.png", day, 1, files[0][3][:50]), ("file:/store/test/Thumbs.db", day, 1, b"x")]
    test = [(f"{i}.png",) for i in range(50)] + [("cut.png",), ("gone.png",)]
    vectors = [(i, 10 * (i % 10), np.eye(64)[i % 60].tolist()) for i in range(115)]
    for name, rows in (("sketch_train", train), ("sketch_test", test), ("sketch_files", files), ("sketch_embeddings", vectors)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def right(rows):
    return sum(r.target == 10 * (int(r.image_path[:-4]) % 10) for r in rows if r.image_path[0].isdigit())


def test_submission_names_the_colours(spark, store, tmp_path):
    rows = image_models.images_to_submission(spark, store, str(tmp_path / "out")).collect()
    assert len(rows) == 52 and right(rows) >= 45
    assert {r.image_path: (r.ID, r.target) for r in rows if not r.image_path[0].isdigit()} == {"cut.png": (None, None), "gone.png": (None, None)}
    reasons = spark.read.parquet(str(tmp_path / "out" / "test_quarantine")).collect()
    assert {tuple(r) for r in reasons} == {("cut.png", "undecodable"), ("gone.png", "missing")}
    left = spark.read.parquet(str(tmp_path / "out" / "labelled")).where("status <> 'ok'").collect()
    assert {r.sample_id: r.status for r in left} == {5: "undecodable", 118: "missing", 119: "missing"}


def test_stream_goes_on_with_the_saved_model(spark, store, tmp_path):
    out = str(tmp_path / "out")
    first = image_models.stream_classify_images(spark, store, out).collect()
    model_time = (tmp_path / "out" / "model" / "metadata").stat().st_mtime_ns
    assert len(first) == 50 and right(first) >= 45 and all(0 < r.confidence <= 1 for r in first)
    again = image_models.stream_classify_images(spark, store, out).collect()
    assert sorted(again) == sorted(first)
    assert (tmp_path / "out" / "model" / "metadata").stat().st_mtime_ns == model_time


def test_training_list_gives_every_row_a_reason(spark, store, tmp_path):
    rows = {r.sample_id: r for r in curation.prepare_training_set(spark, store, path=str(tmp_path / "list")).collect()}
    assert len(rows) == 120 and {i for i, r in rows.items() if r.status in ("missing", "undecodable")} == {5, 118, 119}
    # rows 60 to 114 repeat the vectors of rows 0 to 54; the file of row 5 can't be read, so its copy stays
    assert {i for i, r in rows.items() if r.status == "duplicate"} == set(range(60, 115)) - {65}
    kept = [r for r in rows.values() if r.status == "kept"]
    assert all((r.split is None) == (r.status != "kept") for r in rows.values())
    assert sum(r.split == "valid" for r in kept) == -(-len(kept) // 5)
    assert spark.read.parquet(str(tmp_path / "list")).where("list = 'left_out'").count() == 120 - len(kept)
