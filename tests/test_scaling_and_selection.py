import numpy as np
import pytest

from skora.operators import images
from skora.plans import images as image_jobs
from skora.plans import manifests


def test_halving_takes_means_of_four_pixels(spark):
    rng = np.random.default_rng(1)
    pictures = [rng.integers(0, 256, (h, w, 3), dtype=np.uint8) for h, w in ((29, 31), (1, 1), (8, 5), (2, 30))]
    table = spark.createDataFrame([(i, *x.shape[:2], bytearray(x.tobytes())) for i, x in enumerate(pictures)],
                                  "sample_id long, height int, width int, data binary")
    for r in images.scale(table, ["sample_id"], 0.5).collect():
        x = pictures[r.sample_id]
        assert (r.height, r.width) == tuple(max(1, round(side / 2)) for side in x.shape[:2])
        wide = np.pad(x, ((0, 2), (0, 2), (0, 0)), mode="edge").astype(float)
        for i in range(r.height):
            for j in range(r.width):
                mean = wide[2 * i:2 * i + 2, 2 * j:2 * j + 2].mean(axis=(0, 1))
                assert np.abs(np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, 3)[i, j] - mean).max() <= 0.5


@pytest.mark.parametrize("factor", [0.3, 1.0, 2.5])
def test_one_colour_stays_at_any_factor(spark, factor):
    table = spark.createDataFrame([(1, 10, 7, bytearray([9, 200, 77] * 70))], "sample_id long, height int, width int, data binary")
    r = images.scale(table, ["sample_id"], factor).first()
    assert (r.height, r.width) == (round(10 * factor), round(7 * factor))
    assert bytes(r.data) == bytes([9, 200, 77]) * (r.height * r.width)


def test_shrunk_store_has_every_decodable_image(spark, root001):
    assert image_jobs.shrink_images(spark, root001).count() == image_jobs.decode_images(spark, root001).count() > 0


def test_select_one_path_with_chosen_columns(spark, root001):
    row = manifests.select_samples(spark, root001, (137,)).first()
    found = manifests.select_samples(spark, root001, path=row.image_path.replace("/", "\\"), columns=("class_name", "sample_id"))
    assert found.columns == ["class_name", "sample_id"]
    assert row.sample_id in {r.sample_id for r in found.collect()}
