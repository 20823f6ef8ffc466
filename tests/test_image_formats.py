import numpy as np
import pytest

from skora.functions.png import encode_png
from skora.sources.image_store import load_images


def write_with_jvm(spark, pixels: np.ndarray, kind: str, path) -> None:
    """Encode an RGB array with Java's own image writer."""
    jvm = spark.sparkContext._jvm
    height, width, _ = pixels.shape
    image = jvm.java.awt.image.BufferedImage(width, height, 1)
    for y in range(height):
        for x in range(width):
            r, g, b = map(int, pixels[y, x])
            image.setRGB(x, y, r << 16 | g << 8 | b)
    assert jvm.javax.imageio.ImageIO.write(image, kind, jvm.java.io.File(str(path)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    (root / "cat").mkdir()
    y, x = np.mgrid[:20, :30]
    pixels = np.stack([y * 12, x * 8, (x + y) * 5], axis=2).astype(np.uint8)
    for kind, name in (("bmp", "a.BMP"), ("jpg", "cat/b.jpeg"), ("tiff", "c.tif")):
        write_with_jvm(spark, pixels, kind, root / name)
    (root / "d.png").write_bytes(encode_png(pixels))
    (root / "broken.jpg").write_bytes((root / "cat" / "b.jpeg").read_bytes()[:40])
    (root / "cut.png").write_bytes((root / "d.png").read_bytes()[:60])
    (root / "e.webp").write_bytes(b"RIFF")
    (root / "Thumbs.db").write_bytes(b"x")
    return root, pixels


def test_folder_of_many_formats(spark, folder):
    root, pixels = folder
    rows = {r.path.rsplit("/", 1)[1]: r for r in load_images(spark, str(root)).collect()}
    assert {name: r.status for name, r in rows.items()} == {
        "a.BMP": "ok", "b.jpeg": "ok", "c.tif": "ok", "d.png": "ok", "broken.jpg": "undecodable", "cut.png": "undecodable",
        "e.webp": "unsupported", "Thumbs.db": "unsupported"}
    for name in ("a.BMP", "b.jpeg", "c.tif", "d.png"):
        r = rows[name]
        assert (r.height, r.width, r.channels) == (20, 30, 3)
        error = np.abs(np.frombuffer(r.data, np.uint8).reshape(20, 30, 3).astype(int) - pixels)
        assert error.mean() < 12 if name == "b.jpeg" else error.max() == 0
    assert rows["broken.jpg"].data is None and rows["e.webp"].height is None
