"""Image-table jobs: decode, describe, pad, preprocess, augment, mix, sheet.

Row selection, joins and random parameters stay in Spark expressions; only
the pixel arithmetic runs in Python, in ``mapInArrow`` / ``applyInArrow``
tasks over Arrow batches. Kernels emit their output in chunks of a few rows
so that large tensors never pile up in one batch.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skora.functions import pixels
from skora.functions.keys import seeded_hash, uniform
from skora.functions.png import decode_png, encode_png
from skora.operators.blocks import wanted_cells

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")
CHUNK_ROWS = 32
TENSOR_SHAPE = (3, 224, 224)


def _chunks(batch: pa.RecordBatch, rows: int = CHUNK_ROWS):
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _float_lists(vectors: list[np.ndarray | None]) -> pa.Array:
    """A list<float> Arrow array from NumPy vectors (None gives null)."""
    lengths = [0 if v is None else v.size for v in vectors]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    flat = np.concatenate([v.ravel() for v in vectors if v is not None]) if any(
        v is not None for v in vectors) else np.zeros(0, np.float32)
    mask = pa.array([v is None for v in vectors])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.float32)), mask=mask)


def _double_lists(vectors: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([v.size for v in vectors])]).astype(np.int32)
    flat = np.concatenate([v.ravel() for v in vectors]) if vectors else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.float64)))


def _with_columns(batch: pa.RecordBatch, keep: list[str], extra: dict[str, pa.Array]) -> pa.RecordBatch:
    arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep] + list(extra.values())
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *extra.keys()])


def _field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def spread(files: DataFrame) -> DataFrame:
    """Compressed files dealt evenly over a few tasks per core. An image grows up
    to a thousandfold when it is read, so the number of tasks that read images
    must not follow from the few bytes of their files."""
    return files.repartition(wanted_cells(files.sparkSession))


# -- decoding -----------------------------------------------------------------

IMAGE_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
]


def decode(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Decode ``content_col`` into ``height, width, channels, data`` (RGB
    bytes, row-major); all four are null when the bytes are not a complete
    image. Other columns pass through; the content column is dropped."""
    keep = [c for c in df.columns if c != content_col]
    schema = T.StructType([_field(df, c) for c in keep] + IMAGE_FIELDS)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch, 256):
                h, w, c, d = [], [], [], []
                for blob in part.column(part.schema.get_field_index(content_col)).to_pylist():
                    img = decode_png(blob)
                    if img is None:
                        h.append(None), w.append(None), c.append(None), d.append(None)
                    else:
                        h.append(img.shape[0]), w.append(img.shape[1]), c.append(3), d.append(img.tobytes())
                yield _with_columns(part, keep, {
                    "height": pa.array(h, pa.int32()), "width": pa.array(w, pa.int32()),
                    "channels": pa.array(c, pa.int32()), "data": pa.array(d, pa.binary())})

    return df.mapInArrow(kernel, schema)


def image_statistics(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Per file: ``height, width`` and the mean of each RGB channel on 0-255
    (grey repeated, alpha dropped); null for undecodable bytes."""
    keep = [c for c in df.columns if c != content_col]
    stat_fields = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                   T.StructField("mean_red", T.DoubleType()), T.StructField("mean_green", T.DoubleType()),
                   T.StructField("mean_blue", T.DoubleType())]
    schema = T.StructType([_field(df, c) for c in keep] + stat_fields)

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch, 256):
                cols = {f.name: [] for f in stat_fields}
                for blob in part.column(part.schema.get_field_index(content_col)).to_pylist():
                    img = decode_png(blob)
                    if img is None:
                        for v in cols.values():
                            v.append(None)
                        continue
                    means = img.reshape(-1, 3).mean(axis=0, dtype=np.float64)
                    cols["height"].append(img.shape[0])
                    cols["width"].append(img.shape[1])
                    cols["mean_red"].append(float(means[0]))
                    cols["mean_green"].append(float(means[1]))
                    cols["mean_blue"].append(float(means[2]))
                yield _with_columns(part, keep, {
                    "height": pa.array(cols["height"], pa.int32()), "width": pa.array(cols["width"], pa.int32()),
                    "mean_red": pa.array(cols["mean_red"], pa.float64()),
                    "mean_green": pa.array(cols["mean_green"], pa.float64()),
                    "mean_blue": pa.array(cols["mean_blue"], pa.float64())})

    return df.mapInArrow(kernel, schema)


def is_image_name(path_col: str = "path"):
    """The file name ends, ignoring case, in an image extension."""
    pattern = r"(?i)\.(" + "|".join(IMAGE_EXTENSIONS) + r")$"
    return F.col(path_col).rlike(pattern)


def _coverage(size: int, factor: float) -> np.ndarray:
    """How much of each old row lies in each new row; past the edge the last
    old row repeats."""
    edges = np.arange(max(1, round(size * factor)) + 1) / factor
    inside = np.clip(np.minimum(edges[1:, None], np.arange(1, size + 1)) - np.maximum(edges[:-1, None], np.arange(size)), 0, None)
    inside[:, -1] += np.clip(edges[1:] - np.maximum(edges[:-1], size), 0, None)
    return inside * factor


@functools.lru_cache(maxsize=1024)
def _field_shares(size: int, cells: int) -> np.ndarray:
    """What each row adds to the means of ``cells`` equal fields; most images share a few sizes."""
    return _coverage(size, cells / size)


def scale(images: DataFrame, keep: list[str], factor: float) -> DataFrame:
    """Decoded images scaled by one factor, each new pixel the mean of the area
    that it covers. Sides are rounded, halves to the even number, and at least 1."""
    schema = T.StructType([_field(images, c) for c in keep] + IMAGE_FIELDS)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch, 256):
                found = []
                for i in range(part.num_rows):
                    image = _image_of(part, i)
                    rows, columns = (_coverage(side, factor) for side in image.shape[:2])
                    found.append(np.rint(np.einsum("yi,xj,ijc->yxc", rows, columns, image, optimize=True)).astype(np.uint8))
                yield _with_columns(part, keep, {
                    "height": pa.array([x.shape[0] for x in found], pa.int32()),
                    "width": pa.array([x.shape[1] for x in found], pa.int32()), "channels": pa.array([3] * len(found), pa.int32()),
                    "data": pa.array([x.tobytes() for x in found], pa.binary())})

    return images.select(*keep, "height", "width", "data").mapInArrow(kernel, schema)


def _reshaped(images: DataFrame, keep: list[str], change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Decoded images after ``change``, with their new sizes."""
    schema = T.StructType([_field(images, c) for c in keep] + IMAGE_FIELDS)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch, 128):
                found = [change(_image_of(part, i)) for i in range(part.num_rows)]
                yield _with_columns(part, keep, {
                    "height": pa.array([x.shape[0] for x in found], pa.int32()),
                    "width": pa.array([x.shape[1] for x in found], pa.int32()), "channels": pa.array([3] * len(found), pa.int32()),
                    "data": pa.array([x.tobytes() for x in found], pa.binary())})

    return images.select(*keep, "height", "width", "data").mapInArrow(kernel, schema)


def resize(images: DataFrame, keep: list[str], size: tuple[int, int]) -> DataFrame:
    """Decoded images resized to (height, width) whatever their proportions."""
    return _reshaped(images, keep, lambda img: np.clip(np.rint(pixels.resize_bilinear(img, *size)), 0, 255).astype(np.uint8))


def equalize(images: DataFrame, keep: list[str]) -> DataFrame:
    """Decoded images with their local contrast evened out (CLAHE on the lightness)."""
    return _reshaped(images, keep, pixels.equalize_lightness)


def colour_grid(df: DataFrame, content_col: str = "content", cells: int = 8) -> DataFrame:
    """Add ``grid``: the mean red, green and blue (0 to 1) of ``cells`` by
    ``cells`` equal fields of the image, row by row. It is null for bytes that are
    no image. The content column is dropped."""
    keep = [c for c in df.columns if c != content_col]
    schema = T.StructType([_field(df, c) for c in keep] + [T.StructField("grid", T.ArrayType(T.FloatType()))])

    def means(blob: bytes | None) -> np.ndarray | None:
        image = decode_png(blob)
        if image is None:
            return None
        height, width, channels = image.shape
        rows, columns = (_field_shares(side, cells) for side in (height, width))
        return columns @ (rows @ image.reshape(height, -1).astype(np.float64)).reshape(cells, width, channels) / 255

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch, 256):
                yield _with_columns(part, keep, {"grid": _float_lists([means(blob) for blob in part[content_col].to_pylist()])})

    return df.mapInArrow(kernel, schema)


# -- model inputs -------------------------------------------------------------

def _image_of(part: pa.RecordBatch, i: int) -> np.ndarray:
    h = part.column(part.schema.get_field_index("height"))[i].as_py()
    w = part.column(part.schema.get_field_index("width"))[i].as_py()
    data = part.column(part.schema.get_field_index("data"))[i].as_py()
    return pixels.from_bytes(data, h, w)


def preprocess(images: DataFrame, keep: list[str], size: tuple[int, int] = (224, 224), equalize: bool = False) -> DataFrame:
    """Model-input tensors of decoded images: bilinear resize to ``size``,
    normalise with the ImageNet statistics, CHW float32 ``tensor`` and
    ``shape``. ``equalize`` evens out the local contrast (CLAHE) first."""
    schema = T.StructType([_field(images, c) for c in keep] + [
        T.StructField("tensor", T.ArrayType(T.FloatType())),
        T.StructField("shape", T.ArrayType(T.IntegerType()))])
    shape = [3, size[0], size[1]]
    first = pixels.clahe if equalize else lambda img: img

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch):
                tensors = [pixels.to_tensor(first(_image_of(part, i)), size) for i in range(part.num_rows)]
                yield _with_columns(part, keep, {
                    "tensor": _float_lists(tensors),
                    "shape": pa.array([shape] * part.num_rows, pa.list_(pa.int32()))})

    return images.select(*keep, "height", "width", "data").mapInArrow(kernel, schema)


def pad(images: DataFrame, keep: list[str], fill: int = 255) -> DataFrame:
    """Centre each image on a square canvas of value ``fill``."""
    schema = T.StructType([_field(images, c) for c in keep] + IMAGE_FIELDS)

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch, 256):
                out = [pixels.pad_square(_image_of(part, i), fill) for i in range(part.num_rows)]
                yield _with_columns(part, keep, {
                    "height": pa.array([o.shape[0] for o in out], pa.int32()),
                    "width": pa.array([o.shape[1] for o in out], pa.int32()),
                    "channels": pa.array([3] * len(out), pa.int32()),
                    "data": pa.array([o.tobytes() for o in out], pa.binary())})

    return images.select(*keep, "height", "width", "data").mapInArrow(kernel, schema)


def apply_model(images: DataFrame, keep: list[str], model: Callable[[np.ndarray], np.ndarray],
                out_col: str, out_type: T.DataType, batch_size: int = 64,
                size: tuple[int, int] = (224, 224)) -> DataFrame:
    """Run ``model`` on batches of preprocessed tensors.

    ``model`` maps an ``N x 3 x H x W`` float32 array to ``N x D`` outputs and
    must be deterministic per row, so batching and order change no value.
    Decoding, preprocessing and inference run in one Arrow stage: only the
    compressed input and the model output cross the JVM boundary.
    """
    schema = T.StructType([_field(images, c) for c in keep] + [T.StructField(out_col, out_type)])
    as_double = isinstance(out_type, T.ArrayType) and isinstance(out_type.elementType, T.DoubleType)

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch, batch_size):
                if part.num_rows == 0:
                    continue
                x = np.stack([pixels.to_tensor(_image_of(part, i), size) for i in range(part.num_rows)])
                y = np.asarray(model(x))
                vectors = [y[i] for i in range(part.num_rows)]
                col = _double_lists(vectors) if as_double else _float_lists(vectors)
                yield _with_columns(part, keep, {out_col: col})

    return images.select(*keep, "height", "width", "data").mapInArrow(kernel, schema)


# -- augmentation -------------------------------------------------------------

# The augmentation recipes, as parameter columns drawn from a uniform u in
# [0, 1) per (id, copy): which steps run and with what strength.
RECIPES = ("torchvision", "albumentations", "aug_test")


def _recipe_params(recipe: str, seed: int, id_col: str) -> list:
    def u(name):
        return uniform(seed, name, id_col, "copy")

    def between(name, low, high):
        return u(name) * (high - low) + low

    if recipe == "torchvision":
        # vertical and horizontal flips (p 0.3 each), an always-on rotation
        # within +-15 degrees with black fill, brightness and contrast in [0.8, 1.2]
        return [(u("vflip") < 0.3).alias("vflip"), (u("hflip") < 0.3).alias("hflip"),
                between("rotate", -15.0, 15.0).alias("rotation"), F.lit(False).alias("reflect"),
                between("brightness", 0.8, 1.2).alias("brightness"), between("contrast", 0.8, 1.2).alias("contrast")]
    if recipe == "albumentations":
        # horizontal flip (p 0.5), rotation within +-15 degrees (p 0.5) with a
        # reflected border, brightness and contrast shifts within +-0.2 (p 0.2)
        rotate, jitter = u("rotate_on") < 0.5, u("jitter_on") < 0.2
        return [F.lit(False).alias("vflip"), (u("hflip") < 0.5).alias("hflip"),
                F.when(rotate, between("rotate", -15.0, 15.0)).otherwise(0.0).alias("rotation"),
                F.lit(True).alias("reflect"),
                F.when(jitter, between("brightness", -0.2, 0.2)).otherwise(0.0).alias("brightness"),
                F.when(jitter, between("contrast", -0.2, 0.2)).otherwise(0.0).alias("contrast")]
    if recipe == "aug_test":
        # square padding, CLAHE (clip 2, 8x8 tiles), elastic warp (alpha 50,
        # sigma 10, p 0.5), grid distortion (5 cells, +-0.3, p 0.5), affine
        # (p 0.5: scale 0.8-1.2, shift +-10%, rotation +-30, shear +-10),
        # horizontal flip (p 0.5), rotation within +-15 (p 0.5), CLAHE again;
        # every warp mirrors across the edges
        return [(u("elastic_on") < 0.5).alias("elastic"),
                seeded_hash(seed, "elastic_field", id_col, "copy").alias("elastic_seed"),
                (u("grid_on") < 0.5).alias("grid"),
                F.array(*[between(f"grid_{i}", 0.7, 1.3) for i in range(10)]).alias("grid_steps"),
                (u("affine_on") < 0.5).alias("affine"), between("scale", 0.8, 1.2).alias("scale"),
                between("shift_y", -0.1, 0.1).alias("shift_y"), between("shift_x", -0.1, 0.1).alias("shift_x"),
                between("affine_rotate", -30.0, 30.0).alias("affine_rotation"),
                between("shear", -10.0, 10.0).alias("shear"),
                (u("hflip") < 0.5).alias("hflip"),
                F.when(u("rotate_on") < 0.5, between("rotate", -15.0, 15.0)).otherwise(0.0).alias("rotation")]
    raise ValueError(f"unknown augmentation recipe {recipe!r}; choose one of {RECIPES}")


def _apply_recipe(recipe: str, img: np.ndarray, p: dict) -> np.ndarray:
    """One augmented copy of ``img`` under the drawn parameters ``p``."""
    if recipe == "aug_test":
        img = pixels.clahe(pixels.pad_square(img))
        if p["elastic"]:
            img = pixels.elastic(img, np.random.default_rng(p["elastic_seed"] & 0xFFFFFFFFFFFFFFFF))
        if p["grid"]:
            steps = np.asarray(p["grid_steps"], dtype=np.float64)
            img = pixels.grid_distortion(img, steps[:5], steps[5:])
        if p["affine"]:
            img = pixels.affine(img, p["scale"], p["shift_y"], p["shift_x"], p["affine_rotation"], p["shear"])
        if p["hflip"]:
            img = np.ascontiguousarray(img[:, ::-1])
        if p["rotation"] != 0.0:
            img = pixels.rotate_nearest(img, p["rotation"], reflect=True)
        return pixels.clahe(img)
    if p["vflip"]:
        img = img[::-1]
    if p["hflip"]:
        img = img[:, ::-1]
    img = np.ascontiguousarray(img)
    if p["rotation"] != 0.0:
        img = pixels.rotate_nearest(img, p["rotation"], reflect=p["reflect"])
    if recipe == "albumentations":
        return pixels.shift_scale(img, p["brightness"], p["contrast"])
    return pixels.jitter(img, p["brightness"], p["contrast"])


def augment(images: DataFrame, id_col: str, copies: int = 2, seed: int = 42,
            recipe: str = "torchvision") -> DataFrame:
    """Augmented copies of each image by a fixed recipe.

    ``torchvision`` (the default): vertical flip (p 0.3), horizontal flip
    (p 0.3), rotation within +-15 degrees (nearest, black fill) and
    brightness and contrast factors in [0.8, 1.2]. ``albumentations``:
    horizontal flip (p 0.5), rotation within +-15 degrees (p 0.5, reflected
    border) and brightness and contrast shifts within +-0.2 (p 0.2).
    ``aug_test``: square padding, CLAHE, elastic and grid warps, a random
    affine, flip and rotation, and CLAHE again (see :data:`RECIPES`).

    Every random parameter is an ordinary column drawn from a seeded hash of
    ``(id, copy)`` (the elastic noise field from a per-row seed column), so
    the plan can be audited and replayed; the output is an image table that
    preprocessing can follow.
    """
    params = images.select(id_col, "height", "width", "data") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    params = params.select("*", *_recipe_params(recipe, seed, id_col))
    drawn = [c for c in params.columns if c not in (id_col, "height", "width", "data", "copy")]
    keep = [id_col, "copy", *[c for c in drawn if c != "reflect"]]
    schema = T.StructType([_field(params, c) for c in keep] + IMAGE_FIELDS)

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch, 128):
                cols = part.to_pydict()
                out = []
                for i in range(part.num_rows):
                    img = pixels.from_bytes(cols["data"][i], cols["height"][i], cols["width"][i])
                    out.append(_apply_recipe(recipe, img, {c: cols[c][i] for c in drawn}))
                yield _with_columns(part, keep, {
                    "height": pa.array([o.shape[0] for o in out], pa.int32()),
                    "width": pa.array([o.shape[1] for o in out], pa.int32()),
                    "channels": pa.array([3] * len(out), pa.int32()),
                    "data": pa.array([o.tobytes() for o in out], pa.binary())})

    return params.mapInArrow(kernel, schema)


def _pair_images(pairs: DataFrame, images: DataFrame, id_col: str) -> DataFrame:
    """The pairs with the compressed files of both sides, ``content_a`` and
    ``content_b``, spread for the tasks that read them. Few images are in a pair:
    the semi joins pick these by id before any file is moved to its pair."""
    a, b = [images.select(F.col(id_col).alias(key), F.col("content").alias(name)).join(pairs.select(key), key, "left_semi")
            for key, name in (("anchor_id", "content_a"), ("partner_id", "content_b"))]
    return spread(pairs.join(a, "anchor_id").join(b, "partner_id"))


def _tensor_pairs(part: pa.RecordBatch, size: tuple[int, int]) -> tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]:
    """The rows whose two images can be read, and the model inputs of these."""
    images = [[decode_png(blob) for blob in part[name].to_pylist()] for name in ("content_a", "content_b")]
    good = [a is not None and b is not None for a, b in zip(*images)]
    pairs = [(pixels.to_tensor(a, size), pixels.to_tensor(b, size)) for a, b, ok in zip(*images, good) if ok]
    return part.filter(pa.array(good, pa.bool_())), pairs


def cutmix_box(lam, cx, cy, width: int, height: int) -> dict:
    """Box bounds of a CutMix cut: half sizes ``W*sqrt(1-lam)/2`` and
    ``H*sqrt(1-lam)/2`` around the centre, clipped to the image and rounded
    half to even; ``area`` is the share of anchor pixels kept."""
    cut = F.sqrt(F.lit(1.0) - lam)
    half_w, half_h = cut * width / 2.0, cut * height / 2.0
    x0 = F.bround(F.greatest(cx - half_w, F.lit(0.0)), 0).cast("int")
    x1 = F.bround(F.least(cx + half_w, F.lit(float(width))), 0).cast("int")
    y0 = F.bround(F.greatest(cy - half_h, F.lit(0.0)), 0).cast("int")
    y1 = F.bround(F.least(cy + half_h, F.lit(float(height))), 0).cast("int")
    return {"x0": x0, "x1": x1, "y0": y0, "y1": y1}


def cutmix(pairs: DataFrame, images: DataFrame, id_col: str, alpha: float = 0.9, seed: int = 42,
           size: tuple[int, int] = (224, 224)) -> DataFrame:
    """Paste a box of the partner's model input into the anchor's. ``images``
    holds compressed files (``id_col, content``), read after the join; pairs
    with a file that is no image are left out.

    ``lambda ~ U(0.1, alpha)`` and a uniform pixel centre are drawn per
    anchor; lambda is reported uncorrected beside the true kept ``area``.
    """
    height, width = size
    lam = F.lit(0.1) + uniform(seed, "cutmix_lambda", "anchor_id") * F.lit(alpha - 0.1)
    cx = F.floor(uniform(seed, "cutmix_cx", "anchor_id") * width).cast("double")
    cy = F.floor(uniform(seed, "cutmix_cy", "anchor_id") * height).cast("double")
    boxed = pairs.select("anchor_id", "partner_id", lam.alias("lambda"), cx.alias("_cx"), cy.alias("_cy"))
    boxed = boxed.select("anchor_id", "partner_id", "lambda",
                         *[v.alias(k) for k, v in cutmix_box(F.col("lambda"), F.col("_cx"), F.col("_cy"),
                                                             width, height).items()])
    boxed = boxed.withColumn("area", F.lit(1.0) - (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))
                             / F.lit(float(width * height)))
    joined = _pair_images(boxed, images, id_col)
    keep = ["anchor_id", "partner_id", "lambda", "x0", "x1", "y0", "y1", "area"]
    schema = T.StructType([_field(joined, c) for c in keep] + [T.StructField("tensor", T.ArrayType(T.FloatType()))])

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch):
                part, tensors = _tensor_pairs(part, size)
                out = []
                for (a, b), y0, y1, x0, x1 in zip(tensors, *(part[c].to_pylist() for c in ("y0", "y1", "x0", "x1"))):
                    a[:, y0:y1, x0:x1] = b[:, y0:y1, x0:x1]
                    out.append(a)
                yield _with_columns(part, keep, {"tensor": _float_lists(out)})

    return joined.mapInArrow(kernel, schema)


def mixup(pairs: DataFrame, images: DataFrame, id_col: str, num_classes: int = 500, alpha: float = 0.8,
          seed: int = 42, size: tuple[int, int] = (224, 224)) -> DataFrame:
    """Blend anchor and partner model inputs and labels by
    ``lambda = clip(Beta(alpha, alpha), 0.5, 0.6)``; ``images`` as in :func:`cutmix`."""
    drawn = pairs.select("anchor_id", "partner_id", "target_a", "target_b",
                         uniform(seed, "mixup_lambda", "anchor_id").alias("_u"))
    joined = _pair_images(drawn, images, id_col)
    keep = ["anchor_id", "partner_id"]
    schema = T.StructType([_field(joined, c) for c in keep] + [
        T.StructField("lambda", T.DoubleType()),
        T.StructField("tensor", T.ArrayType(T.FloatType())),
        T.StructField("label", T.ArrayType(T.DoubleType()))])

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch):
                part, pairs = _tensor_pairs(part, size)
                lams = pixels.clipped_beta(part["_u"].to_numpy(), alpha)
                tensors, labels = [], []
                for (a, b), lam, first, second in zip(pairs, lams.tolist(), part["target_a"].to_pylist(), part["target_b"].to_pylist()):
                    tensors.append((lam * a + (1.0 - lam) * b).astype(np.float32))
                    label = np.zeros(num_classes)
                    label[first] += lam
                    label[second] += 1.0 - lam
                    labels.append(label)
                yield _with_columns(part, keep, {
                    "lambda": pa.array(lams, pa.float64()), "tensor": _float_lists(tensors),
                    "label": _double_lists(labels)})

    return joined.mapInArrow(kernel, schema)


# -- review sheets and heat maps ------------------------------------------------

SHEET_SCHEMA = T.StructType([
    T.StructField("target", T.IntegerType()),
    T.StructField("sheet", T.LongType()),
    T.StructField("n_images", T.IntegerType()),
    T.StructField("columns", T.IntegerType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("png", T.BinaryType()),
])


def contact_sheets(images: DataFrame, ranked_col: str, label_col: str = "target", columns: int = 5,
                   per_sheet: int = 100, thumb: int = 32) -> DataFrame:
    """Thumbnail montages per class, ``columns`` wide and ``n // columns + 1``
    rows high, in ``ranked_col`` order.

    A class is split into sheets of at most ``per_sheet`` images, so no
    group grows with the class: a class holding a third of all rows becomes
    many sheets built by many tasks, and every image still appears.
    """
    rows = images.select(F.col(label_col).alias("target"), ranked_col, "height", "width", "data") \
        .withColumn("sheet", F.floor(F.col(ranked_col) / per_sheet).cast("bigint"))

    def kernel(table: pa.Table) -> pa.Table:
        cols = table.to_pydict()
        order = np.argsort(np.asarray(cols[ranked_col]))
        n = len(order)
        grid_rows = n // columns + 1
        canvas = np.full((grid_rows * thumb, columns * thumb, 3), 255, dtype=np.uint8)
        for slot, i in enumerate(order):
            img = pixels.from_bytes(cols["data"][i], cols["height"][i], cols["width"][i])
            small = np.clip(np.rint(pixels.resize_bilinear(img, thumb, thumb)), 0, 255).astype(np.uint8)
            r, c = divmod(slot, columns)
            canvas[r * thumb:(r + 1) * thumb, c * thumb:(c + 1) * thumb] = small
        return pa.table({"target": pa.array([cols["target"][0]], pa.int32()),
                         "sheet": pa.array([cols["sheet"][0]], pa.int64()),
                         "n_images": pa.array([n], pa.int32()), "columns": pa.array([columns], pa.int32()),
                         "rows": pa.array([grid_rows], pa.int32()),
                         "png": pa.array([encode_png(canvas)], pa.binary())})

    return rows.groupBy("target", "sheet").applyInArrow(kernel, SHEET_SCHEMA)


def heatmap_overlay(df: DataFrame, keep: list[str], map_col: str = "maps", shape_col: str = "map_shape") -> DataFrame:
    """Blend class-activation maps with their images.

    ``maps`` holds ``k`` stacked maps of ``shape = [k, h, w]``; they are
    averaged, resized to the image, min-max scaled (a constant map becomes
    zeros), truncated to uint8, coloured with JET and blended 50/50 with the
    min-max scaled image.
    """
    schema = T.StructType([_field(df, c) for c in keep] + IMAGE_FIELDS)

    def kernel(batches):
        for batch in batches:
            for part in _chunks(batch, 128):
                cols = part.to_pydict()
                out = []
                for i in range(part.num_rows):
                    img = pixels.from_bytes(cols["data"][i], cols["height"][i], cols["width"][i])
                    k, mh, mw = cols[shape_col][i]
                    cam = np.asarray(cols[map_col][i], dtype=np.float32).reshape(k, mh, mw).mean(axis=0)
                    cam = pixels.resize_bilinear(np.repeat(cam[:, :, None], 3, axis=2), img.shape[0], img.shape[1])[:, :, 0]
                    heat = pixels.jet((pixels.min_max(cam) * 255).astype(np.uint8)).astype(np.float32)
                    base = pixels.min_max(img.astype(np.float32)) * 255
                    out.append(np.clip(0.5 * heat + 0.5 * base, 0, 255).astype(np.uint8))
                yield _with_columns(part, keep, {
                    "height": pa.array([o.shape[0] for o in out], pa.int32()),
                    "width": pa.array([o.shape[1] for o in out], pa.int32()),
                    "channels": pa.array([3] * len(out), pa.int32()),
                    "data": pa.array([o.tobytes() for o in out], pa.binary())})

    return df.mapInArrow(kernel, schema)

