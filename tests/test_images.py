"""Image codec, pixel helpers and image-table jobs on small made-up images."""

import itertools
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from skora.functions.png import decode_png, encode_png
from skora.operators import images as ops


def made_up_image(h, w, channels=3, seed=0):
    """Random pixels made up for the test."""
    rng = np.random.default_rng(seed)
    shape = (h, w) if channels == 1 else (h, w, channels)
    return rng.integers(0, 256, shape, dtype=np.uint8)


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_png_round_trip(channels):
    img = made_up_image(7, 13, channels)
    out = decode_png(encode_png(img))
    assert out.shape == (7, 13, 3) and out.dtype == np.uint8
    if channels == 1:
        assert (out == img[:, :, None]).all()
    else:
        assert (out == img[:, :, :3]).all()


def test_png_rejects_broken_bytes():
    blob = encode_png(made_up_image(9, 9))
    assert decode_png(None) is None
    assert decode_png(b"") is None
    assert decode_png(blob[: len(blob) // 2]) is None
    assert decode_png(b"SQLite format 3\x00" + b"\x00" * 64) is None


def test_shares_of_fields_are_worked_out_once_per_size():
    shares = ops._field_shares(60, 8)
    assert np.allclose(shares.sum(axis=1), 1) and ops._field_shares(60, 8) is shares


def test_pairs_are_read_by_many_tasks_however_small_their_files(spark):
    files = spark.createDataFrame([(i, b"") for i in range(40)], "sample_id long, content binary")
    pairs = spark.createDataFrame([(i, i + 1) for i in range(39)], "anchor_id long, partner_id long")
    assert ops._pair_images(pairs, files, "sample_id").rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism


def test_only_files_of_pairs_are_joined_and_moved(spark, tmp_path):
    spark.createDataFrame([(i, f"{i}.png") for i in range(40)], "sample_id long, path string").write.parquet(f"{tmp_path}/list")
    spark.createDataFrame([(f"{i}.png", b"") for i in range(40)], "path string, content binary").write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/list").join(spark.read.parquet(f"{tmp_path}/files"), "path")
    pairs = spark.createDataFrame([(1, 2)], "anchor_id long, partner_id long")
    plan = ops._pair_images(pairs, files, "sample_id")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    semi = [i for i, line in enumerate(plan) if "Join LeftSemi" in line]
    assert len(semi) == 2
    for i in semi:
        depth = plan[i].index("Join")
        below = itertools.takewhile(lambda line: re.search(r"\w", line).start() > depth, plan[i + 1:])
        assert "content" not in "".join(below)


def test_pairs_keep_repeats_and_drop_unknown_ids(spark):
    files = spark.createDataFrame([(1, b"a"), (2, b"b"), (2, b"c"), (3, None), (None, b"d"), (4, b"e")], "sample_id long, content binary")
    pairs = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 2), (None, 1), (1, None), (4, 9)], "anchor_id long, partner_id long")
    found = [(r.anchor_id, r.partner_id, r.content_a and bytes(r.content_a), r.content_b and bytes(r.content_b))
             for r in ops._pair_images(pairs, files, "sample_id").collect()]
    assert sorted(found, key=str) == sorted(
        2 * [(1, 2, b"a", b"b"), (1, 2, b"a", b"c")] + [(1, 3, b"a", None)] + [(2, 2, x, y) for x in (b"b", b"c") for y in (b"b", b"c")], key=str)


def test_cutmix_box_worked_example(spark):
    df = spark.createDataFrame([(0.75, 1.0, 1.0)], "lam double, cx double, cy double")
    box = ops.cutmix_box(F.col("lam"), F.col("cx"), F.col("cy"), 8, 8)
    r = df.select(*[v.alias(k) for k, v in box.items()]).collect()[0]
    assert (r.x0, r.x1, r.y0, r.y1) == (0, 3, 0, 3)
    assert 1 - (r.x1 - r.x0) * (r.y1 - r.y0) / 64 == pytest.approx(55 / 64)


def test_decode_quarantines_broken_files(spark):
    good = encode_png(made_up_image(4, 5, 1))
    wide = encode_png(made_up_image(3, 9, 4))
    rows = [("a.png", bytearray(good)), ("b.png", bytearray(wide)), ("c.png", bytearray(good[:20])),
            ("d.png", bytearray(b""))]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = {r.path: r for r in ops.decode(df).collect()}
    assert (out["a.png"].height, out["a.png"].width, out["a.png"].channels) == (4, 5, 3)
    assert len(out["b.png"].data) == 3 * 9 * 3
    assert out["c.png"].data is None and out["d.png"].height is None


def test_image_statistics_means(spark):
    img = np.zeros((2, 2, 3), np.uint8)
    img[..., 0] = 255
    img[0, 0, 1] = 100
    df = spark.createDataFrame([("x.png", bytearray(encode_png(img)))], "path string, content binary")
    r = ops.image_statistics(df).collect()[0]
    assert (r.height, r.width) == (2, 2)
    assert (r.mean_red, r.mean_green, r.mean_blue) == pytest.approx((255.0, 25.0, 0.0))


def decoded_table(spark, shapes):
    rows = []
    for i, (h, w) in enumerate(shapes):
        img = made_up_image(h, w, 3, seed=i)
        rows.append((i, i % 2, h, w, 3, bytearray(img.tobytes())))
    return spark.createDataFrame(rows, "sample_id bigint, target int, height int, width int, channels int, data binary")


def test_pad_job_makes_square_images(spark):
    out = ops.pad(decoded_table(spark, [(4, 10), (9, 3), (5, 5)]), ["sample_id"]).collect()
    for r in out:
        assert r.height == r.width == max({0: (4, 10), 1: (9, 3), 2: (5, 5)}[r.sample_id])
        assert len(r.data) == r.height * r.width * 3


def test_preprocess_job_shapes(spark):
    out = ops.preprocess(decoded_table(spark, [(4, 10), (9, 3)]), ["sample_id"], size=(8, 8)).collect()
    assert all(len(r.tensor) == 3 * 8 * 8 for r in out)


def test_augment_is_repeatable_and_keeps_sizes(spark):
    table = decoded_table(spark, [(6, 6), (7, 11)])
    a = sorted(map(tuple, ops.augment(table, "sample_id", copies=3, seed=5).collect()))
    b = sorted(map(tuple, ops.augment(table.repartition(3), "sample_id", copies=3, seed=5).collect()))
    assert a == b and len(a) == 6
    for r in a:
        assert 0.8 <= r[5] <= 1.2 and -15 <= r[4] <= 15


def test_heatmap_of_a_constant_map_is_plain_jet_zero(spark):
    df = decoded_table(spark, [(4, 4)]).withColumn("maps", F.array(*[F.lit(0.5)] * 8)) \
        .withColumn("map_shape", F.array(F.lit(2), F.lit(2), F.lit(2)))
    r = ops.heatmap_overlay(df, ["sample_id"]).collect()[0]
    assert (r.height, r.width) == (4, 4) and len(r.data) == 48


def test_second_recipe_is_repeatable_and_bounded(spark):
    table = decoded_table(spark, [(6, 6), (7, 11), (5, 9)])
    a = sorted(map(tuple, ops.augment(table, "sample_id", copies=4, seed=3, recipe="albumentations").collect()))
    b = sorted(map(tuple, ops.augment(table.repartition(2), "sample_id", copies=4, seed=3,
                                      recipe="albumentations").collect()))
    assert a == b and len(a) == 12
    for r in a:
        assert r[2] is False and -15 <= r[4] <= 15 and -0.2 <= r[5] <= 0.2 and -0.2 <= r[6] <= 0.2
    with pytest.raises(ValueError):
        ops.augment(table, "sample_id", recipe="unknown")


def test_third_recipe_pads_warps_and_replays(spark):
    table = decoded_table(spark, [(6, 10), (12, 7), (9, 9)])
    out = ops.augment(table, "sample_id", copies=3, seed=11, recipe="aug_test")
    a = sorted(map(tuple, out.collect()))
    b = sorted(map(tuple, ops.augment(table.repartition(3), "sample_id", copies=3, seed=11,
                                      recipe="aug_test").collect()))
    assert a == b and len(a) == 9
    sides = {0: 10, 1: 12, 2: 9}
    for r in out.collect():
        assert r.height == r.width == sides[r.sample_id] and len(r.data) == r.height * r.width * 3
        assert 0.8 <= r.scale <= 1.2 and len(r.grid_steps) == 10


def test_contact_sheets_hold_every_image_in_bounded_sheets(spark):
    shapes = [(6 + i % 3, 5 + i % 4) for i in range(23)]
    table = decoded_table(spark, shapes).withColumn("target", F.lit(7)).withColumn("slot", F.col("sample_id"))
    sheets = ops.contact_sheets(table, "slot", columns=5, per_sheet=10, thumb=4).collect()
    assert sorted(r.n_images for r in sheets) == [3, 10, 10]
    for r in sheets:
        canvas = decode_png(r.png)
        assert r.rows == r.n_images // 5 + 1
        assert canvas.shape == (r.rows * 4, 5 * 4, 3)


def png_file(img: np.ndarray, depth: int, color: int, filters: list[int], interlaced: bool = False,
             palette: bytes = b"") -> bytes:
    """A PNG of stored values (H x W x channels), filtered byte by byte as the format defines."""
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    def guess(kind: int, left: int, up: int, corner: int) -> int:
        nearest = min((left, up, corner), key=lambda v: abs(left + up - corner - v))  # the first of equals
        return (0, left, up, (left + up) // 2, nearest)[kind]

    raw = b""
    starts = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    for x, y, dx, dy in starts if interlaced else [(0, 0, 1, 1)]:
        part = img[y::dy, x::dx]
        if not part.size:
            continue
        before = None
        for n, row in enumerate(part.reshape(len(part), -1)):
            bits = "".join(format(int(v), f"0{depth}b") for v in row)
            bits += "0" * (-len(bits) % 8)
            line = [int(bits[i:i + 8], 2) for i in range(0, len(bits), 8)]
            before, back = before or [0] * len(line), max(1, img.shape[2] * depth // 8)
            kind = filters[n % len(filters)]
            raw += bytes([kind]) + bytes(
                (v - guess(kind, line[i - back] if i >= back else 0, before[i], before[i - back] if i >= back else 0)) % 256
                for i, v in enumerate(line))
            before = line
    header = struct.pack(">IIBBBBB", img.shape[1], img.shape[0], depth, color, 0, 0, int(interlaced))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [4, 3, 2, 1, 0]])
def test_png_filters_and_interlacing(filters, interlaced):
    img = np.random.default_rng(3).integers(0, 256, (13, 9, 3))
    assert np.array_equal(decode_png(png_file(img, 8, 2, filters, interlaced)), img)


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth", [1, 2, 4, 8, 16])
def test_png_grey_depths(depth, interlaced):
    img = np.random.default_rng(depth).integers(0, 1 << depth, (7, 11, 1))
    want = img >> 8 if depth == 16 else img * 255 // ((1 << depth) - 1)
    assert np.array_equal(decode_png(png_file(img, depth, 0, [0, 4], interlaced)), np.repeat(want, 3, axis=2))


def test_png_small_palette():
    img = np.array([[[0], [1], [2]], [[3], [2], [0]]])
    colours = np.arange(12, dtype=np.uint8).reshape(4, 3)
    assert np.array_equal(decode_png(png_file(img, 2, 3, [0], palette=colours.tobytes())), colours[img[:, :, 0]])
