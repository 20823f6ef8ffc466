"""Image stores read with Spark's ``binaryFile`` and ``image`` sources."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.operators.images import decode

IMAGE_GLOB = "*.{jpg,jpeg,png,ppm,bmp,pgm,tif,tiff,webp,JPG,JPEG,PNG}"


def read_image_folder(spark: SparkSession, path: str, glob: str | None = IMAGE_GLOB) -> DataFrame:
    """List (and load) every file under ``path`` recursively as
    ``path, modification_time, length, content``, the store layout the image
    jobs expect. Filters on ``path`` and ``length`` prune the listing before
    any content is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


#: file names that Spark's image source decodes; PNG files go through the library's own lossless decoder
JVM_FORMATS = ("jpg", "jpeg", "bmp", "gif", "tif", "tiff")


def _any_case(names: tuple[str, ...]) -> str:
    """A glob for the extensions in upper, lower or mixed case."""
    return "*.{" + ",".join("".join(f"[{c}{c.upper()}]" for c in name) for name in names) + "}"


def _as_rgb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blue, green, red (and alpha) bytes to red, green, blue; grey repeated."""
    for batch in batches:
        data = []
        for raw, channels in zip(batch["data"], batch["channels"].to_pylist()):
            if channels is None:
                data.append(None)
                continue
            pixels = np.frombuffer(raw.as_buffer(), np.uint8).reshape(-1, channels)
            data.append((np.repeat(pixels, 3, axis=1) if channels == 1 else pixels[:, 2::-1]).tobytes())
        channels = pa.array([None if d is None else 3 for d in data], pa.int32())
        yield pa.RecordBatch.from_arrays([batch["path"], batch["height"], batch["width"], channels, pa.array(data, pa.binary())],
                                         ["path", "height", "width", "channels", "data"])


def load_images(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as ``path, height, width, channels, data, status``.

    ``data`` holds height * width * 3 bytes, row by row, red, green and blue for
    each pixel; grey is repeated and alpha dropped. JPEG, BMP, GIF and TIFF files
    are decoded in the JVM by Spark's image source, PNG files in Arrow batches.
    ``status`` is 'ok', 'undecodable' for a damaged file, or 'unsupported' for
    one whose name has another extension; pixels are then null. The name decides
    which decoder reads a file, and each file is read once. Spark's file
    sources skip files of zero bytes.
    """
    png = decode(read_image_folder(spark, path, _any_case(("png",))).select("path", "content"))
    stored = (spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "false")
              .option("pathGlobFilter", _any_case(JVM_FORMATS)).load(path))
    valid = F.col("image.nChannels") > 0
    other = stored.select(F.col("image.origin").alias("path"), *[F.when(valid, F.col(f"image.{field}")).alias(name) for name, field in (
        ("height", "height"), ("width", "width"), ("channels", "nChannels"), ("data", "data"))])
    known = png.unionByName(other.mapInArrow(_as_rgb, png.schema)).withColumn(
        "status", F.when(F.col("data").isNull(), "undecodable").otherwise("ok"))
    # the rest is listed, not read
    rest = read_image_folder(spark, path, None).select("path").where(
        ~F.lower(F.element_at(F.split("path", r"\."), -1)).isin("png", *JVM_FORMATS))
    return known.unionByName(rest.withColumn("status", F.lit("unsupported")), allowMissingColumns=True)
