"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Minima under many universal hash
functions make a signature in which two sets agree as often as they overlap.
Bands of the signature put similar sets into shared buckets: at a similarity
of 0.8 two sets miss all 32 bands of 4 minima once in twenty million pairs.

Documents with equal sets are joined first, and only one of them goes on. Every
set is compared with the smallest id that it shares a bucket with, signatures
first, then the full sets. Where a bucket then still holds several components,
each document outside the largest one is looked up in an index of the shingles of
all its bucket mates. That finds every link that is left, and only
those that join two components are written: no bucket is expanded into pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.graph import SALTS, connected_components, with_group_min, with_group_value
from skora.llm.text import mix, run_hashes, slices, word_hashes, words
from skora.session import cut_lineage, output_dir

BANDS = 32
ROWS = 4
#: signatures may understate a similarity by this much, five standard errors
MARGIN = 0.2
#: shingles of the documents that are indexed at once
BLOCK_SHINGLES = 1 << 20
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``size`` words,
    A-Z as a-z; the whole text where it has fewer words, nothing without words."""
    data, starts, _, first = words(text)
    hashes = word_hashes(data, starts, lower=True)
    runs = run_hashes(hashes, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(runs[a:b - size + 1]) if b - a >= size else run_hashes(hashes[a:b], b - a)[:b > a]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 4096):
        low = np.minimum(low, (values[None, i:i + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    return low


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key and band keys of every row."""
    band = np.arange(BANDS, dtype=np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, keys, bands = [], [], []
                for shingles in shingle_sets(part["text"], size):
                    counts.append(len(shingles))
                    if not len(shingles):
                        keys.append(None)
                        bands.append(None)
                        continue
                    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
                    key = band
                    for i in range(ROWS):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _members(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """doc_id, signature (a byte of each minimum) and the full set."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets = list(shingle_sets(part["text"], size))
            marks = [signature(s).astype(np.uint8).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(marks, pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "signature", "shingles"])


def _attach(pairs: DataFrame, side: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both documents to pairs (a, b)."""
    for end in ("a", "b"):
        pairs = pairs.join(side.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _confirmed(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures may, and whose full sets do, overlap enough."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[f"signature_{end}"].to_pylist()), np.uint8)
                           .reshape(batch.num_rows, -1) for end in ("a", "b"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= _least(percent)))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["shingles_a"], batch["shingles_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = _attach(pairs, members, "signature").mapInArrow(alike, "a long, b long")
    return cut_lineage(_attach(likely, members, "shingles").mapInArrow(overlap, "a long, b long"))


def _least(percent: int) -> int:
    """Matching minima below which a pair is ruled out."""
    return int((percent / 100 - MARGIN) * BANDS * ROWS)


class _Block:
    """Documents with an index of their shingles. Components that are found to be linked count as one."""

    def __init__(self, rows: pa.Table):
        self.ids, self.components = rows["id"].to_numpy(), rows["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.joined: dict[int, int] = {}

    def root(self, component: int) -> int:
        while component in self.joined:
            component = self.joined[component]
        return component

    def links(self, component: int, shingles: np.ndarray, percent: int) -> Iterator[int]:
        """A similar document of each component that is not yet joined with this one."""
        low = np.searchsorted(self.shingles, shingles, side="left")
        found = np.searchsorted(self.shingles, shingles, side="right") - low
        at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.ids))
        alike = np.flatnonzero(100 * shared >= percent * (self.sizes + len(shingles) - shared))
        for other, first in zip(*np.unique(self.components[alike], return_index=True)):
            here, there = self.root(component), self.root(int(other))
            if here != there:
                self.joined[max(here, there)] = min(here, there)
                yield int(self.ids[alike[first]])


def _look_up(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between components. Rows come sorted: the documents of a block,
    then those that are looked up in it."""
    place, rows, block = None, [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = list(zip(*(table[c].to_pylist() for c in ("family", "block", "asks"))))
        edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
        for start, stop in zip(edges[:-1], edges[1:]):
            piece = table.slice(start, stop - start)
            if keys[start][:2] != place:
                place, rows, block = keys[start][:2], [], None
            if not keys[start][2]:
                rows.append(piece)
                continue
            block = block or _Block(pa.concat_tables(rows))
            pairs = [(other, one.as_py()) for one, component, shingles in zip(piece["id"], piece["component"], piece["shingles"])
                     for other in block.links(component.as_py(), np.frombuffer(shingles.as_buffer(), np.uint64), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _links_between(shared: DataFrame, found: DataFrame, members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar documents in a shared bucket.

    Documents are gathered in families, named by the smallest of the components that
    lead their buckets or those of their bucket mates, and a family is cut into
    blocks of bounded size. Any other grouping finds the same links. Each
    document outside the largest component of a bucket visits the blocks of its
    bucket mates once, whatever the number of mates or shared buckets.
    """
    placed = shared.select("band", F.col("b").alias("id")).join(found, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    mixed = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
             .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
             .where("components > 1").select("band", "largest"))
    mates = cut_lineage(placed.join(mixed, "band"))
    families = mates.groupBy("id").agg(F.min("largest").alias("family"))
    homes = (with_group_min(mates.join(families, "id"), "band", "family", "lowest").groupBy("id")
             .agg(F.min("lowest").alias("family"), F.min("component").alias("component")).join(sizes, "id"))
    homes = cut_lineage(with_group_value(homes, "family", F.ceil(F.sum("size") / BLOCK_SHINGLES), "id", "blocks").select(
        "id", "component", "family", F.pmod(F.xxhash64("id"), "blocks").alias("block")))
    present = mates.join(homes.select("id", "family", "block"), "id").select("band", "family", "block").distinct()
    visits = (mates.where("component != largest").select("band", "id", "component").join(present, "band")
              .select("id", "component", "family", "block").distinct())
    rows = homes.withColumn("asks", F.lit(False)).union(visits.withColumn("asks", F.lit(True)))
    return cut_lineage(rows.join(members.select(F.col("doc_id").alias("id"), "shingles"), "id")
                       .repartition("family", "block").sortWithinPartitions("family", "block", "asks")
                       .mapInArrow(lambda batches: _look_up(batches, percent), "a long, b long"))


def link_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked where their sets share at least ``percent`` of their
    union; a component is all that can be reached over links, named by its
    smallest doc_id, and that document is kept. Texts without words are linked
    with nothing. Rows with a null doc_id are kept, without a component. Rows
    with the same doc_id are one document. An empty table gives an empty result.
    """
    path = output_dir(docs.sparkSession, "shingle-signatures")
    _describe(docs, shingle).write.parquet(path)
    described = docs.sparkSession.read.parquet(path)
    sound = described.where("doc_id is not null and n_shingles > 0")
    equal = cut_lineage(with_group_min(sound.select("doc_id", "set_key"), "set_key", "doc_id", "first")
                        .select("doc_id", "first").distinct())
    links = equal.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = sound.join(equal.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")

    # most buckets hold one document; the others are few enough to be copied for each salt
    buckets = single.select(F.explode("bands").alias("band"), F.col("doc_id").alias("b"))
    lowest = buckets.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("high")).where("a < high")
    salted = lowest.select("band", "a", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    shared = cut_lineage(buckets.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
                         .join(salted, ["band", "salt"]).select("band", "a", "b"))
    members = cut_lineage(
        docs.select("doc_id", "text").join(shared.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(lambda batches: _members(batches, shingle), "doc_id long, signature binary, shingles binary")
        .dropDuplicates(["doc_id"]))
    first = shared.where("a < b").groupBy("b").agg(F.min("a").alias("a"))
    found = connected_components(links.union(_confirmed(first, members, percent)))
    sizes = single.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size")).dropDuplicates(["id"])
    more = _links_between(shared, found, members, sizes, percent)
    if not more.isEmpty():
        found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    out = described.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, and one of rows that repeat id and text."""
    gone = link_near_duplicates(docs, shingle, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents by their sets of four-word shingles."""
    return link_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4)
