"""Ranked lexical search: the best documents of a corpus for each of many items.

A document counts only by how often it holds each term of the items, and by its
length. Copies, boilerplate and short texts share these numbers, so documents
are first gathered in classes with equal numbers. Each class is scored once and
its members then take their ranks by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skora.llm.text import LOWER_BYTE_CODES, raw, segment_hashes, slices
from skora.session import output_dir

#: terms are runs of ASCII letters, digits and anything beyond ASCII
IN_TERM = np.ones(256, bool)
IN_TERM[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
_CODES = LOWER_BYTE_CODES.copy()
_CODES[~IN_TERM] = 0
TEXT_BYTES = 1 << 20
BLOCK_TERMS = 2_000_000
CELLS = 1 << 18


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term, A-Z as a-z, and the first term of each text (one
    entry more than texts)."""
    data, offsets = raw(column)
    inside = IN_TERM[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = inside[begins]
    starts = np.flatnonzero(opens)
    return segment_hashes(data, starts, _CODES), np.searchsorted(starts, offsets)


@dataclass
class ItemIndex:
    """The terms of a block of items. Term ``t`` occurs in ``item[begin[t]:begin[t + 1]]``,
    ``repeats`` times in each."""

    ids: pa.Array
    terms: np.ndarray
    begin: np.ndarray
    item: np.ndarray
    repeats: np.ndarray


def index_items(ids: pa.Array, texts: pa.Array) -> ItemIndex:
    """Texts that share an id make up one item."""
    coded = ids.dictionary_encode(null_encoding="encode")
    hashes, first = term_hashes(texts)
    owner = np.repeat(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(first))
    terms, at = np.unique(hashes, return_inverse=True)
    n_items = max(1, len(coded.dictionary))
    pairs, repeats = np.unique(at * n_items + owner, return_counts=True)
    begin = np.searchsorted(pairs // n_items, np.arange(len(terms) + 1))
    return ItemIndex(coded.dictionary, terms, begin, pairs % n_items, repeats)


def _term_bags(docs: DataFrame, index: ItemIndex, path: str) -> DataFrame:
    """Write and read doc_id, n (terms of the text) and bag: pairs of 32-bit
    integers, a term of the items and how often the text holds it."""
    size = len(index.terms)
    padded = np.append(index.terms, ~index.terms[-1:])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                hashes, first = term_hashes(part["text"])
                at = np.searchsorted(index.terms, hashes)
                known = np.flatnonzero(padded[at] == hashes)
                row = np.repeat(np.arange(part.num_rows), np.diff(first))[known]
                keys, times = np.unique(row * size + at[known], return_counts=True)
                pairs = np.column_stack([keys % size, times]).astype("<i4")
                ends = (np.searchsorted(keys // size, np.arange(part.num_rows + 1)) * 8).astype(np.int32)
                bags = pa.Array.from_buffers(pa.binary(), part.num_rows,
                                             [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(pairs.tobytes())])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(first)), bags], ["doc_id", "n", "bag"])

    docs.mapInArrow(gather, "doc_id long, n long, bag binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _corpus_counts(bags: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and the documents that hold each term
    of the items. One number per term and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(raw(batch["bag"])[0].view("<i4")[::2], minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "docs"])

    n_docs, length = bags.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = bags.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(
        F.sum("docs").alias("docs")).toArrow()
    holders = np.zeros(n_terms, np.int64)
    holders[found["term"].to_numpy()] = found["docs"].to_numpy()
    return n_docs, length, holders


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` first of their item, by score, then id."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return order[rank < k]


def _score_classes(classes: DataFrame, index: ItemIndex, weight: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best documents per item, from classes m, bag, members."""
    n_items, fan_out = len(index.ids), np.diff(index.begin)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = tuple(np.zeros(0, np.int64) for _ in range(3))  # item, score, document
        floor = np.zeros(n_items, np.int64)  # only a higher score can enter
        for batch in batches:
            data, ends = raw(batch["bag"])
            term, times = data.view("<i4").reshape(-1, 2).T.astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(ends) // 8)
            value = weight[term] * (10**9 * times // (1000 * times + 12 * batch["m"].to_numpy()[owner]))
            members, first = batch["members"].flatten().to_numpy(), batch["members"].offsets.to_numpy()
            first = first - first[0]
            step = max(1, CELLS // n_items)
            for low in range(0, batch.num_rows, step):
                rows = min(step, batch.num_rows - low)
                a, b = np.searchsorted(owner, [low, low + rows])
                total = np.zeros(rows * n_items, np.int64)
                for c in range(a, b, CELLS // 16):  # a frequent term spreads over many items
                    part = slice(c, min(b, c + CELLS // 16))
                    n = fan_out[term[part]]
                    at = np.repeat(index.begin[term[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    np.add.at(total, np.repeat((owner[part] - low) * n_items, n) + index.item[at],
                              np.repeat(value[part], n) * index.repeats[at])
                hit = np.flatnonzero(total.reshape(rows, n_items) > floor)
                group, item = low + hit // n_items, hit % n_items
                keep = _best(item, total[hit], members[first[group]], k)
                group, item, points = group[keep], item[keep], total[hit[keep]]
                n = np.diff(first)[group]
                docs = members[np.repeat(first[group] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                top = tuple(map(np.concatenate, zip(top, (np.repeat(item, n), np.repeat(points, n), docs))))
                keep = _best(*top, k)
                top = tuple(x[keep] for x in top)
                last = np.flatnonzero(np.arange(len(keep)) - np.searchsorted(top[0], top[0]) == k - 1)
                floor[top[0][last]] = top[1][last] - 1
        yield pa.RecordBatch.from_arrays([index.ids.take(pa.array(top[0])), pa.array(top[2]), pa.array(top[1])],
                                         ["item_id", "doc_id", "score"])

    return classes.mapInArrow(score, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text):
    item_id, rank from 1, doc_id, score.

    A rare term weighs more than a common one, and a further occurrence adds
    less than the one before, more so in a long text. All is integer arithmetic,
    so equal documents tie exactly; ties go to the smaller id. Only documents
    with a score above 0 are listed.

    Items are taken in blocks of about ``block_terms`` terms, which bounds what
    a task holds; each block reads the corpus once. A null or empty text has no
    terms. Documents without an id count in the statistics but take no rank;
    rows that share an id are documents of their own. Items that share an id,
    null too, make up one item, and rows repeated in full count once. An empty
    table on either side gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    # a term takes at least a byte and its separator another
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * block_terms)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = index_items(*(pa.concat_arrays(chosen[name].chunks or [pa.array([], kind)]) for name, kind in
                              (("item_id", pa.int64()), ("text", pa.string()))))
        if not len(index.terms):
            continue
        bags = _term_bags(docs, index, output_dir(spark, "term-bags"))
        n_docs, length, holders = _corpus_counts(bags, len(index.terms))
        if not n_docs:
            continue
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        # equal hashes bring candidates together, the full key tells classes apart
        key = [F.xxhash64("m", "bag").alias("hash"), "m", "bag"]
        numbered = bags.where(F.col("doc_id").isNotNull() & (F.octet_length("bag") > 0)).withColumn(
            "m", F.expr(f"75 + (25 * n * {n_docs}L) div {length}L")).select(*key, "doc_id")
        order = Window.partitionBy("hash", "m", "bag").orderBy("doc_id")
        classes = numbered.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).groupBy(
            "hash", "m", "bag").agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        found = found.unionAll(_score_classes(classes.select("m", "bag", "members"), index, weight, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to review what a corpus
    holds on the benchmark's topics."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
