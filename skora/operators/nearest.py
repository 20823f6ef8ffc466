"""Exact nearest neighbours by cosine between two tables of vectors.

The searched table stays where it is. The queries are sent to its tasks in
slices of bounded size, each task keeps the best ``k`` of its own rows for every
query, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skora.functions.vectors import list_matrix, unit_rows
from skora.operators.blocks import hits
from skora.operators.topk import top_k_per_group
from skora.session import output_dir

#: queries sent to every task at once, and the steps in which a task compares them with its rows
SLICE_QUERIES = 8192
QUERY_STEP, ROW_STEP, PAIR_STEP = 1024, 2048, 1 << 16


def _rounding(length: int) -> float:
    """More than the products of unit vectors in single precision can be off, twice over."""
    return (length + 4) * float(np.finfo(np.float32).eps)


def _cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Products of rows ``i`` of ``a`` and ``j`` of ``b``, the same for equal rows wherever they stand."""
    parts = [(a[i[s:s + PAIR_STEP]] * b[j[s:s + PAIR_STEP]]).sum(axis=1) for s in range(0, len(i), PAIR_STEP)]
    return np.concatenate(parts) if parts else np.zeros(0)


class _Best:
    """The ``k`` best rows of a task so far for each query; of equal ones the smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.query, self.ids, self.similarity = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(queries), -np.inf)  # what a row has to reach

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        found = [(self.query, self.ids, self.similarity)]
        single, margin = rows.astype(np.float32).T, _rounding(rows.shape[1])
        for start in range(0, len(self.queries), QUERY_STEP):
            part = self.queries[start:start + QUERY_STEP]
            # single precision finds the candidates, double precision decides
            rough = part.astype(np.float32) @ single
            bar = self.least[start:start + QUERY_STEP]
            near = rough >= (bar - margin).astype(np.float32)[:, None]
            if np.count_nonzero(near) > self.k * len(part):
                # rarely after the first rows: only the best k of these rows can count
                best = np.partition(rough, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
                near = rough >= (np.maximum(bar, best) - margin).astype(np.float32)[:, None]
            i, j = hits(near)
            found.append((i + start, ids[j], _cosines(part, rows, i, j)))
        query, ids, similarity = map(np.concatenate, zip(*found))
        order = np.lexsort((ids, -similarity, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        keep = order[rank < self.k]
        self.query, self.ids, self.similarity = query[keep], ids[keep], similarity[keep]
        last = order[rank == self.k - 1]
        self.least[query[last]] = similarity[last]


def nearest_rows(queries: DataFrame, rows: DataFrame, query_id: str, row_id: str, vec_col: str = "embedding", k: int = 3,
                 slice_queries: int = SLICE_QUERIES) -> DataFrame:
    """The ``k`` rows most like each query: ``query_id, rank, row_id, similarity``,
    equal similarities by ascending ``row_id`` (a bigint).

    Both tables hold one row per id and vectors of one length. A zero vector has
    similarity 0 with all others; null vectors take no part. With fewer than
    ``k`` rows a query gets all of them.
    """
    spark = rows.sparkSession
    queries = queries.where(F.col(vec_col).isNotNull()).select(query_id, vec_col)
    rows = rows.where(F.col(vec_col).isNotNull()).select(F.col(row_id).cast("bigint").alias(row_id), vec_col)
    slices = max(1, -(-queries.count() // slice_queries))
    schema = f"`{query_id}` {queries.schema[query_id].dataType.simpleString()}, `{row_id}` bigint, similarity double"
    out = output_dir(spark, "nearest")
    for number in range(slices):
        part = queries.where(F.pmod(F.xxhash64(query_id), F.lit(slices)) == number).toArrow()
        shipped = spark.sparkContext.broadcast((part[query_id].combine_chunks(), unit_rows(list_matrix(part[vec_col]))))

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            names, vectors = shipped.value
            best = _Best(vectors, k)
            for batch in batches:
                for start in range(0, batch.num_rows if len(names) else 0, ROW_STEP):
                    some = batch.slice(start, ROW_STEP)
                    best.add(some[row_id].to_numpy(), unit_rows(list_matrix(some[vec_col])))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(best.query)), pa.array(best.ids), pa.array(best.similarity)],
                                             [query_id, row_id, "similarity"])

        found = rows.mapInArrow(search, schema)
        top_k_per_group(found, [query_id], [F.desc("similarity"), F.asc(row_id)], k).withColumnRenamed("_rank", "rank") \
            .write.parquet(f"{out}/slice={number}")
        shipped.destroy()
    return spark.read.parquet(out).select(query_id, "rank", row_id, "similarity")
