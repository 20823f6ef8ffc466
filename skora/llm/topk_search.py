"""Exact top-k search by inner product, without an index.

Every query is scored against every candidate, block by block. A task keeps
only the k best candidates of each query in its block, of equal scores those
with the smallest ids, so a vector that half of the table repeats never fills
a task or a result. The best of all tasks are then merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skora.operators.blocks import hits, in_cells, share_of, wanted_cells
from skora.session import cut_lineage

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
HELD_QUERIES = 1 << 16  # queries that one task holds
SCORE_BITS = 62  # scores beyond +-2^62 count as that
NO_SCORE = -(1 << SCORE_BITS) - 1


def integer_codes(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """id and codes, floor(scale * component) as doubles, of every usable vector.

    Rows without an id, without a vector, or with a null or non-finite
    component are left out. Of rows that share an id the smallest vector stays.
    """
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.col(vec_id).isNotNull() & F.coalesce(sound, F.lit(False)))
            .groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(embedding).alias("v"))
            .select("id", codes.alias("codes")))


def _matrix(codes: pa.ListArray, width: int) -> np.ndarray:
    """The codes as rows of ``width`` numbers; shorter ones end in zeros."""
    sizes = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(codes), width))
    out[np.arange(width) < sizes[:, None]] = codes.flatten().to_numpy()
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products. Doubles hold them below 2^53; rows with
    larger components go through Python integers."""
    limit = 2.0 ** 53 / max(1, queries.shape[1])
    peak_q, peak_c = np.abs(queries).max(axis=1, initial=0), np.abs(candidates).max(axis=1, initial=0)
    if peak_q.max(initial=0) * peak_c.max(initial=0) < limit:
        return (queries @ candidates.T).astype(np.int64)
    edge = 1 << SCORE_BITS
    out = np.zeros((len(queries), len(candidates)), np.int64)
    plain_q, plain_c = peak_q < limit ** 0.5, peak_c < limit ** 0.5
    out[np.ix_(plain_q, plain_c)] = (queries[plain_q] @ candidates[plain_c].T).astype(np.int64)
    whole = [[int(x) for x in row] for row in candidates]
    for i, row in enumerate(queries):
        own = [int(x) for x in row]
        for j in range(len(candidates)) if not plain_q[i] else np.flatnonzero(~plain_c):
            out[i, j] = max(-edge, min(edge, sum(a * b for a, b in zip(own, whole[j]))))
    return out


class _Best:
    """The k best candidates seen so far of each query of a block."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        self.ids, self.codes, self.k = ids, codes, k
        self.score = np.full((len(ids), k), NO_SCORE)
        self.found = np.zeros((len(ids), k), np.int64)

    def add(self, ids: np.ndarray, codes: np.ndarray) -> None:
        scores = _scores(self.codes, codes)
        least = self.score[:, -1]
        if len(ids) > self.k + 1 and (least == NO_SCORE).any():
            # one more than k, as the query itself may be among them
            at = len(ids) - self.k - 1
            least = np.maximum(least, np.partition(scores, at, axis=1)[:, at])
        query, at = hits(scores >= least[:, None])
        other = self.ids[query] != ids[at]
        query, at = query[other], at[other]
        if not len(query):
            return
        old, slot = np.nonzero(self.score != NO_SCORE)
        value = np.concatenate([self.score[old, slot], scores[query, at]])
        found = np.concatenate([self.found[old, slot], ids[at]])
        query = np.concatenate([old, query])
        order = np.lexsort((found, -value, query))
        query, value, found = query[order], value[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.score[query[kept], rank[kept]] = value[kept]
        self.found[query[kept], rank[kept]] = found[kept]

    def rows(self) -> pa.RecordBatch:
        query, slot = np.nonzero(self.score != NO_SCORE)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.found[query, slot]), pa.array(self.score[query, slot])],
                                          ["query_id", "vec_id", "score"])


def _search(k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best of each query among the candidates of one cell."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[_Best] = []
        for batch in batches:
            ids, codes, is_candidate = batch["id"].to_numpy(), _matrix(batch["codes"], width), batch["_side"].to_numpy() == 1
            queries = np.flatnonzero(~is_candidate)
            for start in range(0, len(queries), QUERY_BLOCK):
                rows = queries[start:start + QUERY_BLOCK]
                blocks.append(_Best(ids[rows], codes[rows], k))
            candidates = np.flatnonzero(is_candidate)
            for start in range(0, len(candidates), CANDIDATE_BLOCK):
                rows = candidates[start:start + CANDIDATE_BLOCK]
                for block in blocks:
                    block.add(ids[rows], codes[rows])
        for block in blocks:
            yield block.rows()

    return search


def exact_top_k(vectors: DataFrame, k: int, is_query: Column, vec_id: str = "vec_id", embedding: str = "embedding",
                scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best other vectors.

    Components count as floor(``scale`` * x), scores are their integer inner
    products, and equal scores go to the smaller id. ``is_query`` may use the
    column ``id``. A query with fewer than k others gets all of them; an empty
    table gives an empty result. Shorter vectors count as padded with zeros.
    """
    rows = cut_lineage(integer_codes(vectors, vec_id, embedding, scale))
    width, n_queries = rows.agg(F.max(F.size("codes")), F.count_if(is_query)).first()
    query_shares = max(1, -(-n_queries // HELD_QUERIES))
    shares = -(-wanted_cells(vectors.sparkSession) // query_shares)
    own, first = share_of("id", shares), share_of("id", query_shares) * shares
    queries = rows.where(is_query).select("id", "codes", F.lit(0).alias("_side"),
                                          F.explode(F.sequence(first, first + (shares - 1))).alias("_cell"))
    candidates = rows.select("id", "codes", F.lit(1).alias("_side"), F.explode(
        F.sequence(own, own + shares * (query_shares - 1), F.lit(shares))).alias("_cell"))
    best = in_cells(queries.union(candidates), query_shares * shares).select("id", "codes", "_side") \
        .mapInArrow(_search(k, max(1, width or 0)), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best matches among all embeddings for each row whose id is
    divisible by ``every``."""
    return exact_top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), k, F.col("id") % every == 0)
