"""Token ids of a corpus as ORC files, ready for parallel and selective reads.

Documents are sorted by id over all files. ORC stores the ids with integer
run-length encoding in stripes that tasks read in parallel. Row indexes and a
Bloom filter on the document id let a reader skip stripes and row groups that
cannot hold the ids it looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skora.llm.tokens import encoded, id_checksums, tokenizer_file
from skora.session import output_dir

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write ``path`` as ORC: part, first, n_tokens, doc_id, ids.

    ``end_id`` closes each document; a null text is an empty document. Files
    are in ascending doc_id order, null ids first; rows with the same id follow
    each other in a fixed order. ``first`` counts the ids before a
    document in its file. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for rows, ids, starts in encoded(batches, tokenizer, end_id):
            n = rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), pa.array(before + starts[:-1]), pa.array(np.diff(starts)),
                 rows["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(starts.astype(np.int32), ids)],
                ["part", "first", "n_tokens", "doc_id", "ids"])
            before += int(starts[-1])

    # a hash of the text, not the text: the bounds of the ranges are sampled rows
    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, "part int, first long, n_tokens long, doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", str(STRIPE_BYTES))
     .option("orc.row.index.stride", str(ROWS_PER_INDEX)).option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids.

    A filter on doc_id reaches the ORC reader. The starts come from one sum
    per file, so the broadcast side holds a row per file, not per document.
    """
    files = spark.read.schema("part int, first long, n_tokens long, doc_id long, ids array<int>").orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents, read them back and return where
    each document lies with a checksum of its ids."""
    path = output_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            starts = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])
            sums = id_checksums(ids.flatten().to_numpy(), starts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
