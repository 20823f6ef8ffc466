"""Packing of documents into sequences of a fixed capacity.

Only the histogram of lengths decides how many sequences of which make-up are
needed, and it has at most ``capacity`` entries however many documents there
are. Patterns of two or three lengths that fill a sequence exactly are fitted
to the histogram by non-negative least squares. The repeat counts are rounded
down, and the documents that remain are packed by best fit, longest first,
again on the histogram. Documents then find their place by their position in
length order, without any grouping.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.tokens import encoded, encoder, id_checksums, tokenizer_file
from skora.operators.positions import with_position
from skora.session import cut_lineage

#: how the room beside the longest document of a triple is split
SPLITS = (1 / 2, 1 / 3, 1 / 4, 1 / 6, 1 / 10)
ROUNDS = 1500


def length_patterns(capacity: int) -> np.ndarray:
    """Rows of three lengths that add up to ``capacity``; 0 stands for none."""
    longest = np.arange(1, capacity + 1)
    rest = capacity - longest
    pairs = np.stack([longest, rest, np.zeros_like(rest)], axis=1)[longest >= rest]
    triples = []
    for share in SPLITS:
        small = np.floor(rest * share).astype(int)
        rows = np.stack([longest, rest - small, small], axis=1)
        triples.append(rows[(small > 0) & (longest >= rest - small)])
    return np.unique(np.concatenate([pairs, *triples]), axis=0)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Non-negative repeat counts x that minimise |patterns' lengths * x - histogram|^2,
    by accelerated projected gradient steps."""
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size)
        total[0] = 0
        return total

    target = histogram.astype(float)
    target[0] = 0
    probe = np.ones(len(patterns))
    for _ in range(30):
        probe = used(probe)[patterns].sum(axis=1)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = look = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        error = used(look) - target
        error[0] = 0
        step = np.maximum(0, look - error[patterns].sum(axis=1) / (1.05 * norm))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        look, x, pace = step + (pace - 1) / faster * (step - x), step, faster
    return x


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, of whole classes of equal length at a time."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # free space -> (lengths, sequences)
    free: list[int] = []

    def put(lengths: tuple[int, ...], count: int) -> None:
        space = capacity - sum(lengths)
        if space not in room:
            room[space] = []
            insort(free, space)
        room[space].append((lengths, count))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                lengths, sequences = room[space].pop()
                if not room[space]:
                    del room[space], free[at]
                if sequences > count:
                    put(lengths, sequences - count)
                put((*lengths, length), min(sequences, count))
                count -= min(sequences, count)
            else:
                each = min(capacity // length, count)
                put((length,) * each, count // each)
                count %= each
    return [x for group in room.values() for x in group]


def pack_histogram(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, number of such sequences) for all documents.

    ``histogram[n]`` documents have length n; entry 0 is ignored.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = []
    patterns = length_patterns(capacity)
    repeats = np.floor(fit_repeats(left, patterns) + 1e-6).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        count = int(min(repeats[i], (left[lengths] // times).min()))
        if count:
            left[lengths] -= count * times
            plan.append((tuple(int(n) for n in patterns[i] if n), count))
    return plan + _best_fit(left, capacity)


def _places(plan: list[tuple[tuple[int, ...], int]], histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of positions in length order: where each run starts, the
    sequence of its first document and the offset of all of them."""
    at = np.concatenate([[0], np.cumsum(histogram)])[:-1].tolist()
    runs, sequence = [], 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            runs.append((at[length], sequence, offset))
            at[length] += count
            offset += length
        sequence += count
    start, first, offset = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return start, first, offset


def pack(pieces: DataFrame, capacity: int, length: str, keys: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with lengths from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. ``keys`` order rows of
    equal length; rows that agree in all keys may trade places. An empty table
    stays empty; a length outside the range is an error.
    """
    fixed = with_position(pieces, [length, *keys], "_position")
    counts = {r[length]: r["n"] for r in fixed.groupBy(length).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col(length).between(1, capacity)).collect()}
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    start, first, offset = _places(pack_histogram(histogram, capacity), histogram)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch[length].to_numpy(zero_copy_only=False)
            if len(sizes) and not (sizes.min() >= 1 and sizes.max() <= capacity):
                raise ValueError(f"{length} must be from 1 to {capacity}")
            position = batch["_position"].to_numpy()
            run = np.searchsorted(start, position, side="right") - 1
            rows = batch.drop_columns(["_position"])
            yield rows.append_column("sequence_id", pa.array(first[run] + position - start[run])).append_column(
                "offset", pa.array(offset[run]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return fixed.select(*pieces.columns, "_position").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_type: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and ids of each document's pieces.

    A document is its ids and ``end_id``; a null text is an empty document.
    Longer documents are cut so that only piece 0 may be shorter than ``capacity``.
    With ``id_type`` the ids are bytes of that integer type, made in the same Python
    worker: a second one beside it would double the memory that a task takes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, starts in encoded(batches, tokenizer, end_id):
            sizes = np.diff(starts)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = sizes - (pieces - 1) * capacity
            begin = np.where(piece == 0, 0, short[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, short[row], capacity)
            bounds = np.append(starts[row] + begin, len(ids))
            found = pa.RecordBatch.from_arrays(
                [rows["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(begin),
                 pa.array(length), pa.array(id_checksums(ids, bounds)),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), ids)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield _shortened(found, id_type) if id_type else found

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id long, piece int, start long, length long, ids_crc32 long, ids {'binary' if id_type else 'array<int>'}")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    pieces = cut_lineage(token_pieces(docs, tokenizer, end_id, capacity).drop("ids"))
    return pack(pieces, capacity, "length", ["doc_id", "piece", "ids_crc32"])


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """sequence_id and ids: pieces joined to their places and put in order.
    A sequence holds at most ``capacity`` ids, so no group grows with the data.
    Needs unique document ids."""
    rows = pieces.select("doc_id", "piece", "ids").join(
        places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def _id_type(tokenizer: str, end_id: int) -> str:
    """Unsigned integers that hold every id: two bytes each for vocabularies up to 65,536."""
    return "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def _shortened(pieces: pa.RecordBatch, id_type: str) -> pa.RecordBatch:
    """The batch with ``ids`` as bytes, which take half the space or less on their way."""
    ids, at = pieces["ids"].flatten().to_numpy().astype(id_type), pieces.schema.get_field_index("ids")
    ends = np.cumsum(pieces["length"].to_numpy()) * ids.itemsize
    short = pa.Array.from_buffers(pa.binary(), pieces.num_rows, [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(ids.tobytes())])
    return pieces.set_column(at, "ids", short)


def _with_short_ids(pieces: DataFrame, id_type: str) -> DataFrame:
    """Rows of :func:`token_pieces` that hold whole ids, with their ids as bytes."""
    fields = ", ".join(f"{f.name} {'binary' if f.name == 'ids' else f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(lambda batches: (_shortened(batch, id_type) for batch in batches), fields)


def _with_whole_ids(sequences: DataFrame, id_type: str) -> DataFrame:
    """sequence_id, ids and pieces of rows that hold the short ids of each piece in ``_short``."""

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(short), id_type) for short in batch["_short"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["sequence_id"], pa.ListArray.from_arrays(ends, flat), batch["pieces"]],
                                             ["sequence_id", "ids", "pieces"])

    pieces = sequences.schema["pieces"].dataType.simpleString()
    return sequences.select("sequence_id", "_short", "pieces").mapInArrow(widen, f"sequence_id long, ids array<int>, pieces {pieces}")


def training_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """All documents as packed sequences: sequence_id, the ids of the sequence,
    and its pieces in order, each with doc_id, piece, start, length, ids_crc32 and
    its offset. Documents may share an id."""
    id_type = _id_type(tokenizer, end_id)
    short = token_pieces(docs, tokenizer, end_id, capacity, id_type)
    pieces = cut_lineage(short.withColumn("_row", F.monotonically_increasing_id()))
    places = pack(pieces.drop("ids"), capacity, "length", ["doc_id", "piece", "ids_crc32", "_row"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids_crc32", "ids")))
    sequences = places.join(pieces.select("_row", "ids"), "_row").groupBy("sequence_id").agg(ordered.alias("_all")).select(
        "sequence_id", F.transform("_all", lambda x: x["ids"]).alias("_short"),
        F.transform("_all", lambda x: x.dropFields("ids")).alias("pieces"))
    return _with_whole_ids(sequences, id_type)


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as possible."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            tokenizer or tokenizer_file("byte_bpe_50k.json"), 0, capacity)
