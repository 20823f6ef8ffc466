"""Exact removal of passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words. The smallest hash of any ``CORE``
words in a window is its minimiser; equal windows have equal minimisers, and
neighbouring windows mostly share one. Runs of windows with the same minimiser
(super-k-mers) are therefore handled as one unit:

1. Only minimisers travel at first. A run whose minimiser occurs nowhere else
   cannot hold a repeated window and goes no further.
2. The words of each remaining run travel as one packed string to the bucket of
   its minimiser, where sorting all windows by content and place finds every
   occurrence after the first.
3. The places found are cut out of their documents.

Before anything is shuffled, a task settles the repeats among its own
documents and sends each content once, so a passage in a third of all documents
arrives once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.text import mix, run_hashes, slices, word_hashes, words

WINDOW = 20
CORE = 8
_PLACE = np.uint64(12)


def super_windows(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, first window, number of windows, minimiser) of each run of windows
    that share a minimiser. ``first`` has the first word of each text."""
    core = min(CORE, window)
    values = run_hashes(hashes, core)
    low = (values >> _PLACE << _PLACE) | (np.arange(len(values), dtype=np.uint64) & np.uint64((1 << 12) - 1))
    have, need = 1, window - core + 1
    while have < need:
        step = min(have, need - have)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        have += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(low)]
    at = np.flatnonzero(np.arange(len(low)) + window <= first[text + 1])
    key, text = low[at], text[at]
    opens = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])]))[:len(at)]
    return text[opens], at[opens] - first[text[opens]], np.diff(opens, append=len(at)), key[opens] >> _PLACE


def _later(content: np.ndarray, check: np.ndarray, doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each window's content also starts at an earlier place."""
    order = np.lexsort((start, version, doc, check, content))
    c, k, d, v, s = content[order], check[order], doc[order], version[order], start[order]
    opens = np.concatenate([[True], (c[1:] != c[:-1]) | (k[1:] != k[:-1])])[:len(c)]
    lead = np.maximum.accumulate(np.where(opens, np.arange(len(c)), 0))
    later = np.empty(len(c), bool)
    later[order] = (d != d[lead]) | (v != v[lead]) | (s != s[lead])
    return later


class _Windows:
    """Windows of packed runs: content hashes and places."""

    def __init__(self, window: int):
        self.window = window
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, packed: pa.Array, doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> None:
        data, starts, _, first = words(packed)
        hashes = word_hashes(data, starts, lower=False)
        run = np.repeat(np.arange(len(doc)), np.maximum(0, np.diff(first) - self.window + 1))
        place = np.arange(len(run)) - np.searchsorted(run, run)
        at = first[run] + place
        self.parts.append((run_hashes(hashes, self.window)[at], run_hashes(mix(hashes), self.window)[at],
                           doc[run], version[run], start[run] + place, run))

    def later(self) -> tuple[np.ndarray, ...]:
        """(repeats an earlier window, doc, version, start, run) of all windows."""
        if not self.parts:
            return np.zeros(0, bool), *[np.zeros(0, np.int64)] * 4
        content, check, *place, run = (np.concatenate(x) for x in zip(*self.parts))
        return _later(content, check, *place), *place, run


def _stretches(doc: np.ndarray, version: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(doc, version, from, to) of the words that the given windows cover, in word places."""
    order = np.lexsort((start, version, doc))
    doc, version, start = doc[order], version[order], start[order]
    opens = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
                                           | (start[1:] > start[:-1] + window)])[:len(doc)])
    ends = np.append(opens[1:], len(doc)) - 1
    return doc[opens], version[opens], start[opens], start[ends[:len(opens)]] + window


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, which compresses small numbers well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, version and runs (first window, windows) whose minimiser occurs again."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "core", "doc", "version", "start", "n", "sure"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch, "text"):
                data, starts, _, first = words(part["text"])
                text, start, n, core = super_windows(word_hashes(data, starts, lower=False), first, window)
                found.append((part["doc_id"].to_numpy()[text], part["version"].to_numpy()[text], start, n, core))
            if not found or not sum(len(f[0]) for f in found):
                continue
            doc, version, start, n, core = (np.concatenate(x) for x in zip(*found))
            _, lead, inverse, counts = np.unique(core, return_index=True, return_inverse=True, return_counts=True)
            sure = counts[inverse] > 1
            known = sure & (lead[inverse] != np.arange(len(core)))  # one of them is enough to warn the others
            route = np.where(known, mix(doc.astype(np.uint64)), core) % np.uint64(buckets)
            order = np.argsort(route, kind="stable")
            edges = np.searchsorted(route[order], np.arange(buckets + 1))
            rows = [(b, *[_planes(x[order[edges[b]:edges[b + 1]]]) for x in (
                (core >> np.uint64(16)).astype(np.uint32), doc.astype(np.int64), version.astype(np.int64), start.astype(np.uint32),
                n.astype(np.uint32), sure.astype(np.uint8))]) for b in np.flatnonzero(np.diff(edges)).tolist()]
            kinds = [pa.int32(), *[pa.binary()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        kinds = {"core": np.uint32, "doc": np.int64, "version": np.int64, "start": np.uint32, "n": np.uint32, "sure": np.uint8}
        core, doc, version, start, n, sure = (np.concatenate([_from_planes(r[k], t) for r in rows]) for k, t in kinds.items())
        bucket = np.repeat([r["bucket"] for r in rows], [len(r["sure"]) for r in rows]).astype(np.uint64)
        _, inverse, counts = np.unique(core | bucket << np.uint64(32), return_inverse=True, return_counts=True)
        kept = np.flatnonzero((sure > 0) | (counts[inverse] > 1))
        for i in range(0, len(kept), 100_000):
            at = kept[i:i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[at]), pa.array(version[at]), pa.array(start[at].astype(np.int32)), pa.array(n[at].astype(np.int32))],
                ["doc_id", "version", "start", "n"])

    return (docs.mapInArrow(send, "bucket int, core binary, doc binary, version binary, start binary, n binary, sure binary")
            .repartition("bucket").mapInArrow(meet, "doc_id long, version long, start int, n int")
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("runs")))


def _kept(data: bytes, cut: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Words, words removed, and the others joined by one space."""
    every = data.split()
    if not cut:
        return len(every), 0, b" ".join(every)
    gone = np.zeros(len(every), bool)
    for start, stop in cut:
        gone[start:stop] = True
    return len(every), int(gone.sum()), b" ".join([w for w, g in zip(every, gone.tolist()) if not g])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every row.

    A word goes if a window of ``window`` words that covers it also starts at an
    earlier place: in a document with a smaller doc_id, or earlier in the same
    one. Kept words are joined by single spaces. A null text is an empty one. A
    null doc_id sorts before all others. Rows that share a doc_id, or have none,
    are documents of their own in the order of a hash of their texts; only rows
    that are equal in both count as one document and keep the same words. An
    empty table gives an empty result.
    """
    # shuffled once: both joins below read the same exchange
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                         F.xxhash64("text").alias("version"),
                         F.coalesce(F.col("text"), F.lit("")).alias("text"), F.col("doc_id").isNull().alias("unnamed"))
    texts = source.repartition("doc_id", "version")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cuts that a task can tell by itself (start, stop) and the runs
        that have to meet others (start, data)."""
        for part in (part for batch in batches for part in slices(batch, "text")):
            data, starts, ends, first = words(part["text"])
            runs, sizes = part["runs"].flatten(), pc.list_value_length(part["runs"]).to_numpy()
            text = np.repeat(np.arange(part.num_rows), sizes)
            start, n = runs.field("start").to_numpy().astype(np.int64), runs.field("n").to_numpy()
            inside = start + n + window - 1 <= np.diff(first)[text]
            text, start, n = text[inside], start[inside], n[inside]
            blob = data.tobytes()
            begin, end = starts[first[text] + start], ends[first[text] + start + n + window - 2]
            packed = pa.array([blob[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())
            doc, version = part["doc_id"].to_numpy()[text], part["version"].to_numpy()[text]
            found = _Windows(window)
            found.add(packed, doc, version, start)
            later, *place, w_run = found.later()
            cut = _stretches(*(x[later] for x in place), window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(cut[0].astype(np.uint64)).astype(np.int64)), *map(pa.array, cut), pa.nulls(len(cut[0]), pa.binary())], names)
            fresh = np.unique(w_run[~later])
            core = super_windows(word_hashes(data, starts, lower=False), first, window)
            bucket = core[3][np.searchsorted(first[core[0]] + core[1], (first[text] + start)[fresh], side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int64)), pa.array(doc[fresh]), pa.array(version[fresh]), pa.array(start[fresh]),
                 pa.nulls(len(fresh), pa.int64()), packed.take(pa.array(fresh))], names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Windows(window)
        for batch in batches:
            known = pc.is_valid(batch["stop"])
            yield batch.filter(known).select(names[1:5])
            runs = batch.filter(pc.invert(known))
            found.add(runs["data"], *(runs[name].to_numpy() for name in names[1:4]))
        later, *place, _ = found.later()
        yield pa.RecordBatch.from_arrays([*map(pa.array, _stretches(*(x[later] for x in place), window))], names[1:5])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            done = [_kept(text.as_buffer().to_pybytes(), [(c["start"], c["stop"]) for c in spans or []])
                    for text, spans in zip(part["text"], part["cuts"].to_pylist())]
            ids = pc.if_else(part["unnamed"], pa.scalar(None, pa.int64()), part["doc_id"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.int64()),
                 pa.array([d[2].decode() for d in done], pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    fields = "bucket long, doc_id long, version long, start long, stop long, data binary"
    names = [f.split()[0] for f in fields.split(", ")]
    cuts = (texts.join(_repeated_runs(source, window), ["doc_id", "version"]).mapInArrow(pack, fields)
            .repartition("bucket").mapInArrow(settle, "doc_id long, version long, start long, stop long")
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("cuts")))
    return texts.join(cuts, ["doc_id", "version"], "left").mapInArrow(
        finish, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept text of every document."""
    kept = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
