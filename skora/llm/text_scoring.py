"""Log-probability of texts under a maximum-entropy language model.

The probability of a token is that of its class given the history, times that
of the token within its class. Classes come from the last letters of a word.
The class softmax has hashed features of the history: the previous word, the
word before it without the one between (a skip feature), the last two classes
together, and two classes further back. Within a class the softmax has the
token's frequency as its only feature, so it covers any vocabulary.

Weights have a fixed size and go to every task. They are trained in rounds,
each on another part of the documents: a task takes gradient steps on its own
documents, and the changes of all tasks are averaged. Token counts have as
many entries as the corpus has distinct words, so they never travel whole:
counts and questions about rare words meet in buckets of the word hash, and
only the frequent words, a bounded table, go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.language import held_out
from skora.llm.text import LOWER_BYTE_CODES, mix, slices, word_hashes, words
from skora.session import output_dir

CLASSES = 32  # class 0 is the end of a text
HASHED = 2048
FREQUENT_WORDS = 1 << 18
ROUNDS = 3
STEP_TOKENS = 8192
RATE = 0.3
_CLASS_BITS = np.uint64(59)
END = np.uint64(1)
_PAIR = 1 + 2 * HASHED
_THIRD = _PAIR + (CLASSES + 1) ** 2
FEATURES = _THIRD + 2 * (CLASSES + 1)


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token codes of all texts in a row, each text closed by ``END``, and
    where each text starts. The top bits of a code are the token's class."""
    data, starts, ends, first = words(text)
    codes = word_hashes(data, starts, lower=True)
    last = LOWER_BYTE_CODES[data[ends - 1]] if len(ends) else np.zeros(0, np.uint64)
    before = np.where(ends - starts > 1, LOWER_BYTE_CODES[data[np.maximum(ends - 2, 0)]], np.uint64(0)) if len(ends) else last
    kind = mix(last * np.uint64(3) + before) % np.uint64(CLASSES - 1) + np.uint64(1)
    codes = (codes >> (np.uint64(64) - _CLASS_BITS)) | kind << _CLASS_BITS
    return np.insert(codes, first[1:], END), first + np.arange(len(first))


def history_features(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature numbers (token, 6) of each token's history, and its class."""
    place = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    kind = (codes >> _CLASS_BITS).astype(np.int64)

    def back(values: np.ndarray, steps: int, none: int) -> np.ndarray:
        out = np.full(len(values), none, np.int64)
        out[steps:] = values[:-steps] if steps < len(values) else []
        return np.where(place >= steps, out, none)

    hashed = (mix(codes) % np.uint64(HASHED)).astype(np.int64)
    kinds = [back(kind, i, CLASSES) for i in range(1, 5)]
    return np.stack([np.zeros(len(codes), np.int64), 1 + back(hashed, 1, 0), 1 + HASHED + back(hashed, 2, 0),
                     _PAIR + kinds[0] * (CLASSES + 1) + kinds[1], _THIRD + kinds[2],
                     _THIRD + CLASSES + 1 + kinds[3]], axis=1).astype(np.uint16), kind


def _log_softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[:, 0]]
    for column in features.T[1:]:
        logits = logits + weights[column]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def take_steps(weights: np.ndarray, spread: np.ndarray, features: np.ndarray, kind: np.ndarray) -> None:
    """Adaptive gradient steps on the class log-likelihood, in place."""
    for i in range(0, len(kind), STEP_TOKENS):
        some, target = features[i:i + STEP_TOKENS], kind[i:i + STEP_TOKENS]
        slope = np.exp(_log_softmax(weights, some))
        slope[np.arange(len(target)), target] -= 1
        for column in some.T:
            order = np.argsort(column, kind="stable")
            rows = column[order]
            opens = np.flatnonzero(np.diff(rows.astype(np.int32), prepend=-1))
            total = np.add.reduceat(slope[order], opens, axis=0)
            at = rows[opens]
            spread[at] += total * total
            weights[at] -= RATE * total / np.sqrt(spread[at])


def train_class_weights(docs: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (feature, class) after ``rounds`` rounds over disjoint parts of all rows."""
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    blocks = 16
    edges = np.linspace(0, FEATURES, blocks + 1).astype(int)
    for part in range(rounds):
        shipped = docs.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            own, spread, seen = shipped.value.copy(), np.ones((FEATURES, CLASSES), np.float32), 0
            for batch in batches:
                for cut in slices(batch, "text"):
                    codes, first = tokens(cut["text"])
                    take_steps(own, spread, *history_features(codes, first))
                    seen += len(codes)
            if seen:
                change = (own - shipped.value) * np.float32(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(blocks), pa.int32()), pa.array([seen] * blocks, pa.int64()),
                     pa.array([change[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                    ["block", "seen", "change"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    total = sums.setdefault(row["block"], [0, 0.0])
                    total[0] += row["seen"]
                    total[1] = total[1] + np.frombuffer(row["change"], np.float32).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([s[0] for s in sums.values()], pa.int64()),
                 pa.array([s[1].tobytes() for s in sums.values()], pa.binary())], ["block", "seen", "change"])

        schema = "block int, seen long, change binary"
        own_part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part).select("text")
        weights = weights.copy()
        for row in own_part.mapInArrow(learn, schema).repartition(blocks, "block").mapInArrow(add, schema).collect():
            a, b = edges[row["block"]], edges[row["block"] + 1]
            weights[a:b] += (np.frombuffer(row["change"]).reshape(b - a, CLASSES) / row["seen"]).astype(np.float32)
    return weights


def _by_bucket(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings codes of a bucket together, and the bucket borders."""
    bucket = mix(codes) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def count_tokens(docs: DataFrame, path: str, buckets: int) -> None:
    """Write (bucket, codes, counts) with the exact count of every token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part["text"])[0] for part in slices(batch, "text")]
            if not found:
                continue
            codes, counts = np.unique(np.concatenate(found), return_counts=True)
            order, edges = _by_bucket(codes, buckets)
            full = np.flatnonzero(np.diff(edges)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), *[pa.array([x[order[edges[b]:edges[b + 1]]].tobytes() for b in full], pa.binary())
                                               for x in (codes, counts.astype(np.int64))]], ["bucket", "codes", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows.setdefault(row["bucket"], []).append((row["codes"], row["counts"]))
        for bucket, parts in rows.items():
            codes, inverse = np.unique(np.frombuffer(b"".join(p[0] for p in parts), np.uint64), return_inverse=True)
            counts = np.bincount(inverse, np.frombuffer(b"".join(p[1] for p in parts), np.int64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([codes.tobytes()], pa.binary()),
                                              pa.array([counts.tobytes()], pa.binary())], ["bucket", "codes", "counts"])

    schema = "bucket int, codes binary, counts binary"
    docs.select("text").mapInArrow(count, schema).repartition("bucket").mapInArrow(merge, schema).write.parquet(path)


@dataclass
class Vocabulary:
    """Token totals overall and per class, and the counts of the frequent words."""

    total: int
    distinct: int
    class_sizes: np.ndarray  # tokens plus distinct tokens plus one, per class
    codes: np.ndarray
    counts: np.ndarray


def read_vocabulary(counted: DataFrame, frequent: int = FREQUENT_WORDS) -> Vocabulary:
    """Totals and the most frequent words, at most ``frequent`` of them."""
    levels = 64 * CLASSES

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, counts = np.frombuffer(row["codes"], np.uint64), np.frombuffer(row["counts"], np.int64)
                level = (codes >> _CLASS_BITS).astype(int) * 64 + np.log2(counts).astype(int)
                number, total = np.bincount(level, minlength=levels), np.bincount(level, counts, levels)
                at = np.flatnonzero(number)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(number[at]), pa.array(total[at].astype(np.int64))],
                                                 ["level", "words", "tokens"])

    sums = (counted.mapInArrow(tally, "level long, words long, tokens long").groupBy("level")
            .agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens")).collect())
    table = np.zeros((2, levels), np.int64)
    for row in sums:
        table[:, row["level"]] = row["words"], row["tokens"]
    by_class = table.reshape(2, CLASSES, 64).sum(axis=2)
    above = np.cumsum(table[0].reshape(CLASSES, 64).sum(axis=0)[::-1])[::-1]
    least = 1 << int(np.argmax(above <= frequent))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, counts = np.frombuffer(row["codes"], np.int64), np.frombuffer(row["counts"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(codes[counts >= least]), pa.array(counts[counts >= least])],
                                                 ["code", "n"])

    rows = counted.mapInArrow(pick, "code long, n long").toPandas()
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Vocabulary(int(table[1].sum()), int(table[0].sum()), by_class.sum(axis=0) + 1, codes[order],
                      rows["n"].to_numpy(np.int64)[order])


def score_texts(docs: DataFrame, training: Column, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score per row.

    The model learns from the rows where ``training`` holds and scores all.
    Scores are log10 probabilities of the whole text with its end. ``base_score``
    is that of single-token frequencies with one added to each count. A null
    text is an empty one and consists of its end alone. Rows are scored one by
    one, so repeated rows and null ids come back as they are. Without training
    rows every token is unknown and all classes are equally likely.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), training.alias("learn"))
    path = output_dir(spark, "token-counts")
    count_tokens(source.where("learn"), path, buckets)
    counted = spark.read.schema("bucket int, codes binary, counts binary").parquet(path)
    vocabulary = read_vocabulary(counted)
    weights = train_class_weights(source.where("learn"), rounds)
    shipped = spark.sparkContext.broadcast((vocabulary, weights))
    fields = ("kind string, row long, doc_id long, n_tokens long, n_known long, counts_score double, class_score double, "
              "bucket int, codes binary, rows binary")
    names = [f.split()[0] for f in fields.split(", ")]
    types = [pa.string(), *[pa.int64()] * 4, pa.float64(), pa.float64(), pa.int32(), pa.binary(), pa.binary()]

    def table(kind: str, n: int, **columns: object) -> pa.RecordBatch:
        columns["kind"] = [kind] * n
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in zip(names, types)], names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shipped.value
        size = np.log10(known.class_sizes)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            asked = []
            for part in slices(batch, "text"):
                codes, first = tokens(part["text"])
                features, kind = history_features(codes, first)
                log_p = np.concatenate([_log_softmax(model, features[i:i + STEP_TOKENS])[
                    np.arange(len(kind[i:i + STEP_TOKENS])), kind[i:i + STEP_TOKENS]]
                    for i in range(0, len(kind), STEP_TOKENS)]) / np.log(10) - size[kind]
                at = np.minimum(np.searchsorted(known.codes, codes), max(0, len(known.codes) - 1))
                found = known.codes[at] == codes if len(known.codes) else np.zeros(len(codes), bool)
                plain = np.where(found, np.log10(known.counts[at] + 1), 0) if len(known.codes) else np.zeros(len(codes))
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                asked.append((codes[~found], row + text[~found]))
                yield table("text", part.num_rows, row=row + np.arange(part.num_rows), doc_id=part["doc_id"].cast(pa.int64()),
                            n_tokens=np.diff(first), n_known=np.add.reduceat(found.astype(np.int64), first[:-1]),
                            counts_score=np.add.reduceat(plain, first[:-1]),
                            class_score=np.add.reduceat(log_p.astype(float), first[:-1]))
                row += part.num_rows
            if asked:
                codes, rows = (np.concatenate(x) for x in zip(*asked))
                order, edges = _by_bucket(codes, buckets)
                full = np.flatnonzero(np.diff(edges)).tolist()
                yield table("ask", len(full), bucket=full,
                            **{k: [x[order[edges[b]:edges[b + 1]]].tobytes() for b in full]
                               for k, x in (("codes", codes), ("rows", rows))})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, questions = [(b"", b"")], [(b"", b"")]
        for batch in batches:
            for r in batch.to_pylist():
                (counts if r["rows"] is None else questions).append((r["codes"], r["counts"] if r["rows"] is None else r["rows"]))
        codes, number = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*counts), (np.uint64, np.int64)))
        asked, rows = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*questions), (np.uint64, np.int64)))
        order = np.argsort(codes)
        at = np.minimum(np.searchsorted(codes[order], asked), max(0, len(codes) - 1))
        found = codes[order][at] == asked if len(codes) else np.zeros(len(asked), bool)
        texts, inverse = np.unique(rows[found], return_inverse=True)
        value = np.log10(number[order][at[found]] + 1) if len(codes) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(np.bincount(inverse, minlength=len(texts)).astype(np.int64)),
                                          pa.array(np.bincount(inverse, value, len(texts)).astype(float))],
                                         ["row", "more_known", "more_score"])

    out = output_dir(spark, "text-scores")
    source.select("doc_id", "text").mapInArrow(score, fields).write.partitionBy("kind").parquet(out)
    stored = spark.read.schema(fields).parquet(out)
    questions = stored.where("kind = 'ask'").select("bucket", "codes", F.lit(None).cast("binary").alias("counts"), "rows")
    answers = (counted.select("*", F.lit(None).cast("binary").alias("rows")).union(questions).repartition("bucket")
               .mapInArrow(answer, "row long, more_known long, more_score double").groupBy("row")
               .agg(F.sum("more_known").alias("more_known"), F.sum("more_score").alias("more_score")))
    counts_score = F.col("counts_score") + F.coalesce("more_score", F.lit(0.0))
    share = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return stored.where("kind = 'text'").join(answers, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (counts_score - F.col("n_tokens") * share).alias("base_score"), (counts_score + F.col("class_score")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a seventh of them is held out from all learning."""
    is_held = held_out(F.col("doc_id"), 7, 2)
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~is_held)
    return scored.select("doc_id", is_held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
