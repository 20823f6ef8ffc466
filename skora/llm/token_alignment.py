"""Which tokens of two tokenizers cover the same text, and how often.

Both tokenizers treat the words of a text alone, so a text can be cut before
most spaces and its parts aligned one by one. A worker aligns each distinct part
once and remembers the outcome.

Very long texts are spread over tasks in ranges of bytes. What a range yields is
a fragment: an open head up to its first cut, closed text, and an open tail from
its last cut. Two neighbours combine into a fragment again, and the left one's
tail closes with the right one's head. Combining is associative, so a tree of
small groups joins any number of ranges.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skora.llm.text import BYTE_CODES, raw, segment_hashes, slices
from skora.llm.tokens import tokenizer_file
from skora.operators.lookup import spread_lookup
from skora.session import cut_lineage, output_dir

TEXT_BYTES = 1 << 20
RANGE_BYTES = 1 << 16
FAN_IN = 8
KNOWN_PARTS = 200_000
JOINED_PARTS = 2000
PACKED_BYTES = 1 << 19
#: pair counts up to this number go to every task, 17 bytes each; beyond it they are joined by shuffling
BROADCAST_PAIRS = 2_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_BEGINS_WORD = _VISIBLE.copy()  # lead bytes of UTF-8 that begin no white space
_BEGINS_WORD[0xC3:0xF5] = True
_BEGINS_WORD[0xE1:0xE4] = False


def cuts(data: np.ndarray) -> np.ndarray:
    """Spaces before which both tokenizers start anew: one after a visible
    character that is not the last byte."""
    spaces = np.flatnonzero(data[1:-1] == 32) + 1
    before, after = data[spaces - 1], data[spaces + 1]
    return spaces[_VISIBLE[before] | ((before >= 0x80) & _BEGINS_WORD[after])]


def _byte_of_character() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {**{b: b for b in printable}, **{256 + i: b for i, b in enumerate(hidden)}}


class Aligner:
    """Aligns parts of texts; every part starts with a space."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        table = _byte_of_character()
        self.a_bytes = [bytes(table.get(ord(c), 63) for c in self.a.id_to_token(i) or "")
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted, of the parts known
        self.entry = np.zeros(0, np.int64)  # the number of each in the lists below
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.intact = np.zeros(0, bool)
        self.groups: list[bytes] = []  # each ends in a semicolon
        self.links = np.zeros(0, np.int64)  # a << 32 | b
        self.first_link = np.zeros(1, np.int64)

    def _tokens(self, text: bytes) -> tuple[list[int], list[int]] | None:
        """The ids of both tokenizers, unless one can't give the text back."""
        words = text.decode()
        a = self.a.encode_batch_fast([words], add_special_tokens=False)[0].ids
        b = self.b.encode(words[1:])  # it adds the space itself
        a_bytes, b_bytes = self.a_bytes, self.b_bytes
        return (a, b) if b"".join([a_bytes[i] for i in a]) == text == b"".join([b_bytes[i] for i in b]) else None

    def _align(self, parts: list[bytes]) -> None:
        """Append the alignment of new parts to the lists. Parts that can stand
        side by side go through the tokenizers together."""
        found, intact = [], np.ones(len(parts), bool)
        joins = [_BEGINS_WORD[p[1]] and p[-1] > 32 for p in parts]
        edges = [i for i in range(1, len(parts)) if i % JOINED_PARTS == 0 or not (joins[i - 1] and joins[i])]
        todo = list(zip([0, *edges], [*edges, len(parts)]))[::-1]
        while todo:
            i, j = todo.pop()
            ids = self._tokens(b"".join(parts[i:j]))
            if ids is not None:
                found.append(ids)
            elif j - i > 1:
                todo += [((i + j) // 2, j), (i, (i + j) // 2)]
            else:
                intact[i] = False
        ids = [np.array([i for x in found for i in x[side]], np.int64) for side in (0, 1)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip((self.a_sizes, self.b_sizes), ids)]
        part_ends = np.cumsum(np.array([len(p) for p in parts]) * intact)
        common = np.intersect1d(*ends, assume_unique=True)
        pieces = np.sort(np.concatenate(ends))
        pieces = pieces[np.diff(pieces, prepend=0) > 0]  # each stretch between two ends lies in one token of either side
        links = (ids[0][np.searchsorted(ends[0], pieces)] << 32) | ids[1][np.searchsorted(ends[1], pieces)]
        below = [np.searchsorted(x, part_ends, side="right") for x in (*ends, common, pieces)]
        # every token in the order of the groups, with what follows it
        group = np.concatenate([np.searchsorted(common, e) for e in ends])
        side = np.repeat([0, 1], [len(i) for i in ids])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side = group[order], side[order]
        closes = np.append((np.diff(group) != 0) | (np.diff(side) != 0), True)[:len(group)]
        mark = np.where(closes, np.where(side == 0, 1, 2), 0)
        words = [f"{i}{',|;'[m]}" for i, m in zip(np.concatenate(ids)[order].tolist(), mark.tolist())]
        bounds = np.concatenate([[0], below[0] + below[1]]).tolist()
        self.groups += ["".join(words[i:j]).encode() for i, j in zip(bounds[:-1], bounds[1:])]
        self.counts = np.concatenate([self.counts, np.diff(np.column_stack(below), axis=0, prepend=0)])
        self.intact = np.concatenate([self.intact, intact])
        self.links = np.concatenate([self.links, links])
        self.first_link = np.concatenate([self.first_link, self.first_link[-1] + below[3]])

    def parts(self, column: pa.Array, add_space: bool) -> tuple[np.ndarray, np.ndarray]:
        """The entries of all parts in a row, and the first part of each text
        (one entry more than texts)."""
        data, offsets = raw(column)
        if add_space:
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], 32)
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        begins = offsets[:-1][np.diff(offsets) > 0]
        inner = cuts(data)
        last = np.zeros(len(data), bool)
        last[offsets[1:][np.diff(offsets) > 0] - 1] = True
        inner = inner[~last[inner]]
        starts = np.union1d(begins, inner)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
        hashes, first, inverse = np.unique(segment_hashes(data, starts, BYTE_CODES), return_index=True, return_inverse=True)
        new = np.flatnonzero(np.append(self.hashes, ~hashes[-1:])[np.searchsorted(self.hashes, hashes)] != hashes)
        if len(new):
            ends, blob = np.append(starts, len(data)), data.tobytes()
            numbers = len(self.groups) + np.arange(len(new))
            self._align([blob[i:j] for i, j in zip(starts[first[new]].tolist(), ends[first[new] + 1].tolist())])
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.entry = np.insert(self.hashes, at, hashes[new]), np.insert(self.entry, at, numbers)
        return self.entry[np.searchsorted(self.hashes, hashes)][inverse], np.searchsorted(starts, offsets)


@functools.lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """One aligner per Python worker, shared by the tasks it runs."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values between each two entries of ``first``."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[first], axis=0)


def _combine(pieces: list[tuple[int, bytes, bytes | None]]) -> tuple[tuple[int, bytes, int, bytes | None], list[tuple[int, bytes]]]:
    """Join neighbouring fragments (start, head, tail start, tail) into one, and
    list the texts that close between them. Without a cut there is no tail."""
    start, head, tail_start, tail = pieces[0]
    closed = []
    for _, next_head, next_start, next_tail in pieces[1:]:
        if tail is None:
            head += next_head
        elif next_tail is None:
            tail += next_head
        else:
            closed.append((tail_start, tail + next_head))
        if next_tail is not None:
            tail_start, tail = next_start, next_tail
    return (start, head, tail_start, tail), closed


_FRAGMENT = "row long, level long, start long, head binary, tail_start long, tail binary, closed binary"


def _fragment_table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in _FRAGMENT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def closed_texts(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Cut long texts (row, text) into texts that can be aligned alone: row,
    start and text, each starting with a space.

    The ranges of a text are numbered; groups of neighbours combine level by
    level until one fragment is left for each text. Only open ends travel.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                data = b" " + text.as_buffer().to_pybytes()
                for number, start in enumerate(range(0, len(data), range_bytes)):
                    part = data[start:start + range_bytes]
                    found = cuts(np.frombuffer(part, np.uint8))
                    if not len(found):
                        yield _fragment_table([(row, number, start, part, None, None, None)])
                        continue
                    a, b = int(found[0]), int(found[-1])
                    rows = [(row, number, start, part[:a], start + b, part[b:], None)]
                    yield _fragment_table(rows + ([(row, None, start + a, None, None, None, part[a:b])] if b > a else []))

    def join(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["start"])
        row, level = rows[0]["row"], rows[0]["level"] // FAN_IN
        whole, closed = _combine([(r["start"], r["head"], r["tail_start"], r["tail"]) for r in rows])
        return pa.Table.from_batches([_fragment_table(
            [(row, level, *whole, None)] + [(row, None, start, None, None, None, text) for start, text in closed])])

    level = cut_lineage(docs.mapInArrow(split, _FRAGMENT))
    done = [level.where("closed is not null").select("row", "start", F.col("closed").alias("text"))]
    ranges = (level.agg(F.max("level")).first()[0] or 0) + 1
    while ranges > 1:
        level = cut_lineage(level.where("closed is null").groupBy("row", F.expr(f"level div {FAN_IN}")).applyInArrow(join, _FRAGMENT))
        done.append(level.where("closed is not null").select("row", "start", F.col("closed").alias("text")))
        ranges = -(-ranges // FAN_IN)
    last = level.where("closed is null")
    done += [last.select("row", "start", F.col("head").alias("text")),
             last.where("tail is not null").select("row", F.col("tail_start").alias("start"), F.col("tail").alias("text"))]
    return functools.reduce(DataFrame.unionAll, done)


def _packed(links: np.ndarray) -> bytes:
    """Links as compressed bytes, those of equal weight together."""
    return pa.compress(links.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _describe(texts: DataFrame, tokenizers: tuple[str, str], whole: bool) -> DataFrame:
    """The numbers of each text and its packed links in place of the text. A ``whole`` text gets the digest of its groups; a cut of
    one keeps the groups, and tells whether both tokenizers give its text back."""
    keys = [f for f in texts.schema if f.name != "text"]
    kinds = {f.name: f.dataType.simpleString() for f in keys} | dict.fromkeys(COUNTS, "long") | {
        "links": "binary"} | ({"groups_sha256": "string"} if whole else {"groups": "binary", "intact": "boolean"})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*tokenizers)
        for batch in batches:
            for cut in slices(batch, "text", TEXT_BYTES):
                if len(known.groups) > KNOWN_PARTS:
                    known.forget()
                parts, first = known.parts(cut["text"], add_space=whole)
                intact = _sums(~known.intact[parts], first) == 0
                columns = [cut[f.name] for f in keys]
                numbers = _sums(known.counts[parts], first) * intact[:, None]
                columns += [pa.array(x) for x in numbers.T]
                used = parts[np.repeat(intact, np.diff(first))]
                n = np.diff(known.first_link)[used]
                links = known.links[np.repeat(known.first_link[used] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                ends = np.concatenate([[0], np.cumsum(numbers[:, COUNTS.index("n_links")])]).tolist()
                columns.append(pa.array([_packed(links[i:j]) for i, j in zip(ends[:-1], ends[1:])], pa.binary()))
                groups = [b"".join([known.groups[i] for i in parts[a:b].tolist()]) if ok else b""
                          for a, b, ok in zip(first[:-1].tolist(), first[1:].tolist(), intact.tolist())]
                columns += [pa.array([hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in groups], pa.string())
                            ] if whole else [pa.array(groups, pa.binary()), pa.array(intact)]
                yield pa.RecordBatch.from_arrays(columns, [*kinds])

    return texts.mapInArrow(describe, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Small cuts of the batches, each with all its links in a row."""
    for batch in batches:
        for cut in slices(batch, "links", PACKED_BYTES):
            texts = [np.frombuffer(pa.decompress(data.as_buffer(), 8 * n, "zstd"), np.uint8).reshape(8, n).T.ravel()
                     for data, n in zip(cut["links"], cut["n_links"].to_pylist())]
            yield cut, np.concatenate([*texts, np.zeros(0, np.uint8)]).view(np.int64)


def _count_links(described: DataFrame) -> DataFrame:
    """a, b and links: how often each pair of ids is linked, summed in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)),
                                               pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(links)], ["a", "b", "links"])

        for _, found in _unpacked(batches):
            found = np.sort(found)
            opens = np.flatnonzero(np.diff(found, prepend=-1))
            pairs, at = np.unique(np.concatenate([pairs, found[opens]]), return_inverse=True)
            links = np.bincount(at, np.concatenate([links, np.diff(opens, append=len(found))]), len(pairs)).astype(np.int64)
            if len(pairs) > BROADCAST_PAIRS:
                yield table()
                pairs, links = pairs[:0], links[:0]
        yield table()

    return described.select("n_links", "links").mapInArrow(count, "a int, b int, links long")


def _link_sums(described: DataFrame, pairs: DataFrame, broadcast: bool) -> DataFrame:
    """row, n_best and count_sum over the links of each row."""
    described = described.select("row", "n_links", "links")
    if not broadcast:

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cut, links in _unpacked(batches):
                row = np.repeat(cut["row"].to_numpy(), cut["n_links"].to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array((links >> 32).astype(np.int32)),
                                                  pa.array((links & 0xFFFFFFFF).astype(np.int32))], ["row", "a", "b"])

        found = spread_lookup(described.mapInArrow(spread, "row long, a int, b int"), pairs, ["a", "b"], ["row"]).select(
            "row", F.col("best").cast("long"), "links")
    else:
        table = pairs.toArrow().combine_chunks()
        known = (table["a"].to_numpy().astype(np.int64) << 32) | table["b"].to_numpy()
        order = np.argsort(known)
        known, values = known[order], np.column_stack([table["best"].to_numpy(), table["links"].to_numpy()])[order]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cut, links in _unpacked(batches):
                links, at = np.unique(links, return_inverse=True)
                first = np.concatenate([[0], np.cumsum(cut["n_links"].to_numpy())])
                sums = _sums(values[np.searchsorted(known, links)][at], first)
                yield pa.RecordBatch.from_arrays([cut["row"], *map(pa.array, sums.T)], ["row", "best", "links"])

        found = described.mapInArrow(add, "row long, best long, links long")
    return found.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("links").alias("count_sum"))


def _digests(cuts_of_texts: DataFrame) -> DataFrame:
    """row, the counts and groups_sha256 of texts that come in cuts. A task
    reads the cuts of a text in order and keeps one of them at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total, state, tail = None, None, None, b""

        def finished() -> pa.RecordBatch:
            state.update(tail[:-1])
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (row, *total.tolist(), state.hexdigest())],
                                              ["row", *COUNTS, "groups_sha256"])

        for batch in batches:
            numbers = np.column_stack([batch[name].to_numpy() for name in COUNTS])
            for i, (key, groups) in enumerate(zip(batch["row"].to_pylist(), batch["groups"])):
                if key != row:
                    if row is not None:
                        yield finished()
                    row, total, state, tail = key, np.zeros(len(COUNTS), np.int64), hashlib.sha256(), b""
                state.update(tail)
                total, tail = total + numbers[i], groups.as_py()
        if row is not None:
            yield finished()

    return cuts_of_texts.select("row", "start", *COUNTS, "groups").repartition("row").sortWithinPartitions(
        "row", "start").mapInArrow(digest, f"row long, {', '.join(f'{name} long' for name in COUNTS)}, groups_sha256 string")


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, range_bytes: int = RANGE_BYTES,
                 broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align the tokens of every text (doc_id, text) in both tokenizers.

    Returns doc_id, n_a and n_b (tokens of the byte-level and of the piece
    tokenizer), n_groups (stretches of text at whose ends tokens of both end),
    n_links (pairs of tokens that overlap), n_best (links whose pair of ids is
    the most frequent one of its second id in the corpus), count_sum (over the
    links, how often the corpus links their ids) and groups_sha256, the digest of
    all groups as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer can't give back
    unchanged, has no tokens: zeros and an empty digest. Each row is a text of
    its own, whatever its id; other columns are ignored. Texts above
    ``range_bytes`` are spread over tasks. Pair counts are sent to all tasks if
    there are at most ``broadcast_pairs``, else joined.
    """
    spark = docs.sparkSession
    tokenizers = (byte_tokenizer, piece_tokenizer)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") > range_bytes

    def written(table: DataFrame, name: str) -> DataFrame:
        path = output_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    long = written(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = closed_texts(long.select("row", "text"), range_bytes).repartition("row", "start")
    parts = written(_describe(parts, tokenizers, whole=False), "aligned-parts")
    damaged = parts.where(~F.col("intact")).select("row").distinct()
    parts = parts.join(damaged, "row", "left_anti")
    texts = written(_describe(docs.where(~is_long), tokenizers, whole=True).withColumn(
        "row", F.monotonically_increasing_id()), "aligned-texts")

    links = _count_links(texts).unionAll(_count_links(parts)).groupBy("a", "b").agg(F.sum("links").alias("links"))
    most = F.max("links").over(Window.partitionBy("b"))  # at most one row for each id of the other side
    pairs = cut_lineage(links.withColumn("best", F.col("links") == most))
    broadcast = pairs.count() <= broadcast_pairs
    long = long.select("row", "doc_id").join(_digests(parts), "row", "left")
    return functools.reduce(DataFrame.unionAll, [
        rows.join(_link_sums(described, pairs, broadcast), "row", "left")
        .fillna(0, [*COUNTS, "n_best", "count_sum"]).fillna("", ["groups_sha256"])
        .select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
        for rows, described in ((texts.drop("links"), texts), (long, parts))])


def document_token_alignment(spark: SparkSession, sf_dir: str, byte_tokenizer: str | None = None,
                             piece_tokenizer: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every
    document, to carry labels or scores from one vocabulary to the other."""
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        byte_tokenizer or tokenizer_file("byte_bpe_50k.json"),
                        piece_tokenizer or tokenizer_file("piece_bpe_32k.model"))
