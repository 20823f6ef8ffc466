"""Benchmark passages in documents, exact or slightly edited.

An item of n characters that appears with at most e edits shares at least
n + 1 - q - q * e of its q-grams with the passage (the q-gram lemma), and the
shared ones lie on diagonals (document position less item position) that differ
by at most e. So each task counts shared q-grams per item in overlapping bands
of diagonals, keeps the bands that reach the bound, and verifies only those by
an alignment restricted to the band.

A document may also repeat only a part of a long item. So the same count runs
over every stretch of ``PASSAGE`` bytes of an item that begins with a shared
q-gram, and stretches that are confirmed and overlap are reported as one.

The items are shipped to the tasks in slices of bounded size, one pass over
the documents for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skora.llm.text import LOWER_BYTE_CODES, SPACE, mix, raw, slices

Q = 8
EDIT_SHARE = 0.08
#: bytes of an item that show where they come from without the rest of it
PASSAGE = 64
#: bytes of benchmark text that are sent to every task at once
SLICE_CHARS = 8 << 20
#: bytes of items and texts that are aligned at once
ALIGN_CELLS = 1 << 20
_CODES = LOWER_BYTE_CODES.copy()
_CODES[SPACE] = LOWER_BYTE_CODES[32]
_PACE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_CELL_BITS = 20
_LETTERS = np.unique(_CODES, return_inverse=True)[1].astype(np.int16)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position on; A-Z count as a-z and
    all white space alike."""
    code = _CODES[data]
    n = max(0, len(code) - Q + 1)
    out = np.zeros(n, np.uint64)
    for i in range(Q):
        out = out * _PACE + code[i:i + n]
    return mix(out)


def edit_budget(length: np.ndarray, share: float = EDIT_SHARE) -> np.ndarray:
    """Edits allowed in an item; short items get fewer, so that the lemma still
    asks for at least one shared q-gram."""
    return np.maximum(0, np.minimum((length * share).astype(int), (length - Q) // Q))


@dataclass
class Items:
    """A slice of the benchmark: texts, and an index of their q-grams."""

    ids: np.ndarray
    texts: list[np.ndarray]
    grams: np.ndarray  # sorted
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray  # by the top bits of a q-gram's hash
    letters: np.ndarray  # of all texts in a row
    opens: np.ndarray  # where each text starts in them

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> Items:
        data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        grams = [_grams(d) for d in data]
        item = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[every >> np.uint64(64 - _FILTER_BITS)] = True
        opens = np.cumsum([0, *map(len, data)])[:-1]
        return cls(np.array(ids, np.int64), data, every[order], item[order], place[order], present, _LETTERS[np.concatenate(data)], opens)

    def shared(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and place in the item of every q-gram that a text shares with an item, by position."""
        grams = _grams(data)
        at = np.flatnonzero(self.present[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, grams[at], side="left")
        hits = np.searchsorted(self.grams, grams[at], side="right") - low
        at, low, hits = at[hits > 0], low[hits > 0], hits[hits > 0]
        entry = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
        at = np.repeat(at, hits)
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + Q <= offsets[text + 1]
        return at[whole], self.item[entry[whole]], self.place[entry[whole]]

    def regions(self, data: np.ndarray, offsets: np.ndarray, at: np.ndarray, item: np.ndarray,
                place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and first byte of every band that reaches the bound. Of two
        such bands that overlap, the first is enough: its alignment covers both."""
        diagonal = at - place
        length = np.array([len(t) for t in self.texts])
        budget = edit_budget(length)
        width = 2 * (budget + 1)  # two bands cover each diagonal, and any e + 1 neighbours share one
        bound = length + 1 - Q - Q * budget
        below = length // width + 2  # bands before the first byte of the data
        span = np.int64(len(data) + int(below.max(initial=0)) + 2)
        found = []
        for shift in (0, 1):
            moved = shift * (budget + 1)
            band = (diagonal + moved[item]) // width[item] + below[item]
            _, first, counts = np.unique(item * span + band, return_index=True, return_counts=True)
            first = first[counts >= bound[item[first]]]
            number = item[first]
            text = np.searchsorted(offsets, at[first], side="right") - 1
            found.append(np.stack([text, number, (band[first] - below[number]) * width[number] - moved[number]]))
        found = np.concatenate(found, axis=1)
        text, number, start = found[:, np.lexsort(found[::-1])]
        follows = (np.diff(text, prepend=-1) == 0) & (np.diff(number, prepend=-1) == 0) & (np.diff(start, prepend=0) == budget[number] + 1)
        place = np.arange(len(text))
        keep = (place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0
        return text[keep], number[keep], start[keep]


def banded_edits(item: np.ndarray, passage: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and a stretch of ``passage`` that starts at
    one of its first ``width`` bytes, and the end of that stretch. Diagonals
    outside the band are not looked at."""
    far = len(item) + len(passage) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # row[d]: item[:i] against passage up to i + d
    padded = np.concatenate([passage, np.full(max(0, len(item) + width - len(passage)), -1)])
    for i, code in enumerate(item):
        change = row + (padded[i:i + width] != code)
        drop = np.append(row[1:], far) + 1  # a byte of the item is missing in the passage
        best = np.minimum(change, drop)
        row = np.minimum.accumulate(best - steps) + steps  # extra bytes in the passage
    end = int(row.argmin())
    return int(row[end]), min(len(passage), len(item) + end)


def _whole_items(data: np.ndarray, offsets: np.ndarray, items: Items, text: np.ndarray, item: np.ndarray,
                 start: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, end in the data, edits) of the regions that hold their item
    within its budget. Items of one budget, whose lengths are close, advance
    together, and a region is given up as soon as it needs more edits."""
    length = np.array([len(t) for t in items.texts])[item]
    budgets = edit_budget(length)
    order = np.argsort(budgets, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(budgets[order])) + 1) if len(order) else []
    for group in groups:
        budget = int(budgets[group[0]])
        steps = np.arange(4 * budget + 4, dtype=np.int32)
        size = int(length[group].max())
        for some in np.split(group, range(ALIGN_CELLS // (size + len(steps)) + 1, len(group), ALIGN_CELLS // (size + len(steps)) + 1)):
            wanted = np.full((len(some), size), -2, np.int16)
            for row, number in zip(wanted, item[some]):
                row[:len(items.texts[number])] = _LETTERS[items.texts[number]]
            # nothing stands before the text, but a passage at its start may lose letters and move there
            begin = start[some] - budget
            stop = np.minimum(offsets[text[some] + 1], start[some] + length[some] + 4 * budget + 4)
            where = begin[:, None] + np.arange(size + len(steps))
            inside = (where >= offsets[text[some]][:, None]) & (where < stop[:, None])
            found = np.where(inside, _LETTERS[data[np.clip(where, 0, len(data) - 1)]], -1).astype(np.int16)
            edits = np.zeros((len(some), len(steps)), np.int32)  # edits[d]: the item so far against the data up to d bytes further
            for i in range(size):
                best = edits + (found[:, i:i + len(steps)] != wanted[:, i:i + 1])
                best[:, :-1] = np.minimum(best[:, :-1], edits[:, 1:] + 1)  # a byte of the item is missing in the data
                edits = np.minimum.accumulate(best - steps, axis=1) + steps  # extra bytes in the data
                least = edits.min(axis=1)
                for row in np.flatnonzero((length[some] == i + 1) & (least <= budget)):
                    one, end = some[row], i + 1 + int(edits[row].argmin())
                    yield int(text[one]), int(item[one]), int(min(stop[row], begin[row] + end)), int(least[row])
                alive = (least <= budget) & (length[some] > i + 1)
                if 4 * alive.sum() < 3 * len(some) or not alive.any():
                    some, wanted, found, edits, begin, stop = (x[alive] for x in (some, wanted, found, edits, begin, stop))
                    if not len(some):
                        break


def _dense(at: np.ndarray, item: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which shared q-grams begin a stretch of ``PASSAGE`` bytes of their item that reaches the bound."""
    budget = int(edit_budget(np.array(PASSAGE)))
    bound = PASSAGE + 1 - Q - Q * budget
    diagonal = at - place - int((at - place).min(initial=0))
    dense = np.zeros(len(at), bool)
    for shift in (0, budget + 1):
        band = (diagonal + shift) // (2 * budget + 2)
        order = np.lexsort((place, band, item))
        opens = (np.diff(item[order], prepend=-1) != 0) | (np.diff(band[order], prepend=-1) != 0)
        line = np.cumsum(opens) * (int(place.max(initial=0)) + PASSAGE) + place[order]
        count = np.searchsorted(line, line + PASSAGE - Q, side="right") - np.searchsorted(line, line, side="left")
        dense[order[count >= bound]] = True
    return dense


def _passage_edits(wanted: np.ndarray, found: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each row of ``wanted`` and a stretch of the same row
    of ``found`` that starts at byte ``budget``, and how much longer than the
    wanted row that stretch is. All rows advance together."""
    steps = np.arange(2 * budget + 1)
    row = np.tile(np.where(steps < budget, PASSAGE, steps - budget), (len(wanted), 1))
    for i in range(wanted.shape[1]):
        best = row + (found[:, i:i + len(steps)] != wanted[:, i:i + 1])
        best[:, :-1] = np.minimum(best[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(best - steps, axis=1) + steps
    end = row.argmin(axis=1)
    return row[np.arange(len(row)), end], end - budget


def _may_match(wanted: np.ndarray, found: np.ndarray, budget: int) -> np.ndarray:
    """The rows that ``_passage_edits`` may find within the budget. They are
    compared from their ends, since all begin alike, and given up early."""
    steps = np.arange(2 * budget + 1, dtype=np.int16)
    rows, edits = np.arange(len(wanted)), np.zeros((len(wanted), len(steps)), np.int16)
    for i in reversed(range(wanted.shape[1])):
        best = edits + (found[:, i:i + len(steps)] != wanted[:, i:i + 1])
        best[:, 1:] = np.minimum(best[:, 1:], edits[:, :-1] + 1)
        edits = np.minimum.accumulate((best + steps)[:, ::-1], axis=1)[:, ::-1] - steps
        if i % 4 == 0:
            alive = edits.min(axis=1) <= budget
            if 4 * alive.sum() < 3 * len(rows) or i == 0:
                rows, edits, wanted, found = rows[alive], edits[alive], wanted[alive], found[alive]
    return rows


def _parts(data: np.ndarray, offsets: np.ndarray, items: Items, at: np.ndarray, item: np.ndarray, place: np.ndarray,
           known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of the parts of items in the texts,
    outside the ``known`` (item, start, end) of whole ones."""
    budget = int(edit_budget(np.array(PASSAGE)))
    # the diagonals of a passage lie in two neighbouring cells of budget + 1 or more; a cell may hold other items too
    cell = ((at - place) // (budget + 1) + item * 0x9E3779B1) & ((1 << _CELL_BITS) - 1)
    full = np.bincount(cell, minlength=1 << _CELL_BITS)
    some = full + np.maximum(np.roll(full, 1), np.roll(full, -1)) >= PASSAGE + 1 - Q - Q * budget
    keep = some[cell]
    for number, start, end in known:
        a, b = np.searchsorted(at, (start, end))
        keep[a:b] &= item[a:b] != number
    at, item, place = hits = at[keep], item[keep], place[keep]
    length = np.array([len(t) for t in items.texts])
    first = np.flatnonzero(_dense(at, item, place) & (place + PASSAGE <= length[item]))
    at, item, place = at[first], item[first], place[first]
    text = np.searchsorted(offsets, at, side="right") - 1
    edits, longer = np.full(len(at), budget + 1), np.zeros(len(at), np.int64)
    for i in range(0, len(at), 4096):
        some = slice(i, i + 4096)
        wanted = items.letters[(items.opens[item[some]] + place[some])[:, None] + np.arange(PASSAGE)]
        where = at[some, None] + np.arange(-budget, PASSAGE + budget)
        inside = (where >= at[some, None]) & (where < offsets[text[some] + 1][:, None])
        found = np.where(inside, _LETTERS[data[np.clip(where, 0, len(data) - 1)]], np.int16(-1))
        rows = _may_match(wanted, found, budget)
        edits[i + rows], longer[i + rows] = _passage_edits(wanted[rows], found[rows], budget)
    right = np.flatnonzero(edits <= budget)
    right = right[np.lexsort((place[right], at[right], item[right], text[right]))]
    runs: list[list[int]] = []  # text, item, start, end, place of the start, end in the item, lowest, highest and last diagonal
    for row, number, start, end, p in zip(*(x[right].tolist() for x in (text, item, at, at + PASSAGE + longer, place))):
        last, diagonal = runs[-1] if runs else None, start - p
        if last and last[:2] == [row, number] and start <= last[3]:
            if abs(diagonal - last[8]) <= budget:
                last[3], last[5] = max(last[3], end), max(last[5], p + PASSAGE)
                last[6:] = min(last[6], diagonal), max(last[7], diagonal), diagonal
                continue
            if end <= last[3]:
                continue
        runs.append([row, number, start, end, p, p + PASSAGE, diagonal, diagonal, diagonal])
    for row, number, start, end, p, stop, low, high, diagonal in runs:
        # the budget of the last passages may have gone on bytes behind the common part; it ends with a shared q-gram
        a, b = np.searchsorted(hits[0], (start, end + 1 - Q))
        near = (hits[1][a:b] == number) & (np.abs(hits[0][a:b] - hits[2][a:b] - diagonal) <= budget) & (hits[2][a:b] + Q <= stop)
        final = a + int(np.flatnonzero(near)[-1])
        end, stop = int(hits[0][final]) + Q, int(hits[2][final]) + Q
        begin = p + low - budget
        passage = np.concatenate([np.full(max(0, int(offsets[row]) - begin), -1),
                                  _LETTERS[data[max(begin, int(offsets[row])):min(end + budget, int(offsets[row + 1]))]]])
        total, _ = banded_edits(_LETTERS[items.texts[number][p:stop]], passage, high - low + 2 * budget + 1)
        yield row, number, start - int(offsets[row]), end - int(offsets[row]), total


def _leaks(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text, item_id, start, end, edits) of the confirmed regions of some texts."""
    data, offsets = raw(texts)
    shared = items.shared(data, offsets)
    best: dict[tuple[int, int, int], tuple[int, int]] = {}
    known = []
    for row, number, end, edits in _whole_items(data, offsets, items, *items.regions(data, offsets, *shared)):
        length = len(items.texts[number])
        budget = int(edit_budget(np.array(length)))
        known.append((number, end - length - budget, end + budget))
        end -= int(offsets[row])
        key, value = (row, int(items.ids[number]), end), (edits, max(0, end - length))
        best[key] = min(best.get(key, value), value)
    parts = [(row, int(items.ids[number]), *found) for row, number, *found in _parts(data, offsets, items, *shared, known)]
    return [(row, item_id, start, end, edits) for (row, item_id, end), (edits, start) in sorted(best.items())] + parts


def _shipped_items(benchmark: DataFrame, slice_chars: int) -> Iterator[Broadcast]:
    """The benchmark in broadcasts of about ``slice_chars`` bytes each, whatever its size."""
    items = benchmark.where(F.octet_length("text") >= 2 * Q).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // slice_chars)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if rows:
            ids = [-1 if r["item_id"] is None else r["item_id"] for r in rows]
            yield benchmark.sparkSession.sparkContext.broadcast(Items.build(ids, [r["text"] for r in rows]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """doc_id, item_id, start, end and edits for each passage of ``docs`` that
    repeats a benchmark item, or at least ``PASSAGE`` bytes of one, within the
    edit budget of that length. A part has to begin with ``Q`` unedited bytes.

    ``start`` and ``end`` are bytes of the UTF-8 text; case and the kind of
    white space don't count. Items of fewer than ``2 * Q`` bytes are left out:
    so short a string says nothing about its origin. Null texts have no
    passages, a null item_id is reported as -1, repeated rows are reported once
    each, and empty tables give an empty result.
    """
    schema = "doc_id long, item_id long, start long, end long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for shipped in _shipped_items(benchmark, slice_chars):

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    leaks = np.array(_leaks(part[text], shipped.value), np.int64).reshape(-1, 5).T
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].cast(pa.int64()).take(pa.array(leaks[0])), *map(pa.array, leaks[1:4]),
                         pa.array(leaks[4].astype(np.int32))], ["doc_id", "item_id", "start", "end", "edits"])

        found = found.union(docs.select("doc_id", text).mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """The rows of ``docs`` without a passage that ``find_leaks`` would report,
    filtered where they are read, so no text is shuffled."""
    for shipped in _shipped_items(benchmark, slice_chars):

        def clean(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    keep = np.ones(part.num_rows, bool)
                    keep[[leak[0] for leak in _leaks(part[text], shipped.value)]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of the documents that repeats an item of the benchmark."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
