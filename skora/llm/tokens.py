"""Token ids of whole texts with a ready-made tokenizer file.

Byte-pair tokenizers first split a text into pieces and encode each piece by
itself. No piece runs from a visible character into a space, or from a letter
into a full stop or comma. A text can be cut there and the ids of the parts
joined again. Natural text repeats its words, so a worker hands each part to
the tokenizer once and finds its ids by a 64-bit hash afterwards.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skora.llm.text import BYTE_CODES, raw, segment_hashes, slices

CACHED_PARTS = 3_000_000
_BLANK = np.zeros(256, bool)
_BLANK[[*range(9, 14), *range(28, 33)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their starts, before a space that follows a
    visible character, between an ASCII letter and a full stop or comma, and on
    both sides of a single line feed between a visible ASCII character and a
    letter.

    White space beyond ASCII is two or three bytes long; a space that may
    follow such a character is not cut.
    """
    padded = np.concatenate([np.full(3, 32, np.uint8), data])  # padded[i + 3] is data[i]
    spaces = np.flatnonzero(data == 32)
    one, two, three = padded[spaces + 2], padded[spaces + 1], padded[spaces]
    wide = ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | (
        (three >= 0xE1) & (three <= 0xE3) & ((two == 0x9A) | (two == 0x80) | (two == 0x81)))
    stops = np.flatnonzero((data == 46) | (data == 44))
    lines = np.flatnonzero(data[:-1] == 10)
    before = padded[lines + 2]
    lines = lines[(before > 32) & (before < 127) & _LETTER[data[lines + 1]]]
    starts = np.concatenate([lines, lines + 1, spaces[~_BLANK[one] & ~wide], stops[_LETTER[padded[stops + 2]]],
                             offsets[:-1][np.diff(offsets) > 0]])
    starts.sort()
    return starts[np.diff(starts, prepend=-1) > 0]


class Encoder:
    """Encodes many texts at once and remembers the ids of the parts it met."""

    #: parts that keep their ids when others stand before and after them on lines of their own
    PLAIN = re.compile(r" ?[^\s\x00-\x1f]+")
    #: a line feed where it has an id of its own, or else a control character
    MARKS = (("\n", "\n"), ("\x01", "\n\x01\n"))

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known = np.zeros(0, np.uint64)  # sorted hashes of parts
        self.code = np.zeros(0, np.int64)  # the entry of each in starts
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.mark, self.lead, self.trail, self.gap = None, 0, 0, ""
        for mark, gap in self.MARKS:
            between, ids = self._plain_ids(f"a{gap} a")[1:-1], self._plain_ids(mark)
            if self.mark is None and len(ids) == 1 and between.count(ids[0]) == 1:
                self.mark, self.lead, self.gap = ids[0], between.index(ids[0]), gap
                self.trail = len(between) - self.lead - 1

    def _plain_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each has. Plain parts go
        through the tokenizer as lines of one text with a marker line between
        them, which costs less than one call each."""
        plain = [self.mark is not None and self.PLAIN.fullmatch(p) is not None for p in parts]
        sizes, found = np.zeros(len(parts), np.int64), []
        for i in range(0, len(parts), 2000):
            group = parts[i:i + 2000]
            if not all(plain[i:i + 2000]):
                encoded = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                sizes[i:i + 2000] = [len(x) for x in encoded]
                found.append(np.fromiter((t for x in encoded for t in x), np.int32))
                continue
            text = self.gap.join(group)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            marks = np.flatnonzero(ids == self.mark)
            begin = np.concatenate([[0], marks + self.trail + 1])
            end = np.concatenate([marks - self.lead, [len(ids)]])
            sizes[i:i + 2000] = end - begin
            steps = np.zeros(len(ids) + 1, np.int8)
            np.add.at(steps, begin, 1)
            np.add.at(steps, end, -1)
            found.append(ids[np.cumsum(steps[:-1]) > 0])
        return np.concatenate(found), sizes

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts in one array, with ``end_id`` after each
        text, and where each text starts in it (one entry more than texts). A
        null text counts as empty."""
        data, offsets = raw(column)
        starts = part_starts(data, offsets)
        hashes, first, inverse = np.unique(segment_hashes(data, starts, BYTE_CODES), return_index=True,
                                           return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, ~hashes[-1:])[at] != hashes)
        if len(self.known) + len(new) > CACHED_PARTS:
            self.known, self.code = self.known[:0], self.code[:0]
            self.starts, self.ids = self.starts[:1], self.ids[:0]
            new = np.arange(len(hashes))
        if len(new):
            ends = np.append(starts, len(data))
            blob = data.tobytes()
            parts = [blob[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new] + 1].tolist())]
            order = np.array(sorted(range(len(new)), key=lambda i: self.PLAIN.fullmatch(parts[i]) is None), np.int64)
            ids, sizes = self._encode_parts([parts[i] for i in order])
            codes = np.empty(len(new), np.int64)
            codes[order] = np.arange(len(new)) + len(self.starts) - 1
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, hashes[new])
            self.known = np.insert(self.known, at, hashes[new])
            self.code = np.insert(self.code, at, codes)
        codes = self.code[np.searchsorted(self.known, hashes)][inverse]
        begin = self.starts[codes]
        sizes = self.starts[codes + 1] - begin
        part_ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(begin - part_ends[:-1], sizes) + np.arange(part_ends[-1])]
        bounds = part_ends[np.searchsorted(starts, offsets)]
        return np.insert(flat, bounds[1:], np.int32(end_id)), bounds + np.arange(len(bounds))


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, shared by the tasks it runs."""
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int,
            text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Small cuts of the batches, each with the ids of its texts and where each
    text starts in them."""
    for batch in batches:
        for part in slices(batch, text):
            yield part, *encoder(tokenizer).encode(part[text], end_id)


def id_checksums(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each stretch of ids as little-endian 32-bit integers."""
    data = memoryview(ids.astype("<u4").tobytes())
    ends = (starts * 4).tolist()
    return np.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64)
