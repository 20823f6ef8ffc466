"""A small PNG codec on zlib and NumPy, used inside Arrow batches.

Decoding returns an ``H x W x 3`` RGB ``uint8`` array: grey is repeated into
three channels, palettes are looked up and alpha is dropped without
blending. Anything that is not a complete PNG (empty, truncated, another
format, a damaged stream) decodes to ``None`` so callers can quarantine it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: bits per value that each colour type allows
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
#: first column, first row, column step and row step of each pass
_WHOLE = [(0, 0, 1, 1)]
_INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray | None:
    """Undo the row filters. A pixel needs its left, upper and upper-left
    neighbours, so all pixels of an anti-diagonal are computed at once."""
    rows = raw.reshape(height, stride + 1)
    kinds, data = rows[:, 0], rows[:, 1:]
    if not kinds.any():
        return data
    if kinds.max() > 4:
        return None
    width = stride // bpp
    steps = width + height
    # row y moves y places to the right, so that a column holds an anti-diagonal
    slanted = np.zeros((height, steps + 1, bpp), np.int16)
    slanted[:, :width] = data.reshape(height, width, bpp)
    slanted = slanted.reshape(-1, bpp)[:height * steps].reshape(height, steps, bpp).transpose(1, 0, 2)
    out = np.zeros((steps + 2, height + 1, bpp), np.int16)  # two empty diagonals and an empty row come first
    is_none, is_left, is_up, is_mean = (kinds[:, None] == kind for kind in range(4))
    for step in range(steps):
        left, up, corner = out[step + 1, 1:], out[step + 1, :-1], out[step, :-1]
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        guess = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        np.copyto(guess, (left + up) >> 1, where=is_mean)
        np.copyto(guess, up, where=is_up)
        np.copyto(guess, left, where=is_left)
        np.copyto(guess, 0, where=is_none)
        out[step + 2, 1:] = (slanted[step] + guess) & 0xFF
    flat = np.zeros((height * (steps + 1), bpp), np.uint8)
    flat[:height * steps] = out[2:, 1:].transpose(1, 0, 2).reshape(-1, bpp)
    return flat.reshape(height, steps + 1, bpp)[:, :width].reshape(height, stride)


def _values(raw: np.ndarray, height: int, width: int, channels: int, depth: int) -> np.ndarray | None:
    """The stored values of one pass; of 16-bit values the upper byte."""
    data = _unfilter(raw, height, (width * channels * depth + 7) // 8, max(1, channels * depth // 8))
    if data is None:
        return None
    if depth == 16:
        data = data[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(data, axis=1).reshape(height, -1, depth)
        data = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)[:, :width]
    return data.reshape(height, width, channels)


def decode_png(data: bytes | None) -> np.ndarray | None:
    """RGB pixels of a PNG file, or None when it cannot be decoded."""
    if not data or len(data) < 8 or data[:8] != SIGNATURE:
        return None
    pos, header, idat, palette = 8, None, [], None
    seen_end = False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            return None
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            seen_end = True
            break
        pos += 12 + length
    if header is None or not idat or not seen_end:
        return None
    width, height, depth, color, _, _, interlace = header
    if interlace > 1 or depth not in _DEPTHS.get(color, ()) or width == 0 or height == 0:
        return None
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error:
        return None
    channels = _CHANNELS[color]
    passes = []
    for x, y, dx, dy in _INTERLACED if interlace else _WHOLE:
        columns, rows = -(-(width - x) // dx), -(-(height - y) // dy)
        if columns > 0 and rows > 0:
            passes.append((slice(y, None, dy), slice(x, None, dx), rows, columns, rows * ((columns * channels * depth + 7) // 8 + 1)))
    if len(raw) != sum(size for *_, size in passes):
        return None
    img, at = np.zeros((height, width, channels), np.uint8), 0
    for ys, xs, rows, columns, size in passes:
        values = _values(np.frombuffer(raw, np.uint8, size, at), rows, columns, channels, depth)
        if values is None:
            return None
        img[ys, xs] = values
        at += size
    if color == 0 and depth < 8:
        img *= 255 // ((1 << depth) - 1)
    if color == 3:
        if palette is None:
            return None
        index = img[:, :, 0]
        if index.max() >= len(palette):
            return None
        return palette[index]
    if channels in (1, 2):
        return np.repeat(img[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(img[:, :, :3])


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_png(pixels: np.ndarray) -> bytes:
    """A PNG file of an ``H x W x 3`` (RGB) or ``H x W`` (grey) uint8 array,
    unfiltered and deflate-compressed."""
    pixels = np.ascontiguousarray(pixels, dtype=np.uint8)
    if pixels.ndim == 2:
        color, channels = 0, 1
    elif pixels.shape[2] == 3:
        color, channels = 2, 3
    elif pixels.shape[2] == 4:
        color, channels = 6, 4
    else:
        raise ValueError("pixels must be grey, RGB or RGBA")
    height, width = pixels.shape[:2]
    rows = pixels.reshape(height, width * channels)
    raw = np.concatenate([np.zeros((height, 1), dtype=np.uint8), rows], axis=1).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw, 6)) + _chunk(b"IEND", b"")
