"""Word hashes of whole texts, computed on Arrow buffers with numpy.

A word is a maximal run of bytes that are not separators; separators are ASCII
only, so working on UTF-8 bytes gives the same words as working on characters.
ASCII capitals count as their small letters. Texts are read where Arrow holds
them, in slices of bounded size, so one very long text needs no more memory
than many short ones, apart from eight bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; the temporary arrays take about forty times as much.
SLICE_BYTES = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80)
                         if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value for each byte; capitals share their small letter's.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_BASE = np.uint64(0xD6E8FEB86659FD93)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's first byte (one more
    entry ends the last row). Null rows hold no bytes."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


class WordHasher:
    """Hashes the words of texts, given the bytes that separate words.

    With ``prefix``, every text gives two rows: the hashes of its words and those
    of their first ``prefix`` bytes.
    """

    def __init__(self, separators: bytes, prefix: int = 0):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.values = np.where(self.inside, _BYTE, np.uint64(0))
        self.prefix = prefix
        self.powers = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)

    def _slice(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first byte of each word in ``data``; a word never crosses
        ``breaks``. A word's hash is a polynomial of its bytes: the difference of
        two running sums, scaled back to where the word starts."""
        if len(data) > len(self.powers[0]):
            self.powers = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        inside = self.inside[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = breaks[breaks < len(data)]
        first[breaks] = inside[breaks]
        starts = np.flatnonzero(first)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[0][:len(data)], out=sums[1:])
        # Separators add nothing, so the next word's start serves as the end.
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = (sums[ends] - sums[starts]) * self.powers[1][starts]
        if self.prefix:
            near = np.minimum(starts + self.prefix, ends)
            hashes = np.stack([hashes, (sums[near] - sums[starts]) * self.powers[1][starts]
                               + np.uint64(self.prefix)])
        return mix(hashes), starts

    def rows(self, column: pa.Array) -> Iterator[np.ndarray]:
        """For each row of a string column, the hashes of its words in order."""
        return (hashes for hashes, _ in self.placed(column))

    def placed(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each row, the hashes of its words and where each starts in the
        column's ``text_buffer``."""
        data, ends = text_buffer(column)
        row, rows = 0, len(column)
        while row < rows:
            last = int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1
            if last <= row:
                hashes, starts = self._long(data[ends[row]:ends[row + 1]])
                yield hashes, starts + ends[row]
                row += 1
                continue
            last = min(last, rows)
            low, high = ends[row], ends[last]
            hashes, starts = self._slice(data[low:high], ends[row:last] - low)
            cuts = np.searchsorted(starts, ends[row:last + 1] - low)
            for k in range(last - row):
                yield hashes[..., cuts[k]:cuts[k + 1]], starts[cuts[k]:cuts[k + 1]] + low
            row = last

    def _long(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One text in slices that end between words."""
        parts, at, none = [], 0, np.zeros(0, np.int64)
        while at < len(text):
            end = min(at + SLICE_BYTES, len(text))
            while end < len(text) and self.inside[text[end - 1]] and self.inside[text[end]]:
                run = self.inside[text[end:end + SLICE_BYTES]]
                stop = np.flatnonzero(~run)
                end += int(stop[0]) if len(stop) else len(run)
            hashes, starts = self._slice(text[at:end], none)
            parts.append((hashes, starts + at))
            at = end
        return (np.concatenate([p[0] for p in parts], -1), np.concatenate([p[1] for p in parts])
                ) if parts else self._slice(text, none)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words (none if fewer)."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    n = len(words) - length + 1
    out = words[:n].copy()
    for k in range(1, length):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += words[k:k + n]
    return mix(out)


def shingles(words: np.ndarray, length: int = 5) -> np.ndarray:
    """The sorted distinct runs of ``length`` words; a shorter text is one run."""
    if not len(words):
        return np.zeros(0, np.uint64)
    found = np.sort(runs(words, min(length, len(words))))
    return found[np.append(True, found[1:] != found[:-1])]
