"""Columnar views of text batches for numpy operators.

Operators that work on words or n-grams receive Arrow batches inside Spark
tasks. ``text_slices`` cuts them into slices of about two megabytes of UTF-8,
so memory stays bounded whatever the batch size is, and ``Words`` finds all
words of a slice and their 64-bit hashes with a few array operations. A text is
never cut: one longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
HASH_BLOCK = 1 << 20

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def text_slices(batches: Iterator[pa.RecordBatch],
                column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes; a null text is empty."""
    for batch in batches:
        texts = [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]
        begin = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > SLICE_BYTES:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += len(text) + 1
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(31))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def _power_table(kind: str) -> np.ndarray:
    """The first powers of an odd base, or of its inverse, modulo 2**64."""
    if kind not in _powers:
        base = _BASE if kind == "power" else pow(_BASE, -1, 1 << 64)
        table = np.full(HASH_BLOCK, base, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind]


def byte_codes(kept: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte of a word, 0 for all other bytes."""
    codes = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return np.where(kept, codes, np.uint64(0))


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next one; bytes of code 0 do not count.

    Bytes are hashed a block at a time, so long texts need no more memory for it.
    """
    totals = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data) if len(starts) else 0, HASH_BLOCK):
        values = codes[data[low:low + HASH_BLOCK]]
        values *= _power_table("power")[:len(values)]
        first, last = np.searchsorted(starts, (low, low + len(values)))
        within = starts[first:last] - low
        head = within[0] if len(within) else len(values)
        if first and head:  # the rest of a segment from the block before
            shift = np.uint64(pow(_BASE, int(low - starts[first - 1]), 1 << 64))
            totals[first - 1:first] += values[:head].sum(dtype=np.uint64, keepdims=True) * shift
        if len(within):
            totals[first:last] = np.add.reduceat(values, within) * _power_table("inverse")[within]
    return mixed(totals)


BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NOT_BLANK = ~BLANKS
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CODES = {(kind, fold): byte_codes(kept, fold) for kind, kept in (("blank", NOT_BLANK), ("alnum", LETTERS_DIGITS))
          for fold in (False, True)}


class Words:
    """Words of several texts, in order: byte positions, hashes and each text's range.

    ``kind`` "blank" cuts at ASCII white space, "alnum" at every ASCII character
    that is no letter or digit. ``bounds[i]:bounds[i + 1]`` are the words of text i.
    """

    def __init__(self, texts: list[bytes], kind: str = "blank", fold_case: bool = True):
        kept = NOT_BLANK if kind == "blank" else LETTERS_DIGITS
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
        self.offsets = np.concatenate(([0], np.cumsum(lengths)))
        inside = kept[self.data].view(np.int8)
        change = np.diff(inside, prepend=np.int8(0))
        self.starts = np.flatnonzero(change == 1)
        self.ends = np.flatnonzero(change == -1)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = segment_hashes(self.data, self.starts, _CODES[kind, fold_case])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; wrong where they pass the end of the text."""
        return word_grams(self.hashes, size)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.hashes))


def word_grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; the last positions wrap to what is left."""
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        total[:len(hashes) - k] += hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mixed(total)
