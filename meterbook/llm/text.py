"""Word and shingle hashes of whole texts, computed over Arrow string buffers.

Every function takes the texts of a batch at once, so the work per word is a
few vectorised passes over the bytes.  A-Z is read as a-z; no other letters
are folded.  Hashes have 64 bits: two different words or shingles of a
collection of n meet with a probability of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that belong to words, for words parted by white space and for words of letters and digits.
#: Bytes from 0x80 on are parts of other characters and always belong to a word.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[first:last + 1] = True

BASE = 0x9E3779B97F4A7C15
_values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_values[0x41:0x5B] = _values[0x61:0x7B]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix64(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads every bit; works in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``most_bytes``, each with the index of its first text.

    A longer text makes a run of its own.  Null texts become empty ones.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def word_spans(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, start and end of every word in them, and each text's first word.

    ``texts`` is a run from `slices`; the last array has one more entry than there are texts.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    word = in_word[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(begins)
    return data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each text's first word (one more entry than texts)."""
    data, starts, ends, firsts = word_spans(texts, in_word)
    return span_hashes(data, starts, ends), firsts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span."""
    return range_hashes(_values[data], starts, ends)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values of every range, however long, in one pass."""
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def words_left(firsts: np.ndarray) -> np.ndarray:
    """For every word, how many words its text has from there on."""
    return np.repeat(firsts[1:], np.diff(firsts)) - np.arange(firsts[-1])


def run_hashes(words: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """For every word, a hash of the ``size`` words from there on, or of those left in its text."""
    total = np.minimum(left, size).astype(np.uint64)
    for k in range(min(size, len(words))):
        term = words[k:] * np.uint64(pow(BASE, k + 1, 2**64))
        term[left[:len(term)] <= k] = 0
        total[:len(term)] += term
    return mix64(total)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words of a text, and each text's first run.

    A text with fewer words has one run, its whole word sequence; one without words has none.
    """
    left = words_left(firsts)
    valid = left >= size
    counts = np.diff(firsts)
    valid[firsts[:-1][(counts > 0) & (counts < size)]] = True
    return run_hashes(words, left, size)[valid], np.concatenate([[0], np.cumsum(valid)])[firsts]


class Lookup:
    """Finds which of many hashes are among a few sorted ones."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are among the keys, and the key of each."""
        at = np.flatnonzero(self.coarse[hashes >> np.uint64(44)])
        key = np.searchsorted(self.keys, hashes[at])
        key[key == len(self.keys)] = 0
        same = self.keys[key] == hashes[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[same], key[same]
