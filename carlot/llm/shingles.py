"""Hashes of words and word shingles for whole Arrow columns at once, in numpy.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  A shingle
is a run of ``WIDTH`` words; a text with fewer words is one shingle, a text
without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
BLOCK = 1 << 18

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _random.integers(1, 2**64, WIDTH, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and where each text's words start (one entry more than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(places[0]), int(places[-1])
    if low == high:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data, places = np.frombuffer(data, np.uint8)[low:high], places - low
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[places] = True
    first = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    last = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    hashes = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):  # blocks of whole words bound the memory
        stop = max(done + 1, int(np.searchsorted(last, first[done] + BLOCK)))
        a, b = int(first[done]), int(last[stop - 1])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data[a:b]] * _power(_BASE, b - a))))
        f, e = first[done:stop] - a, last[done:stop] - a
        hashes[done:stop] = (sums[e] - sums[f]) * _power(pow(_BASE, -1, 2**64), b - a)[f]
        done = stop
    return mix(hashes), np.searchsorted(first, places)


def shingles(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, repeats included, and where each text's shingles start."""
    n = np.diff(starts)
    padded = np.concatenate((hashes, np.zeros(WIDTH - 1, np.uint64)))
    total = sum(padded[k:k + len(hashes)] * _PLACE[k] for k in range(WIDTH))
    for text in np.flatnonzero((n > 0) & (n < WIDTH)):
        at = starts[text]
        total[at] = (hashes[at:starts[text + 1]] * _PLACE[:n[text]]).sum() + np.uint64(n[text])
    counts = np.where(n < WIDTH, np.minimum(n, 1), n - WIDTH + 1)
    out = np.concatenate(([0], np.cumsum(counts)))
    take = np.arange(out[-1]) + np.repeat(starts[:-1] - out[:-1], counts)
    return mix(total[take]), out


def text_digests(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits for each text's sequence of words, as two signed integers."""
    n = np.diff(starts)
    rank = np.arange(len(hashes)) - np.repeat(starts[:-1], n)
    out = np.zeros((len(n), 2), np.uint64)
    for k, base in enumerate((_BASE, 0xD1342543DE82EF95)):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            mix(hashes + np.uint64(k)) * _power(base, int(n.max(initial=0)) + 1)[rank])))
        out[:, k] = mix(sums[starts[1:]] - sums[starts[:-1]] + n.astype(np.uint64))
    return out.view(np.int64)


def chunks(batch: pa.RecordBatch, column: str, most: int = BLOCK):
    """Slices of the batch whose texts have about ``most`` bytes, at least one row each."""
    size = np.concatenate(([0], np.cumsum(pc.binary_length(batch[column].fill_null("")).to_numpy(False))))
    done = 0
    while done < len(batch):
        stop = max(done + 1, int(np.searchsorted(size, size[done] + most, "right")) - 1)
        yield batch.slice(done, stop - done)
        done = stop
