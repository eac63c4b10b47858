"""Word hashing shared by the text operators that run NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_draw = np.random.default_rng(41)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE = _draw.integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words of ``text`` between ASCII white space; ``lower`` folds A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; 0 stays 0."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse (modulo 2^64) up to ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _BACK)):
            _powers[k] = np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * n, base)))
    return _powers[0][:n], _powers[1]


def _hash_raw(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word: a polynomial over its bytes, from differences of a running sum."""
    data = np.frombuffer(raw, np.uint8)
    up, down = _power(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=total[1:])
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = _SPACE[data]
    bounds = np.flatnonzero(edge[1:] != edge[:-1])
    start, end = bounds[::2], bounds[1::2]
    return mixed((total[end] - total[start]) * down[start]), start


def _joined(texts: list[str | None], lower: bool, size: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """Some texts at a time as one string of bytes, and where each of them ends."""
    part, held = [], 0
    for k, text in enumerate(texts):
        part.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(part[-1]) + 1
        if held >= size or k + 1 == len(texts):
            raw = b" ".join(part)
            yield raw.lower() if lower else raw, np.cumsum([len(p) + 1 for p in part])
            part, held = [], 0


def hash_texts(texts: list[str | None], lower: bool = False,
               size: int = 2**18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit word hashes of some texts at a time, one after another, and each text's word count.

    Words lie between ASCII white space; ``lower`` folds A-Z only; null has no words.
    About ``size`` bytes, or one longer text, are hashed at a time.
    """
    for raw, ends in _joined(texts, lower, size):
        hashes, start = _hash_raw(raw)
        yield hashes, np.diff(np.searchsorted(start, ends), prepend=0)


def spell_texts(texts: list[str | None], bits: int, lower: bool = False,
                size: int = 2**18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As ``hash_texts``, with a key of ``bits`` bits from the first two and last two bytes of each word."""
    for raw, ends in _joined(texts, lower, size):
        hashes, start = _hash_raw(raw)
        data = np.frombuffer(raw, np.uint8)
        stop = np.flatnonzero(~_SPACE[data] & np.append(_SPACE[data[1:]], True)) if len(data) else start
        spelled = np.zeros(len(start), np.uint64)
        for at in (start, np.minimum(start + 1, stop), np.maximum(stop - 1, start), stop):
            spelled = spelled << np.uint64(8) | data[at]
        yield (hashes, (mixed(spelled * _STEP) >> np.uint64(64 - bits)).astype(np.int32),
               np.diff(np.searchsorted(start, ends), prepend=0))


def each_text(texts: list[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of every text."""
    for hashes, counts in hash_texts(texts, lower):
        yield from np.split(hashes, np.cumsum(counts)[:-1])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes (none when there are fewer)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k:k + count]
    return mixed(out)
