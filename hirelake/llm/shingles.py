"""Distinct word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; a longer text is taken alone.
CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240501)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors that tell the places in a shingle apart.
_FACTOR = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = values + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; A-Z hash like a-z, only ASCII white space divides words."""
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    return starts, mix(np.add.reduceat(_BYTE[data[inside]] * powers[place], first))


def _shingle_chunk(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document number, hash) of the distinct shingles of ``texts``, sorted by both."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts, words = _words(np.frombuffer(b"\n".join([*texts, b""]), np.uint8))
    doc = np.searchsorted(np.cumsum(sizes), starts, side="right")
    n = len(words)
    counts = np.bincount(doc, minlength=len(texts))
    # A text of fewer words is one shingle: its missing places add nothing.
    first_of_doc = np.cumsum(counts) - counts
    begins = np.zeros(n, bool)
    begins[: max(0, n - width + 1)] = doc[: max(0, n - width + 1)] == doc[width - 1 :]
    short = (counts > 0) & (counts < width)
    begins[first_of_doc[short]] = True
    at = np.flatnonzero(begins)
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        # Only short texts can end before the shingle does.
        part = words[np.minimum(at + j, n - 1)] * _FACTOR[j]
        if short.any():
            part[short[doc[at]] & (j >= counts[doc[at]])] = 0
        total += part
    hashes = mix(total)
    # One sort by text, then by the upper bits of the hash.
    order = np.argsort((doc[at].astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    owners, hashes = doc[at][order], hashes[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    return owners[fresh], hashes[fresh]


def distinct_shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunks of consecutive texts: first text, number of texts, owner and hash of each shingle.

    Owners count from 0 within the chunk. Null texts have no shingles.
    """
    held: list[bytes] = []
    size = first = 0
    for number, text in enumerate(texts.cast(pa.large_binary())):
        raw = text.as_py() or b""
        if held and size + len(raw) > CHUNK_BYTES:
            yield first, len(held), *_shingle_chunk(held, width)
            held, size, first = [], 0, number
        held.append(raw)
        size += len(raw)
    if held:
        yield first, len(held), *_shingle_chunk(held, width)
