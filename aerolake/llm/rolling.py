"""Vectorised fingerprints of byte strings and words, used inside tasks.

A text's bytes are mapped through a fixed random table and summed with the powers of an odd base,
modulo 2**64.  The fingerprint of any substring then follows from two prefix sums, so all
substrings of one length, or all words, cost a few array operations.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are hashed in pieces of about this many bytes, which bounds a task's memory.
PIECE = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``n + 1`` running sums over an array of bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_BASE, len(data)), out=out[1:])
    return out


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the substrings ``[start, end)`` of the bytes behind ``sums``."""
    inverse = _power_table(_BASE_INVERSE, len(sums))
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + length)


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all substrings of ``size`` bytes, in order."""
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * _power_table(_BASE_INVERSE, n))


def text_bytes(value) -> np.ndarray:
    """The UTF-8 bytes of an Arrow string scalar (none for null), without a copy."""
    buffer = value.as_buffer() if value.is_valid else b""
    return np.frombuffer(buffer, dtype=np.uint8)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of UTF-8 bytes other than ASCII white space."""
    found, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        if end < len(data):  # cut at white space; a longer word makes a longer piece
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):
                end = min(end + PIECE, len(data))
                gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps) and end < len(data):
                end = at + int(gaps[-1]) + 1
        piece = data[at:end]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[piece], [True])).astype(np.int8)))
        if len(edges):
            found.append(substring_hashes(prefix_sums(piece), edges[0::2], edges[1::2]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all windows of ``size`` words; of the whole text if it is shorter."""
    n = max(len(words) - size + 1, 1 if len(words) else 0)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out + words[k:k + n])
    return out
