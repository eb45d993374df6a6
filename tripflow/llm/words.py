"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a longest run of characters other than space and U+0009 to U+000D. All of those are single
bytes in UTF-8, so words are found on bytes. A word's hash is a polynomial over its bytes modulo 2**64,
taken from running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each; kept for the next call."""
    if not _powers or len(_powers["up"]) < n:
        n = max(n, 1 << 20)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def batches(texts: Sequence[str | None], max_bytes: int = 1 << 17) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about max_bytes, as (index of the first, UTF-8 bytes); null is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and size + len(data) > max_bytes:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Ranges of rows with about `max_bytes` of text each; a longer text has one of its own."""
    part = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


class Words:
    """The words of some texts: `hashes`, byte bounds `starts` and `ends` in `data`, and for text i the
    words `bounds[i]` to `bounds[i + 1]`. `gaps` says which bytes part words."""

    def __init__(self, texts: list[bytes], lower: bool = False, gaps: np.ndarray = _IS_SPACE):
        self.data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        space = gaps[self.data]
        before = np.concatenate(([True], space[:-1]))
        self.starts = np.flatnonzero(before & ~space)
        self.ends = np.flatnonzero(~before & space)
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        self._sums, self._down = sums, down
        self.hashes = self.prefixes(len(self.data))
        sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.bounds = np.searchsorted(self.starts, np.concatenate(([0], np.cumsum(sizes))))

    def prefixes(self, n: int) -> np.ndarray:
        """Hash of each word's first n bytes."""
        ends = np.minimum(self.starts + n, self.ends)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions are left out."""
    out = np.zeros(max(len(hashes) - n + 1, 0), dtype=np.uint64)
    for k in range(n if len(out) else 0):
        out = out * _BASE + hashes[k : k + len(out)]
    return mix(out)
