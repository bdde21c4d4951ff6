"""Word positions and hashes of many texts at once, as numpy arrays.

Tasks hand texts to these helpers in bounded groups, so memory follows the
group size (or the longest single text), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Bytes of text handled in one numpy pass; a longer text forms a pass alone.
GROUP_BYTES = 1 << 20


def _byte_table(word: str, fold_case: bool) -> tuple[np.ndarray, bytes]:
    is_word = np.zeros(256, bool)
    is_word[[b for b in range(256) if b >= 0x80 or chr(b) in word]] = True
    fold = bytes(b + 32 if fold_case and 65 <= b <= 90 else b for b in range(256))
    return is_word, fold


# Letters, digits and everything outside ASCII, with A-Z lower-cased first.
ALNUM = _byte_table("abcdefghijklmnopqrstuvwxyz0123456789", fold_case=True)
# Everything but ASCII white space.
SPACED = _byte_table("".join(chr(b) for b in range(128) if b != 0x20 and not 0x09 <= b <= 0x0D), fold_case=False)
# The same, with A-Z lower-cased first.
SPACED_FOLDED = (SPACED[0], ALNUM[1])

# The same, and marks after or before a letter or digit are words of their own. Borders
# lie between classes 1 and 2; class 3 (apostrophes and all beyond ASCII) joins either.
PIECES_FOLDED = (np.array([0 if not inside else 3 if b >= 128 or chr(b) == "'" else 1 if chr(b).isalnum() else 2
                           for b, inside in enumerate(SPACED[0])], np.uint8), ALNUM[1])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; tables of the common length are kept."""
    common = 2 * GROUP_BYTES
    return (_powers(base, common) if length <= common else _powers.__wrapped__(base, length))[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words:
    """Words of a group of texts.

    Word ``w`` is ``buffer[starts[w]:ends[w]]``; text ``i`` holds the words
    ``bounds[i]`` to ``bounds[i + 1]``. A null text has no words.
    """

    def __init__(self, texts: Sequence[bytes | None], kind: tuple[np.ndarray, bytes]):
        is_word, fold = kind
        parts = [t or b"" for t in texts]
        self.buffer = b"\n".join([*parts, b""]).translate(fold)
        self.codes = np.frombuffer(self.buffer, np.uint8)
        self.text_starts = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in parts], out=self.text_starts[1:])
        inside = np.zeros(len(self.codes) + 1, np.uint8)
        inside[1:] = is_word[self.codes]
        if is_word.dtype == bool:
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            self.starts, self.ends = edges[::2], edges[1::2]
        else:
            edges = np.flatnonzero(((inside[1:] == 0) != (inside[:-1] == 0)) | (inside[1:] ^ inside[:-1] == 3))
            begins = np.flatnonzero(inside[1:][edges])
            self.starts, self.ends = edges[begins], edges[begins + 1]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for equal words wherever they stand."""
        return self.hashes_of(self.starts, self.ends)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash per span of bytes, equal for equal bytes."""
        return span_hashes(_BYTE_VALUES[self.codes], starts, ends)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each span; it does not depend on where the span lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of every distinct hash, and for every place the number of its hash."""
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def take_runs(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``flat`` (cut into runs of the given sizes) in a row, and where each one ends."""
    firsts = np.cumsum(sizes) - sizes
    own = sizes[which]
    ends = np.cumsum(own)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[which] - (ends - own), own)], ends


def run_hashes(hashes: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by its first word, or of the runs at ``starts``."""
    n = max(0, len(hashes) - length + 1) if starts is None else len(starts)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out ^ (hashes[k:k + n] if starts is None else hashes[starts + k])) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(31)
    return mix(out)


def runs_inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of ``length`` words, by its first word, stays in one text."""
    total = int(bounds[-1])
    fits = np.zeros(total + 1, np.int32)
    last = np.maximum(bounds[:-1], bounds[1:] - length + 1)
    np.add.at(fits, bounds[:-1], 1)
    np.add.at(fits, last, -1)
    return np.cumsum(fits)[:max(0, total - length + 1)] > 0


def groups(sizes: Sequence[int], group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts of the given sizes into ranges of at most ``group_bytes`` bytes, or one text."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > group_bytes:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
