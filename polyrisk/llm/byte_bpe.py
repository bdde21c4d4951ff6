"""Byte-level BPE encoding and decoding.

Texts are split into pieces without a regular expression. Every code point gets
a class; what a character leaves behind for the next one is a small transition
function, and because such functions compose associatively, the state at every
character comes from a blocked scan over the whole array. Piece borders follow
from classes and states. Each distinct piece is merged once by the ranks and
kept in a bounded cache.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polyrisk.llm.texts import map_texts, text_table
from polyrisk.llm.wordarrays import distinct, span_hashes, take_runs

CACHED_PIECES = 600_000    # per Python worker
SHORT = 200                # bytes up to which a piece is merged in a plain list

LETTER, DIGIT, BLANK, SPACE, QUOTE, OTHER = range(6)
# White space other than the plain blank, as \\s matches it in Unicode text.
_SPACES = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that stay with an apostrophe: 's 't 'm 'd 're 've 'll
_ONE, _TWO = "stmd", ("re", "ve", "ll")

# What the last character left: nothing, a blank that joins the next piece, a run of
# other characters, or an apostrophe that began a piece.
_FREE, _JOINS, _RUN, _MARK = range(4)


def _function(*after: int) -> int:
    """A map from state to state in one byte, two bits per state."""
    return sum(state << 2 * i for i, state in enumerate(after))


_STEP = np.array([_function(_FREE, _FREE, _FREE, _FREE),       # letter
                  _function(_FREE, _FREE, _FREE, _FREE),       # digit
                  _function(_JOINS, _JOINS, _JOINS, _JOINS),   # blank
                  _function(_FREE, _FREE, _FREE, _FREE),       # other white space
                  _function(_MARK, _RUN, _RUN, _RUN),          # apostrophe
                  _function(_RUN, _RUN, _RUN, _RUN)], np.uint8)
# The same steps at the start of a text, whatever stood before.
_FIRST = np.array([_function(*[f & 3] * 4) for f in _STEP.tolist()], np.uint8)
_SAME = _function(_FREE, _JOINS, _RUN, _MARK)


@lru_cache(maxsize=1)
def _compositions() -> np.ndarray:
    """Function number of "first f, then g", for all pairs."""
    f, g = np.meshgrid(np.arange(256), np.arange(256), indexing="ij")
    return sum(((g >> (2 * ((f >> 2 * i) & 3))) & 3) << 2 * i for i in range(4)).astype(np.uint8).reshape(-1)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, from its Unicode category."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[_SPACES] = SPACE
    table[ord(" ")], table[ord("'")] = BLANK, QUOTE
    return table


def scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of all functions up to and including each place."""
    compose, n = _compositions(), len(functions)
    rows = -(-n // width)
    grid = np.full(rows * width, _SAME, np.uint8)
    grid[:n] = functions
    grid = grid.reshape(rows, width).T.copy()
    for k in range(1, width):
        grid[k] = compose[(grid[k - 1].astype(np.uint16) << 8) | grid[k]]
    if rows > 1:
        before = scan(grid[-1], width)[:-1].astype(np.uint16) << 8
        grid[:, 1:] = compose[before | grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """First character of every piece. ``text_starts`` holds the starts of non-empty texts."""
    kind = _classes()[codes]
    n = len(codes)
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    steps = _STEP[kind]
    steps[text_starts] = _FIRST[kind[text_starts]]
    state = scan(steps) & 3

    white = (kind == BLANK) | (kind == SPACE)
    group = np.where(kind == QUOTE, OTHER, kind)
    start = np.ones(n, bool)
    start[1:] = (group[1:] != group[:-1]) & (kind[:-1] != BLANK)
    # A run of white space gives its last character to what follows.
    before_word = np.zeros(n, bool)
    before_word[:-1] = ~white[1:] & ~first[1:-1]
    start[1:] = np.where(white[1:], ~white[:-1] | before_word[1:], start[1:])
    start[text_starts] = True

    marks = np.flatnonzero(state == _MARK)
    text_end = np.append(text_starts[1:], n)[np.searchsorted(text_starts, marks, "right") - 1]
    after = np.append(codes, [0, 0])
    one, two = after[marks + 1], after[marks + 2]
    length = np.where(np.isin(one, [ord(c) for c in _ONE]) & (marks + 1 < text_end), 2, 0)
    for a, b in _TWO:
        length[(one == ord(a)) & (two == ord(b)) & (marks + 2 < text_end)] = 3
    marks, length, text_end = marks[length > 0], length[length > 0], text_end[length > 0]
    start[marks + 1] = False
    rest = marks + length
    start[rest[rest < text_end]] = True
    return np.flatnonzero(start)


class _Pieces(dict):
    """Token ids of pieces already merged, as packed 32-bit integers."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = array("i", self.merge(piece.encode("utf-8", "replace"))).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.names = [b""] * (max(ranks.values()) + 1)
        for name, rank in ranks.items():
            self.names[rank] = name
        self.pieces = _Pieces(self.merge)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a rank file: base64 token, blank, id on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(name): int(rank) for name, rank in map(bytes.split, lines) if name})

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours with the lowest rank, leftmost first, until none is in the table."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._merge_short(piece) if len(piece) < SHORT else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """Keeps the rank of every neighbouring pair in a list; quadratic, but quick for words."""
        ranks, none = self.ranks, len(self.names)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Keeps the pairs in a heap, so that a piece of any length takes n log n steps."""
        ranks, n = self.ranks, len(piece)
        stop = list(range(1, n + 1)) + [0]      # end of the part that starts here, 0 if none does
        before = list(range(-1, n))
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if stop[start] != middle or stop[middle] != end:
                continue
            stop[start], stop[middle], before[end] = end, 0, start
            if start and (rank := ranks.get(piece[before[start]:end])) is not None:
                heappush(heap, (rank, before[start], start, end))
            if end < n and (rank := ranks.get(piece[start:stop[end]])) is not None:
                heappush(heap, (rank, start, end, stop[end]))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:stop[at]]])
            at = stop[at]
        return ids

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text among them."""
        strings = [(t or b"").decode("utf-8", "replace") for t in texts]
        joined = "".join(strings)
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
        offsets = np.zeros(len(texts) + 1, np.int64)
        if not joined:
            return np.zeros(0, np.int32), offsets
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = piece_starts(codes, np.unique(bounds[:-1][np.diff(bounds) > 0]))
        ends = np.append(starts[1:], len(joined))
        places, number = distinct(span_hashes(codes + np.uint64(1), starts, ends))
        found = [self.pieces[joined[a:b]] for a, b in zip(starts[places].tolist(), ends[places].tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, token_ends = take_runs(np.frombuffer(b"".join(found), np.int32), sizes, number)
        return ids, np.append(0, token_ends)[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each text, from the ids and offsets that ``encode`` gave."""
        parts = list(map(self.names.__getitem__, ids.tolist()))
        return [b"".join(parts[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` per document; ``with_decoded`` adds the bytes they decode to.

    The rank file is read where this function is called and sent to the tasks.
    Null and empty texts have no tokens. Repeated rows are encoded each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe.from_file(ranks_path))

    def encode(texts: list[bytes | None]) -> list:
        ids, offsets = shared.value.encode(texts)
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
        return [lists, shared.value.decode(ids, offsets)] if with_decoded else [lists]

    fields = [("token_ids", pa.list_(pa.int32()), "array<int>")]
    if with_decoded:
        fields.append(("decoded", pa.binary(), "binary"))
    return map_texts(text_table(docs, id_col, text_col), lambda: encode, fields)
