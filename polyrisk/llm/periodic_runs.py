"""Passages that repeat themselves: maximal runs of words with a period.

A run such as "a b c a b c a b" has a smallest period (3) and is at least two
periods long. Texts are searched in groups, as one row of word numbers with a
separator of its own between texts. Common prefixes of two suffixes are found
through a difference cover: of every 13 suffixes only 4 are sorted, any two
places reach two sorted suffixes after the same few words, and the rest of their
common prefix is a range minimum over the sorted ones. With it, every run of
period q is found from places q words apart, so all periods together need about
n log n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.texts import map_texts, text_table
from polyrisk.llm.wordarrays import SPACED, Words, run_hashes

LEAST_WORDS = 12      # shorter runs are ordinary language
PAIRS = 1 << 20       # places compared at a time

# All differences modulo 13 occur between two of these residues.
COVER_PERIOD = 13
COVER = (0, 1, 3, 9)


def _meeting_steps() -> np.ndarray:
    """For two residues, the steps after which both are in the cover."""
    inside = np.isin(np.arange(COVER_PERIOD), COVER)
    a, b, step = np.ogrid[:COVER_PERIOD, :COVER_PERIOD, :COVER_PERIOD]
    return (inside[(a + step) % COVER_PERIOD] & inside[(b + step) % COVER_PERIOD]).argmax(2)


_STEPS = _meeting_steps()


class CommonPrefixes:
    """Length of the common prefix of any two suffixes of ``codes``.

    The last code must occur nowhere else.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        n, v = len(codes), COVER_PERIOD
        # Sampled places, residue by residue: a place is followed by the one v words later.
        places = np.concatenate([np.arange(r, n, v) for r in COVER])
        self.sample = np.zeros(n, np.int32)
        self.sample[places] = np.arange(len(places))
        padded = np.concatenate([codes, np.zeros(v, codes.dtype)]).astype(np.uint64)
        # A block is v words. The last of each residue holds the last code, so it is unlike all others.
        rank = np.unique(run_hashes(padded, v)[places], return_inverse=True)[1]
        levels, step, last = [rank], 1, len(places) - 1
        while rank.max() < last:
            after = rank[np.minimum(np.arange(len(places)) + step, last)]
            rank = np.unique(rank * len(places) + after, return_inverse=True)[1]
            levels.append(rank)
            step *= 2
        self.rank = rank.astype(np.int32)
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][np.minimum(a + shared, last)] == levels[k][np.minimum(b + shared, last)]
            shared[same] += 1 << k
        self.least = [shared]  # level k: minimum of 2**k neighbours
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefix lengths of the suffixes at ``i`` and ``j``, which differ pairwise."""
        steps = _STEPS[i % COVER_PERIOD, j % COVER_PERIOD]
        out = self._walk(i, j, steps)
        far = np.flatnonzero(out == steps)
        if len(far):
            i, j = i[far] + steps[far], j[far] + steps[far]
            a, b = self.rank[self.sample[i]], self.rank[self.sample[j]]
            lo, hi = np.minimum(a, b), np.maximum(a, b)
            level = np.log2(hi - lo).astype(np.int64)
            blocks = np.empty(len(far), np.int64)
            for k in np.unique(level).tolist():
                at = np.flatnonzero(level == k)
                blocks[at] = np.minimum(self.least[k][lo[at]], self.least[k][hi[at] - (1 << k)])
            skipped = blocks * COVER_PERIOD
            out[far] += skipped + self._walk(i + skipped, j + skipped, np.full(len(far), COVER_PERIOD))
        return out

    def _walk(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from the two places on, up to ``most``."""
        out = np.zeros(len(i), np.int64)
        left = np.arange(len(i))
        for step in range(COVER_PERIOD):
            left = left[most[left] > step]
            left = left[self.codes[i[left] + step] == self.codes[j[left] + step]]
            if not len(left):
                break
            out[left] += 1
        return out


def _equal_places(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i = 0, q, 2q, ... whose word stands again q words later, with q, for all periods."""
    places, periods, size = [], [], 0
    for q in range(1, longest // 2 + 1):
        later = codes[q::q]
        found = np.flatnonzero(codes[::q][:len(later)] == later)
        if len(found):
            places.append(found * q)
            periods.append(np.full(len(found), q))
            size += len(found)
        if size >= PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def word_runs(words: Words, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of all maximal runs, by text, start and period."""
    counts = words.counts
    if not len(words) or counts.max() < least_words:
        return (np.zeros(0, np.int64),) * 4
    # A separator stands before each text and after the last one; all separators differ.
    borders = words.bounds + np.arange(len(words.bounds))
    codes = np.empty(len(words) + len(borders), np.int64)
    is_word = np.ones(len(codes), bool)
    is_word[borders] = False
    codes[is_word] = np.unique(words.hashes(), return_inverse=True)[1]
    codes[borders] = len(words) + np.arange(len(borders))
    ahead, back = CommonPrefixes(codes), CommonPrefixes(codes[::-1].copy())

    found = [np.zeros((3, 0), np.int64)]
    for i, q in _equal_places(codes, int(counts.max())):
        start = i - back.lengths(len(codes) - i, len(codes) - i - q)
        end = i + q + ahead.lengths(i, i + q)
        long = end - start >= np.maximum(least_words, 2 * q)
        found.append(np.unique(np.stack([start[long], end[long], q[long]]), axis=1))
    start, end, q = np.unique(np.concatenate(found, axis=1), axis=1)
    # A stretch found for several periods has the smallest; the others are its multiples.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, q = start[first], (end - start)[first], q[first]
    order = np.lexsort((q, start))
    text = np.searchsorted(borders, start[order]) - 1
    return text, start[order] - borders[text] - 1, length[order], q[order]


def find_in_texts(texts: list[bytes | None], least_words: int = LEAST_WORDS) -> list:
    """Per text: number of words, its runs, and the text with every run cut down to its first period."""
    words = Words(texts, SPACED)
    text, start, length, period = word_runs(words, least_words)
    repeated = np.zeros(len(words) + 1, np.int64)
    at = words.bounds[text] + start
    np.add.at(repeated, at + period, 1)
    np.add.at(repeated, at + length, -1)
    kept = np.cumsum(repeated[:-1]) == 0
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    collapsed = []
    for i, (lo, hi) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        own = (texts[i] or b"").split()
        collapsed.append(b" ".join(own if cuts[i] == cuts[i + 1] else [own[k] for k in np.flatnonzero(kept[lo:hi]).tolist()]))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)],
                                      ["start", "length", "period"])
    return [words.counts, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), collapsed]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row.

    ``runs`` holds the start (in words, from 0), length and smallest period of
    every maximal run of at least two periods and ``least_words`` words.
    ``collapsed`` is the text with one space between words and without the words
    that only repeat a run's first period. Null, empty and blank texts have no
    words, no runs and an empty collapsed text; repeated rows are each searched.
    Words are compared by 64-bit hashes.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return map_texts(text_table(docs, id_col, text_col), lambda: lambda texts: find_in_texts(texts, least_words), [
        ("n_words", pa.int64(), "long"), ("runs", run, "array<struct<start:long,length:long,period:long>>"),
        ("collapsed", pa.string(), "string")])


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("finer"), r.start.alias("start"),
        r.period.alias("period"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
