"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The strings searched for are all windows of consecutive words of the benchmark
items. A shift table over blocks of two words tells how far the search may jump
without missing the end of a window; where it may not jump, the last block
selects a bucket of windows, and these are compared with the text itself.

The tables are built once per block of items, as arrays of about 25 bytes a word
and the items' text, and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.texts import keep_texts, map_texts, text_table
from polyrisk.llm.wordarrays import ALNUM, Words, groups, run_hashes, runs_inside

WINDOW = 10
BLOCK_BYTES = 32 << 20   # benchmark text searched for at a time
LANE = 64                # window ends that one search lane covers
_TABLE_BITS = 20
_UPPER = np.uint64(0xFFFFFFFF00000000)


class WindowTable:
    """Shift table and buckets for the windows of one length that start at the given words."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, length: int):
        self.length, self.block = length, min(2, length)
        self.shift = np.full(1 << _TABLE_BITS, length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):
            # Later ends allow shorter jumps and overwrite the longer ones.
            self.shift[self.slots(hashes, starts + end)] = length - 1 - end
        keys = self.keys(hashes, starts)
        order = np.argsort(keys, kind="stable")
        self.bucket, self.starts = keys[order], starts[order].astype(np.int32)

    def block_hash(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the last words up to each end."""
        return hashes[ends] if self.block == 1 else run_hashes(hashes, 2, ends - 1)

    def slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.block_hash(hashes, ends) >> np.uint64(64 - _TABLE_BITS)

    def keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bucket of the last block in the upper half, hash of the whole window in the lower half.

        The lower half orders a bucket, so a common last block does not make a long list to compare.
        """
        whole = run_hashes(hashes, self.length, starts)
        return (self.block_hash(hashes, starts + self.length - 1) & _UPPER) | (whole >> np.uint64(32))

    def candidates(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of likely occurrences, in order, and the range of windows to compare with each."""
        first, last = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        lanes = np.maximum(0, -((first - last) // LANE))
        at = np.repeat(first, lanes) + LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        ends = np.minimum(at + LANE, np.repeat(last, lanes))
        stops = [at[:0]]
        while len(at):
            jump = self.shift[self.slots(hashes, at)]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            left = at < ends
            at, ends = at[left], ends[left]
        starts = np.sort(np.concatenate(stops)) - self.length + 1
        keys = self.keys(hashes, starts)
        lo, hi = np.searchsorted(self.bucket, keys, "left"), np.searchsorted(self.bucket, keys, "right")
        return starts[lo < hi], lo[lo < hi], hi[lo < hi]


class Passages:
    """Benchmark items with one search table per window length.

    An item with fewer words than ``window`` is one window; one without words has none.
    """

    def __init__(self, items: Sequence[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        texts = [text for _, text in items]
        parts, starts, ends, hashes, counts, size = [], [], [], [], [np.zeros(1, np.int64)], 0
        for lo, hi in groups([len(text or b"") for text in texts]):
            words = Words(texts[lo:hi], ALNUM)
            parts.append(words.buffer)
            starts.append((words.starts + size).astype(np.int32))
            ends.append((words.ends + size).astype(np.int32))
            hashes.append(words.hashes())
            counts.append(words.counts)
            size += len(words.buffer)
        self.bounds = np.cumsum(np.concatenate(counts))
        self.buffer = b"".join(parts)
        self.tables: list[WindowTable] = []
        if not self.bounds[-1]:
            return
        self.starts, self.ends, every = np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)
        sizes = np.diff(self.bounds)
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            first = np.flatnonzero(runs_inside(self.bounds, window)) if length == window \
                else self.bounds[:-1][sizes == length]
            self.tables.append(WindowTable(every, first, length))

    def search(self, table: WindowTable, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """First word of every occurrence of a window, and the names of the items that hold it."""
        known: dict[bytes, set[str] | None] = {}
        for start, lo, hi in zip(*(x.tolist() for x in table.candidates(words, hashes))):
            text = window_text(words.buffer, words.starts, words.ends, start, table.length)
            if text not in known:
                same = [place for place in table.starts[lo:hi].tolist()
                        if window_text(self.buffer, self.starts, self.ends, place, table.length) == text]
                owners = np.unique(np.searchsorted(self.bounds, same, "right") - 1).tolist()
                known[text] = {self.names[i] for i in owners if self.names[i] is not None} if same else None
            names = known[text]
            if names is not None:
                yield start, names


def window_text(buffer: bytes, starts: np.ndarray, ends: np.ndarray, first: int, length: int) -> bytes:
    """The words of a window, with one blank between them."""
    return b" ".join([buffer[a:b] for a, b in zip(starts[first:first + length].tolist(),
                                                  ends[first:first + length].tolist())])


def find_overlap(texts: list[bytes | None], passages: Passages) -> list[Sequence]:
    """Per text: number of words, positions of hit words, names of the items found."""
    words = Words(texts, ALNUM)
    hashes = words.hashes()
    edges = np.zeros(len(words) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for table in passages.tables:
        found = list(passages.search(table, words, hashes))
        starts = np.array([start for start, _ in found], np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + table.length, -1)
        for owner, (_, names) in zip((np.searchsorted(words.bounds, starts, "right") - 1).tolist(), found):
            items[owner] |= names
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    cuts = np.searchsorted(hit, words.bounds).astype(np.int32)
    local = hit - np.repeat(words.bounds[:-1], np.diff(cuts))
    return [words.counts, pa.ListArray.from_arrays(pa.array(cuts), pa.array(local.astype(np.int32))),
            [sorted(x) for x in items]]


def without_passage(texts: list[bytes | None], passages: Passages, window: int) -> np.ndarray:
    """Whether each text is free of full windows and is not itself one of the shorter items."""
    words = Words(texts, ALNUM)
    hashes = words.hashes()
    clean = np.ones(len(texts), bool)
    for table in passages.tables:
        starts = np.array([start for start, _ in passages.search(table, words, hashes)], np.int64)
        owner = np.searchsorted(words.bounds, starts, "right") - 1
        clean[owner if table.length == window else owner[words.counts[owner] == table.length]] = False
    return clean


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str,
                     block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The items in blocks of bounded size, one at a time; a single longer item is a block of its own."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))
    for name, text in rows.toLocalIterator():
        text = bytes(text or b"")
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit_words`` (positions) and ``items`` for every document.

    A word is hit if it lies in any occurrence of a benchmark window. Null texts
    have no words. An item without an id marks words but is not named. Each block
    of benchmark items is one pass over the documents; a benchmark of up to
    ``block_bytes`` needs no shuffle.
    """
    texts = text_table(docs, id_col, text_col)
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(Passages(block, window))
              for block in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)]
    if len(shared) > 1:
        # Rows meet again after each block by id and text, as ids may repeat.
        texts = texts.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = [map_texts(texts, lambda passages=passages: lambda some: find_overlap(some, passages.value), [
        ("n_words", pa.int64(), "long"), ("hit_words", pa.list_(pa.int32()), "array<int>"),
        ("items", pa.list_(pa.string()), "array<string>")]) for passages in shared]
    if len(found) == 1:
        return found[0]

    def merged(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    together = reduce(DataFrame.unionAll, found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), merged("hit_words"), merged("items"),
        (F.count("*") / len(found)).cast("int").alias("copies"))
    return (together.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc_id.doc_id", "n_words", "hit_words", "items"))


def keep_unseen(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without a benchmark passage, with all their columns.

    A passage is ``window`` consecutive words of an item. The words of a shorter item can
    stand in any text by chance, so it rejects a document only if it is the whole text.
    """
    for block in benchmark_blocks(benchmark, "item_id", "text", BLOCK_BYTES):
        shared = docs.sparkSession.sparkContext.broadcast(Passages(block, window))
        docs = keep_texts(docs, lambda shared=shared: lambda some: without_passage(some, shared.value, window))
    return docs
