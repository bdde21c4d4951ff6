"""Near-duplicate documents: a Jaccard join on word n-grams through a prefix tree.

Documents with equal n-gram sets are one node. Two different sets that are
similar enough differ in few n-grams, so if the n-grams are dealt into a few
more parts than that, at least one part is the same in both. Hashes of the parts
bring together all sets that can be linked. Each such cluster is joined exactly:
its sets, in one global order with rare n-grams first, form a prefix tree, every
set walks down the tree and shares the overlap counted so far between all sets
below a tree node, and branches that cannot reach the threshold any more are cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.components import connected_components
from polyrisk.llm.texts import map_texts, text_table, with_small
from polyrisk.llm.wordarrays import SPACED_FOLDED, Words, groups, mix, run_hashes
from polyrisk.session import work_dir

SIZE = 3                 # words per n-gram
PERCENT = 90             # least share of the union that two linked sets have in common
CELL_WORDS = 2_000_000   # words of text that one task joins at a time; larger clusters are joined in blocks
STEP = 8                 # n-grams per tree level
FRONTIER = 250_000       # (set, tree node) pairs that are followed at a time
RANGE_PARTS = 500_000    # hashes of set parts that one task sorts, few enough to stay in memory


def ngram_sets(texts: list[bytes | None], size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and its number of words.

    A text with fewer than ``size`` words has all of them as its one n-gram.
    """
    words = Words(texts, SPACED_FOLDED)
    hashes = words.hashes()
    runs, sets = run_hashes(hashes, size), []
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        own = runs[lo:hi - size + 1] if hi - lo >= size else run_hashes(hashes[lo:hi], hi - lo)[:hi - lo]
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets, words.counts


def set_hash(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


class Parts:
    """Hashes of set parts, of which two linkable sets share at least one.

    Sizes are banded so that linkable sets lie in the same or in neighbouring
    bands; every set is dealt into parts for its own band and for the next.
    """

    def __init__(self, percent: int):
        self.percent, self.edges = percent, [1]

    def band(self, size: int) -> int:
        while self.edges[-3:][0] <= size or len(self.edges) < 3:
            self.edges.append(100 * self.edges[-1] // self.percent + 1)
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def hashes(self, grams: np.ndarray) -> np.ndarray:
        size = len(grams)
        if size * (100 - self.percent) < self.percent:
            return np.zeros(0, np.int64)  # any difference would already be too much
        out = []
        for band in (self.band(size), self.band(size) + 1):
            # Most n-grams in which two linked sets of this band can differ. All other parts are equal,
            # at least one more than the spare ones. Each set leaves out as many parts as are spare, those
            # with the fewest n-grams first. Equal parts rank alike in both sets, so the highest of them stays
            # in both, while empty parts and single common phrases do not bring unlike texts together.
            differ = 2 * (self.edges[band + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            spare = 1 + differ // 2
            parts = differ + 1 + spare
            part = (grams % np.uint64(parts)).astype(np.int64)
            count = np.bincount(part, minlength=parts)
            filled = np.flatnonzero(count)
            total = np.zeros(parts, np.uint64)
            total[filled] = np.add.reduceat(mix(grams[np.argsort(part, kind="stable")]),
                                            (np.cumsum(count) - count)[filled])
            hashes = mix(total ^ mix(np.uint64(band << 32) + np.arange(parts, dtype=np.uint64)))
            out.append(hashes[np.lexsort((hashes, count))[spare:]])
        return np.concatenate(out).view(np.int64)


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of all sets whose overlap is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # N-grams of one set only can match nothing: they share number 1. The others follow by falling rarity.
    shared = np.flatnonzero(count > 1)
    rank = np.ones(len(count), np.int32)
    rank[shared[np.argsort(count[shared], kind="stable")]] = np.arange(2, len(shared) + 2)
    levels = -(-int(sizes.max()) // STEP)
    ordered = [np.sort(r) for r in np.split(rank[gram], np.cumsum(sizes)[:-1])]
    place = sorted(range(len(sets)), key=lambda i: ordered[i].astype(">i4").tobytes())
    sizes = sizes[place]
    flat = np.concatenate([ordered[i] for i in place] + [np.zeros(STEP, np.int32)])
    firsts = np.cumsum(sizes) - sizes

    # Sets in tree order share the levels that they have in common with the set before them.
    common = np.full(len(sets), -1)
    for i in range(1, len(sets)):
        a, b = ordered[place[i - 1]], ordered[place[i]]
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[:n] != b[:n])
        common[i] = (apart[0] if len(apart) else n) // STEP if len(apart) or len(a) != len(b) else levels
    tree = [_level(k, sizes, common) for k in range(levels)]

    width = max(1, min(FRONTIER // len(sets), (64 << 20) // (len(shared) + 2)))
    for lo in range(0, len(sets), width):
        walkers = np.arange(lo, min(lo + width, len(sets)))
        member = np.zeros((len(walkers), len(shared) + 2), np.uint8)
        for row, x in enumerate(walkers):
            own = flat[firsts[x]:firsts[x] + sizes[x]]
            member[row, own[own > 1]] = 1
        first_node, last_node, _ = tree[0]
        who = np.repeat(np.arange(len(walkers)), len(first_node))
        node = np.tile(np.arange(len(first_node)), len(walkers))
        overlap = np.zeros(len(who), np.int32)
        for k in range(levels):
            start, stop, longest = tree[k]
            left = stop[node] > walkers[who] + 1  # each pair is met once, from the set that comes first
            who, node, overlap = who[left], node[left], overlap[left]
            if not len(who):
                break
            at = start[node]
            offset = k * STEP + np.arange(STEP)
            grams = np.where(offset < sizes[at][:, None], flat[np.minimum(firsts[at][:, None] + offset, len(flat) - 1)], 0)
            overlap = overlap + member[who[:, None], grams].sum(1, dtype=np.int32)
            walker = walkers[who]
            # Even if all n-grams still to come matched, the longest set below must reach the threshold.
            rest = np.maximum(longest[node] - (k + 1) * STEP, 0)
            fits = (100 + percent) * (overlap + rest) >= percent * (sizes[walker] + longest[node])
            who, node, overlap, walker = who[fits], node[fits], overlap[fits], walker[fits]
            # Sets that end at this level come first below their node.
            ended = np.concatenate([[0], np.cumsum(sizes <= (k + 1) * STEP)])
            done = ended[stop[node]] - ended[start[node]]
            pair = np.repeat(np.arange(len(node)), done)
            other = start[node][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(done) - done, done)
            good = (other > walker[pair]) & (
                (100 + percent) * overlap[pair] >= percent * (sizes[walker[pair]] + sizes[other]))
            if good.any():
                yield np.take(place, walker[pair[good]]), np.take(place, other[good])
            if k + 1 == levels:
                break
            below, _, _ = tree[k + 1]
            a, b = np.searchsorted(below, start[node]), np.searchsorted(below, stop[node])
            branch = b - a
            pair = np.repeat(np.arange(len(node)), branch)
            node = a[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(branch) - branch, branch)
            who, overlap = who[pair], overlap[pair]


def _level(k: int, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tree nodes of a level: first set, end of the range of sets, and size of the largest set below."""
    start = np.flatnonzero(common < k + 1)
    stop = np.append(start[1:], len(sizes))
    longest = np.maximum.reduceat(sizes, start)
    alive = sizes[start] > k * STEP
    return start[alive], stop[alive], longest[alive]


def join_cell(cell: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Links of the sets in one cell: per linked set the documents it links with, and the smallest set it is connected to."""
    cell = cell.drop_duplicates(["node", "text"])
    texts = [t.encode("utf-8", "replace") for t in cell["text"].fillna("")]
    sets = [own for lo, hi in groups([len(t) for t in texts]) for own in ngram_sets(texts[lo:hi], size)[0]]
    del texts
    cell = cell.drop(columns="text")
    # Texts came by document id; where an id repeats, only the text of the node counts.
    own = pd.Series([set_hash(s) for s in sets], cell.index, "int64") == cell["node"]
    own &= ~cell["node"].where(own).duplicated()
    sets, cell = [s for s, keep in zip(sets, own) if keep], cell[own]
    node, copies, block = cell["node"].to_numpy(), cell["copies"].to_numpy(), cell["block"].to_numpy()
    links, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    across = len(cell) > 0 and cell["low"].iloc[0] != cell["high"].iloc[0]
    for a, b in linked_pairs(sets, percent) if len(sets) > 1 else ():
        if across:  # pairs within a block belong to the cell of that block
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = find(x), find(y)
            if node[x] > node[y]:
                x, y = y, x
            root[y] = x
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": node[linked], "links": links[linked],
                         "root": node[[find(i) for i in linked.tolist()]] if len(linked) else node[linked]})


def part_links(keys: DataFrame, stored: Callable[[DataFrame, str], DataFrame], ranges: int) -> DataFrame:
    """Edges ``a``-``b`` that connect all sets (``node``) which share a ``part``.

    Rows lie sorted over the tasks in so many ``ranges``, so a part that very many sets share is cut into
    several ranges. In each range all sets hang on the first one; the first ones of
    a part's ranges are connected afterwards.
    """
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = None  # of the row before
        for batch in batches:
            parts, nodes = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(parts):
                continue
            new = np.append(True, parts[1:] != parts[:-1])
            firsts = nodes[np.flatnonzero(new)]
            if part == parts[0]:
                firsts[0] = first
            elif part is None:
                yield links([parts[0]], firsts[:1], firsts[:1])
            a = firsts[np.cumsum(new) - 1]
            apart = a != nodes
            yield links([None] * int(apart.sum()), a[apart], nodes[apart])
            part, first = parts[-1], a[-1]
        if part is not None:
            yield links([part], [first], [first])

    def links(parts, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (parts, a, b)], ["part", "a", "b"])

    found = stored(keys.select("part", "node").repartitionByRange(ranges, "part", "node").sortWithinPartitions("part", "node")
                   .mapInArrow(link, "part long, a long, b long"), "part_links")
    cut = found.where("part is not null").select("part", F.col("a").alias("b"))  # two rows per task at most
    across = cut.join(cut.groupBy("part").agg(F.min("b").alias("a")), "part").where("a <> b")
    return found.where("part is null").select("a", "b").unionByName(across.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SIZE, percent: int = PERCENT, cell_words: int = CELL_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    ``component_id`` is the smallest id among all documents reachable by links,
    ``n_links`` the number of documents linked directly. Texts without words (null,
    empty, blank) have no n-grams and no links. Rows without an id take part and get the
    smallest known id of their component. N-grams and sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram_join", unique=True)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def start():
        parts = Parts(percent)

        def describe(texts: list[bytes | None]) -> list:
            sets, n_words = ngram_sets(texts, size)
            return [[len(s) for s in sets], n_words, [set_hash(s) for s in sets], [parts.hashes(s) for s in sets]]

        return describe

    texts = text_table(docs, id_col, text_col)
    parted = stored(map_texts(texts, start, [
        ("n_shingles", pa.int64(), "long"), ("n_words", pa.int64(), "long"), ("node", pa.int64(), "long"),
        ("parts", pa.list_(pa.int64()), "array<long>")]), "parts")
    described = stored(parted.drop("parts"), "described")

    # One row per distinct set.
    worded = described.where("n_shingles > 0")
    nodes = worded.groupBy("node").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"),
                                       F.max("n_words").alias("n_words"))
    copied = stored(nodes.where("copies > 1").select("node", "rep", "copies"), "copied")

    # Only copies have to be folded, so the parts of all other sets are shuffled once, to meet their equals.
    parted = parted.where(F.size("parts") > 0).select("node", "parts")
    n_parts = parted.agg(F.sum(F.size("parts"))).first()[0] or 0
    single = with_small(parted, copied.select("node"), "node", "left_anti")
    folded = with_small(parted, copied.select("node"), "node", "left_semi").groupBy("node").agg(F.max("parts").alias("parts"))
    keys = single.unionByName(folded).select("node", F.explode("parts").alias("part"))
    edges = stored(part_links(keys, stored, n_parts // RANGE_PARTS + 1), "edges")
    # The parts are as large as the texts and not needed any more: an empty table takes their place.
    spark.createDataFrame([], parted.schema).write.mode("overwrite").parquet(f"{folder}/parts")
    clusters = stored(connected_components(edges).join(nodes, "node"), "clusters")

    weight = clusters.groupBy("root").agg(F.ceil(F.sum("n_words") / cell_words).alias("blocks"))
    members = clusters.join(weight, "root").select(
        F.col("rep").alias("doc_id"), "node", "copies", "root", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    members = stored(members, "members")
    found = with_small(texts, members.where("doc_id is not null"), "doc_id").drop("doc_id")
    unnamed = members.where("doc_id is null").drop("doc_id")
    if not unnamed.isEmpty():
        # These sets stand only in rows without an id, so their texts are found by the hash of the set.
        def start_nodes():
            return lambda some: [[set_hash(s) for s in ngram_sets(some, size)[0]]]

        hashed = map_texts(texts.where("doc_id is null").select(F.col("text").alias("doc_id"), "text"), start_nodes,
                           [("node", pa.int64(), "long")]).withColumnRenamed("doc_id", "text")
        one_each = with_small(hashed, unnamed.select("node"), "node").groupBy("node").agg(F.min("text").alias("text"))
        found = found.unionByName(with_small(one_each, unnamed, "node"))
    cells = (found
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "text", "copies", "block", "root", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    links = stored(cells.groupBy("root", "low", "high").applyInPandas(
        lambda cell: join_cell(cell, size, percent), "node long, links long, root long"), "links")

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = stored(roots.join(nodes, "node"), "linked")
    least = linked.groupBy("root").agg(F.min("rep").alias("component"))
    others = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = stored(linked.join(least, "root").join(others, "node").select("node", "component", "links"), "components")

    rows = with_small(with_small(described.select("doc_id", "n_shingles", "node"), copied, "node", "left"),
                      linked, "node", "left")
    has = F.col("n_shingles") > 0
    return rows.select(
        "doc_id", "n_shingles",
        F.when(has, F.coalesce("component", "rep", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(has, F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).otherwise(0).alias("n_links"))


def keep_one_of_each(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id, with all its columns.

    Rows are one document if both id and text are equal, and one of them stays. A row
    without an id stays only if no row of its group has one.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram_join", unique=True)
    key = "_document"  # ordered by id, with missing ids last
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                          F.xxhash64("text").alias("text_hash")))
    found = near_duplicates(keyed, key, size=size, percent=percent)
    (found.groupBy("doc_id").agg(F.max(F.col("doc_id") > F.col("component_id")).alias("dropped"), F.count("*").alias("n"))
     .where("dropped or n > 1").select(F.col("doc_id").alias(key), "dropped").write.parquet(f"{folder}/decided"))
    decided = spark.read.parquet(f"{folder}/decided")
    kept = with_small(keyed, decided.select(key), key, "left_anti")
    repeated = decided.where("not dropped").select(key)
    if not repeated.isEmpty():
        kept = kept.unionByName(with_small(keyed, repeated, key, "left_semi").dropDuplicates([key]))
    return kept.drop(key)
