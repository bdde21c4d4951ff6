"""Boosted trees for a 0/1 label, grown level by level from sums over all tasks.

Every round fits a regression tree to what the rounds before left of the log loss.
Hundreds of rounds are thousands of short steps over the same rows, so the rows stay
cached as bin numbers of one byte with their scores, in few and large blocks. A step is
one job: each task sums the residuals of its rows per node, feature and bin. Rows that
fill a single block need no such jobs; one task then takes all steps.

Sums are over whole numbers, and a row's part in a round follows from its id, so the
trees depend neither on the layout of the input nor on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.operators.forest_fit import random_bits, sampled_edges
from polyrisk.operators.forest_table import ROWS, ForestTable
from polyrisk.operators.moments import arrow_matrix
from polyrisk.session import ensure_checkpoint_dir

TASK_ROWS = 250_000
UNIT = float(1 << 20)     # a residual of 1 as a whole number
CHECKPOINT_ROUNDS = 20    # after which the lineage of the scores is cut


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose leaves hold steps of the score; the first tree counts in full, the others by the learning rate."""

    trees: ForestTable
    weights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 0.5 * (1.0 + np.tanh(self.trees.shares(x) @ self.weights))


@dataclass(frozen=True)
class BoostingRules:
    rounds: int
    max_depth: int
    learning_rate: float
    row_sampling: float
    tried: int     # features per node
    bins: int
    seed: int

    def weight(self, number: int) -> float:
        return self.learning_rate if number else 1.0


@dataclass(frozen=True)
class Block:
    """The rows of a task. ``codes`` has a line of bin numbers per feature."""

    marks: np.ndarray
    positive: np.ndarray
    codes: np.ndarray
    score: np.ndarray
    residuals: np.ndarray | None = None   # of the rows drawn for this round, in whole numbers
    drawn: np.ndarray | None = None


Tree = dict[str, np.ndarray]   # nodes level by level: feature (-1 for a leaf), bin, left, value, depth


def reached(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """The node that each row has come to."""
    at, rows = np.zeros(codes.shape[1], np.int32), np.arange(codes.shape[1])
    for _ in range(int(tree["depth"].max())):
        feature = tree["feature"][at]
        at = np.where(feature >= 0, tree["left"][at] + (codes[feature, rows] > tree["bin"][at]), at)
    return at


def next_round(block: Block, number: int, last: Tree | None, rules: BoostingRules) -> Block:
    """Scores with the tree of the round before, and what they leave to fit."""
    sign = np.where(block.positive, 1.0, -1.0)
    score, slope = block.score, sign
    if last is not None:
        # The first tree fits the classes as -1 and 1, the others the slope of 2 log(1 + exp(-2 sign score)).
        score = score + rules.weight(number - 1) * last["value"][reached(last, block.codes)]
        slope = 2.0 * sign * (1.0 - np.tanh(sign * score))
    drawn = np.flatnonzero(random_bits(block.marks, number) < rules.row_sampling * 65_536).astype(np.int32)
    return replace(block, score=score, residuals=np.rint(slope[drawn] * UNIT).astype(np.int32), drawn=drawn)


def level_sums(block: Block, tree: Tree, slot: np.ndarray, bins: int) -> np.ndarray:
    """Number of drawn rows and their residuals by (node, feature, bin), for the nodes that have a ``slot``."""
    codes, nodes = block.codes[:, block.drawn], int(slot.max()) + 1
    at = slot[reached(tree, codes)]
    inside = at >= 0
    first, value = at[inside] * bins, block.residuals[inside]
    sums = np.empty((2, nodes, len(codes), bins), np.int64)
    for feature, line in enumerate(codes):
        cells = first + line[inside]
        sums[0, :, feature] = np.bincount(cells, minlength=nodes * bins).reshape(nodes, bins)
        sums[1, :, feature] = np.bincount(cells, value, nodes * bins).reshape(nodes, bins)
    return sums


def choose(sums: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node whether a split lowers the variance, and the feature and bin of the best one.

    ``sums`` has the number of rows and their residuals by (node, feature, bin); ``tried`` marks features by node.
    """
    left = np.cumsum(sums, axis=3)[..., :-1].astype(float)
    whole = sums.sum(axis=3, keepdims=True).astype(float)
    right = whole - left
    gain = (left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1)
            - whole[1] ** 2 / np.maximum(whole[0], 1))
    gain = np.where((left[0] > 0) & (right[0] > 0) & tried[:, :, None], gain, 0.0).reshape(len(tried), -1)
    best = gain.argmax(axis=1)
    # Below this, a gain is what rounding leaves of equal means.
    good = gain[np.arange(len(best)), best] > 1e-12 * UNIT * UNIT * np.maximum(whole[0, :, 0, 0], 1)
    return good, best // left.shape[3], best % left.shape[3]


def grow_tree(count: Callable[[Tree, np.ndarray], np.ndarray], number: int, width: int, rules: BoostingRules) -> Tree:
    """The tree of a round, from the ``level_sums`` of all rows that ``count`` returns.

    Of two sister nodes only the one with fewer rows is counted; the other is the rest of their parent.
    """
    tree: Tree = {"feature": np.full(1, -1, np.int32), "bin": np.zeros(1, np.int32), "left": np.zeros(1, np.int32),
                  "value": np.zeros(1), "depth": np.zeros(1, np.int32)}
    sums = count(tree, np.zeros(1, np.int64))
    size, total = sums[:, 0, 0].sum(axis=1)
    tree["value"][0] = total / UNIT / max(size, 1)
    for depth in range(rules.max_depth):
        first = len(tree["feature"]) - sums.shape[1]
        order = np.random.default_rng([rules.seed, number, depth]).random((sums.shape[1], width)).argsort(axis=1)
        good, feature, cut = choose(sums, order.argsort(axis=1) < rules.tried)
        if not good.any():
            break
        parent, feature, cut, own = sums[:, good], feature[good], cut[good], first + np.flatnonzero(good)
        split = parent[:, np.arange(len(own)), feature]
        lower = np.where(np.arange(rules.bins) <= cut[:, None], split, 0).sum(axis=2)
        both = np.stack([lower, split.sum(axis=2) - lower], axis=2)
        offset, nodes = len(tree["feature"]), 2 * len(own)
        tree["feature"][own], tree["bin"][own] = feature, cut
        tree["left"][own] = offset + np.arange(0, nodes, 2)
        new = {"feature": np.full(nodes, -1), "bin": np.zeros(nodes), "left": np.arange(offset, offset + nodes),
               "value": (both[1] / UNIT / both[0]).ravel(), "depth": np.full(nodes, depth + 1)}
        tree = {name: np.append(values, new[name]).astype(values.dtype) for name, values in tree.items()}
        if depth + 1 < rules.max_depth:
            fewer = (both[0, :, 1] < both[0, :, 0]).astype(np.int64)
            slot = np.full(offset + nodes, -1)
            slot[offset + np.arange(0, nodes, 2) + fewer] = np.arange(len(own))
            part = count(tree, slot)
            sums = np.empty((2, nodes, width, rules.bins), np.int64)
            sums[:, np.arange(0, nodes, 2) + fewer] = part
            sums[:, np.arange(0, nodes, 2) + 1 - fewer] = parent - part
    return tree


def trees_of_block(block: Block, rules: BoostingRules) -> list[Tree]:
    """All rounds on the rows of one block."""
    grown: list[Tree] = []
    for number in range(rules.rounds):
        block = next_round(block, number, grown[-1] if grown else None, rules)
        grown.append(grow_tree(partial(level_sums, block, bins=rules.bins), number, len(block.codes), rules))
    return grown


def trees_of_blocks(blocks: RDD, width: int, rules: BoostingRules) -> list[Tree]:
    """All rounds on the rows of many blocks, with a job for every level of a tree."""
    def count(tree: Tree, slot: np.ndarray) -> np.ndarray:
        sums = blocks.map(partial(level_sums, tree=tree, slot=slot, bins=rules.bins))
        return sums.treeReduce(add, depth=1 if blocks.getNumPartitions() <= 32 else 2)

    grown: list[Tree] = []
    before = None
    for number in range(rules.rounds):
        blocks = blocks.map(partial(next_round, number=number, last=grown[-1] if grown else None, rules=rules))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_ROUNDS == 0:
            blocks.checkpoint()
        grown.append(grow_tree(count, number, width, rules))
        if before is not None:
            before.unpersist()
        before = blocks
    blocks.unpersist()
    return grown


def grow_boosting(train: DataFrame, rules: BoostingRules, x_col: str = "x", label: str = "y", id_col: str = "id",
                  task_rows: int = TASK_ROWS) -> BoostedTrees:
    """Fit ``rules.rounds`` trees. ``train`` should be cached: it is read a few times before the fit."""
    ensure_checkpoint_dir(train.sparkSession)
    edges = sampled_edges(train, rules.bins, x_col, id_col)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.stack([np.searchsorted(e, v) for e, v in zip(edges, arrow_matrix(batch, "x").T)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary())],
                                             ["mark", "positive", "codes"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema({"mark": pa.int64(), "positive": pa.bool_(), "codes": pa.binary()}))
        parts = table["mark"].to_numpy(), table["positive"].to_numpy(), b"".join(table["codes"].to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([bytes(p)], pa.binary()) for p in parts], ["mark", "positive", "codes"])

    def block(row) -> Block:
        marks = np.frombuffer(row.mark, np.int64)
        codes = np.frombuffer(row.codes, np.uint8).reshape(len(marks), len(edges))
        return Block(marks, np.frombuffer(row.positive, bool), np.ascontiguousarray(codes.T), np.zeros(len(marks)))

    coded = train.select(F.xxhash64(F.lit(rules.seed), id_col).alias("mark"), (F.col(label) == 1).alias("positive"),
                         F.col(x_col).alias("x")).mapInArrow(encode, "mark long, positive boolean, codes binary")
    parts = max(1, ceil(train.count() / task_rows))
    blocks = coded.repartition(parts).mapInArrow(pack, "mark binary, positive binary, codes binary").rdd.map(block)
    grown = (blocks.map(partial(trees_of_block, rules=rules)).collect()[0] if parts == 1
             else trees_of_blocks(blocks, len(edges), rules))

    sizes = [len(tree["feature"]) for tree in grown]
    roots = np.cumsum([0, *sizes[:-1]])
    feature, cut, left, value, depth = (np.concatenate([tree[name] for tree in grown])
                                        for name in ("feature", "bin", "left", "value", "depth"))
    left = left.astype(np.int64) + np.repeat(roots, sizes)
    inner = feature >= 0
    starts = np.cumsum([0, *map(len, edges)])
    threshold = np.zeros(len(feature))
    threshold[inner] = np.concatenate(edges)[starts[feature[inner]] + cut[inner]]
    table = ForestTable(roots, feature, threshold, left, left + inner, depth.astype(np.int16), value)
    return BoostedTrees(table, np.array([rules.weight(number) for number in range(rules.rounds)]))


def boosted_probability(rows: DataFrame, model: BoostedTrees, x_col: str, out: str) -> DataFrame:
    """Add the probability of the positive class."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(x: pa.Array) -> pa.Array:
        parts = [x.slice(lo, ROWS) for lo in range(0, len(x), ROWS)]
        return pa.array(np.concatenate([np.zeros(0), *(
            shared.value.probability(p.flatten().to_numpy(zero_copy_only=False).reshape(len(p), -1)) for p in parts)]))

    return rows.withColumn(out, F.arrow_udf(score, "double")(x_col))
