"""Toxic text by a linear classifier on character n-grams with naive Bayes scaling.

A text is the set of its n-grams, hashed to a fixed number of slots. Every slot
is scaled by its log-count ratio between toxic and other labelled texts, and a
logistic regression is fitted on the scaled slots. Ratios and regression weights
come from labelled samples of bounded size; Spark sums the counts behind the ratios.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.texts import held_out, keep_texts, map_texts, text_groups, text_table, training_rows

SIZES = (4, 5, 6)    # characters per n-gram
SLOT_BITS = 20
KEPT_SLOTS = 1 << 10    # slots with the clearest ratios; the others have no weight
RATIO_ROWS = 200_000    # labelled rows behind the log-count ratios
SAMPLE_ROWS = 10000     # labelled rows behind the regression weights
MIN_TEXTS = 3           # a slot seen in fewer labelled texts is ignored
TOXIC_AT = 0.5


@dataclass
class ToxicityModel:
    """Weight per slot (ratio times regression weight) and the offset."""

    weights: np.ndarray
    offset: float

    @cached_property
    def kept(self) -> np.ndarray:
        return self.weights != 0

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        owner, slot = distinct_slots(texts, self.kept)
        logit = np.bincount(owner, self.weights[slot], len(texts)) + self.offset
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def distinct_slots(texts: list[bytes | None], kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, slot) once, for the slots of all n-grams of all texts, or the kept ones.

    Texts are lower-cased and stand between blanks; every run of white space counts as one blank.
    """
    lines = [" " + " ".join((t or b"").decode("utf-8", "replace").lower().split()) + " " for t in texts]
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(line) for line in lines])
    found = []
    rolled = np.zeros(len(codes), np.uint32)
    for k in range(max(SIZES)):
        # After step k, place i holds the hash of the k + 1 characters from i on.
        length = len(codes) - k
        if length <= 0:
            break
        rolled = (rolled[:length] ^ codes[k:]) * np.uint32(0x9E3779B1)
        rolled ^= rolled >> np.uint32(15)
        if k + 1 in SIZES:
            slot = (rolled * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)
            at = np.arange(length) if kept is None else np.flatnonzero(kept[slot])
            owner = np.searchsorted(ends, at, "right")
            inside = at + k < ends[owner]
            found.append((owner[inside] << SLOT_BITS) | slot[at[inside]])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def slot_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts per slot among the toxic and the other rows, and the number of rows of each kind."""
    size = 1 << SLOT_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, total, texts_seen = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64), False
        for batch in batches:
            label = batch.column(1).to_numpy()
            for lo, hi, texts in text_groups(batch.column(0)):
                texts_seen = True
                owner, slot = distinct_slots(texts)
                total[:-1] += np.bincount(slot, minlength=size)
                toxic[:-1] += np.bincount(slot[label[lo:hi][owner] == 1], minlength=size)
                total[-1] += hi - lo
                toxic[-1] += int(label[lo:hi].sum())
        if texts_seen:
            used = np.flatnonzero(total)
            for at in range(0, len(used), 1 << 16):
                part = used[at:at + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(toxic[part]), pa.array(total[part])],
                                                 ["slot", "toxic", "total"])

    sums = (rows.select("text", "label").mapInArrow(count, "slot long, toxic long, total long")
            .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
            .where(F.col("total") >= MIN_TEXTS).toArrow())  # at most one row per slot
    toxic, total = np.zeros(size + 1), np.zeros(size + 1)
    toxic[sums["slot"].to_numpy()], total[sums["slot"].to_numpy()] = sums["toxic"].to_numpy(), sums["total"].to_numpy()
    rest = total - toxic
    return toxic[:-1], rest[:-1], np.array([toxic[-1], rest[-1]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, ratio_rows: int = RATIO_ROWS,
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Ratios from at most ``ratio_rows`` labelled training documents, weights from at most ``sample_rows`` of them.

    Held-out documents are not used. With labels of one kind only, or none,
    every text gets the same score on that side (no labels: not toxic).
    """
    toxic, rest, texts = slot_counts(training_rows(docs, labels, "toxic", ratio_rows))
    if texts.min() == 0:
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), 4.0 if texts[0] else -4.0)
    share_toxic, share_rest = (toxic + 0.5) / (texts[0] + 1), (rest + 0.5) / (texts[1] + 1)
    ratio = np.log(share_toxic / share_rest)
    # How far the shares lie apart, in standard errors, picks the slots.
    pooled = (toxic + rest + 1) / (texts.sum() + 2)
    apart = np.abs(share_toxic - share_rest) / np.sqrt(pooled * (1 - np.minimum(pooled, 1 - 1e-9)))
    apart[toxic + rest < MIN_TEXTS] = 0
    ratio[apart < max(1e-12, np.partition(apart, -KEPT_SLOTS)[-KEPT_SLOTS])] = 0

    drawn = training_rows(docs, labels, "toxic", sample_rows)
    kept = docs.sparkSession.sparkContext.broadcast(ratio != 0)

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, some in text_groups(batch.column(1)):
                owner, slot = distinct_slots(some, kept.value)
                cuts = np.searchsorted(owner, np.arange(hi - lo + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(slot.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo),
                                                  lists], ["doc_id", "label", "slots"])

    sample = (drawn.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "label")
              .mapInArrow(slots, "doc_id string, label int, slots array<int>").toArrow().sort_by("doc_id"))
    lists = sample["slots"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    slot = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return regress(ratio, owner, slot, sample["label"].to_numpy().astype(np.float64))


def regress(ratio: np.ndarray, owner: np.ndarray, slot: np.ndarray, label: np.ndarray,
            steps: int = 300, ridge: float = 1.0) -> ToxicityModel:
    """Penalized logistic regression on the scaled slots, by Adam over all rows."""
    names, column = np.unique(slot, return_inverse=True)
    scale, n = ratio[names], len(label)
    weight, offset = np.full(len(names), 0.05), 0.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(owner, (weight * scale)[column], n) + offset
        slope = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - label) / n
        grad = np.append(np.bincount(column, slope[owner], len(names)) * scale + ridge * weight / n, slope.sum())
        first += 0.1 * (grad - first)
        second += 0.01 * (grad ** 2 - second)
        move = 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        weight -= move[:-1]
        offset -= 10 * move[-1]
    out = np.zeros(1 << SLOT_BITS, np.float32)
    out[names] = weight * scale
    return ToxicityModel(out, float(offset))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document, by its whole text.

    Null and empty texts get the score of a text without n-grams; a null id is never held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(text_table(docs), lambda: lambda texts: [shared.value.scores(texts)],
                       [("score", pa.float64(), "double")])
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below ``TOXIC_AT``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda: lambda texts: shared.value.scores(texts) < TOXIC_AT)
