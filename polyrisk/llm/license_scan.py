"""Licence scan: licence texts are found through the positions of their rarest words.

Every template (a phrase or an opening sentence of a licence) is indexed by
word and position. The inverse document frequency of the templates' words is
counted over all documents. In each file the template's rarest words are looked
up first; where they stand at the right distance from each other they propose
a place for the template, the other words are compared at that place, and the
template counts only if its mandatory key phrase stands there in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.texts import map_texts, text_groups, text_table
from polyrisk.llm.wordarrays import ALNUM, Words


@dataclass(frozen=True)
class Template:
    """A licence text; ``key`` is the part that must stand word for word."""

    label: str
    text: str
    key: str
    base: bool = False


# Label, text and key phrase. The first three name a licence in passing and are counted wherever they stand.
TEMPLATES = (
    Template("mit", "mit license", "mit license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of "
             "the license at", "except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license", "you can redistribute it and or modify it"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("bsd", "bsd license", "bsd license"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", "with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc", "licensed under a creative commons attribution", "creative commons attribution"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)
ANCHORS = 3        # rarest words per template that propose places
COVERAGE = 0.8     # share of the template's frequency weight that must be found


class LicenseIndex:
    """Word ids, word weights and postings (offsets of the rarest words) of the templates."""

    def __init__(self, templates: Sequence[Template], weights: dict[str, float] | None = None):
        self.templates = templates
        self.words = sorted({w for t in templates for w in t.text.split()})
        hashes = Words([" ".join(self.words).encode()], ALNUM).hashes()
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], (order + 1).astype(np.int32)
        self.common = np.zeros(1 << 16, bool)
        self.common[(hashes >> np.uint64(48)).astype(np.int64)] = True
        number = {w: i + 1 for i, w in enumerate(self.words)}
        weight = np.array([1.0 if weights is None else weights[w] for w in self.words])
        self.entries = []
        for t in templates:
            ids = np.array([number[w] for w in t.text.split()], np.int32)
            key = [number[w] for w in t.key.split()]
            at = next(i for i in range(len(ids)) if ids[i:i + len(key)].tolist() == key)
            own = weight[ids - 1]
            rarest = np.argsort(-own, kind="stable")
            inside = [i for i in rarest if at <= i < at + len(key)]  # the key phrase must stand, so its words suffice
            self.entries.append((ids, range(at, at + len(key)), inside[:1] if t.base else inside[:ANCHORS],
                                 own / own.sum()))

    def word_ids(self, words: Words) -> np.ndarray:
        """Template word number of each word, 0 for words that no template has."""
        hashes = words.hashes()
        out = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self.common[(hashes >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[place] == hashes[maybe], self.ids[place], 0)
        return out

    def matches(self, words: Words) -> Iterator[tuple[Template, np.ndarray, np.ndarray]]:
        """Per template: first word of each place where it stands, and the weight share found there."""
        pad = max(len(ids) for ids, *_ in self.entries)
        found = np.concatenate([np.zeros(pad, np.int32), self.word_ids(words), np.zeros(pad, np.int32)])
        known = np.flatnonzero(found)
        known_ids = found[known]
        text = np.concatenate([np.full(pad, -1), words.text_of_word, np.full(pad, -2)])
        for template, (ids, key, anchors, weight) in zip(self.templates, self.entries):
            starts = np.unique(np.concatenate([known[known_ids == ids[a]] - a for a in anchors]))
            for i in sorted(key, key=lambda i: -weight[i]):
                starts = starts[(found[starts + i] == ids[i]) & (text[starts + i] == text[starts + key[0]])]
            share = np.zeros(len(starts))
            for i in range(len(ids)):
                same = (found[starts + i] == ids[i]) & (text[starts + i] == text[starts + key[0]])
                share += weight[i] * same
            good = share >= COVERAGE
            yield template, starts[good] + key[0] - pad, share[good]

    def scan(self, texts: list[bytes | None]) -> list[Sequence]:
        words = Words(texts, ALNUM)
        n = len(texts)
        n_base, score = np.zeros(n, np.int64), np.zeros(n)
        first, last = np.full(n, len(words) + 1), np.full(n, -1)
        base_labels: list[set[str]] = [set() for _ in range(n)]
        labels: list[set[str]] = [set() for _ in range(n)]
        for template, places, share in self.matches(words):
            owner = np.searchsorted(words.bounds, places, "right") - 1
            np.maximum.at(score, owner, np.minimum(share, 1))
            if template.base:
                n_base += np.bincount(owner, minlength=n)
                np.minimum.at(first, owner, places - words.bounds[owner])
                np.maximum.at(last, owner, places - words.bounds[owner])
            for i in np.unique(owner):
                labels[i].add(template.label)
                if template.base:
                    base_labels[i].add(template.label)
        none = n_base == 0
        return [words.counts, n_base, pa.array(first, pa.int64(), mask=none), pa.array(last, pa.int64(), mask=none),
                [",".join(sorted(x)) for x in base_labels], [",".join(sorted(x)) for x in labels], score]


def word_weights(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Inverse document frequency of every template word, counted over all documents."""
    index = LicenseIndex(templates)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(index.words) + 1, np.int64)
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column(0)):
                words = Words(texts, ALNUM)
                ids = index.word_ids(words)
                used = np.flatnonzero(ids)
                owner = np.searchsorted(words.bounds, used, "right") - 1
                pairs = np.unique(owner * len(seen) + ids[used])
                seen += np.bincount(pairs % len(seen), minlength=len(seen))
                seen[0] += hi - lo
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "texts"])

    rows = (docs.select("text").mapInArrow(count, "word long, texts long")
            .groupBy("word").agg(F.sum("texts").alias("texts")).collect())  # one row per template word
    texts = {r.word: r.texts for r in rows}
    total = texts.get(0, 0)
    return {w: math.log((total + 1) / (texts.get(i + 1, 0) + 0.5)) + 1e-3 for i, w in enumerate(index.words)}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row per document: words, places of the base phrases and licence labels.

    ``first_word`` and ``last_word`` are the smallest and largest start of a base
    phrase, in words from 0. ``score`` is the largest share of a template that
    was found. Null and empty texts have no words, no labels and score 0;
    repeated rows are scanned each by itself.
    """
    texts = text_table(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates, word_weights(texts, templates)))
    return map_texts(texts, lambda: shared.value.scan, [
        ("n_words", pa.int64(), "long"), ("n_base", pa.int64(), "long"), ("first_word", pa.int64(), "long"),
        ("last_word", pa.int64(), "long"), ("base_labels", pa.string(), "string"), ("labels", pa.string(), "string"),
        ("score", pa.float64(), "double")])
