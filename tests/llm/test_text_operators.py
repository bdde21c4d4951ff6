"""Operators on whole texts against plain Python versions."""

import os
import re
import zlib

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from polyrisk.llm import byte_bpe, decontaminate, license_scan, quality_rules, token_files, unigram_counts

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_license_phrases(spark, empty):
    lines = ["The MIT License, mit-license. MIT\nlicense", "Apache License 2.0 and GNU General Public License",
             "mit licenses; general public", None, "All rights reserved",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files", "mit", "license mit"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(docs))
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, line in enumerate(lines):
        words = ALNUM.findall(folded(line))
        places = [(k, label) for k in range(len(words)) for phrase, label in phrases.items()
                  if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1
    assert found[4].labels == "all-rights-reserved" and found[5].labels == "mit" and found[5].n_base == 0
    assert license_scan.scan_licenses(empty).count() == 0


def test_rule_counts(docs, texts, empty):
    found = by_id(quality_rules.judge_quality(docs))
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 3000 else None
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        row = found[7 * i % 1009]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert again is None or row.n_repeat_words == len(again)
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(empty).count() == 0


def test_rule_order_does_not_change_the_verdict(texts):
    data = [t.encode() if t else None for t in texts] + [b"STOP " * 40, b"a | b | c | d"]
    none = [False] * len(data)
    import numpy as np
    first = quality_rules.cascade(data, np.array(none), quality_rules.RULES)
    last = quality_rules.cascade(data, np.array(none), quality_rules.RULES[::-1])
    assert first.tolist() == last.tolist() and not first[-1] and not first[-2]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_windows(spark, docs, texts, empty, block_bytes):
    items = [("long", " ".join(texts[-1].split()[:14]).upper()), ("short", "Two words"), ("none", "?!"), ("null", None),
             ("again", texts[-1]), (None, "naïve test"), ("long", "one two one")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_benchmark(docs, bench, block_bytes=block_bytes)
    assert found.count() == len(texts)
    found = by_id(found)
    for i, text in enumerate(texts):
        words, hit, names = ALNUM.findall(folded(text)), set(), set()
        for name, item in items:
            own = ALNUM.findall(folded(item))
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            places = [k for k in range(len(words)) if tuple(words[k:k + n]) in windows]
            hit.update(k + j for k in places for j in range(n))
            names.update([name] if places and name else [])
        row = found[7 * i % 1009]
        assert (row.n_words, row.hit_words, row["items"]) == (len(words), sorted(hit), sorted(names))
    clean = decontaminate.keep_unseen(docs, bench)
    assert clean.columns == docs.columns
    # Items below ten words reject a document only as its whole text.
    passages = [(name, item) for name, item in items if len(ALNUM.findall(folded(item))) >= 10]
    short = [own for _, item in items if 0 < len(own := ALNUM.findall(folded(item))) < 10]
    long_hits = by_id(decontaminate.find_benchmark(docs, spark.createDataFrame(passages, bench.schema)))
    whole = {7 * i % 1009 for i, text in enumerate(texts) if ALNUM.findall(folded(text)) in short}
    kept = {r.doc_id for r in clean.collect()}
    assert kept == {k for k, r in long_hits.items() if not r.hit_words} - whole
    assert whole and any(found[k].hit_words for k in kept)
    assert decontaminate.find_benchmark(empty, bench).count() == 0


def test_byte_bpe_matches_tiktoken(docs, texts, empty):
    path = tokenizer("byte_bpe_50k.tiktoken")
    own = byte_bpe.ByteBpe.from_file(path)
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=own.ranks, special_tokens={})
    found = by_id(byte_bpe.encode_texts(docs, path, with_decoded=True))
    for i, text in enumerate(texts):
        row = found[7 * i % 1009]
        assert row.token_ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_files.write_tokens(docs, path, f"{tmp_path}/tokens", end_id=2)
    found = token_files.read_tokens(spark, f"{tmp_path}/tokens")
    assert found.count() == len(texts)
    found, start = by_id(found), 0
    for doc_id, text in sorted((7 * i % 1009, t) for i, t in enumerate(texts)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(data))
        start += len(ids)
    places = by_id(token_files.token_positions(spark, f"{tmp_path}/tokens"))
    assert all(places[k].start == r.start for k, r in found.items())
    token_files.write_tokens(empty, path, f"{tmp_path}/none", end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_unigram_counts_match_plain_segmentation(docs, texts):
    pieces = {"▁": -1.0, "a": -3.0, "b": -3.0, "ab": -3.5, "▁a": -2.5, "bc": -4.0, "abc": -6.0, "d": -3.0, "de": -3.2}
    counter = unigram_counts.TrieCounter(pieces)

    def best(text):
        if not text:
            return 0.0, 0
        options = [(pieces[text[k:]] + best(text[:k])[0], best(text[:k])[1] + 1) for k in range(len(text)) if text[k:] in pieces]
        score, count = best(text[:-1])
        return max([*options, (score + counter.unknown, count + len(text[-1].encode()))], key=lambda x: x[0])

    words = {"▁abcab", "▁abcde", "▁abc", "abc", "▁dede", "▁x", "é中", "▁bcbc", "▁aaab"}
    counter.add(words)
    for word in words:
        score, count = best(word)
        assert counter.words[word] == (count, pytest.approx(score))
    found = by_id(unigram_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")))
    assert [found[7 * i % 1009].n_words for i, _ in enumerate(texts)] == [len(SPACED.findall(t or "")) for t in texts]


def test_token_counts_with_white_space(spark, empty):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    spaced = [None, "", " ", "the", " the", "the\n\nother", "the   other", "\n", "the \n other\t\tthe  ", "the\r\n中文龘 the"]
    rows = [*enumerate(spaced), (1, ""), (3, "the")]
    found = unigram_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted((i, len(library.encode(t or ""))) for i, t in rows)
    assert unigram_counts.count_tokens(empty, path).count() == 0
