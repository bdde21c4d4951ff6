"""Periodic runs against a direct search through every period."""

import hashlib
import random

from polyrisk.llm.periodic_runs import find_in_texts, find_runs, summarize_runs


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((start, end - start, q) for (start, end), q in found.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_same_as_direct_search():
    rng = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 8)):
            n, kinds = rng.choice([0, 1, 12, 40, 300]), rng.choice([1, 2, 3, 50])
            words = [str(rng.randrange(kinds)) for _ in range(n)]
            if n and rng.random() < 0.5:
                at, q = rng.randrange(n), rng.randint(1, n)
                words = [words[i if i < at else at + (i - at) % min(q, n - at)] for i in range(n)]
            texts.append(" ".join(words).encode())
        least = rng.choice([2, 12])
        counts, runs, collapsed = find_in_texts(texts, least)
        for text, n, own, short in zip(texts, counts, runs.to_pylist(), collapsed):
            words = text.decode().split()
            expected = plain_runs(words, least)
            assert n == len(words)
            assert [(r["start"], r["length"], r["period"]) for r in own] == expected
            assert short.decode() == plain_collapsed(words, expected)


def test_rows_of_a_table(spark, docs, texts, empty):
    found = {row.doc_id: row for row in summarize_runs(find_runs(docs)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, row = plain_runs(words, 12), found[7 * i % 1009]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, (row.start, row.length, row.period)) == (len(runs), best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        short = plain_collapsed([w.decode() for w in words], runs)
        assert row.collapsed_sha256 == hashlib.sha256(short.encode()).hexdigest()
    assert summarize_runs(find_runs(empty)).collect() == []
