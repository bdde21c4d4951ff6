"""Heuristic quality rules as a short-circuit cascade.

Counts over the whole text decide the base rule. Documents that pass it go
through further rules, each of which sees only what the rules before it left.
The order of the rules is set from a sample: how long a rule takes per text and
how many texts it rejects. The order changes the time spent, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polyrisk.llm.texts import map_texts, text_table, utf8_bytes
from polyrisk.llm.wordarrays import SPACED, Words, run_hashes

WINDOW = 8             # words per window of the repetition count
MIN_WORDS = 20
MAX_REPEATED = 30      # percent of the words
SAMPLE_ROWS = 1000     # texts on which cost and selectivity are measured

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))

Rule = Callable[[bytes], bool]


def too_many_symbols(text: bytes) -> bool:
    """More than one symbol for every four words."""
    return 4 * _without(text, _SYMBOLS) > len(text.split())


def shouting(text: bytes) -> bool:
    """More upper-case than lower-case ASCII letters, in a text of at least 50 letters."""
    upper = _without(text, _UPPER)
    lower = _without(text, _LOWER)
    return upper > lower and upper + lower >= 50


def stuttering(text: bytes) -> bool:
    """More than a fifth of the words equal the word before them."""
    words = text.split()
    return 5 * sum(map(bytes.__eq__, words[1:], words)) > len(words)


def repeated_lines(text: bytes) -> bool:
    """More than half of the lines that have words repeat an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(_BLANKS)]
    return 2 * (len(lines) - len(set(lines))) > len(lines)


def odd_word_length(text: bytes) -> bool:
    """Mean word length outside 2 to 20 bytes."""
    words = text.split()
    return not 2 * len(words) <= sum(map(len, words)) <= 20 * len(words)


RULES: tuple[Rule, ...] = (too_many_symbols, shouting, stuttering, repeated_lines, odd_word_length)


def _without(text: bytes, drop: bytes) -> int:
    return len(text) - len(text.translate(None, drop))


def base_counts(texts: list[bytes | None]) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    words = Words(texts, SPACED)
    firsts = np.zeros(len(words.codes) + 1, np.int64)  # code points so far; all white space is ASCII
    np.cumsum((words.codes & 0xC0) != 0x80, out=firsts[1:])
    chars = np.concatenate([[0], np.cumsum(firsts[words.ends] - firsts[words.starts])])
    symbols = np.array([_without(t or b"", _SYMBOLS) for t in texts], np.int64)
    lines = np.array([duplicate_lines(t) for t in texts], np.int64)
    return [words.counts, np.diff(chars[words.bounds]), symbols, lines, repeated_words(words)]


def duplicate_lines(text: bytes | None) -> int:
    if not text or b"\n" not in text:
        return 0
    lines = [x for x in text.split(b"\n") if x.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window which the text has at least twice."""
    windows = run_hashes(words.hashes(), WINDOW)
    repeated = np.zeros(len(words) + 1, np.int64)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        own = windows[lo:max(lo, hi - WINDOW + 1)]
        if len(own) < 2:
            continue
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            twice = np.zeros(len(own), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            at = lo + np.flatnonzero(twice)
            repeated[at] += 1
            repeated[at + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    return np.diff(covered[words.bounds])


def cascade(texts: list[bytes | None], failed: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Whether each text passes: not failed before, and rejected by none of the rules in turn."""
    left = np.flatnonzero(~failed)
    for rule in rules:
        left = np.array([i for i in left if not rule(texts[i] or b"")], np.int64)
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def order_rules(sample: list[bytes | None], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Rules by falling share of rejected texts per second, as measured on the sample."""
    worth = {}
    for rule in rules:
        start = time.process_time()
        rejected = sum(rule(t or b"") for t in sample)
        worth[rule] = (rejected + 0.5) / (time.process_time() - start + 1e-6)
    return sorted(rules, key=worth.__getitem__, reverse=True)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts with under ``MIN_WORDS`` words or with over
    ``MAX_REPEATED`` percent of them repeated; ``kept`` those that pass it and
    every rule. A null text has no words and fails. Only the order of the rules
    comes from a sample of up to ``sample_rows`` texts.
    """
    texts = text_table(docs, id_col, text_col)
    sample: list[bytes | None] = []
    column = texts.select("text").limit(sample_rows).toArrow()["text"]
    for chunk in column.chunks:
        sample += utf8_bytes(chunk)
    ordered = order_rules(sample, rules)

    def judge(some: list[bytes | None]) -> list[np.ndarray]:
        counts = base_counts(some)
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED * counts[0])
        return [*counts, failed, cascade(some, failed, ordered)]

    longs = [(name, pa.int64(), "long")
             for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return map_texts(texts, lambda: judge, [*longs, ("base_failed", pa.bool_(), "boolean"), ("kept", pa.bool_(), "boolean")])
