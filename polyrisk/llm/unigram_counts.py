"""Token counts under a unigram vocabulary, with forward scores shared in a trie.

A text is cut into words, each with the blank before it, and the white space between
them. The distinct ones of a group of texts form a trie. The best score of a prefix
(the forward score of the unigram lattice) and the number of tokens behind it do
not depend on what follows, so they are computed once per trie node, on the way
down, and words read them off at their last node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polyrisk.llm.texts import map_texts, text_table
from polyrisk.llm.wordarrays import SPACED, Words, distinct

CACHED_WORDS = 300_000     # per Python worker
BLANK = "▁"               # how pieces spell a blank
UNKNOWN_PENALTY = 10.0


def read_pieces(model_path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with a log-probability each.

    Control, byte and unknown pieces are left out. The file lists pieces from
    frequent to rare; their probability is taken to fall with the rank (Zipf's law).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = np.log(np.sum(1 / np.arange(1, len(names) + 1)))
    return {name: float(-np.log(rank) - total) for rank, name in enumerate(names, 1)}


class TrieCounter:
    """Tokens and log-probability of strings in their best segmentation.

    A character that no piece covers becomes one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.words: dict[str, tuple[int, float]] = {}

    def __reduce__(self):
        return TrieCounter, (self.pieces,)

    def add(self, words: set[str]) -> None:
        """Score new words, with blanks spelt as in the pieces.

        In sorted order each word continues the trie path of the one before it.
        """
        path, scores, counts = "", [0.0], [0]
        for text in sorted(words):
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best = scores[end - 1] + self.unknown
                count = counts[end - 1] + len(text[end - 1].encode())
                for start in range(max(0, end - self.longest), end):
                    score = self.pieces.get(text[start:end])
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, counts[start] + 1
                scores.append(best)
                counts.append(count)
            path = text
            self.words[text] = (counts[-1], scores[-1])

    def count(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """n_words, n_tokens and log-probability of each text."""
        # The vocabulary puts a blank before every text that is not empty.
        words = Words([b" " + text if text else text for text in texts], SPACED)
        owner, starts, ends = word_spans(words)
        places, number = distinct(words.hashes_of(starts, ends))
        names = [words.buffer[a:b].decode("utf-8", "replace").replace(" ", BLANK)
                 for a, b in zip(starts[places].tolist(), ends[places].tolist())]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.add(set(names) - self.words.keys())
        found = np.array([self.words[name] for name in names] or np.zeros((0, 2)))[number]
        tokens, scores = (np.bincount(owner, column, len(texts)) for column in found.T)
        return [words.counts, np.rint(tokens).astype(np.int64), scores]


def word_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of every word with the blank before it, and of the white space left between them."""
    begins = words.starts - (words.codes[words.starts - 1] == 0x20)
    text_ends = words.text_starts[1:] - 1
    # White space lies before each word and at the end of each text.
    owner = np.concatenate([words.text_of_word, np.arange(len(text_ends))])
    gap_ends = np.concatenate([begins, text_ends])
    gap_starts = words.text_starts[owner]
    follows = np.flatnonzero(words.text_of_word[1:] == words.text_of_word[:-1]) + 1
    gap_starts[follows] = words.ends[follows - 1]
    some = np.flatnonzero(words.counts)
    gap_starts[len(begins) + some] = words.ends[words.bounds[some + 1] - 1]
    gaps = gap_starts < gap_ends
    return (np.concatenate([words.text_of_word, owner[gaps]]), np.concatenate([begins, gap_starts[gaps]]),
            np.concatenate([words.ends, gap_ends[gaps]]))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``log_prob`` of every whole text.

    White space counts as the vocabulary has it: the blank before a word belongs to
    the word, further blanks and line breaks are tokens. A character that no piece
    covers is one token per UTF-8 byte. Null and empty texts have no words and no
    tokens; repeated rows are counted each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TrieCounter(read_pieces(model_path)))
    return map_texts(text_table(docs, id_col, text_col), lambda: shared.value.count, [
        ("n_words", pa.int64(), "long"), ("n_tokens", pa.int64(), "long"), ("log_prob", pa.float64(), "double")])
