"""Token ids in Parquet files that can be read in part.

Documents lie in ascending id order, one row each: the ids as a list column
(dictionary pages, bit-packed), the number of tokens and the offset within the
file (delta encoding). Row groups and pages are bounded, and pages carry an
index, so a reader can fetch the metadata alone or the tokens of a few documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from polyrisk.llm.texts import text_groups, text_table
from polyrisk.llm.wordarrays import PIECES_FOLDED, SPACED, Words, distinct

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 5000
KNOWN_WORDS = 3_000_000    # per Python worker, about 40 bytes each

# Writer settings: version 2 pages use delta encoding where no dictionary is kept.
_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first_token": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins characters across white space.

    Each distinct word (between ASCII white space, marks such as commas apart: they
    are token runs of their own) goes through the tokenizer once while it is
    known; a text is its words' ids in a row. Known words are kept by 64-bit hash,
    in sorted arrays.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.source = tokenizer_json, end_id
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Many words are encoded at once, with a token between them that no word contains.
        self.tokenizer.add_special_tokens(["\n"])
        self.border = self.tokenizer.token_to_id("\n")
        self.end_id = end_id
        self._forget()

    def __reduce__(self):
        return WordEncoder, self.source

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int32)
        self.ids, self.used = np.full(1 << 20, self.end_id, np.int32), 1

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the end id, and the offsets of the texts."""
        words = Words(texts, PIECES_FOLDED)
        if any(name in words.buffer for name in self.added):
            words = Words(texts, SPACED)  # the names of added tokens count only as they are written
        hashes = words.hashes()
        places, number = distinct(hashes)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes[places])
        new = np.ones(len(places), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[places[inside]]
        if new.any():
            self._learn(words, hashes, places[new], at[new])
            at = np.searchsorted(self.known, hashes[places])
        # The end id, at the front of all known ids, is one more word after the last word of each text.
        first, size = np.append(self.first[at], 0), np.append(self.size[at], 1)
        which = np.insert(number, words.bounds[1:], len(places))
        own = size[which]
        ends = np.cumsum(own, dtype=np.int64)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[which] - (ends - own), own)]
        last = words.bounds[1:] + np.arange(len(texts))
        return ids, np.concatenate([[0], ends[last]])

    def _learn(self, words: Words, hashes: np.ndarray, places: np.ndarray, at: np.ndarray) -> None:
        """Add the words at ``places``, whose hashes belong before ``at`` among the known ones."""
        names = [words.buffer[a:b] for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist())]
        chunks = [b"\n".join([*names[lo:lo + 1000], b""]).decode("utf-8", "replace") for lo in range(0, len(names), 1000)]
        found = np.concatenate([np.array(e.ids, np.int32) for e in
                                self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])
        borders = np.flatnonzero(found == self.border)
        sizes = np.diff(borders, prepend=-1) - 1
        found = found[found != self.border]
        if self.used + len(found) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(found)), np.int32)])
        self.ids[self.used:self.used + len(found)] = found
        self.known = np.insert(self.known, at, hashes[places])
        self.first = np.insert(self.first, at, self.used + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, at, sizes)
        self.used += len(found)


def write_tokens(docs: DataFrame, tokenizer_path: str, out: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the token files to the new folder ``out``.

    Null and empty texts are written as the end id alone; rows without an id
    come first. Repeated ids lie next to each other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read(), end_id))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column(1)):
                ids, offsets = shared.value.encode(texts)  # words learnt by earlier tasks are still known
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(written + offsets[:-1]),
                     pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "first_token", "n_tokens", "tokens"])
                written += len(ids)

    texts = text_table(docs, id_col, text_col)
    schema = T.StructType([texts.schema["doc_id"], T.StructField("first_token", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, schema).write.options(**_LAYOUT).parquet(out))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``n_tokens`` over all files in id order, from the metadata columns alone."""
    rows = spark.read.parquet(path).select("doc_id", "first_token", "n_tokens", F.input_file_name().alias("file"))
    return _with_start(spark, path, rows).select("doc_id", "start", "n_tokens")


def _with_start(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    files = (spark.read.parquet(path).groupBy(F.input_file_name().alias("file"))
             .agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"), F.count("doc_id").alias("known")))
    # One row per file; files hold disjoint id ranges, those without any id come first.
    order = Window.orderBy(F.col("least").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    return rows.join(before, "file").withColumn("start", F.col("before") + F.col("first_token"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its place in the token stream and the checksum of its ids.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path).select("doc_id", "first_token", "tokens", F.input_file_name().alias("file"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            offsets = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["doc_id", "first_token", "file", "n_tokens", "ids_crc32"])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("first_token", T.LongType()),
                           T.StructField("file", T.StringType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    return _with_start(spark, path, rows.mapInArrow(check, schema)).select("doc_id", "start", "n_tokens", "ids_crc32")
