"""Corpus jobs: each operator over the whole table it is made for.

Every job takes a session and the folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings``. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.layout import table_path
from polyrisk.llm import (byte_bpe, byte_cnn, decontaminate, license_scan, line_dedup, ngram_join, quality_rules,
                          token_files, toxicity, unigram_counts, warc, whitening)
from polyrisk.session import work_dir

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def token_stream(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of the corpus and read back where each document lies in them."""
    out = work_dir(spark, "token_files", unique=True) + "/tokens"
    token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir),
                             out, END_OF_DOCUMENT)
    return token_files.read_tokens(spark, out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn text quality from the labelled documents and score all documents."""
    docs = _table(spark, data_dir, "documents")
    return byte_cnn.score_quality(docs, byte_cnn.fit_quality(docs, _table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the unigram vocabulary, for budgeting a training mix."""
    return unigram_counts.count_tokens(_table(spark, data_dir, "documents"),
                                       tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of both directions."""
    coded = byte_bpe.encode_texts(_table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), with_decoded=True)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark that occur in each document."""
    found = decontaminate.find_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and score all documents."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels")))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read the records back."""
    out = work_dir(spark, "warc", unique=True) + "/archives"
    warc.write_archives(_table(spark, data_dir, "pages"), out)
    return warc.read_archives(spark, out)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of the rule cascade for every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because an earlier document has them, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
