"""Lines that stand in several documents, kept in the first of them only.

Every line is reduced to the hash of its normalised form. The documents of each
hash are counted with partial sums, so a line that is in a third of all documents
costs one row per task. Where a hash has too many documents, its lines are dropped
from all but the first, and each text is put together again from the positions
that stay.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyrisk.session import work_dir

LEAST_CHARS = 10     # shorter lines (list marks, headings) may repeat
BLANKS = " \t\n\v\f\r"


def normalised(line: Column) -> Column:
    """The line without white space around it, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row.

    Lines end at a line feed. Lines whose normalised form has at least
    ``least_chars`` characters and stands in two or more documents stay only in the
    one with the smallest id, there with all their repeats. Rows with one id are one
    document. Rows without an id are together one document after all others. A null
    or empty text is one empty line, and a text that loses all lines becomes empty.
    Lines are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Texts are told apart by their hash too, as an id may stand on several rows.
    key = F.xxhash64("text").alias("text_hash")
    folder = work_dir(spark, "line_dedup", unique=True)
    (texts.select("doc_id", key, F.posexplode(F.split("text", "\n")).alias("position", "line"))
     .withColumn("line", normalised(F.col("line"))).where(F.char_length("line") >= least_chars)
     .select("doc_id", "text_hash", "position", F.xxhash64("line").alias("line_hash")).write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    # Written, so that both sides of the next join are shuffled for it and Spark can split a line that very many texts hold.
    (lines.groupBy("line_hash")
     .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
          F.bool_or(F.col("doc_id").isNull()).alias("unnamed"))
     .where("last > first or (unnamed and first is not null)").select("line_hash", "first")
     .write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    dropped = (lines.join(shared, "line_hash").where("doc_id is null or doc_id > first")
               .groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("dropped")))
    found = texts.withColumn("text_hash", key).alias("t").join(
        dropped.alias("d"), F.col("t.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("t.text_hash") == F.col("d.text_hash")),
        "left").select("t.doc_id", "t.text", "d.dropped")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(_reassemble, f"doc_id {id_type}, n_lines long, n_dropped long, text string")


def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_lines, n_dropped, kept = [], [], []
        for text, positions in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            n_lines.append(text.count(b"\n") + 1)
            n_dropped.append(len(positions or ()))
            if positions:
                gone = set(positions)
                text = b"\n".join([line for i, line in enumerate(text.split(b"\n")) if i not in gone])
            kept.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "text"])
