"""Running Arrow functions over the texts of a table, and drawing labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.wordarrays import GROUP_BYTES, groups

BROADCAST_ROWS = 2_000_000


def text_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the text alone, so that no other column can clash with a result."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[bytes | None]], Sequence]],
              fields: Sequence[tuple[str, pa.DataType, str]], group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One result row per row of ``docs`` (columns ``doc_id`` and ``text``).

    ``start`` runs once per task and returns the function that turns a bounded
    list of UTF-8 texts into one sequence per field. A field is a name, its
    Arrow type and its SQL type.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"`{name}` {sql}" for name, _, sql in fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column(1), group_bytes):
                columns = [pa.array(values, kind) for values, (_, kind, _) in zip(work(texts), fields, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *columns],
                                                 ["doc_id", *(name for name, _, _ in fields)])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[list[bytes | None]], Sequence[bool]]],
               text_col: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text the function accepts, with all their columns.

    Rows are filtered where they are read: nothing is joined back or shuffled.
    """
    position = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column(position), group_bytes):
                yield batch.slice(lo, hi - lo).filter(pa.array(work(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int, list[bytes | None]]]:
    """Cut a text column into ranges of bounded size and hand out the UTF-8 bytes of each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).tolist()
    for lo, hi in groups(sizes, group_bytes):
        yield lo, hi, utf8_bytes(column.slice(lo, hi - lo))


def utf8_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of documents that no model learns from (by checksum of the id)."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0


def with_small(rows: DataFrame, other: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join a table that is cheap to count, which is broadcast only if it has at most ``BROADCAST_ROWS`` rows."""
    small = other.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(other) if small else other, on, how)


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                  max_bytes: int | None = None, per_class: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of labelled documents that are not held out.

    The ``max_rows`` labels with the smallest id hashes are taken, a sample that
    does not depend on file order; ``per_class`` takes half of them from each
    class. Texts above ``max_bytes`` are not drawn. Null labels and ids are
    passed over. The drawn labels are bounded, so they are broadcast and no text
    is shuffled.
    """
    known = (labels.select(F.col("doc_id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    texts = text_table(docs).where(F.col("doc_id").isNotNull())

    def draw(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)

    if max_bytes is not None:
        texts = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    if per_class:
        known = draw(known.where("label = 0"), max_rows // 2).union(draw(known.where("label = 1"), max_rows // 2))
    else:
        known = draw(known, max_rows)
    return texts.join(F.broadcast(known), "doc_id")
