"""WARC archives with one Zstandard frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the compression dictionary;
each record after it is a frame of its own. Pages whose payload another page
already stores become revisit records.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20         # compressed size from which a task begins the next archive
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20            # payload at the start of an archive that its dictionary is trained on
_DICTIONARY_FRAME = 0x184D2A5D    # magic number of the skippable frame for a dictionary
_READ_BYTES = 256 << 10
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, length: int, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of the full payload and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c if 0x21 <= ord(c) < 0x7F else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace"))
                  for c in url or "") or "urn:unknown"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {uri}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record, after its headers, lengths and payload digest have been checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/1.") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"damaged WARC record {headers.get('WARC-Record-ID')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of WARC record {headers['WARC-Record-ID']} does not match its header")

    def page(name: str) -> int | None:
        value = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": page("WARC-Refers-To"), "payload": payload}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from the first payloads; with too few of them, their last bytes serve as one."""
    import zstandard

    if sum(map(len, samples)) > 10 * DICTIONARY_BYTES and len(samples) > 20:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
        except zstandard.ZstdError:  # samples that are too alike
            pass
    return b"".join(samples)[-DICTIONARY_BYTES:]


def write_frames(file, records: Iterator[bytes]) -> Iterator[int]:
    """Write one archive and yield its size after each record."""
    import zstandard

    first, size = [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary([d[:DICTIONARY_BYTES] for d in first])
    file.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary))
    written = 8 + len(dictionary)
    for source in (first, records):
        for data in source:
            frame = packer.compress(data)
            file.write(frame)
            written += len(frame)
            yield written


def read_frames(file) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    import zstandard

    magic, size = struct.unpack("<II", file.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    frame, parts = unpacker.decompressobj(), []
    rest = file.read(_READ_BYTES)
    while rest:
        parts.append(frame.decompress(rest))
        rest = b""
        if frame.eof:
            yield b"".join(parts)
            rest, frame, parts = frame.unused_data, unpacker.decompressobj(), []
        rest = rest or file.read(_READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Payload, digest and, for repeated payloads, the smallest page id that has the same one."""
    keyed = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    keyed = keyed.withColumn("digest", F.sha2("payload", 256))
    known = keyed.where((F.octet_length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = (known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # Only ids and digests meet on the digest, which may be common; payloads move by page id.
    again = known.join(first, "digest").where("page_id > refers_to").distinct()
    return keyed.join(again, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, out: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (``page_id``, ``url``, ``html``) to archives in the new folder ``out``.

    ``out`` must be reachable from every executor. The folder ``manifest`` in it
    lists the finished archives; files of lost tasks are not listed. Null html is
    an empty payload. A page without an id is always stored in full.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out)
        rows = (row for batch in batches for part in range(0, batch.num_rows, 256)
                for row in batch.slice(part, 256).to_pylist())
        for row in rows:
            count, size = 0, 0
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"

            def records(row=row):
                while row is not None:
                    yield record(row["page_id"], row["url"], row["payload"], len(row["payload"]), row["digest"],
                                 row["refers_to"], date)
                    row = next(rows, None) if size < ARCHIVE_BYTES else None

            with store.open_output_stream(path) as file:
                for size in write_frames(file, records()):
                    count += 1
            yield pa.RecordBatch.from_pylist([{"file": path.rpartition("/")[2], "records": count, "bytes": size}])

    store, folder = fs.FileSystem.from_uri(out)
    store.create_dir(folder)
    with_revisits(pages).select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "file string, records long, bytes long").write.parquet(f"{out}/manifest")


def read_archives(spark: SparkSession, out: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives that the manifest lists, checked while it is read."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    sql = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if with_payload:
        names, schema, sql = [*names, "payload"], schema.append(pa.field("payload", pa.binary())), f"{sql}, payload binary"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{folder}/{name}") as file:
                    rows = []
                    for data in read_frames(file):
                        found = parse_record(data)
                        rows.append({k: found[k] for k in names})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{out}/manifest").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, sql)
