"""Archives read back to what was written."""

import hashlib
import io

import pytest

from polyrisk.llm import warc


def test_round_trip(spark, tmp_path):
    page = "<p>" + "long enough to be stored once " * 10
    rows = [(4, "http://a/ü x", page), (2, None, page), (9, "u", page), (1, "u", "short"), (3, "u", "short"), (5, "u", None),
            (6, "u", ""), (None, "u", page), (7, "u", "é" * 50), (8, "u", "é" * 50), (9, "u", "other " * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{tmp_path}/archives")
    found = warc.read_archives(spark, f"{tmp_path}/archives", with_payload=True).collect()
    assert len(found) == len(rows)
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        same = [i for i, _, h in rows if i is not None and (h or "").encode() == data]
        again = page_id is not None and len(data) >= 100 and min(same) < page_id
        want.append((str(page_id), len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                     min(same) if again else None, b"" if again else data))
    key = str
    assert sorted(((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload))
                   for r in found), key=key) == sorted(want, key=key)
    warc.write_archives(pages.where("false"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_damage_is_found():
    data = warc.record(1, "u", b"payload", 7, hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(data)["payload"] == b"payload"
    for broken in (data[:-1], data.replace(b"payload\r\n", b"pay1oad\r\n")):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    file = io.BytesIO()
    list(warc.write_frames(file, iter([data] * 50)))
    assert list(warc.read_frames(io.BytesIO(file.getvalue()))) == [data] * 50
    with pytest.raises(ValueError):
        list(warc.read_frames(io.BytesIO(file.getvalue()[:-5])))
