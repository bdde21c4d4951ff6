"""Repeated lines against a plain version over the same rows."""

import re
from collections import defaultdict

from polyrisk.llm.line_dedup import drop_repeated_lines

# Made-up texts with common, padded, short and repeated lines.
ROWS = [
    (5, "Common footer line\nonly here, in five\nshort\nCOMMON FOOTER LINE  "),
    (2, "  common footer Line\t\nshort\nonly here, in two"),
    (9, "common footer line"), (9, "common footer line\nanother text of nine"), (9, "another text of nine\n"),
    (7, None), (8, ""), (4, "\n\n"), (3, "ÀÉÎ common ünïcode line"), (6, "àéî common ünïcode line\nÀÉÎ COMMON ünïcode line"),
    (10, "x" * 9 + "\n" + "é" * 10), (11, "x" * 9 + "\n" + "é" * 10), (12, "é" * 10 + "\r\n" + "last"),
    (None, "common footer line\nwithout an id"), (None, "without an id\nshort"), (5, "only in the second row of five\nwithout an id"),
    *[(100 + i, "a very common line\n" * 3 + f"line number {i} alone") for i in range(300)],
]


def plain(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    last = 1 << 62
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (last if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_same_as_plain_version(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in ROWS],
                                 "doc_id long, text string, line string, position int").repartition(4)
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(ROWS)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "one line in both rows"), (1, "one line in both rows"), (2, "one line in both rows")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == plain(rows)
    assert drop_repeated_lines(docs.where("false")).collect() == []
