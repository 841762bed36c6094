"""Archives written and read back, whole and in part."""

import hashlib

from pyspark.sql import functions as F

from jewelbox.llm import warc

LONG = "<p>äé\r\n\r\n</p>" * 200
PAGES = [(1, "http://a.com/", LONG), (5, "http://b.com/\r\nx", LONG), (3, None, LONG), (7, "u", "small"), (8, "u", "small"),
         (9, "", None), (None, "http://n.com/", LONG), (5, "http://b.com/", LONG), (10, "v", "x" * 3_000_000), (None, "w", "y" * 2000),
         (None, "w", "y" * 2000)]


def rows(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, record_type string").repartition(3)


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "READ", 5000)
    index = warc.write_archives(rows(spark), f"file://{scratch}/new")
    got = warc.read_records(index, f"file://{scratch}/new").collect()
    want = []
    for page, _, html in PAGES:
        raw = (html or "").encode()
        refers = 5 if html == LONG and page != 5 else None
        want.append((page, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if refers else "response", refers,
                     None if refers else raw))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got), key=str) == sorted(want, key=str)


def test_selected_records_alone_are_read(spark, scratch):
    index = warc.write_archives(rows(spark), scratch)
    got = warc.read_records(index.where(F.col("page_id").isin(7, 9)), scratch).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in got) == [(7, b"small"), (9, b"")]


def test_an_empty_table_has_an_empty_index(spark, scratch):
    index = warc.write_archives(rows(spark).limit(0), scratch)
    assert index.collect() == [] and warc.read_records(index, scratch).collect() == []
