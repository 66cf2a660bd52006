import hashlib

from pitwall.llm import warc
from pitwall.session import session_conf

LONG = "<html>" + "é text " * 30 + "</html>"
PAGES = [(7, "http://a/1", LONG), (3, "http://a/2", LONG), (9, None, LONG), (4, "http://a/\r\nX: y", "short"),
         (5, "u", "short"), (6, "u", None), (None, "u", LONG), (9, None, LONG), (-2, "u", "x" * 500_000)]


def pages(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")


def test_round_trip(spark, scratch):
    got = sorted(map(tuple, warc.archived_pages(pages(spark), scratch + "/w").collect()), key=str)
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        revisit = html == LONG and page is not None and page > 3
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                     3 if revisit else None))
    assert got == sorted(want, key=str)
    assert warc.archived_pages(pages(spark).limit(0), scratch + "/empty").count() == 0


def test_conditions_on_headers_are_pushed_down(spark, scratch):
    warc.archived_pages(pages(spark), scratch)
    with session_conf(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        records = spark.read.format("warc").load(scratch)
        assert records.filter("record_type = 'revisit'").count() == 3
        assert records.filter("target_uri like 'http://a/%' and length(payload) > 5").count() == 1
        assert records.filter("record_id in ('<urn:page:4>', '<urn:page:5>')").count() == 2
    reader = warc.WarcReader(scratch)
    left = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload",), b"")]))
    assert len(left) == 1 and not reader.wanted(dict.fromkeys(warc.HEADERS)) and reader.partitions()


def test_records_carry_the_required_headers_and_plain_text_records_are_read(tmp_path):
    row = dict.fromkeys(warc.ARROW_SCHEMA.names) | {"record_id": "<urn:page:1>"}
    page = warc.record_bytes(row | {"record_type": "response", "payload": b"<p>"})
    again = warc.record_bytes(row | {"record_type": "revisit"})
    assert b"\r\nWARC-Date: 2" in page and b"\r\nContent-Type: application/http" in page
    assert b"\r\nWARC-Date: 2" in again and b"\r\nWARC-Profile: http" in again and b"WARC-Profile" not in page
    text = (b"WARC/1.0\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: 12\r\n\r\n"
            b"a: b\r\n\r\nline\r\n\r\n")     # made up for this test
    (tmp_path / "a.warc").write_bytes(page + text + again)
    reader = warc.WarcReader(str(tmp_path))
    rows = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert [(r["record_type"], r["payload"]) for r in rows] == [
        ("response", b"<p>"), ("conversion", b"a: b\r\n\r\nline"), ("revisit", None)]
