"""Web archives: exact round trips, also of payloads that look like an archive. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from recsmith.llm import archives

PAGE = "record_id string, url string, payload binary, refers_to string"
RANDOM = random.Random(3)
LOOKALIKE = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nWARC/1.WARC/1."


def payload(i: int) -> bytes:
    return RANDOM.randbytes(RANDOM.choice([0, 1, 10, 4096, 16_384, 60_000])) + LOOKALIKE * RANDOM.randrange(300)


def write(path, *members: bytes) -> str:
    for i, data in enumerate(members):
        (path / f"{i}.warc.gz").write_bytes(gzip.compress(data))
    return str(path)


def record(content: bytes, *fields: str) -> bytes:
    return "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(content)}", "", ""]).encode() + content + b"\r\n\r\n"


def test_any_payload_comes_back(spark, tmp_path):
    rows = [(f"urn:x:{i}", None if i % 7 == 0 else f"http://x/{i} WARC/1.1 \n", payload(i), None) for i in range(60)] + [("urn:x:none", None, None, None)]
    archives.write_archive(spark.createDataFrame(rows, PAGE).repartition(3), str(tmp_path / "a"))
    got = {r["record_id"]: r for r in archives.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {k: bytes(r["payload"]) for k, r in got.items()} == {k: data or b"" for k, _, data, _ in rows}
    assert all(r["complete"] and r["record_type"] == "response" for r in got.values())
    assert got["urn:x:1"]["url"] == "http://x/1%20WARC/1.1%20%20"


def test_segments_are_joined_across_files_in_any_order(spark, tmp_path):
    sent = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4;x=1\r\nspam\r\nA\r\n0123456789\r\n0\r\n\r\n"
    part = lambda no, data, *fields: record(data, f"WARC-Record-ID: <urn:p:{no}>", f"WARC-Segment-Number: {no}", *fields)
    first = part(1, sent[:50], "WARC-Type: response", "Content-Type: application/http")
    second, last = (part(no, data, "WARC-Type: continuation", "WARC-Segment-Origin-ID: <urn:p:1>", *more) for no, data, more in [(2, sent[50:60], []), (3, sent[60:], [f"WARC-Segment-Total-Length: {len(sent)}"])])
    path = write(tmp_path, last + second, first + second)
    (row,) = archives.read_archive(spark, path).collect()
    assert (bytes(row["payload"]), row["complete"], row["record_type"]) == (b"spam0123456789", True, "response")


@pytest.mark.parametrize("missing", [0, 1, 2])
def test_a_missing_segment_is_noticed(spark, tmp_path, missing):
    fields = [["WARC-Type: resource"], ["WARC-Segment-Origin-ID: <urn:1>"], ["WARC-Segment-Origin-ID: <urn:1>", "WARC-Segment-Total-Length: 6"]]
    parts = [record(b"ab", f"WARC-Record-ID: <urn:{i + 1}>", f"WARC-Segment-Number: {i + 1}", *f) for i, f in enumerate(fields)]
    del parts[missing]
    assert [r["complete"] for r in archives.read_archive(spark, write(tmp_path, *parts)).collect()] == [False]


def test_cut_off_and_foreign_records(spark, tmp_path):
    info = record(b"software: x", "WARC-Type: warcinfo", "WARC-Record-ID: <urn:i>")
    plain = record(b"HTTP/1.0 200\r\nContent-Length: 2\r\n\r\nhi", "WARC-Type: response", "WARC-Record-ID: <urn:r>", "content-type: application/http;\r\n msgtype=response")
    wrong = record(b"x", "WARC-Type: resource", "WARC-Record-ID: <urn:w>", "WARC-Payload-Digest: sha1:" + "0" * 40)
    rows = {r["record_id"]: r for r in archives.read_archive(spark, write(tmp_path, info + plain + wrong + info.replace(b"urn:i", b"urn:c")[:-9])).collect()}
    assert {k: (bytes(r["payload"]), r["complete"]) for k, r in rows.items()} == {
        "urn:i": (b"software: x", True), "urn:r": (b"hi", True), "urn:w": (b"x", False), "urn:c": (b"softwa", False)}


def test_pages_are_archived_once(spark, tmp_path):
    long, other = "é" * 600, "x" * 20_000
    rows = [(1, "u", long), (2, None, long), (5, "u", long), (3, "u", "short"), (4, "u", "short"), (6, "", None), (7, "u", other), (8, "u", other), (9, "u", "y" * 999), (10, "u", "y" * 999), (11, "u", "z" * 30_000), (11, "u", "z" * 30_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = archives.archived_pages(spark, str(tmp_path)).collect()
    last = {long: 5, other: 8}
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = last.get(html, page) != page
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[html] if again else None, True))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archives.archived_pages(spark, str(tmp_path)).count() == 0
