"""All pages here are made up for the tests."""

import base64
import hashlib

import pytest

from tickflow.llm import warc
from tickflow.llm.warc import read_archives, write_archives


def test_round_trip(spark, tmp_path):
    # Pages made up for the test; one holds text that looks like a record.
    texts = {3: "<p>é漢</p>" * 500, 1: "same", 2: "same", 9: None, 8: "", 5: "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 7: "x" * 100}
    rows = [(i, None if i == 3 else f"http://a.example/{i} é", t, 0) for i, t in texts.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, chunk int")
    chunks = read_archives(write_archives(pages, f"{tmp_path}/a", chunk_bytes=64), chunk_bytes=50).collect()
    payloads = {i: (t or "").encode() for i, t in texts.items()}
    first = {p: min(i for i in payloads if payloads[i] == p) for p in payloads.values()}
    last = {r.page_id: r for r in chunks if r.last}
    assert len(last) == len(rows) == sum(r.last for r in chunks)
    for i, payload in payloads.items():
        r, origin = last[i], first[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", origin))
        if origin == i:
            assert b"".join(bytes(c.data) for c in sorted((c for c in chunks if c.page_id == i), key=lambda c: c.chunk)) == payload
    all_kept = read_archives(write_archives(pages, f"{tmp_path}/b", min_revisit_bytes=5), with_data=False)
    assert all_kept.where("record_type = 'revisit'").count() == 0
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/c")).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_large_ids_and_repeated_rows(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(warc, "BROADCAST_BYTES", broadcast_bytes)
    first = 2**60 + 1
    rows = [(first, None, "copy"), (first + 2, None, "copy"), (2**63 - 1, None, "copy"), (2**63 - 1, None, "copy"), (first + 1, None, "other"), (None, None, "copy")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = read_archives(write_archives(pages, f"{tmp_path}/a"), with_data=False).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got) == [
        (first, "response", None), (first + 1, "response", None), (first + 2, "revisit", first), (2**63 - 1, "revisit", first), (2**63 - 1, "revisit", first)]


def test_object_store_paths_open():
    pytest.importorskip("pyarrow._s3fs")
    system, path = warc._open("s3a://bucket/folder/a.warc.gz?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/folder/a.warc.gz")
