"""Archives that hold the record magic inside payloads, small splits, and odd rows."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from eventide.llm.warc import read_archives, write_archives

# Made-up payloads that imitate archive records.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def _digest(text):
    return b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_with_magic_in_payloads(spark, tmp_path):
    rows = [(k, f"http://a/{k}", f"page {k} é " * (k % 50)) for k in range(1, 60)]
    rows += [(200, None, FAKE), (201, "http://b/\r\nX: y", f"x{FAKE}{FAKE}y" + "z" * 3000), (202, "u", "WARC/1.1\r\n"), (203, "u", None), (204, "u", ""), (205, "u", FAKE), (206, "http://c/WARC/1.1", "w")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = {r["record_id"]: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    newest = {_digest(h): i for i, _, h in rows}
    for i, _, html in rows:
        r = got[f"<urn:page:{i}>"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len((html or "").encode()), _digest(html))
        first = newest[_digest(html)]
        assert r["record_type"] == ("response" if first == i else "revisit")
        assert r["refers_to"] == (None if first == i else f"<urn:page:{first}>")


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).isEmpty()


def test_older_compressed_archives(spark, tmp_path):
    # Made-up records, one of them with a record in its payload, each packed on its own as crawls do.
    inner = FAKE.replace("/1.1", "/1.0")
    payloads = ["first", f"HTTP/1.1 200 OK\r\n\r\n{inner}", "HTTP/1.1 200 OK\r\n\r\nlast"]
    records = [
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{k}>\r\nWARC-Target-URI: http://a/WARC/1.0\r\nContent-Length: {len(p)}\r\n\r\n{p}\r\n\r\n".encode()
        for k, p in enumerate(payloads)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = {r["record_id"]: r["payload_digest"] for r in read_archives(spark, str(tmp_path), "1.0").collect()}
    assert got == {"<0>": _digest(""), "<1>": _digest(inner), "<2>": _digest("last")}
    with pytest.raises(ValueError, match="does not begin"):
        read_archives(spark, str(tmp_path))
