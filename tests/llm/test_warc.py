"""Archives read back as they were written."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from gradewell.llm.warc import archived_pages, parse_records, read_archive, write_archive


def expected(pages: dict[int, str | None], least: int = 0):
    first: dict[bytes, int] = {}
    for i in sorted(pages):
        first.setdefault((pages[i] or "").encode(), i)
    for i, html in pages.items():
        body = (html or "").encode()
        again = len(body) >= least and first[body] != i
        yield i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if again else "response", first[body] if again else None


def test_pages_come_back(spark, small_folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_folder}/pages.parquet").collect()}
    assert {tuple(r) for r in archived_pages(spark, small_folder).collect()} == set(expected(pages))


def test_odd_pages_and_records(spark, tmp_path):
    """Made-up pages: nulls, repeated payloads, payloads that look like records, repeated and missing ids."""
    html = [None, "", "a", "a", "WARC/1.1\r\n\r\n\r\n", "é" * 5000, "a"]
    rows = [(9 - i, f"http://x/{i}\r\nWARC-Type: none", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, (3, None, "a"), (None, "u", "a")], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/one")
    records = read_archive(spark, f"{tmp_path}/one")
    assert sorted(bytes(r.payload).decode() for r in records.collect()) == sorted([*(h or "" for h in html), "a", "a"])
    kinds = []
    for r in records.collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        kinds.append(fields["WARC-Type"])
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert (fields["WARC-Type"] == "revisit") == ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields)
        assert rest == (b"" if fields["WARC-Type"] == "revisit" else bytes(r.payload)) + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(rest) - 4
    assert sorted(kinds) == ["response"] * 5 + ["revisit"] * 4  # both rows of the smallest id are responses
    assert all(r.block == (b"" if "revisit" in r.header else r.payload) for r in parse_records(records).collect())
    assert spark.read.parquet(f"{tmp_path}/one/payloads").count() == len({h or "" for h in html})
    write_archive(pages.limit(0), f"{tmp_path}/none")
    assert read_archive(spark, f"{tmp_path}/none").count() == 0


def test_damaged_payloads_are_noticed(spark, tmp_path):
    """A payload stored under another's digest, made up for the test."""
    spark.createDataFrame([("0" * 64, bytearray(b"x"))], "digest string, payload binary").write.parquet(f"{tmp_path}/payloads")
    spark.createDataFrame([("0" * 64, "WARC/1.1\r\n\r\n")], "digest string, header string").write.parquet(f"{tmp_path}/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_cut_records_are_noticed(spark):
    """Made-up records: one whole, one whose last bytes are missing."""
    whole = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    records = spark.createDataFrame([(1, bytearray(whole)), (2, None)], "block int, record binary")
    assert [r.block for r in parse_records(records).collect()] == [b"abc", None]
    with pytest.raises(Exception, match="not a whole WARC record"):
        parse_records(spark.createDataFrame([(bytearray(whole[:-5]),)], "record binary")).collect()
