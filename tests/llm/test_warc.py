import base64
import gzip
import hashlib

import pytest

from rillet.llm.warc import archived_pages, http_payload, parse_records, read_archive, write_archive

LONG = "é<p>text</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9000      # several records, and looks like some


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test."""
    rows = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, None, None), (4, "http://a /4\r\nX: y", ""),
            (5, "u", LONG), (6, "u", LONG + "x"), (7, "u", LONG), (8, "u", "0\r\n\r\n"), (8, "u", "0\r\n\r\n"), (None, "u", "no id")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("least", [0, 5, 100])
def test_round_trip(pages, scratch_dir, least):
    rows = pages.collect()
    found = archived_pages(pages, scratch_dir + "/warc", least).collect()
    assert len(found) == len(rows)
    expected = []
    for r in rows:
        data = (r.html or "").encode()
        same = [o.page_id for o in rows if (o.html or "") == (r.html or "") and o.page_id is not None]
        full = len(data) < least or r.page_id is None or r.page_id == max(same)
        expected.append((r.page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if full else "revisit", None if full else max(same)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_payloads_come_back_whole(spark, pages, scratch_dir):
    write_archive(pages, scratch_dir + "/warc")
    payloads = [bytes(r.payload).decode() for r in read_archive(spark, scratch_dir + "/warc").where("record_type = 'response'").collect()]
    assert sorted(payloads) == sorted(["<p>same</p>", "", LONG, LONG + "x", "0\r\n\r\n", "0\r\n\r\n", "no id"])


def record(kind, name, block, **more):
    fields = {"WARC-Type": kind, "WARC-Record-ID": name, **{k.replace("_", "-"): v for k, v in more.items()}, "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_segments_in_other_files(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4;note=1\r\nab\r\n\r\n3\r\ncde\r\n0\r\n\r\n"
    first, rest = record("response", "<r1>", block[:50], WARC_Segment_Number=1), [
        record("continuation", "<r2>", block[50:60], WARC_Segment_Number=2, WARC_Segment_Origin_ID="<r1>"),
        record("continuation", "<r3>", block[60:], WARC_Segment_Number=3, WARC_Segment_Origin_ID="<r1>", WARC_Segment_Total_Length=len(block))]
    other = record("warcinfo", "<i>", b"software: test")
    (tmp_path / "b.warc").write_bytes(other + first)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(rest[1]) + gzip.compress(rest[0]))      # one gzip member per record
    row, = read_archive(spark, str(tmp_path)).collect()
    assert (row.record_id, bytes(row.payload)) == ("<r1>", b"ab\r\ncde")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(rest[1]))
    with pytest.raises(Exception, match="segments of <r1> are missing"):
        read_archive(spark, str(tmp_path)).collect()


def test_blank_lines_in_and_around_blocks():
    blocks = [b"", b"\r\n", b"\r\n\r\n", b"a\r\n", b"a\r\n\r", b"\r\n\r\n\r\nb", b"c\r\n\r\nWARC/1.1\r\n\r\n", b"\xff\x00", b""]
    data = b"".join(record("response", f"<{i}>", b) for i, b in enumerate(blocks))
    assert [block for _, block in parse_records(data.split(b"\r\n\r\n"))] == blocks


def test_plain_file_read_in_many_parts(spark, tmp_path):
    """A file that is much longer than what one task reads of it, with bytes that are not text."""
    bodies = [bytes([i % 256]) * (i * 7 % 400) + b"\r\n\r\n" * (i % 3) for i in range(600)]
    (tmp_path / "a.warc").write_bytes(b"".join(
        record("response", f"<{i}>", b"HTTP/1.1 200 OK\r\n\r\n" + body) for i, body in enumerate(bodies)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = {r.record_id: bytes(r.payload) for r in read_archive(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {f"<{i}>": body for i, body in enumerate(bodies)}


def test_cut_off_record():
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(record("response", "<r>", b"12345")[:-8].split(b"\r\n\r\n")))
    assert http_payload(b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi") == b"hi"


def test_empty_table(pages, scratch_dir):
    assert archived_pages(pages.limit(0), scratch_dir + "/warc").count() == 0
