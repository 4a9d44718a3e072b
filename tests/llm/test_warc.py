import hashlib
import io
import struct

import pytest
import zstandard

from metrolake.llm import warc
from metrolake.llm.scratch import new_folder

BODY = "<p>größer</p>\r\n\r\n" + "text " * 40


def archived(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_folder(spark, "test") + "/pages"
    warc.write_archives(pages, path)
    return path, warc.read_archives(spark, path)


def test_round_trip(spark):
    rows = [(i, f"http://x/{i}", f"<html>{i} {BODY}</html>") for i in range(300)]
    rows += [(1000, "http://x/\n a é", BODY), (900, None, BODY), (1001, "u", BODY), (5000, "u", "short"), (5001, "u", "short"),
             (5002, "u", None), (5003, "u", ""), (None, "u", "no id"), (6000, "u", "long " * 200_000)]
    _, found = archived(spark, rows)
    by_id = {r.page_id: r for r in found.collect()}
    assert len(by_id) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), by_id[page_id]
        revisit = page_id in (1000, 1001)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 900) if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else payload)


def test_other_decoders_read_the_archives(spark):
    path, _ = archived(spark, [(i, "u", f"{i} {BODY}") for i in range(50)])
    content = bytes(spark.read.format("binaryFile").load(path).where("length > 0").first().content)
    size = struct.unpack_from("<II", content)[1]
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    whole = decoder.stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 50


def test_damage_is_noticed():
    good = warc.record(1, "u", "page", hashlib.sha256(b"page").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"page"
    for bad in (good[:-5], good.replace(b"page", b"pagf"), good.replace(b"WARC/1.1", b"WORC/1.1"), good.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.read_frames(zstandard.compress(good)))


def test_reads_records_of_other_writers(spark):
    def other(kind, extra, block):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID:<urn:uuid:1-{kind}>\r\nwarc-date: 2024-01-01T00:00:00Z\r\n"
                f"{extra}Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:ABC\r\n"
    records = [other("warcinfo", "", b"software: x\r\n\r\n"), other("response", http, b"HTTP/1.1 200 OK\r\n\r\npage")]
    frames = struct.pack("<II", warc.DICTIONARY_MAGIC, 8) + b"<html>\n\n"
    encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(b"<html>\n\n"))
    path = new_folder(spark, "test")
    archive = frames + b"".join(encoder.compress(r) for r in records)
    with open(f"{path.removeprefix('file:')}/a.warc.zst", "wb") as file:
        file.write(archive)
    found = {r.record_type: r for r in warc.read_archives(spark, path).collect()}
    assert bytes(found["warcinfo"].payload) == b"software: x\r\n\r\n" and found["warcinfo"].record_id == "<urn:uuid:1-warcinfo>"
    page = found["response"]
    assert (bytes(page.payload), page.payload_digest, page.page_id, page.url) == (b"page", hashlib.sha256(b"page").hexdigest(), None, None)


def test_empty_table(spark):
    assert archived(spark, [(1, "u", "x")])[1].where("page_id = 2").count() == 0
    path = new_folder(spark, "test") + "/pages"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
