"""Web pages in Zstandard-compressed WARC archives, written and read by Spark.

An archive begins with a skippable frame that holds a compression dictionary;
one frame follows for every record.  Spark's text writer puts the frames into
files and an empty skippable frame between each two, which decoders pass over,
so archives land on any storage that Spark can write.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import re
import struct
import urllib.parse
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.llm.draws import uniform
from metrolake.llm.scratch import stored
from metrolake.operators.integrate import maybe_broadcast

#: The frame type for dictionaries, and an empty skippable frame of another type.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_SAMPLE = 400
DICTIONARY_BYTES = 64 * 1024
#: Page bytes in one archive, which a single task reads.
ARCHIVE_BYTES = 32 * 1024 * 1024
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100

RECORDS = ("record_id string, page_id {id_type}, url string, record_type string, refers_to {id_type}, payload_digest string, "
           "payload_bytes long, payload binary")


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a few hundred pages, the same ones on each run.

    It only helps compression, so the first characters of these pages will do.
    """
    filled = pages.where("length(html) > 0").select("page_id", "html")
    share = DICTIONARY_SAMPLE / max(1, filled.count())
    sample = (filled.where(uniform("page_id", F.when(F.col("page_id").isNull(), F.col("html")), salt="dictionary") < share)
              .select(F.encode(F.substring("html", 1, 16_384), "UTF-8").alias("html")).distinct().sort("html").collect())
    texts = [bytes(row["html"]) for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few pages to learn from: they serve as they are
        return b"".join(texts)[:DICTIONARY_BYTES] or b"<html>\n\n"


def record(page_id, url: str | None, html: str | None, digest: str, refers_to, date: str, payload_bytes: int | None = None) -> bytes:
    """One WARC record: a response with the page, or a revisit that names an earlier response.

    A revisit needs no ``html`` if ``payload_bytes`` tells its length.
    """
    payload = (html or "").encode("utf-8")
    fields = [("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", urllib.parse.quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Payload-Length", len(payload) if payload_bytes is None else payload_bytes), ("Content-Type", "application/http; msgtype=response")]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        block = http
    else:
        block = http + payload
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The record's fields, by lower-case name, with ``payload``, its length and its SHA-256.

    Digests and payload lengths are optional, as other writers leave them out or
    use other hashes.  A ``ValueError`` tells that header, lengths or digest are wrong.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if not found or not re.fullmatch(r"WARC/1\.[01]", first) or missing:
        raise ValueError(f"not a WARC record: {first[:40]!r}, without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: Content-Length is {length}, the block has {len(rest) - 4} bytes")
    payload = rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    found, size = hashlib.sha256(payload).hexdigest(), len(payload)
    kind, _, stated = fields.get("warc-payload-digest", "").partition(":")
    digest, stated_size = stated if kind == "sha256" else found, int(fields.get("payload-length", size))
    if fields["warc-type"] != "revisit" and (digest, stated_size) != (found, size):
        raise ValueError(f"{fields['warc-record-id']}: the payload differs from its digest or length")
    return fields | {"payload": payload, "digest": digest, "payload_bytes": stated_size}


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded from its own frame with the archive's dictionary."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC or len(archive) < 8 + size:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    kept = archive[8:8 + size]
    if kept[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):  # the dictionary may be compressed itself
        kept = zstandard.ZstdDecompressor().decompressobj().decompress(kept)
    decoder, at = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(kept)), 8 + size
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive.ljust(at + 8, b"\0") if at + 8 > len(archive) else archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame, parts, step = decoder.decompressobj(), [], 4096
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(archive[at:at + step]))
            at, step = at + step, 2 * step
        at = min(at, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds the payload's ``digest``, its length and ``refers_to``, the smallest page with an equal payload if that is another.

    Only digests are compared, and pages that refer to another lose their html,
    so html moves once at most.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("payload_bytes"))
    repeated = (hashed.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return (hashed.join(maybe_broadcast(stored(repeated, "repeated-pages")), "digest", "left").withColumn("refers_to", refers_to)
            .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("first"))


def write_archives(pages: DataFrame, path: str, date: datetime.datetime | None = None) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as archives below ``path``.

    Of pages with equal payloads of at least 100 bytes the one with the smallest
    ``page_id`` is stored and the others refer to it.  Null pages are empty ones.
    Rows that repeat the smallest ``page_id`` are stored each, pages without an
    id refer to nothing.
    """
    dictionary = train_dictionary(pages)
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        start = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            rows = zip(batch["page_id"].astype(object).where(batch["page_id"].notna(), None), batch["url"], batch["html"], batch["digest"],
                       batch["refers_to"].astype(object).where(batch["refers_to"].notna(), None), itertools.repeat(stamp), batch["payload_bytes"])
            yield pd.DataFrame({"frame": start + [encoder.compress(record(*row)) for row in rows]})
            start = []

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    (with_revisits(pages).select(ids[0], "url", "html", "digest", ids[1], "payload_bytes")
     .repartition(max(1, -(-total // ARCHIVE_BYTES)), F.xxhash64("page_id", "url"))
     .mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).option("compression", "none").text(path))


def read_archives(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Every record of the archives below ``path``; a damaged one stops the job.

    Columns: ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (SHA-256), ``payload_bytes`` and ``payload``.  Digest and
    length are those of the full payload, also for revisits, which store none.
    Records of other writers have no ``page_id``, and their revisits only the
    figures that they state.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda value: (re.match("<urn:page:(.*)>", value or "") or [None, None])[1] or None
        columns = ["record_id", "page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for data in read_frames(archive):
                    x = parse_record(data)
                    rows.append((x["warc-record-id"], page(x["warc-record-id"]), x.get("warc-target-uri"), x["warc-type"],
                                 page(x.get("warc-refers-to")), x["digest"], x["payload_bytes"], x["payload"]))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").load(path).select("content")
    ids = lambda c: F.col(c).cast(id_type).alias(c)
    return (files.where(F.length("content") > 0).mapInPandas(records, RECORDS.format(id_type="string"))
            .select("record_id", ids("page_id"), "url", "record_type", ids("refers_to"), "payload_digest", "payload_bytes", "payload"))
