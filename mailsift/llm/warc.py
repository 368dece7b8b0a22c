"""Web pages as dictionary-compressed WARC archives.

Every page becomes one WARC record, and every record is a Zstandard frame of its
own, so single records can be read and damaged ones skipped. Small pages of one
crawl have much in common; a dictionary built from the first records of an
archive lets each frame use that. The dictionary is stored in a skippable frame
at the start of the file, where tools for ``.warc.zst`` files look for it.

A payload is stored once: the page with the largest ``page_id`` holds it, and
the others become ``revisit`` records that refer to it.

Spark's text writer puts the frames into files, so archives can go to any file
system that Spark writes to, and a lost task leaves no partial archive. It ends
every line with a separator; here that is an empty skippable frame, which
readers pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import itertools
import re
import struct
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.marks import Marks
from mailsift.llm.tables import saved, text_bytes

#: Magic numbers of skippable frames: one with the dictionary, and an empty one.
DICTIONARY_FRAME, EMPTY_FRAME = 0x184D2A5D, 0x184D2A50
SEPARATOR = struct.pack("<II", EMPTY_FRAME, 0).decode("ascii")
#: Payload bytes meant for one archive of shared payloads. The others make one
#: archive for each part of the input that Spark reads in one task.
ARCHIVE_BYTES = 32 << 20
#: Bytes of the first records that a dictionary is built from, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 32 << 10
#: A group of equal payloads that holds more than one in so many pages is hot.
#: There are fewer than that many hot groups, so they can be sent to all tasks.
HOT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def shared_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``digest, refers_to, n, total_bytes`` for every payload of at least
    ``least_bytes`` that several pages have; the largest ``page_id`` holds it."""
    return pages.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n"), F.sum("payload_bytes").alias("total_bytes")).where("n > 1")


def revisits(pages: DataFrame, shared: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` for every page whose payload a page with a
    larger id holds."""
    hot = F.broadcast(shared.where(F.col("n") * HOT > pages.count()).select("digest", "refers_to"))
    rest = pages.join(hot, "digest", "left_anti").join(shared.select("digest", "refers_to"), "digest")
    return pages.join(hot, "digest").unionByName(rest).where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def record(kind: str, record_id: str, date: str, fields: Iterable[tuple[str, str]], content_type: str, block: bytes) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), *fields,
            ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page: dict, date: str) -> bytes:
    """One page as a record. A revisit keeps the HTTP header, which states the
    payload's length, and leaves out the payload."""
    name = f"urn:page:{page['page_id']}"
    # Escaped, so that no address can end its header line.
    uri = urllib.parse.quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~") or name
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    fields = [("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page["refers_to"] is None:
        return record("response", name, date, fields, "application/http;msgtype=response", http + page["payload"])
    fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    return record("revisit", name, date, fields, "application/http;msgtype=response", http)


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """A dictionary frame, then each record as a frame. Archives with too little
    text for a dictionary have none."""
    first, size = [], 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    try:
        words = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 16), first, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        words = None
    if words is not None:
        yield struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes()
    pack = zstandard.ZstdCompressor(level=3, dict_data=words)
    yield from map(pack.compress, first)
    first.clear()
    yield from map(pack.compress, records)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, archive_bytes: int = ARCHIVE_BYTES,
                   date: dt.datetime | None = None) -> None:
    """Write ``page_id, url, html`` as WARC archives into the new folder ``path``.

    Null html is an empty payload, and a null or empty url is replaced by the
    record's id. Rows without a ``page_id`` can't be named and are left out. Equal
    payloads of at least ``least_bytes`` are stored once; rows that share the
    largest id of a group all hold the payload. An empty table gives a folder
    without records. Other columns of ``pages`` are ignored.
    """
    rows = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        text_bytes(F.col("html")).alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    sizes = saved(rows.select("page_id", "digest", "payload_bytes"))
    shared = saved(shared_payloads(sizes, least_bytes))
    found = revisits(sizes, shared).hint("shuffle_hash")
    total = shared.agg(F.sum("total_bytes")).first()[0] or 0
    may_share = Marks(shared.select(F.xxhash64("digest").alias("key")), "key").column()(F.xxhash64("digest"))
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            started = False
            for batch in batches:
                for row in range(batch.num_rows):
                    if not started:
                        started = True
                        yield record("warcinfo", f"urn:uuid:{uuid.uuid4()}", when, [], "application/warc-fields",
                                     b"format: WARC File Format 1.1\r\n")
                    yield page_record({name: batch[name][row].as_py() for name in batch.schema.names}, when)

        for some in itertools.batched(frames(records()), 64):
            yield pa.record_batch({"value": pa.array(some, pa.binary())})

    def write(some: DataFrame) -> None:
        records = some.mapInArrow(archive, "value binary").select(F.col("value").cast("string").alias("value"))
        records.write.mode("append").option("lineSep", SEPARATOR).text(path)

    # Most payloads occur once and go from the scan right into an archive.
    write(rows.where(~may_share).withColumn("refers_to", F.lit(None).cast("bigint")))
    write(rows.where(may_share).repartition(max(1, -(-total // archive_bytes)), "page_id", "digest")
          .join(found, ["page_id", "digest"], "left"))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of every record of a ``.warc.zst`` file."""
    words = None
    if content[:4] == struct.pack("<I", DICTIONARY_FRAME):
        size = struct.unpack_from("<I", content, 4)[0]
        words = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    reader = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=words).stream_reader(content, read_across_frames=True), 1 << 20)
    while line := reader.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        header = {}
        while (line := reader.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        block = reader.read(int(header["content-length"]))
        reader.read(4)
        yield header, block


def page_of(header: dict[str, str], block: bytes) -> dict:
    """A page's record, read back. A payload that doesn't match its digest is an error."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(header["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = header["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {header['warc-record-id']}")
    number = re.compile(r"<urn:page:(-?\d+)>")
    return {
        "page_id": int(number.fullmatch(header["warc-record-id"])[1]), "url": header["warc-target-uri"],
        "payload_bytes": int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]), "payload_digest": digest,
        "record_type": header["warc-type"], "refers_to": int(number.fullmatch(header["warc-refers-to"])[1]) if revisit else None,
        "payload": None if revisit else payload,
    }


PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The pages of a folder of archives: ``page_id, url, payload_bytes,
    payload_digest`` (SHA-1 in hex), ``record_type`` (``response`` or ``revisit``),
    ``refers_to`` (the page that holds a revisit's payload) and, unless
    ``payloads`` is off, ``payload`` (null for a revisit)."""
    schema = PAGE if payloads else PAGE.remove(len(PAGE) - 1)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for header, block in warc_records(content.as_py()):
                    if header["warc-type"] in ("response", "revisit"):
                        rows.append(page_of(header, block))
                        size += len(block) if payloads else 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(pages, columns + (", payload binary" if payloads else ""))
