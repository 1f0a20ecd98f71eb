"""WARC archives of web pages with a two-level capture index.

Every task writes one archive, each record compressed on its own, so a record
can be read by its byte range.  The index sorts captures by URL with the host
reversed, which keeps a site's pages together, and packs them into compressed
blocks.  A shard's sparse directory holds the first key of every block; looking
up a capture takes a binary search in the directory, one range read for the
block, a binary search in the block and one range read for the record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import stored
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

BLOCK_CAPTURES = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATION = "page_id long, file string, offset long, length long"


@dataclass(frozen=True)
class Shard:
    """One index file: its first key and where its block directory lies."""

    first: tuple[str, int]
    file: str
    offset: int
    length: int


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if "://" in path or (
        path.startswith("file:")) else (fs.LocalFileSystem(), path)


def url_key(url: Column) -> Column:
    """``http://blog.example.com/a?b#c`` as ``com,example,blog)/a?b``; null gives ``)``."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.when(host == "", url).otherwise(F.regexp_extract(url, parts, 2)))


def packed(data: bytes) -> bytes:
    """One gzip member."""
    z = zlib.compressobj(1, wbits=31)
    return z.compress(data) + z.flush()


def warc_record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
            "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; fails if its payload does not fit its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, payload


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` as WARC files; returns the captures and their byte ranges.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the largest id holds the payload, the others refer to it.  A null html is an
    empty payload.  A task that runs again writes a new file, and only the
    files that the captures name count.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = stored(pages.select("page_id", F.sha1(payload).alias("digest"),
                                  F.octet_length(payload).alias("size")), "payload-digests")
    holders = (digests.filter(F.col("size") >= min_bytes).groupBy("digest", "size")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    revisits = stored(digests.join(holders, ["digest", "size"]).filter("page_id < holder")
                      .select("page_id", "holder").distinct(), "revisits")

    def written(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = store(folder)
        system.create_dir(root, recursive=True)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in found:
                rows = []
                for page, key, url, html, holder in zip(*batch.columns):
                    data = packed(warc_record(page.as_py(), url.as_py() or "", html.as_py() or b"",
                                              holder.as_py(), date))
                    out.write(data)
                    rows.append((at, len(data)))
                    at += len(data)
                offsets, sizes = zip(*rows) if rows else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), batch.column(0), pa.array([name] * len(rows), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())],
                    names=["key", "page_id", "file", "offset", "length"])

    rows = (pages.filter("page_id is not null").join(revisits, "page_id", "left")
            .select("page_id", url_key(F.col("url")).alias("key"), "url", payload.alias("html"), "holder"))
    return stored(rows.mapInArrow(written, f"key string, {LOCATION}"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[Shard]:
    """Write the sorted capture index; returns its shards, one per partition of the sort."""
    def written(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in found for r in zip(*(c.to_pylist() for c in b.columns)))
        block = list(islice(rows, BLOCK_CAPTURES))
        if not block:
            return
        system, root = store(folder)
        system.create_dir(root, recursive=True)
        name, at, directory = f"{root}/index-{uuid.uuid4().hex}.gz", 0, []
        with system.open_output_stream(name, compression=None) as out:
            while block:
                data = packed(json.dumps(block).encode())
                out.write(data)
                directory.append((*block[0][:2], at, len(data)))
                at += len(data)
                block = list(islice(rows, BLOCK_CAPTURES))
            data = packed(json.dumps(directory).encode())
            out.write(data)
        yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "page_id": directory[0][1],
                                           "file": name, "offset": at, "length": len(data)}])

    rows = captures.select("key", "page_id", "file", "offset", "length")
    shards = stored(rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                    .mapInArrow(written, f"key string, {LOCATION}"), "index-shards")
    return sorted((Shard((r.key, r.page_id), r.file, r.offset, r.length) for r in shards.collect()),
                  key=lambda s: s.first)


def look_up(requests: DataFrame, shards: list[Shard], folder: str) -> DataFrame:
    """Byte ranges of the captures asked for by ``key, page_id``; unknown ones are left out.

    Requests are sorted like the index, so neighbours share the block last read.
    """
    def located(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = store(folder)
        firsts, shard, file = [s.first for s in shards], None, None
        starts, directory, at, block = [], [], -1, {}

        def read(offset: int, length: int) -> list:
            file.seek(offset)
            return json.loads(zlib.decompress(file.read(length), 31))

        for batch in found:
            rows = []
            for key, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (i := bisect_right(firsts, (key, page)) - 1) < 0:
                    continue
                if shards[i] is not shard:
                    shard, at = shards[i], -1
                    file = system.open_input_file(shard.file)
                    directory = read(shard.offset, shard.length)
                    starts = [(k, p) for k, p, *_ in directory]
                if (j := bisect_right(starts, (key, page)) - 1) != at:
                    at, captures = j, read(*directory[j][2:])
                    block = [(k, p) for k, p, *_ in captures]
                n = bisect_right(block, (key, page)) - 1
                if n >= 0 and block[n] == (key, page):
                    rows.append(captures[n][1:])
            page_ids, files, offsets, lengths = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(page_ids, pa.int64()), pa.array(files, pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=["page_id", "file", "offset", "length"])

    return (requests.select("key", "page_id").repartitionByRange("key", "page_id")
            .sortWithinPartitions("key", "page_id").mapInArrow(located, LOCATION))


def read_records(places: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Records at byte ranges, read in file order: their headers' facts and the payload."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = store(folder)
        name = file = None
        for batch in found:
            rows = []
            for path, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if path != name:
                    name, file = path, system.open_input_file(f"{root}/{path}")
                file.seek(offset)
                h, payload = parsed_record(zlib.decompress(file.read(length), 31))
                refers = h.get("WARC-Refers-To")
                rows.append((int(h["WARC-Record-ID"][10:-1]), h["WARC-Target-URI"],
                             int(h["X-Payload-Length"]), h["WARC-Payload-Digest"][5:], h["WARC-Type"],
                             refers and int(refers[10:-1]), payload if with_payload else None))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return (places.select("file", "offset", "length").repartitionByRange("file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string,"
                              " record_type string, refers_to long, payload binary"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read every record back through the capture index."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    root = run_folder(spark, "archives")
    shards = write_index(write_archives(pages, root), root)
    places = look_up(pages.select(url_key(F.col("url")).alias("key"), "page_id"), shards, root)
    return read_records(places, root, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
