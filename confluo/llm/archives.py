"""Web archives (WARC) with a two-level capture index.

Captures are written as one gzip member each, so that any of them can be read
alone. Their index is sorted by reversed host and path and stored in compressed
blocks; a sparse directory holds the first key of each block. A lookup searches
the directory by bisection, reads one block, and then only the captures'
own bytes.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import lower_ascii, stored
from confluo.llm.urls import host_and_path
from confluo.session import read_table, work_dir

#: Payloads from this size on are stored once; later captures refer to them.
MIN_REVISIT_BYTES = 0
BLOCK_LINES = 300
#: The directory never has more entries than this; blocks grow instead.
MAX_BLOCKS = 50_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder or file, given as a path or URI."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def sort_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``: a site's pages sort together."""
    host, _ = host_and_path(url)
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), rest)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that has its headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = ["WARC/1.0", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type and refers_to, taken from the record itself.

    A response's digest is computed from its payload; a revisit has its payload's digest and size in its headers.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(field: str) -> int | None:
        text = fields.get(field, "<urn:page:>")[10:-1]
        return int(text) if text else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "refers_to": number("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write (page_id, url, html) as archives below ``folder``; returns (key, file, offset, length) of each capture.

    Of captures with equal payloads of ``min_revisit`` bytes or more, the one
    with the largest page_id is kept whole. A task writes one file under a
    name of its own, and only files in the stored result belong to the
    archive, so a task that runs twice leaves no double captures.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    kept = rows.where(F.octet_length("html") >= min_revisit).groupBy("digest") \
        .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    found = rows.join(kept, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"),
                                                     sort_key(F.col("url")).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for b in batches:
            places = []
            for page, url, html, refers_to in zip(*(b.column(k) for k in range(4))):
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(record(page.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py()))
                data += packer.flush()
                out.write(data)
                places.append((at, len(data)))
                at += len(data)
            if places:
                yield pa.RecordBatch.from_arrays(
                    [b.column(4), pa.array([name] * len(places)), *(pa.array(x, pa.int64()) for x in zip(*places))],
                    ["key", "file", "offset", "length"])
        if out is not None:
            out.close()
    return stored(found.mapInArrow(run, "key string, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures' places as sorted compressed blocks; returns the directory.

    Its rows are (key, capture_file, capture_offset, file, offset, length): a
    block's first capture, then the block's own place. A frequent key begins
    many blocks in several files; only its captures tell their order.
    """
    lines = max(BLOCK_LINES, math.ceil(captures.count() / (MAX_BLOCKS // 2)))
    columns = ["key", "capture_file", "capture_offset", "file", "offset", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, out, at, waiting, blocks = f"{uuid.uuid4().hex}.idx", None, 0, [], []

        def flush() -> None:
            nonlocal out, at
            if out is None:
                system.create_dir(root)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            text = pa.RecordBatch.from_pylist(waiting[:lines])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, text.schema) as w:
                w.write_batch(text)
            data = zlib.compress(sink.getvalue(), 6)
            out.write(data)
            first = waiting[0]
            blocks.append((first["key"], first["file"], first["offset"], name, at, len(data)))
            at += len(data)
            del waiting[:lines]
        for b in batches:
            waiting += b.to_pylist()
            while len(waiting) >= lines:
                flush()
        if waiting:
            flush()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*blocks)], columns)
    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    kinds = "key string, capture_file string, capture_offset long, file string, offset long, length long"
    return stored(ordered.mapInArrow(run, kinds), "directory")


def look_up(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """(file, offset, length) of every capture of each distinct ``key``.

    The directory is bounded by ``MAX_BLOCKS`` and goes to all tasks. Each key
    is paired with the blocks that can hold it, and the pairs are dealt out by
    block: a block is read once, and a frequent key's blocks by many tasks.
    """
    blocks = sorted(tuple(r) for r in directory.collect())
    shared = keys.sparkSession.sparkContext.broadcast(blocks)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [b[0] for b in shared.value]
        for b in batches:
            found = [(key, k) for key in b.column(0).to_pylist()
                     for k in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["key", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        opened, found = -1, {}
        for b in batches:
            for key, k in zip(*(c.to_pylist() for c in b.columns)):
                if opened != k:
                    *_, file, offset, length = shared.value[k]
                    with system.open_input_file(f"{root}/{file}") as f:
                        f.seek(offset)
                        opened, found = k, {}
                        for r in pa.ipc.open_stream(zlib.decompress(f.read(length))).read_all().to_pylist():
                            found.setdefault(r.pop("key"), []).append(r)
                if places := found.get(key):
                    yield pa.RecordBatch.from_pylist(places)
    # A fixed number of tasks: each block costs a read, so the few bytes of the pairs say nothing about the work.
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = keys.select("key").distinct().mapInArrow(pair, "key string, block long")
    return pairs.repartition(tasks, "block").sortWithinPartitions("block") \
        .mapInArrow(run, "file string, offset long, length long")


def read_captures(places: DataFrame, folder: str) -> DataFrame:
    """Read the captures at the given places, each by its own range of bytes, in the order of the files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, source = None, None
        for b in batches:
            found = []
            for file, offset, length in zip(*(c.to_pylist() for c in b.columns)):
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                source.seek(offset)
                found.append(parse_record(zlib.decompress(source.read(length), 31)))
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # As in ``look_up``, the few bytes of the places say nothing about the work of reading the captures.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.select("file", "offset", "length").repartition(tasks, "file") \
        .sortWithinPartitions("file", "offset").mapInArrow(run, kinds)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then look each of them up in the index and read it back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = work_dir(spark, "archives")
    directory = write_index(write_archives(pages, folder), folder)
    return read_captures(look_up(pages.select(sort_key(F.col("url")).alias("key")), directory, folder), folder)
