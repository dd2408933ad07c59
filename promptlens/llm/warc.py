"""WARC archives of web pages, one gzip member per record.

Pages are first written as crawlers often leave them: each archive is one gzip
stream over all of its records. The normaliser inflates such a stream once, from
start to end, and writes every record again as a gzip member of its own, so that
a reader can start at any record; where each one lies goes into an index. On the
way, a record whose payload another record holds becomes a revisit, which keeps
the headers and refers to that record.

Archives lie in a folder that all executors reach. A task names its files anew
on every attempt, and only files that a finished task has reported are read, so
that lost executors leave no half-written archive in the result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.store import stored
from promptlens.session import new_work_dir

#: An archive is closed once it holds so many bytes of payload.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages carry no time of capture, and reruns must agree.
CAPTURED_AT = "1970-01-01T00:00:00Z"

_RECORD_ID = "<urn:page:{}>"
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")
INDEX = ("archive string, offset long, length long, id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    files.create_dir(path, recursive=True)
    return files, path


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def response_record(page_id: int | None, url: str | None, payload: bytes, digest: str) -> bytes:
    """One WARC response record, without compression."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {_RECORD_ID.format(page_id)}\r\n"
            f"WARC-Date: {CAPTURED_AT}\r\nWARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n")
    return b"".join([head.encode("utf-8", "replace"), http, payload, b"\r\n\r\n"])


def as_revisit(head: bytes, block: bytes, original: int) -> bytes:
    """The same record without its payload, referring to the record of page ``original``."""
    http = block[:block.index(b"\r\n\r\n") + 4]
    lines = [line for line in head.rstrip().split(b"\r\n") if not line.lower().startswith(b"content-length:")]
    lines[1] = b"WARC-Type: revisit"
    lines += [f"WARC-Refers-To: {_RECORD_ID.format(original)}".encode(), b"WARC-Profile: " + PROFILE.encode(),
              b"Content-Length: %d" % len(http)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + http + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case; the first line is skipped."""
    pairs = (line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    return {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, v in pairs}


def inflated(stream) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members, in order and in bounded pieces."""
    unzip = zlib.decompressobj(31)
    while data := stream.read(READ_BYTES):
        while data:
            if part := unzip.decompress(data, 8 * READ_BYTES):
                yield part
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(31)


def records(parts: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(headers, block) of every WARC record in a stream of bytes."""
    held = bytearray()
    for part in parts:
        held += part
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            head = bytes(held[at:end + 4])
            size = int(parse_headers(head)["content-length"])
            if len(held) < end + 4 + size + 4:
                break
            yield head, bytes(held[end + 4:end + 4 + size])
            at = end + 4 + size + 4
        del held[:at]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _write_streams(folder: str):
    """A function that writes pages into archives of one gzip stream each and lists the records."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name, out, zipped, size = "", None, None, 0
        for batch in batches:
            rows: list[tuple] = []
            for page_id, url, html in zip(*(batch.column(i) for i in range(3))):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out, zipped = files.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(1, wbits=31)
                payload = (html.as_py() or "").encode("utf-8", "replace")
                digest = payload_digest(payload)
                out.write(zipped.compress(response_record(page_id.as_py(), url.as_py(), payload, digest)))
                rows.append((name, page_id.as_py(), len(payload), digest))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.write(zipped.flush())
                    out.close()
                    out = None
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["archive", "id", "payload_bytes", "digest"])
        if out is not None:
            out.write(zipped.flush())
            out.close()
    return write


def _normalise(source: str, target: str):
    """A function that rewrites one archive with a gzip member per record and returns its index."""
    def rewrite(listed: pa.Table) -> pa.Table:
        # rows may share an id and differ in their payload
        refers = {(str(i), digest): r for i, digest, r in zip(*(listed[c].to_pylist() for c in ("id", "digest", "refers_to")))
                  if r is not None}
        (files, path), (to_files, to_path) = _open(source), _open(target)
        name, rows, offset = f"{uuid.uuid4().hex}.warc.gz", [], 0
        with (files.open_input_stream(f"{path}/{listed['archive'][0].as_py()}", compression=None) as stream,
              to_files.open_output_stream(f"{to_path}/{name}", compression=None) as out):
            for head, block in records(inflated(stream)):
                fields = parse_headers(head)
                original = refers.get((fields["warc-record-id"][len("<urn:page:"):-1],
                                       fields["warc-payload-digest"].removeprefix("sha1:")))
                record = head + block + b"\r\n\r\n" if original is None else as_revisit(head, block, original)
                zipped = zlib.compressobj(5, wbits=31)
                member = zipped.compress(record) + zipped.flush()
                out.write(member)
                rows.append((name, offset, len(member)))
                offset += len(member)
        return pa.table({"archive": pa.array([r[0] for r in rows], pa.string()),
                         "offset": pa.array([r[1] for r in rows], pa.int64()),
                         "length": pa.array([r[2] for r in rows], pa.int64())})
    return rewrite


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder`` and return where each record lies.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest id is a response and the others revisit it; all smaller payloads are
    responses. The payload is the html in UTF-8, empty if null. The index
    (``archive``, ``offset``, ``length``) is stored beside the archives. Rows
    that repeat both id and payload are all responses, and a page without an id
    is one too. An empty table writes no archive.
    """
    streams = new_work_dir(pages.sparkSession, "warc_streams")
    listed = stored(pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                                 F.col(html_col).cast("string").alias("html"))
                    .mapInArrow(_write_streams(streams), "archive string, id long, payload_bytes long, digest string"),
                    "warc_records")
    copied = stored(listed.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
                    .agg(F.max("id").alias("original"), F.min("id").alias("least"))
                    .where("least < original").select("digest", "original"), "warc_copies")
    marked = (listed.join(copied, "digest", "left")
              .select("archive", "id", "digest", F.when((F.col("id") < F.col("original"))
                                              & (F.col("payload_bytes") >= least_bytes), F.col("original")).alias("refers_to")))
    # rewriting is much work for few listed bytes, so that the archives are dealt out by number
    archives = max(1, listed.select("archive").distinct().count())
    index = marked.repartition(archives, "archive").groupBy("archive").applyInArrow(_normalise(streams, folder), "archive string, offset long, length long")
    path = f"{folder.rstrip('/')}/index.parquet"
    index.write.parquet(path)
    return pages.sparkSession.read.schema(index.schema).parquet(path)


def read_archives(index: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """Read the records that an index lists, each from its own gzip member.

    Returns the page id, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to``, beside the index columns. The
    digest of a response is computed from the payload that was read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    if file is not None:
                        file.close()
                    name, file = archive, files.open_input_file(f"{path}/{archive}")
                file.seek(offset)
                (head, block), = records(iter([zlib.decompress(file.read(length), 31)]))
                fields = parse_headers(head)
                at = block.index(b"\r\n\r\n") + 4
                kind, page_id = fields["warc-type"], fields["warc-record-id"][len("<urn:page:"):-1]
                original = fields.get("warc-refers-to")
                rows.append((archive, offset, length, None if page_id == "None" else int(page_id),
                             int(parse_headers(block[:at])["content-length"]),
                             payload_digest(block[at:]) if kind == "response" else
                             fields["warc-payload-digest"].removeprefix("sha1:"),
                             kind, original and int(original[len("<urn:page:"):-1])))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             [c.split()[0] for c in INDEX.split(", ")])
        if file is not None:
            file.close()

    return (index.select("archive", "offset", "length").mapInArrow(read, INDEX)
            .select(F.col("id").alias(id_col), "payload_bytes", "payload_digest", "record_type", "refers_to",
                    "archive", "offset", "length"))
