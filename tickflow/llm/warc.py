"""Web archives (WARC) written from and read back as a table of chunks.

A payload travels as rows of record id and chunk number, so neither writer nor reader ever holds a whole record;
digests are carried along from chunk to chunk. Pages with equal payloads are stored once: the page with the
smallest id as a response, the others as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import frozen, run_dir, ship_package

CHUNK_BYTES = 1 << 20
#: The list of repeated pages is sent to all tasks up to this size; beyond it, pages are shuffled to it.
BROADCAST_BYTES = 64 << 20
#: A file takes no further record beyond this size.
FILE_BYTES = 1 << 30

CHUNKS = "page_id long, chunk long, last boolean, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it; ``s3a`` is Hadoop's name for ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _head(row) -> bytes:
    """The record's header, and the HTTP header that opens its block."""
    revisit = row.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{row.page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", re.sub(r"\s|[^\x21-\x7e]", lambda m: quote(m[0], errors="replace"), row.url or "urn:unknown")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + (0 if revisit else row.payload_bytes)),
    ]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{row.refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the files written, as ``path``.

    Payloads are the html in UTF-8, null counting as empty. Payloads under ``min_revisit_bytes`` are always stored
    as responses. Rows without a page_id are left out; repeated rows give repeated records. Every attempt of a
    task writes files of its own, and only those of the successful one are returned.
    """
    ship_package(pages.sparkSession)
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.where("page_id is not null").select("page_id", "url", body.alias("body"))
    rows = rows.withColumn("payload_bytes", F.octet_length("body").cast("long")).withColumn("digest", F.sha1("body"))
    # Repeats are found without the payloads, which then stay where they are.
    marks = rows.where(F.col("payload_bytes") >= min_revisit_bytes).select("page_id", "digest", "payload_bytes")
    copies = marks.groupBy("digest", "payload_bytes").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first <> last")
    repeats = marks.join(copies, ["digest", "payload_bytes"]).where("page_id <> first")
    repeats = frozen(repeats.select("page_id", "digest", F.col("first").cast("string").alias("refers_to")).distinct(), "repeated-pages")
    small = repeats.count() * 100 <= BROADCAST_BYTES
    rows = rows.join(F.broadcast(repeats) if small else repeats, ["page_id", "digest"], "left")
    rows = rows.withColumn("body", F.expr("if(refers_to is null, body, cast('' as binary))"))
    size = F.lit(chunk_bytes)
    chunks = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("body") / size).cast("int") - 1, F.lit(0)))))
    chunks = chunks.select("page_id", "url", "payload_bytes", "digest", "refers_to", "chunk", F.substring("body", F.col("chunk") * size + 1, size).alias("data"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        paths, out, packer = [], None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.chunk == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if out is None or out.tell() > FILE_BYTES:
                        if out:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        paths.append(f"{folder}/{name}")
                        out = system.open_output_stream(f"{base}/{name}", compression=None)
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(_head(row)))
                out.write(packer.compress(row.data))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
        yield pd.DataFrame({"path": paths}, dtype=object)

    return frozen(chunks.mapInPandas(write, "path string"), "archives")


def _records(path: str, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of a file's records, each with the bytes and digest of the payload so far."""
    system, name = _open(path)
    with system.open_input_stream(name, compression=None, buffer_size=1 << 20) as packed, gzip.GzipFile(fileobj=packed) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record where one should start in {path}")
            fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(stream.readline, b"\r\n"))
            left = int(fields["Content-Length"])
            http = {}
            while (x := stream.readline()) != b"\r\n":
                left -= len(x)
                key, _, value = x.decode().strip().partition(": ")
                http[key] = value
            left -= 2
            page = lambda key: int(fields[key].rpartition(":")[2].rstrip(">"))
            kind, written = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "revisit":
                yield page("WARC-Record-ID"), 0, True, kind, page("WARC-Refers-To"), int(http["Content-Length"]), written, b""
            else:
                seen, so_far, chunk = 0, hashlib.sha1(), 0
                while chunk == 0 or left:
                    data = stream.read(min(left, chunk_bytes))
                    if left and not data:
                        raise ValueError(f"a record is cut short in {path}")
                    left, seen = left - len(data), seen + len(data)
                    so_far.update(data)
                    digest = base64.b32encode(so_far.digest()).decode()
                    if not left and digest != written:
                        raise ValueError(f"a payload in {path} differs from its digest")
                    yield page("WARC-Record-ID"), chunk, not left, kind, None, seen, digest, data
                    chunk += 1
            stream.read(4)


def read_archives(files: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of all records in the files that ``path`` names; files are spread over tasks.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to and including the chunk, so
    those of the ``last`` chunk are the payload's; ``data`` comes along if asked for. A revisit is one chunk.
    """
    ship_package(files.sparkSession)
    names = [x.split()[0] for x in CHUNKS.split(", ")] + ["data"] * with_data

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                for record in _records(path, chunk_bytes):
                    rows.append(record[: len(names)])
                    held += 200 + len(record[-1]) * with_data
                    if held > 4 * CHUNK_BYTES:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    return files.repartition(max(files.count(), 1)).mapInPandas(read, CHUNKS + ", data binary" * with_data)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    # As objects: a column of numbers with gaps would pass through floating point, which rounds large ids.
    return pd.DataFrame(rows, columns=names, dtype=object)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    files = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), run_dir(spark, "warc"))
    return read_archives(files, with_data=False).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
