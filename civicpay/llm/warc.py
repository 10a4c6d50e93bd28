"""Web archive (WARC) files as a Spark data source, written in Python.

Writing: each task writes one file of separately compressed records. Reading: files are planned as
partitions; filters on the record type and the other headers are pushed down. Of every record the
header is parsed first, and the payload of a record that a filter rejects, or of any record if no
payload is asked for, is skipped without decoding it.

Files are opened through pyarrow's file systems, so a path may lie on any storage it supports.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from civicpay.sources.staging import checkpoint_dir

HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = "record_id string, record_type string, uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _one_line(value: str) -> str:
    return " ".join(value.split())


def format_record(record_id: str, record_type: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One record. A revisit keeps the payload's digest and length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if record_type == "revisit" else http + payload
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": _one_line(uri or ""),
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": refers_to or "",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if record_type == "revisit" else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.strip().decode().lower()] = value.strip().decode(errors="replace")
    return found


def read_records(stream: io.BufferedIOBase, wanted: dict[str, str], payloads: bool = True) -> Iterator[tuple]:
    """The records whose columns equal `wanted`; the rest are skipped after their header."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        length = int(head.get("content-length", 0))
        row = {column: head.get(name.lower()) for column, name in HEADERS.items()}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if any(row[k] != v for k, v in wanted.items()):
            stream.seek(length, io.SEEK_CUR)
            continue
        begin = stream.tell()
        is_http = head.get("content-type", "").startswith("application/http")
        size = length
        if is_http:
            stream.readline()
            size = int(_headers(stream).get("content-length", 0))
        left = begin + length - stream.tell()
        payload = None
        if payloads and row["record_type"] != "revisit":
            payload = stream.read(left)
        else:
            stream.seek(left, io.SEEK_CUR)
        yield (*row.values(), size, payload)


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in HEADERS and self.wanted.get(f.attribute[0], f.value) == f.value:
                self.wanted[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        system, path = _open(self.path)
        files = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [WarcFile(f.path) for f in files if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: WarcFile) -> Iterator[tuple]:
        system, _ = _open(self.path)
        with system.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            yield from read_records(io.BufferedReader(stream, 1 << 16), self.wanted, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    """A task's file gets a name of its own; files of failed tasks are removed by `abort` or left out."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        name = f"{folder}/{uuid.uuid4().hex}"
        with system.open_output_stream(name + ".part", compression=None) as out:
            for row in iterator:
                record = format_record(row.record_id, row.record_type, row.uri, row.refers_to, bytes(row.payload or b""))
                out.write(gzip.compress(record, 1))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        for message in filter(None, messages):
            system, _ = _open(self.path)
            system.move(message.path + ".part", message.path + ".warc.gz")

    def abort(self, messages: list[Written | None]) -> None:
        for message in filter(None, messages):
            system, _ = _open(self.path)
            system.delete_file(message.path + ".part")


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder)`; option `payloads` false leaves payloads null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_pages(pages: DataFrame, folder: str) -> None:
    """Archive pages (page_id, url, html): a response record for each payload, revisits for repeats.

    Of equal payloads, the page with the largest id is the response. A null html is an empty
    payload; a null id is archived as id `null`. Other columns are ignored.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    record = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.unhex(F.sha1("html"))
    repeated = rows.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = rows.withColumn("digest", digest).join(repeated, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    joined.select(
        record(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("uri"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.when(revisit, record(F.col("first_id"))).alias("refers_to"),
        F.lit(None).cast("long").alias("payload_bytes"),
        F.col("html").cast("binary").alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; see SCHEMA. Revisits have no payload of their own.

    Filters on header columns are pushed into the reader, for which this turns on the session's
    `spark.sql.python.filterPushdown.enabled`.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives and list what the archives hold."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder on shared storage")
    folder = f"{base}/warc-{uuid.uuid4().hex}"
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    return read_archive(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")
    )
