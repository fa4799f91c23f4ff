"""WARC archives as a Spark data source, and deduplicated archives of web pages.

``spark.read.format("warc")`` plans partitions from the split points that the writer noted, or one for each
file of other archives. In a partition, the headers of each record are parsed first. Equality filters on the record
type and other header fields are applied to them, and the payload of a record that is not wanted, or of any record
if the schema has no ``payload``, is never decoded: each record is a gzip member whose header holds its
compressed length (the skip-length field of the format), so the reader jumps over the rest.

Tasks write files under names of their own; only files of tasks that succeeded enter the list
that readers follow, so a lost executor leaves nothing half-written in an archive.

Paths are opened with pyarrow: local and shared folders, HDFS and object stores.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arenaflow.llm.common import stored, text_of

HEADERS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long")
SCHEMA = f"{HEADERS}, payload binary"
# Each write lists its files and their parts in one such file, so later writes add to earlier ones.
SPLITS = "_splits-"
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 16 << 20
_MEMBER = struct.Struct("<4sIBBH2sHII")  # gzip header with one extra field: compressed and full length


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def _member(record: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = _MEMBER.size + len(body) + 8
    return (_MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(record) & 0xFFFFFFFF) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _line(name: str, value: str | None) -> str:
    return f"{name}: {' '.join(value.split())}\r\n" if value else ""


def format_record(row: dict) -> bytes:
    """One record; a revisit keeps the headers of its response, but not the payload."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = "".join(["WARC/1.1\r\n", _line("WARC-Type", row["record_type"]), _line("WARC-Record-ID", f"<urn:{row['record_id']}>"),
                    _line("WARC-Target-URI", row["target_uri"]), _line("WARC-Payload-Digest", f"sha1:{digest}"),
                    _line("WARC-Refers-To", row["refers_to"] and f"<urn:{row['refers_to']}>"),
                    _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
                    _line("Content-Type", "application/http; msgtype=response"), f"Content-Length: {len(block)}\r\n\r\n"])
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def _hex_digest(value: str | None) -> str | None:
    digest = (value or "").rpartition(":")[2]
    return base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None


def _urn(value: str | None) -> str | None:
    return value and value.strip("<>").removeprefix("urn:")


def parse_headers(head: bytes, http: bytes) -> dict:
    """The columns of ``HEADERS`` from a record's own headers and those of the HTTP message in it."""
    warc, message = _fields(head), _fields(http)
    length = message.get("content-length", "")
    return {"record_id": _urn(warc.get("warc-record-id")), "record_type": warc.get("warc-type"),
            "target_uri": warc.get("warc-target-uri"), "refers_to": _urn(warc.get("warc-refers-to")),
            "payload_digest": _hex_digest(warc.get("warc-payload-digest")),
            "payload_bytes": int(length) if length.isdigit() else None}


@dataclass
class Split(InputPartition):
    path: str
    start: int
    stop: int | None


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    starts: list[int]


class _Inflated(io.RawIOBase):
    """A record's bytes, inflated only as far as they are read."""

    def __init__(self, file, size: int) -> None:
        self.file, self.left, self.inflate = file, size, zlib.decompressobj(-15)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self.inflate.eof:
            raw = self.inflate.unconsumed_tail
            if not raw:
                raw = self.file.read(min(self.left, 4096))
                self.left -= len(raw)
            data = self.inflate.decompress(raw, len(buffer))
            if not raw and not data:
                break
        buffer[:len(data)] = data
        return len(data)


def _until_blank(stream) -> bytes:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    return b"".join(lines)


def _records(file, stop: int | None) -> Iterator[tuple[bytes, io.BufferedIOBase, int]]:
    """Headers of each record, a stream at its block, and the block's length."""
    whole = None
    while stop is None or file.tell() < stop:
        at = file.tell()
        head = file.read(_MEMBER.size)
        if not head:
            return
        if len(head) < _MEMBER.size or head[:4] != b"\x1f\x8b\x08\x04" or head[12:14] != b"sl":
            file.seek(at)
            whole = gzip.GzipFile(fileobj=file) if head[:2] == b"\x1f\x8b" else io.BufferedReader(file)
            break
        size = _MEMBER.unpack(head)[7]
        stream = io.BufferedReader(_Inflated(file, size - _MEMBER.size - 8), 4096)
        fields = _until_blank(stream)
        yield fields, stream, int(_fields(fields)["content-length"])
        file.seek(at + size)
    while whole is not None:  # archives of other writers are read from end to end
        line = whole.readline()
        if not line:
            return
        if line.startswith(b"WARC/"):
            fields = line + _until_blank(whole)
            length = int(_fields(fields)["content-length"])
            block = io.BytesIO(whole.read(length))
            yield fields, block, length


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema = path, schema
        self.wanted: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In)) and one.attribute != ("payload",):
                self.wanted.append((one.attribute[0], tuple(one.value) if isinstance(one, In) else (one.value,)))
            else:
                yield one

    def partitions(self) -> list[Split]:
        files, folder = _open(self.path)
        if files.get_file_info(folder).type == fs.FileType.File:
            return [Split(self.path, 0, None)]
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        lists = sorted(info.path for info in found if info.base_name.startswith(SPLITS))
        if lists:
            listed = {}
            for path in lists:
                with files.open_input_stream(path) as file:
                    listed |= json.loads(file.read())
            return [Split(f"{self.path}/{name}", start, stop) for name, starts in listed.items()
                    for start, stop in zip(starts, starts[1:])]
        return [Split(f"{self.path}/{info.path[len(folder):].lstrip('/')}", 0, None) for info in found
                if info.type == fs.FileType.File and info.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, split: Split | None) -> Iterator[pa.RecordBatch]:
        if not isinstance(split, Split):  # an archive without records
            return
        columns, schema = self.schema.names, to_arrow_schema(self.schema)
        rows, held = [], 0
        files, path = _open(split.path)
        with files.open_input_file(path) as file:
            file.seek(split.start)
            for head, stream, length in _records(file, split.stop):
                is_http = b"application/http" in head
                http = _until_blank(stream) if is_http else b""
                row = parse_headers(head, http)
                if not all(row[name] in values for name, values in self.wanted):
                    continue
                if "payload" in columns:
                    left = length - len(http) - 2 * is_http
                    row["payload"] = stream.read(left) if row["record_type"] != "revisit" else None
                    held += left
                rows.append({name: row[name] for name in columns})
                if held >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, folder = _open(self.path)
        files.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        starts, at = [0], 0
        with files.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for batch in batches:
                for i in range(batch.num_rows):
                    member = _member(format_record(batch.slice(i, 1).to_pylist()[0]))
                    if at - starts[-1] >= SPLIT_BYTES:
                        starts.append(at)
                    file.write(member)
                    at += len(member)
        return WrittenFile(name, [*starts, at])

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, folder = _open(self.path)
        files.create_dir(folder)
        listed = {message.name: message.starts for message in messages if message and message.starts[-1]}
        with files.open_output_stream(f"{folder}/{SPLITS}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps(listed).encode())


class WarcDataSource(DataSource):
    """Reads (record headers, payload) and writes the same columns; ``path`` is a folder, or a file to read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"].rstrip("/"), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"].rstrip("/"))


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive; without ``payload`` their bodies are skipped."""
    _register(spark)
    return spark.read.format("warc").schema(SCHEMA if payload else HEADERS).load(path)


def write_archive(records: DataFrame, path: str) -> None:
    """Write rows of ``SCHEMA``."""
    _register(records.sparkSession)
    records.select(*[field.split()[0] for field in SCHEMA.split(", ")]).write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Archive records of ``pages`` (page_id, url, html), one a page; later copies of a payload stand for earlier ones.

    Among pages with equal payloads of ``least_bytes`` or more, the one with the largest id is the response and
    the others revisit it. Null html is an empty payload. Pages without an id are always responses. The copies
    are found on digests alone; the payloads are only joined by page.
    """
    payload = text_of("html").cast("binary")
    digests = stored(pages.select("page_id", F.sha1(payload).alias("payload_digest"))
                     .where((F.octet_length(payload) >= least_bytes) & F.col("page_id").isNotNull()).distinct(), "digests")
    latest = stored(digests.groupBy("payload_digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("copies"))
                    .where("copies > 1").drop("copies"), "latest")
    revisits = digests.join(latest, "payload_digest").where("page_id < latest")
    rows = pages.select("page_id", F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).join(revisits, ["page_id", "payload_digest"], "left")
    urn = lambda column: F.concat(F.lit("page:"), F.col(column).cast("string"))
    return rows.select(F.coalesce(urn("page_id"), F.lit("page:")).alias("record_id"),
                       F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
                       "target_uri", urn("latest").alias("refers_to"), "payload_digest",
                       F.octet_length("payload").cast("long").alias("payload_bytes"), "payload")
