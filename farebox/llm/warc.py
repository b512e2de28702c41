"""WARC archives as a Spark data source, to read and to write.

Every record is a gzip member of its own whose header names the member's size,
as the format's ``sl`` field allows.  A reader inflates a record's first bytes,
parses its headers, and leaps over the rest unless the record is wanted.
Spark's filters on record type, addresses, ids and digests are pushed down to
that point.  Members without the field are inflated to find their end.

Paths may lie in any store that pyarrow opens from a URI.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from farebox.llm.storage import open_store, scratch_path, table

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, digest_matches boolean")
#: The header behind each column that filters may be pushed down for.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
#: Files are read together up to this many bytes.
PARTITION_BYTES = 32 << 20
#: Inflated bytes in which a record's headers are looked for first.
HEAD_BYTES = 1024
BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(record: bytes) -> bytes:
    deflate = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    known = (size, len(record)) if max(size, len(record)) < 1 << 32 else (0, 0)
    return (b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, *known) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _header_line(name: str, value: str | None) -> str:
    return "" if value is None else f"{name}: {value.replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n"


def _record(row: dict, now: str) -> bytes:
    """A response, or a revisit that keeps the response's HTTP headers only."""
    revisit = row["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block += b"" if revisit else row["payload"]
    lines = ("WARC/1.1\r\n" + _header_line("WARC-Type", "revisit" if revisit else "response")
             + _header_line("WARC-Record-ID", f"<{row['record_id']}>") + _header_line("WARC-Date", row.get("date") or now)
             + _header_line("WARC-Target-URI", row["target_uri"]) + _header_line("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"))
    if revisit:
        lines += (_header_line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
                  + _header_line("WARC-Refers-To", f"<{row['refers_to']}>"))
    return f"{lines}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    """The file that a task has written."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Tasks write into a folder of this run; only files of tasks that count are moved to the archive."""

    def __init__(self, path: str):
        self.path, self.run = path.rstrip("/"), f"_run-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_store(self.path)
        name, now = f"records-{uuid.uuid4().hex}.warc.gz", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        file = None
        for batch in iterator:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    if file is None:
                        store.create_dir(f"{path}/{self.run}")
                        file = store.open_output_stream(f"{path}/{self.run}/{name}", compression=None)
                    file.write(_member(_record(row, now)))
        if file:
            file.close()
        return Written(name if file else None)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.path)
        store.create_dir(f"{path}/{self.run}")
        for message in messages:
            if message and message.name:
                store.move(f"{path}/{self.run}/{message.name}", f"{path}/{message.name}")
        store.delete_dir(f"{path}/{self.run}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.path)
        if store.get_file_info(f"{path}/{self.run}").type == fs.FileType.Directory:
            store.delete_dir(f"{path}/{self.run}")


class Files(InputPartition):
    """Files that one task reads."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.filters = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take on the filters that a record's headers can answer."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, path = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=False))
        groups, held = [[]], 0
        for info in sorted(found, key=lambda x: x.path):
            if info.is_file and info.base_name.endswith((".warc", ".warc.gz")):
                if held and held + info.size > PARTITION_BYTES:
                    groups, held = [*groups, []], 0
                groups[-1].append(info.path)
                held += info.size
        return [Files(g) for g in groups]

    def _wanted(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None or not (value in f.value if isinstance(f, In) else value.startswith(f.value)
                                     if isinstance(f, StringStartsWith) else value == f.value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        rows, held = [], 0
        for path in partition.value:
            with store.open_input_file(path) as file:
                for row in _records(file, path.endswith(".gz"), self._wanted, self.payload):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


_ARROW = pa.schema([(c.split(" ")[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[c.split(" ")[1]])
                    for c in SCHEMA.split(", ")])


def _parsed(head: bytes) -> tuple[dict, int, dict]:
    """A record's columns, without its payload; the length of its block; and its headers."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    row = {c: headers.get(h) for c, h in HEADERS.items()}
    for c in ("record_id", "refers_to"):
        row[c] = row[c] and row[c].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
    return row | {"payload": None, "payload_bytes": None, "digest_matches": None}, int(headers.get("content-length", 0)), headers


def _records(file: pa.NativeFile, zipped: bool, wanted, payload: bool) -> Iterator[dict]:
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        start = file.read(HEAD_BYTES)
        inflate, after = (zlib.decompressobj(16 + zlib.MAX_WBITS), 0) if zipped else (None, 0)
        if zipped and len(start) > 24 and start[3] & 4 and start[12:14] == b"sl":
            after = struct.unpack("<I", start[16:20])[0]
        text = inflate.decompress(start) if zipped else start
        while b"\r\n\r\n" not in text and (more := file.read(HEAD_BYTES)):
            text += inflate.decompress(more) if zipped else more
        head, _, rest = text.partition(b"\r\n\r\n")
        row, length, headers = _parsed(head)
        take = wanted(row)
        http = take and "application/http" in headers.get("content-type", "")
        # The HTTP headers tell a payload's size, also where a revisit leaves the payload out.
        whole = take and payload and row["record_type"] != "revisit"
        need = length if whole or zipped and not after else min(length, HEAD_BYTES) if http else 0
        parts, held = [rest], len(rest)
        while held < need and not (zipped and inflate.eof) and (more := file.read(max(need - held, 1 << 16) if not zipped else 1 << 16)):
            parts.append(inflate.decompress(more) if zipped else more)
            held += len(parts[-1])
        if take:
            yield row | _payload(b"".join(parts)[:length], length, http, whole, row)
        if not zipped:
            at += len(head) + 4 + length + 4
        elif after:
            at += after
        else:
            while not inflate.eof and (more := file.read(1 << 16)):
                inflate.decompress(more)
            at = file.tell() - len(inflate.unused_data)


def _payload(block: bytes, length: int, http: bool, whole: bool, row: dict) -> dict:
    head, size = b"", length
    if http:
        head, gap, block = block.partition(b"\r\n\r\n")
        named = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(named[0]) if named else length - len(head) - len(gap)
    if not whole:
        return {"payload_bytes": size}
    return {"payload_bytes": len(block), "payload": block, "digest_matches": row["payload_digest"] and payload_digest(block) == row["payload_digest"]}


class WarcDataSource(DataSource):
    """Options: ``path``, and ``payload`` (``false``: leave payloads out)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives in the folder ``path``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def write_archives(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (page_id, url, html) in the folder ``path``, storing equal payloads once.

    The page with the smallest id holds the payload; the others become revisit
    records that refer to it.  A null html counts as empty, a null url is left
    out, and other columns are ignored.  A page without an id keeps its payload.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    firsts = pages.groupBy(F.sha1(payload).alias("sha1")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")).join(firsts, "sha1", "left")
    revisit = F.col("first") != F.col("page_id")
    uri = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    (pages.select(uri(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), base32(F.col("sha1")).alias("payload_digest"),
                  F.length("payload").cast("long").alias("payload_bytes"), F.when(revisit, uri(F.col("first"))).alias("refers_to"),
                  F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32: 160 bits are 32 digits of five bits."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 10), 16, 2), 40, "0") for i in range(1, 41, 10)])
    digits = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.substring(
        F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.conv(F.substring(bits, i * 5 + 1, F.lit(5)), 2, 10).cast("int") + 1, F.lit(1)))
    return F.array_join(digits, "")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages in the shared folder, and list the records as read back from there."""
    path = scratch_path(spark, "warc")
    write_archives(table(spark, base, "pages"), path)
    number = lambda uri: F.substring_index(uri, ":", -1).try_cast("long")
    return read_archives(spark, path).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"), "target_uri", "digest_matches")
