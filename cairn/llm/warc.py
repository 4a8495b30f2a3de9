"""Web archives (WARC 1.1) written by many tasks, the same bytes for the same pages.

Pages are dealt to shards by ranges of their id and sorted, so names and
contents of the files depend on the pages alone.  Every file is written under a
temporary name and renamed when complete; the manifest, written last, lists the
files that count.  A task that is repeated replaces its files by equal ones.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.storage import written

#: Payloads from this size on are stored once; later records refer to the first.
LEAST_SHARED_BYTES = 100
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_MANIFEST = "file string, records long, bytes long"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, shard_bytes: int = 1 << 30, least_shards: int = 24, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into a new folder and return the manifest (file, records, bytes).

    Takes rows with ``page_id`` (an integer), ``url`` and ``html`` (the
    payload, in UTF-8; null is empty).  Of equal payloads of at least 100 bytes
    the one with the smallest page_id is a response and the others revisit it;
    of rows that repeat that page_id too, the first is the response.  Pages
    without an id are always responses.  A file ends once its compressed size
    reaches file_bytes; date stands in every record.  The folder is a URI that
    all executors can write to.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    size = F.octet_length("html")
    shared = pages.where((size >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull()).groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies"))
    shared = written(shared.where("copies > 1").select("digest", F.col("first.page_id").alias("first"), F.col("first.url").alias("first_url")), "payloads")
    rows, total = pages.agg(F.count("*"), F.sum(size)).first()
    shards = max(least_shards, (total or 0) // shard_bytes + 1)
    bounds = _bounds(pages.select("page_id"), rows, shards)
    by_id = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= F.col("page_id"))) if bounds else F.lit(0)
    shard = F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("digest", "url"), F.lit(shards)).cast("int")).otherwise(by_id)
    dealt = pages.join(shared, "digest", "left").withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "digest", "url")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(folder, file_bytes, date)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                for row in batch.slice(first, 500).to_pylist():
                    writer.add(row)
        writer.close()
        yield pa.RecordBatch.from_pylist(writer.files, schema=pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    dealt.mapInArrow(store, _MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _bounds(keys: DataFrame, rows: int, shards: int) -> list[int]:
    """Keys that part the rows about evenly, from a sample by hash of about a hundred for each shard."""
    share = min(1.0, 100 * shards / max(rows, 1))
    sample = [row[0] for row in keys.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share * (1 << 30))).distinct().orderBy("page_id").collect()]
    return sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []


class _Writer:
    """Compresses records one by one and starts a new file when one is full."""

    def __init__(self, folder: str, file_bytes: int, date: str) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.date = file_bytes, date
        self.files: list[dict] = []
        self.shard, self.number, self.out = None, 0, None
        self.last, self.repeats = None, 0

    def add(self, row: dict) -> None:
        if row["shard"] != self.shard:
            self.close()
            self.shard, self.number = row["shard"], 0
        if not self.out:
            self._open()
        page = row["page_id"], row["digest"]
        self.repeats = self.repeats + 1 if page == self.last else 0
        self.last = page
        revisit = row["first"] is not None and row["page_id"] is not None and (row["first"] != row["page_id"] or self.repeats > 0)
        place = f"{self.shard}-{self.repeats}" if row["page_id"] is None else self.repeats
        first = (record_name(row["first"], row["digest"], 0), row["first_url"]) if revisit else None
        self._put(record(record_name(row["page_id"], row["digest"], place), row["url"], row["html"].encode(), row["digest"], first, self.date))
        self.files[-1]["records"] += 1
        if self.files[-1]["bytes"] >= self.file_bytes:
            self.close()

    def _open(self) -> None:
        self.store.create_dir(self.folder, recursive=True)
        name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
        self.number += 1
        self.files.append({"file": name, "records": 0, "bytes": 0})
        self.temporary = f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self._put(_framed({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:x-archive:{name}>", "WARC-Date": self.date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))

    def _put(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member for each record, so that records can be read alone
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        self.files[-1]["bytes"] += len(packed)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.files[-1]['file']}")
            self.out = None


def _framed(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def record_name(page_id: int | None, digest: str, place: int | str) -> str:
    """Names a record by its page and payload, and tells repeated rows apart."""
    return f"urn:x-page:{'none' if page_id is None else page_id}:{digest[:32]}-{place}"


def _target(name: str, url: str | None) -> str:
    return quote(url, safe=_PRINTABLE) if url else name


def record(name: str, url: str | None, payload: bytes, digest: str, first: tuple[str, str | None] | None, date: str) -> bytes:
    """A response, or a revisit of the record first (its name and url): the HTTP headers without the payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if first is not None else answer + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target(name, url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{first[0]}>", "WARC-Refers-To-Target-URI": _target(*first), "WARC-Refers-To-Date": date}
    return _framed(headers, block)


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of the archives that the folder's manifest lists, each block checked against its digest.

    html is the payload, null for a revisit; payload_bytes and payload_digest
    are those of the full payload for both.
    """
    manifest = read_manifest(spark, folder)
    files = manifest.count()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as raw:
                    rows, size = [], 0
                    for row in _parsed(gzip.GzipFile(fileobj=raw)):
                        rows.append(row)
                        size += row["payload_bytes"]
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return manifest.select("file").repartition(max(1, files)).mapInArrow(parsed, schema)


def _parsed(archive: gzip.GzipFile) -> Iterator[dict]:
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = archive.read(int(headers["Content-Length"]))
        archive.read(4)
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        answer, _, payload = block.partition(b"\r\n\r\n")
        whole = headers["WARC-Type"] == "response"
        page = headers["WARC-Record-ID"].split(":")[2]
        yield {
            "page_id": None if page == "none" else int(page),
            "url": None if headers["WARC-Target-URI"].startswith("urn:x-page:") else headers["WARC-Target-URI"],
            "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", answer)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": headers["WARC-Type"],
            "refers_to": None if whole else int(headers["WARC-Refers-To"].strip("<>").split(":")[2]),
            "html": payload.decode() if whole else None,
        }
