"""Write pages to WARC files, the same files for the same pages, and read them back.

Pages are cut into shards of consecutive ids at bounds that depend on the pages alone, and each
task writes its shard in order of the ids. A file is closed once its compressed size reaches the
limit. Payloads that occur again are stored once, at the page with the smallest id; the others
become revisit records, which keep the headers, the length and the digest.

Every attempt of a task writes files with new temporary names. Only attempts that Spark commits
are listed, and only listed files get their final names; then the manifest appears, which readers
go by. A lost executor or a repeated task thus leaves no trace in the archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are stored again each time.
LEAST_SHARED = 100
_SALTS = 16
_SAMPLED = 16
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FILE = pa.schema({"shard": pa.int32(), "number": pa.int32(), "temporary": pa.string(), "records": pa.int64(), "bytes": pa.int64(), "sha256": pa.string()})
_FILE_DDL = "shard int, number int, temporary string, records long, bytes long, sha256 string"
_RECORD = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "file": pa.string()})
_RECORD_DDL = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, file string"


def _storage(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder that all executors reach, and its path there."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record, compressed on its own; a revisit if `first` names the page that holds the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        # Blanks and control characters would end the header.
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is None:
        block += payload
    else:
        headers += [f"WARC-Profile: {_IDENTICAL}", f"WARC-Refers-To: <urn:page:{first}>"]
    headers += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
                "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Shard:
    """The files of one shard, one after another."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.storage, self.path = _storage(folder)
        self.shard, self.file_bytes, self.attempt = shard, file_bytes, uuid.uuid4().hex
        self.out, self.files = None, []

    def write(self, record: bytes) -> None:
        if self.out is None:
            name = f"{self.shard}-{len(self.files)}-{self.attempt}"
            self.out, self.digest = self.storage.open_output_stream(f"{self.path}/{name}", compression=None), hashlib.sha256()
            self.files.append({"shard": self.shard, "number": len(self.files), "temporary": name, "records": 0, "bytes": 0})
        self.out.write(record)
        self.digest.update(record)
        self.files[-1]["records"] += 1
        self.files[-1]["bytes"] += len(record)
        if self.files[-1]["bytes"] >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files[-1]["sha256"] = self.digest.hexdigest()
            self.out = None


def _bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Ids that start a new shard, from a sample of pages that their ids decide."""
    total = pages.agg(F.sum("size")).first()[0] or 0
    shards = -(-total // shard_bytes) or 1
    sample = pages.where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").select("page_id").limit(shards * _SAMPLED)
    ids = np.sort(np.array([r.page_id for r in sample.collect()], np.int64))
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def _revisits(pages: DataFrame) -> DataFrame:
    """Rows (page_id, digest, first) of the pages whose payload the page `first` has too."""
    pages = pages.where(F.col("size") >= LEAST_SHARED)
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A payload may be that of a third of all pages: deal its pages out over several tasks.
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    pages = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    return pages.join(first, ["digest", "salt"]).where("page_id is null or page_id > first").select("page_id", "digest", "first")


def write_warc(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", body: str = "html",
    shard_bytes: int = 128 << 20, file_bytes: int = 16 << 20, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write an archive to the new folder `folder`, which all executors reach; returns its manifest.

    A shard takes pages with about `shard_bytes` of payload. Every row becomes one record. A null
    body is an empty payload; a null id is kept and comes first. Rows that share the smallest id
    of a payload all store it. `date` is written to all records, so that files don't depend on the
    time of the run. The manifest has file, records, bytes and sha256. An empty table gives an
    archive without files.
    """
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    narrow = pages.select("page_id", "digest", F.length("payload").alias("size")).checkpoint()
    bounds = _bounds(narrow, shard_bytes)
    storage, path = _storage(folder)
    storage.create_dir(f"{path}/temporary", recursive=True)

    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(2**63)).to_numpy(), "right").astype(np.int32))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, page, known = None, (), {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                number, page_id, is_page, digest, first, url, payload = row
                if shard is None or shard.shard != number:
                    if shard:
                        shard.close()
                        yield pa.RecordBatch.from_pylist(shard.files, _FILE)
                    shard = _Shard(f"{folder}/temporary", number, file_bytes)
                if page != (page_id,):
                    page, known = (page_id,), {}
                if is_page:
                    shard.write(_record(page_id, url, payload, digest, known.get(digest), date))
                else:
                    known[digest] = first
        if shard:
            shard.close()
            yield pa.RecordBatch.from_pylist(shard.files, _FILE)

    def publish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["file"] = f"pages-{row['shard']:06}-{row['number']:04}.warc.gz"
                # A repeated task finds the file where the first one moved it.
                if storage.get_file_info(f"{path}/temporary/{row['temporary']}").type != pyarrow.fs.FileType.NotFound:
                    storage.move(f"{path}/temporary/{row['temporary']}", f"{path}/{row['file']}")
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), *[(c, _FILE.field(c).type) for c in ("records", "bytes", "sha256")]]))

    # What a page refers to travels ahead of it, so payloads are shuffled once.
    ahead = _revisits(narrow).select("page_id", F.lit(False).alias("is_page"), "digest", "first", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    rows = ahead.union(pages.select("page_id", F.lit(True), "digest", F.lit(None).cast("long"), "url", "payload"))
    rows = rows.select(F.arrow_udf(shard_of, "int")("page_id").alias("shard"), "*")
    ordered = rows.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "page_id", "is_page", "digest", "url")
    ordered.mapInArrow(write, _FILE_DDL).write.parquet(f"{folder}/written")
    spark = pages.sparkSession
    spark.read.parquet(f"{folder}/written").mapInArrow(publish, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/manifest")
    storage.delete_dir(f"{path}/temporary")  # made above; only attempts that failed are left in it
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream: IO[bytes], chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed records of a file, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    while data := stream.read(chunk):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the file ends within a record")


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def _number(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(record: bytes) -> dict:
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    block = rest[: int(warc["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "revisit"
    if rest[len(block) :] != b"\r\n\r\n" or not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {warc['WARC-Record-ID']} is damaged")
    return {
        "page_id": _number(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
        "refers_to": _number(warc["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest, "payload": None if revisit else payload,
    }


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of an archive that `write_warc` wrote.

    Columns: page_id, url, record_type (response or revisit), refers_to, payload_bytes,
    payload_digest, payload (null for revisits and without `with_payload`) and file. Digests are
    computed anew; a damaged record fails the job.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows, size = [], 0
                with storage.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(_parse(record) | {"file": file} | ({} if with_payload else {"payload": None}))
                        size += len(record) if with_payload else 200
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(files.count() or 1).mapInArrow(read, _RECORD_DDL)
