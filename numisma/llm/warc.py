"""Web pages as sharded WARC archives: written in parallel, the same bytes on every run, and read back.

Pages are cut into shards at fixed places of their id order, so shards do not
depend on partitioning.  A task streams the sorted pages of a shard into
gzip files and starts a new one when the compressed size passes a limit.  A file
is written under a temporary name and renamed when complete; the manifest, a
table of all files, is written last.  A task that runs again after a lost
executor replaces its files by equal ones.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numisma.operators.ordering import number_rows
from numisma.sources.tables import saved

SHARD_RECORDS = 4000
FILE_BYTES = 64 << 20
REVISIT_BYTES = 1000
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, shard int, records bigint, bytes bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One complete record; a revisit keeps the HTTP headers and leaves the payload out."""
    revisit = refers_to is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    block = _headers("HTTP/1.1 200 OK", http) + (b"" if revisit else payload)
    name = "" if page_id is None else page_id
    address = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": address or f"urn:page:{name}",
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


class _Files:
    """The files of one shard, each complete or not there."""

    def __init__(self, folder: str, shard: int, most: int):
        self.fs, self.folder = _file_system(folder)
        self.shard, self.most, self.number, self.out = shard, most, 0, None

    def add(self, record: bytes) -> Iterator[tuple]:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        if self.out is None:
            self.temporary = f"{self.folder}/_writing-{uuid.uuid4().hex}"
            self.out, self.records, self.size = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        packed = packer.compress(record) + packer.flush()
        self.out.write(packed)
        self.records += 1
        self.size += len(packed)
        if self.size >= self.most:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            name = f"shard-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.fs.move(self.temporary, f"{self.folder}/{name}")
            self.out, self.number = None, self.number + 1
            yield name, self.shard, self.records, self.size


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write (page_id, url, html) to ``folder``, which must not exist, and return the manifest of its files.

    Of equal payloads of at least 1000 bytes the page with the largest id is
    written whole and the others refer to it.  A NULL html is an empty payload.
    A page with a NULL id is written whole, and so are rows that repeat both id
    and payload of such a largest page.  An empty table gives no files.
    """
    spark = pages.sparkSession
    fs, path = _file_system(folder)
    fs.create_dir(path, recursive=True)
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))

    numbered = number_rows(pages.where("page_id is not null").select("page_id"), ["page_id"])
    starts = numbered.where((F.col("position") - 1) % SHARD_RECORDS == 0).select("page_id").distinct()
    starts = sorted(float(r["page_id"]) for r in starts.collect())
    splits = [float("-inf"), *starts[1:], float("inf")]
    splits = splits if len(splits) > 2 else [float("-inf"), 0.0, float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_shard", handleInvalid="keep")

    signed = saved(
        pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")), "digests"
    )
    whole = signed.where(f"size >= {REVISIT_BYTES}").groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    marks = signed.where(f"size >= {REVISIT_BYTES}").join(whole, "digest").where("page_id < refers_to").distinct()
    rows = marks.select(
        "page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.encode("digest", "utf-8").alias("payload"), "refers_to"
    ).union(pages.select("page_id", F.lit(1), "url", "payload", F.lit(None).cast("bigint")))
    shards = max(1, min(len(splits), 100_000))
    dealt = (
        cut.transform(rows.withColumn("_key", F.col("page_id").cast("double")))
        .withColumn("shard", F.col("_shard").cast("int"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "page_id", "kind", "url", "payload")
        .select("shard", "page_id", "kind", "url", "payload", "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, marked = None, [], {}
        for batch in batches:
            for i in range(batch.num_rows):
                shard, page_id, kind, url, payload, refers_to = (c[i].as_py() for c in batch.columns)
                if kind == 0:
                    marked = {k: v for k, v in marked.items() if k[0] == page_id} | {(page_id, payload): refers_to}
                    continue
                if files is None or files.shard != shard:
                    done += files.close() if files else []
                    files = _Files(folder, shard, file_bytes)
                to = marked.get((page_id, hashlib.sha1(payload).hexdigest().encode())) if marked else None
                done += files.add(_record(page_id, url, payload, to))
        done += files.close() if files else []
        names = ["file", "shard", "records", "bytes"]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        columns = list(zip(*done, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    manifest = f"{folder.rstrip('/')}/manifest"
    dealt.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def _read_headers(stream: gzip.GzipFile) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")) != b"":
        key, _, value = line.decode().partition(": ")
        fields[key] = value
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _records(stream: gzip.GzipFile) -> Iterator[tuple]:
    while fields := _read_headers(stream):
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        refers_to = _page(fields.get("WARC-Refers-To"))
        yield _page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], refers_to


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files of a manifest; payloads are checked against their digests."""
    columns = [c.split() for c in RECORD.split(", ")]
    types = {"bigint": pa.int64(), "string": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows = list(zip(*_records(stream), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, types[t]) for v, (_, t) in zip(rows, columns, strict=True)], names=[n for n, _ in columns]
                )

    files = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(files, "file").mapInArrow(read, RECORD)
