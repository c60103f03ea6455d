"""Web archives (WARC 1.1) written in parallel, in the same shards, files and bytes every time.

Pages are dealt to shards by ranges of their id, so that each shard holds about
as many bytes, and are sorted within it. A shard's task compresses one record
at a time, starts a new file once the last one is large enough, and moves each
finished file from a temporary name to its own; a repeated task writes the same
files again. The manifest lists all files and is written last: files that it
does not name don't count.

Of pages with the same payload, the one with the smallest id is stored in full
and the others refer to it. Which pages refer to which is found on digests
alone; only one shuffle moves the payloads.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, run_dir

_DIGEST, _PAGE, _REFERS = "WARC-Payload-Digest", "Page-ID", "Refers-To-Page-ID"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "shard long, file string, records long, size long, sha256 string"
_SPLITTERS = 65_536


def _payload() -> Column:
    return F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))


def page_digests(pages: DataFrame) -> DataFrame:
    """(page_id, size, digest) of every page; digest is the SHA-256 of its payload in hex."""
    return pages.select(F.col("page_id").cast("long"), F.octet_length(_payload()).cast("long").alias("size"), F.sha2(_payload(), 256).alias("digest"))


def revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload is stored with a page of a smaller id.

    Digests that hold over a thousandth of all pages are at most a thousand:
    they are broadcast, so no task receives all copies of one payload.
    """
    large = digests.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    share = digests.count() // 1000
    common = F.broadcast(firsts.where(F.col("n") > share).drop("n"))
    found = large.join(common, "digest").union(large.join(common, "digest", "left_anti").join(firsts.where(F.col("n") <= share).drop("n"), "digest"))
    return found.where("page_id > refers_to").select("page_id", "digest", "refers_to")


def shard_starts(digests: DataFrame, shard_bytes: int | None) -> list[int]:
    """The smallest page_id of every shard but the first, so that shards hold about ``shard_bytes`` each.

    By default a shard is a thousandth of all payloads, but between 16 MB and 1 GB. Cuts are placed
    on some 65,000 pages picked by a hash of their ids, which gives the same cuts in every run.
    """
    rows, size = digests.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shard_bytes = shard_bytes or min(max(size // 1000, 1 << 24), 1 << 30)
    every = -(-rows // _SPLITTERS) or 1
    picked = digests.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)).select("page_id", "size")
    table = picked.toPandas().groupby("page_id")["size"].sum()
    shard = (table.cumsum() * (size / max(table.sum(), 1)) // shard_bytes).astype(int)
    return [int(i) for i in shard.index[shard.diff() > 0]]


def _shard(starts: list[int]) -> Column:
    """How many shard starts are at or below page_id, by binary search; 0 for pages without an id."""
    if not starts:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
    bounds = F.lit(np.array(starts))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("page_id"), at + step).otherwise(at))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _head(first: str, fields: dict) -> bytes:
    """A header block: its first line and the fields that have a value."""
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record with freshly made headers; a revisit keeps the HTTP header and leaves out the payload."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    address = None if url is None else "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    return _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        _DIGEST: f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        _PAGE: page_id,
        _REFERS: refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


class _Archive:
    """One file of records, each a gzip member of its own, under a temporary name until it is complete."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.name, self.temporary = shard, f"{shard:06d}-{number:05d}.warc.gz", f".{uuid.uuid4().hex}.tmp"
        self.out = self.files.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
        self.records, self.size, self.digest = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: a gzip header without a time
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.size += len(member)

    def close(self) -> tuple:
        self.out.close()
        self.files.move(f"{self.folder}/{self.temporary}", f"{self.folder}/{self.name}")
        return self.shard, self.name, self.records, self.size, self.digest.hexdigest()


def write_archives(
    pages: DataFrame, path: str | None = None, *, min_bytes: int = 100, file_bytes: int = 1 << 28, shard_bytes: int | None = None, date: str = "2024-01-01T00:00:00Z"
) -> str:
    """Write a record per page (page_id, url, html) under a new folder and return it.

    ``archives/`` holds the files, named by shard and number, and ``manifest``
    their records, sizes and digests. The payload is the html in UTF-8; null
    counts as empty. Pages whose payload has ``min_bytes`` or more and stands
    in a page of a smaller id become revisits of that page; repeated rows of
    that page stay whole. Pages without an id are stored whole, in the first
    shard. A file ends with the record that takes it to ``file_bytes``
    compressed; a shard holds about ``shard_bytes`` of payload. ``date`` is
    given to every record. Spaces and control characters in a url are written
    as percent signs and their codes.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    path = path or run_dir(spark, "warc")
    files, folder = fs.FileSystem.from_uri(path)
    files.create_dir(f"{folder}/archives")
    digests = page_digests(pages).checkpoint()
    starts = shard_starts(digests, shard_bytes)
    whole = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), _payload().alias("payload"))
    # References travel to the shard of their page and stand before it.
    marks = revisits(digests, min_bytes)
    rows = whole.withColumns({"digest": F.lit(""), "refers_to": F.lit(None).cast("long")}).unionByName(marks, allowMissingColumns=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, number, page, known, done = None, 0, None, {}, []
        for batch in batches:
            for shard, page_id, url, payload, mark, refers_to in zip(*(c for c in batch.columns), strict=True):
                shard, page_id, refers_to = shard.as_py(), page_id.as_py(), refers_to.as_py()
                if page_id != page:
                    page, known = page_id, {}
                if refers_to is not None:
                    known[mark.as_py()] = refers_to
                    continue
                if archive and (archive.shard != shard or archive.size >= file_bytes):
                    number = number + 1 if archive.shard == shard else 0
                    done.append(archive.close())
                    archive = None
                archive = archive or _Archive(f"{path}/archives", shard, number)
                data = payload.as_py()
                digest = hashlib.sha256(data).hexdigest()
                archive.add(record(page_id, url.as_py(), data, digest, known.get(digest), date))
        if archive:
            done.append(archive.close())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names=["shard", "file", "records", "size", "sha256"])

    (
        rows.select(_shard(starts).alias("shard"), "page_id", "url", "payload", "digest", "refers_to")
        .repartitionById(len(starts) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "digest", "url", "payload")
        .mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")
    )
    return path


def _members(stream: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    data = stream.read(chunk)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(chunk)
        yield b"".join(parts)
        data = data or stream.read(chunk)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """The record's fields, the length of its full payload, and the payload that it holds; fails if a digest is wrong."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    block = rest[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    length = int(_fields(http)["Content-Length"])
    right = fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}" and rest[len(block) :] == b"\r\n\r\n"
    if fields["WARC-Type"] == "response":
        right &= len(payload) == length and fields[_DIGEST] == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    if not right:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, length, payload


def read_archives(spark: SparkSession, path: str, *, payloads: bool = False) -> DataFrame:
    """All records that the manifest under ``path`` accounts for, checked against their digests.

    Returns page_id, url, payload_bytes, payload_digest (hex), record_type,
    refers_to (for revisits, the page that holds the payload) and, if wanted,
    payload (null for revisits). Files are read record by record; one that
    holds other records or bytes than its manifest entry says fails the job.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(f"{path}/archives")
        names = [part.split()[0] for part in schema.split(", ")] + ["payload"] * payloads
        for entry in (row for batch in batches for row in batch.to_pylist()):
            rows, held, records = [], 0, 0
            with files.open_input_stream(f"{folder}/{entry['file']}", compression=None) as stream:
                for data in _members(stream):
                    fields, length, payload = parse_record(data)
                    kind, page, refers_to = fields["WARC-Type"], fields.get(_PAGE), fields.get(_REFERS)
                    row = [page and int(page), fields.get("WARC-Target-URI"), length, fields[_DIGEST].removeprefix("sha256:"), kind, refers_to and int(refers_to)]
                    rows.append([*row, payload if kind == "response" else None] if payloads else row)
                    held, records = held + (len(payload) if payloads else 0), records + 1
                    if len(rows) == 10_000 or held > 1 << 25:
                        yield _batch(rows, names)
                        rows, held = [], 0
            if records != entry["records"]:
                raise ValueError(f"{entry['file']} holds {records} records, not {entry['records']}")
            if rows:
                yield _batch(rows, names)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, schema + ", payload binary" * payloads)


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array(c, types.get(n, pa.string())) for c, n in zip(zip(*rows, strict=True), names, strict=True)], names=names)
