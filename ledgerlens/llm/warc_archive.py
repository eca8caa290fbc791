"""WARC archives of web pages: a deterministic sharded writer and a reader.

Pages are sorted by id and cut into shards of about equal size. A shard is written as gzipped WARC
files that roll over at a compressed size. Headers, lengths and digests are made anew from the
payload. A file is written under a temporary name and renamed when complete, and the archive counts
as written once its manifest is; readers open only files that the manifest names. The same pages give
the same files, so a task that runs again replaces its files with equal ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint, run_folder
from ledgerlens.sources.tables import read_table

SHARD_BYTES = 32 * 1024 * 1024
MOST_SHARDS = 10_000
SAMPLE_IDS = 100_000
CUT_STEP = 100
ROLL_BYTES = 256 * 1024 * 1024
REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                revisit: bool, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an earlier response."""
    sha1 = hashlib.sha1(payload).digest()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id),
               "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    headers["WARC-Payload-Digest"] = f"sha1:{base64.b32encode(sha1).decode()}"
    headers["WARC-Block-Digest"] = f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    headers |= {"Content-Type": "application/http; msgtype=response",
                "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut off")
        yield headers, block


class RollingWriter:
    """Writes the records of one shard into files that roll over at a compressed size."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name = f"{shard:06d}" if shard >= 0 else f"none-{-shard:06d}"
        self.roll_bytes, self.files, self.stream = roll_bytes, 0, None
        self.done: list[tuple[str, int, int]] = []

    def write(self, record: bytes) -> None:
        if self.stream is None:
            self.temporary = f"{self.folder}/_{self.name}-{uuid.uuid4().hex}"
            self.stream, self.records, self.bytes = self.store.open_output_stream(
                self.temporary, compression=None), 0, 0
        member = gzip.compress(record, 6, mtime=0)
        self.stream.write(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        if self.bytes >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is None:
            return
        self.stream.close()
        self.stream, name = None, f"pages-{self.name}-{self.files:05d}.warc.gz"
        target = f"{self.folder}/{name}"
        try:
            self.store.move(self.temporary, target)
        except OSError:  # some stores don't replace: an earlier attempt's file is equal and stays
            if self.store.get_file_info(target).size != self.bytes:
                raise
            self.store.delete_file(self.temporary)
        self.done.append((name, self.records, self.bytes))
        self.files += 1


def shard_cuts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """Ids at which shards of about ``shard_bytes`` begin, besides the first shard.

    They are evenly spaced in a sorted sample of up to about ``SAMPLE_IDS`` ids, chosen by their hash,
    so the same pages are always cut alike, however their ids are spread.
    """
    pages, size = sizes.where("page_id is not null").agg(F.count("*"), F.sum("bytes")).first()
    shards = min(-(-(size or 0) // shard_bytes), MOST_SHARDS)
    if shards < 2:
        return []
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(-(-pages // SAMPLE_IDS))) == 0
    sample = sorted(row[0] for row in sizes.where(chosen).where("page_id is not null")
                    .select("page_id").collect())
    return sorted({sample[len(sample) * number // shards] for number in range(1, shards)} - {sample[0]})


def _shard(cuts: list[int], page_id: str, digest: str) -> Column:
    """The number of cuts up to the id, found among every hundredth cut first.

    Pages without an id are dealt to as many shards of their own, by digest.
    """
    def reached(ids: Column) -> Column:
        return F.size(F.filter(ids, lambda cut: cut <= F.col(page_id)))

    starts = [cuts[at:at + CUT_STEP] for at in range(0, len(cuts), CUT_STEP)]
    unnumbered = -1 - F.pmod(F.xxhash64(digest), F.lit(len(cuts) + 1))
    if not starts:
        return F.when(F.col(page_id).isNull(), unnumbered).otherwise(F.lit(0)).cast("long")
    first = reached(F.array(*[F.lit(start[0]).cast("long") for start in starts]))
    rest = F.get(F.array(*[F.array(*[F.lit(cut).cast("long") for cut in start]) for start in starts]),
                 first - 1)
    return (F.when(F.col(page_id).isNull(), unnumbered).when(first == 0, F.lit(0))
            .otherwise((first - 1) * CUT_STEP + reached(rest)).cast("long"))


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                  roll_bytes: int = ROLL_BYTES, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Writes ``pages`` (``page_id, url, html``) as WARC files to a new folder; returns the manifest.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of at least
    ``revisit_bytes``, the one with the largest id is a response and the others revisit it; shorter
    payloads are always responses. Rows that repeat the largest id are all responses. Rows without
    an id go to shards of their own. Further columns are ignored. An empty table gives an empty
    manifest. ``folder`` must be reachable from all executors.

    Pages are moved once. Which of them are revisits is worked out from ids and digests alone, and
    sent along as rows that sort just before their pages.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    sizes = reliable_checkpoint(
        rows.select("page_id", "digest", F.octet_length("payload").cast("long").alias("bytes")))
    long = sizes.where(F.col("bytes") >= revisit_bytes).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                       F.count("*").alias("pages")).where("pages > 1")
    marks = long.distinct().join(first, "digest").where("not page_id <=> refers_to").select(
        "page_id", "digest", F.lit(False).alias("is_page"), "refers_to")
    shard = _shard(shard_cuts(sizes, shard_bytes), "page_id", "digest")
    ordered = (rows.withColumn("is_page", F.lit(True))
               .unionByName(marks, allowMissingColumns=True).withColumn("shard", shard)
               .select("shard", "page_id", "digest", "is_page", "url", "payload", "refers_to")
               .repartition("shard")
               .sortWithinPartitions("shard", "page_id", "digest", "is_page", "url", "payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = written = mark = target = None
        for batch in batches:
            for shard, page_id, digest, is_page, url, payload, refers_to in zip(
                    *(column.to_pylist() for column in batch.columns)):
                if not is_page:
                    mark, target = (page_id, digest), refers_to
                    continue
                if writer is None or shard != written:
                    if writer:
                        writer.close()
                        yield _manifest(writer.done)
                    written, writer = shard, RollingWriter(folder, shard, roll_bytes)
                revisit = mark == (page_id, digest)
                writer.write(warc_record(page_id, url, payload, target if revisit else None, revisit))
        if writer:
            writer.close()
            yield _manifest(writer.done)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered.mapInArrow(write, MANIFEST).write.json(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).json(f"{folder}/manifest")


def _manifest(done: list[tuple[str, int, int]]) -> pa.RecordBatch:
    files, records, sizes = zip(*done) if done else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(files, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())],
        names=["file", "records", "bytes"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive's committed files, one row each, with payload digests checked.

    A revisit's ``payload_bytes`` and ``payload_digest`` are those of the payload it stands for.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw:
                    rows = [_row(*record) for record in read_records(gzip.GzipFile(fileobj=raw))]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])
    manifest = spark.read.schema(MANIFEST).json(f"{folder}/manifest")
    # A number of its own, since partitions of a few names would be merged into one task.
    tasks = max(1, min(manifest.count(), MOST_SHARDS))
    return manifest.select("file").repartition(tasks).mapInArrow(read, RECORD)


def _row(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    length = int(head.lower().rpartition(b"content-length:")[2])
    response = headers["WARC-Type"] == "response"
    if response and (hashlib.sha1(payload).digest() != digest or len(payload) != length):
        raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
    return {"page_id": page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "payload_bytes": length, "payload_digest": digest.hex(),
            "record_type": headers["WARC-Type"],
            "refers_to": None if response else page_of(headers.get("WARC-Refers-To"))}


def warc_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the ``pages`` table in a new folder and reads the archive back."""
    folder = run_folder(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).drop("url")
