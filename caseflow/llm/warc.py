"""Web pages as sharded WARC archives: deterministic files, a manifest, and a verifying reader."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import count_at_most
from caseflow.llm.shared import checkpointed, join_groups
from caseflow.llm.words import text_batches

_MANIFEST = "file string, records long, bytes long, sha256 string"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")
_KEYS = ["url", "page_id", "digest"]
_SPACE = uuid.UUID("5d3c1b1e-6a0f-4c55-9d5e-0f6f3c7f2a11")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_SPACE, f'{page_id} {digest}')}>"


def _record(row: dict, date: str) -> bytes:
    """One archive record as a gzip member of its own."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    url = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in row["url"] or "about:blank")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"], row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": "" if row["page_id"] is None else row["page_id"],
    }
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": _record_id(row["refers_to"], row["digest"]), "Refers-To-Page-ID": row["refers_to"]}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


class _Shard:
    """A file under a temporary name that gets its own name once it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.name, self.temporary = name, f"{self.root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.records += 1
        self.bytes += len(data)

    def commit(self) -> tuple:
        self.out.close()
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        return self.name, self.records, self.bytes, self.digest.hexdigest()


def _ranges(rows: DataFrame, part_bytes: int) -> tuple[int, Column]:
    """Splits ``rows`` into key ranges of about ``part_bytes`` bytes of payload: their number, and the range of a row.

    The bounds come from a sample by hash of the keys, so they depend on the
    rows alone and not on how these are partitioned.
    """
    size = rows.agg(F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("bytes")).first()
    parts = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size.bytes or 0) // part_bytes + 1)
    if parts == 1:
        return 1, F.lit(0)
    chance = F.pmod(F.xxhash64(*_KEYS), F.lit(2**31)) / 2**31
    sample = rows.select(*_KEYS).where(chance < 100 * parts / size.n).collect()
    sample.sort(key=lambda r: [(v is not None, v) for v in r])  # as Spark sorts: nulls first
    kinds = dict(rows.dtypes)
    bounds = [F.struct(*(F.lit(sample[len(sample) * i // parts][k]).cast(kinds[k]).alias(k) for k in _KEYS))
              for i in range(1, parts) if sample]
    return parts, count_at_most(F.struct(*_KEYS), F.array(*bounds)) if bounds else F.lit(0)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 2**28, least_bytes: int = 100,
                   date: str = "2024-07-01T00:00:00Z", part_bytes: int = 2**24) -> DataFrame:
    """Writes a record for each page and returns the manifest (also saved in ``folder``/manifest).

    The records are range-sorted by url, page_id and digest.  A task writes a
    range of about ``part_bytes`` bytes of payload, or more if that takes more
    ranges than shuffle partitions.  With the same settings, the same pages give
    the same files, however they are partitioned.  A file is closed once it has
    ``file_bytes`` compressed bytes.  It is written under a temporary name, and a task that runs again
    replaces it with equal content; readers follow the manifest alone.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is stored and the others refer to it.  Null html is an
    empty payload.  Pages without a page_id are stored whole.  ``folder`` must
    be new and reachable from every machine.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    groups = checkpointed(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                          .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages")).where("pages > 1"))
    refers = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))
    ready = (join_groups(rows, groups, ["digest"]).withColumn("refers_to", refers)
             .select("page_id", "url", "payload", "digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, shard = [], None
        for batch in text_batches(batches):
            for row in batch.to_pylist():
                shard = shard or _Shard(folder, f"part-{TaskContext.get().partitionId():06d}-{len(done):04d}.warc.gz")
                shard.add(_record(row, date))
                if shard.bytes >= file_bytes:
                    done.append(shard.commit())
                    shard = None
        if shard:
            done.append(shard.commit())
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = list(zip(*done)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["file", "records", "bytes", "sha256"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    parts, part = _ranges(rows, part_bytes)
    ready.repartitionById(parts, part).sortWithinPartitions(*_KEYS).mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _members(source, chunk: int = 2**20) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], source.read(chunk)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or source.read(chunk)
    if parts:
        raise ValueError("the archive ends within a record")


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}" or not revisit and digest != hashlib.sha256(payload).hexdigest():
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    length = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda key: int(fields[key]) if fields.get(key) else None
    return (number("Page-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("Refers-To-Page-ID"), length, digest,
            None if revisit else payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` lists, checked against their digests.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and payload (null for a revisit, whose payload is that of ``refers_to``).
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                for record in _members(source):
                    rows.append(_parsed(record))
                    size += len(record)
                    if size > 2**23:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    manifest = spark.read.parquet(f"{folder}/manifest")
    files = max(1, manifest.count())
    return manifest.select("file").repartitionByRange(files, "file").mapInArrow(read, _RECORDS)
