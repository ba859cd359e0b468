"""Web pages as sharded WARC archives, written deterministically and read back.

Pages are sorted by id into ranges of about equal size, one shard each. A shard
rolls over to a new file when its compressed size is reached. Tasks write
under temporary names of their own, so a lost or repeated task does no harm;
files get their final names once all shards are written, and the manifest,
written last, lists what belongs to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.columns import col, saved, small

# Size of a shard's pages, and compressed size at which a file is full.
SHARD_BYTES = 32 << 20
FILE_BYTES = 64 << 20
# Ranges of ids whose sizes are summed to cut shards.
RANGES = 4096
# Ids that the ranges are cut by, at most about this many.
SAMPLE = 200_000
# Payloads shorter than this are always stored in full.
SHORTEST_REPEAT = 1000
# Repeats up to which their list is broadcast; more are joined by shuffling.
BROADCAST_ROWS = 500_000

DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
MANIFEST = "file string, part string, records long, bytes long"


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that every worker reaches."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record, its headers and digests made from the payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit"),
            f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
            "WARC-Target-URI: " + quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Date: " + DATE,
            "WARC-Payload-Digest: " + digest,
            "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", "WARC-Profile: " + PROFILE]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _compressed(data: bytes) -> bytes:
    """A gzip member without a time stamp."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _repeats(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page of a larger id also has: ``page``, ``refers_to``."""
    known = saved(pages.select("id", F.octet_length("payload").alias("n"), F.sha1("payload").alias("digest"))
                  .where((F.col("n") >= SHORTEST_REPEAT) & F.col("id").isNotNull()))
    owners = known.groupBy("digest", "n").agg(F.max("id").alias("refers_to"), F.count("*").alias("times")).where("times > 1")
    return saved(known.join(owners, ["digest", "n"]).where("id < refers_to")
                 .select(F.col("id").alias("page"), F.col("digest").alias("page_digest"), "refers_to").distinct())


def _sharded(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Pages with their shard: ranges of ids of about equal size, the same in every run."""
    known = pages.select("id").where("id is not null")
    share = min(1.0, SAMPLE / max(1, known.count()))
    # chosen by hash, so that ranges do not depend on how pages are partitioned
    sample = np.sort(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow()["id"].to_numpy())
    cuts = np.unique(sample[np.arange(1, RANGES) * len(sample) // RANGES].astype(np.float64)) if len(sample) else np.zeros(1)
    ranges = Bucketizer(splits=[-math.inf, *cuts.tolist(), math.inf], inputCol="_at", outputCol="_range")
    pages = ranges.transform(pages.withColumn("_at", F.coalesce(F.col("id").cast("double"), F.lit(0.0))))
    # pages without an id come first, dealt by what they hold
    part = (F.when(F.col("id").isNull(), -1 - F.pmod(F.xxhash64("url", "payload"), F.lit(RANGES)))
            .otherwise(F.col("_range")).cast("int"))
    pages = pages.withColumn("part", part).drop("_at", "_range")
    sizes = pages.groupBy("part").agg(F.sum(F.octet_length("payload") + 500).alias("n"))
    shards = saved(sizes.withColumn("shard", F.floor((F.sum("n").over(Window.orderBy("part")) - F.col("n")) / shard_bytes).cast("int"))
                   .select("part", "shard"))
    count = shards.agg(F.max("shard")).first()[0]
    # one row per range at most
    return pages.join(F.broadcast(shards), "part").drop("part"), (count or 0) + 1


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages to gzipped WARC files under ``folder``, a new folder that all workers reach.

    Of pages with equal payloads of at least 1000 bytes, that with the largest id
    is stored as a response and the others as revisits to it. Null html counts as
    empty; a page without an id is stored in full. Returns the manifest: ``file``,
    ``records`` and ``bytes``, also stored as ``manifest`` in the folder.
    """
    spark = pages.sparkSession
    plain = pages.select(col(id_col).cast("long").alias("id"), col(url_col).alias("url"),
                         F.encode(F.coalesce(col(html_col), F.lit("")), "UTF-8").alias("payload"))
    repeats = small(_repeats(plain), BROADCAST_ROWS)
    sharded, shards = _sharded(plain, shard_bytes)
    same = (F.col("id") == F.col("page")) & (F.sha1("payload") == F.col("page_digest"))
    records = (sharded.join(repeats, same, "left").select("shard", "id", "url", "payload", "refers_to")
               .repartitionById(shards, "shard").sortWithinPartitions("shard", "id", "url"))
    storage, root = _storage(folder)
    storage.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        attempt, out, shard, roll, done = uuid.uuid4().hex, None, None, 0, []

        def close() -> None:
            if out is not None:
                out.close()

        for batch in batches:
            for row in zip(*(batch[c] for c in ("shard", "id", "url", "payload", "refers_to"))):
                at, page_id, url, payload, refers_to = (x.as_py() for x in row)
                if at != shard or done[-1][3] >= file_bytes:
                    close()
                    roll = 0 if at != shard else roll + 1
                    shard = at
                    name = f"pages-{shard:06d}-{roll:04d}.warc.gz"
                    done.append([name, f"{name}.{attempt}.tmp", 0, 0])
                    out = storage.open_output_stream(f"{root}/{done[-1][1]}", compression=None)
                member = _compressed(record(page_id, url, payload, refers_to))
                out.write(member)
                done[-1][2] += 1
                done[-1][3] += len(member)
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "part", "records", "bytes"), d)) for d in done],
                                         pa.schema([("file", pa.string()), ("part", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        for batch in batches:
            for name, part in zip(batch["file"].to_pylist(), batch["part"].to_pylist()):
                # a repeated task finds its work done
                if storage.get_file_info(f"{root}/{part}").type != fs.FileType.NotFound:
                    storage.move(f"{root}/{part}", f"{root}/{name}")
            yield batch

    written = saved(records.mapInArrow(write, MANIFEST))
    written.mapInArrow(rename, MANIFEST).select("file", "records", "bytes").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            head[name.strip().lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def _parsed(head: dict[str, str], block: bytes) -> dict:
    """A record's fields; raises if a digest does not fit the stored payload."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
    if head["warc-type"] == "response" and (hashlib.sha1(payload).digest() != digest or len(payload) != length):
        raise ValueError(f"damaged record {head['warc-record-id']}")
    number = lambda name: int(x) if (x := head.get(name, "").strip("<>").removeprefix(RECORD_ID)) else None
    return {"page_id": number("warc-record-id"), "url": head["warc-target-uri"], "record_type": head["warc-type"],
            "payload_bytes": length, "payload_digest": digest.hex(), "refers_to": number("warc-refers-to"),
            "payload": payload if head["warc-type"] == "response" else None}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archive that the folder's manifest lists, checked against their digests.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and, if asked for, ``payload`` (null for revisits).
    """
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("refers_to", pa.int64())] + ([("payload", pa.binary())] if payloads else []))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with storage.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for head, block in _records(stream):
                        row = _parsed(head, block)
                        rows.append({k: row[k] for k in kind.names})
                        held += len(block) if payloads else 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    fields = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, fields + (", payload binary" if payloads else ""))
