"""Write pages as WARC archives, in shards that a rerun makes again byte by byte.

Keys are cut into shards of about equal size where a sample of them, picked by hash,
says, so gaps between keys do not matter.  A task
sorts and writes its shards, starts a new file when the compressed size is reached,
and works out every header and digest anew.  Files get temporary names until all tasks
are done; the manifest, a Parquet table, then says which ones hold, so what a lost or
repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.sources.tables import read
from rostra.storage import new_run_dir

#: About how many different keys the cut points are taken from; a shard has 16 or more.
SAMPLE_KEYS = 200_000
MANIFEST = "temporary string, file string, records long, bytes long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else path.removeprefix("file:"))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None, number: int, date: str) -> bytes:
    """One WARC record, compressed on its own; ``first`` is the key of the record with
    the same payload that this one revisits, in a tuple, or None."""
    name = lambda k, n=0: f"<urn:page:{'' if k is None else k}:{digest}:{n}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first else http + payload
    headers = {
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": name(key, number), "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or f"urn:page:{key}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    if first:
        headers |= {"WARC-Refers-To": name(first[0]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _cut_points(pages: DataFrame, shard_bytes: int) -> list[float]:
    """Keys at which shards of about ``shard_bytes`` begin, the same on every run."""
    sizes = pages.where("key is not null").groupBy("key").agg(F.sum(F.length("payload") + 500).alias("n"))
    keys, total = sizes.agg(F.count("*"), F.sum("n")).first()
    sample = sizes.where(F.pmod(F.xxhash64("key"), F.lit(keys // SAMPLE_KEYS + 1)) == 0).orderBy("key").collect()
    size = max(shard_bytes * sum(r.n for r in sample) / (total or 1), sum(r.n for r in sample) * 16 / SAMPLE_KEYS)
    cuts, filled = [], 0
    for r in sample:
        if filled >= size and (not cuts or float(r.key) > cuts[-1]):
            cuts.append(float(r.key))
            filled = 0
        filled += r.n
    return cuts


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", text: str = "html", shard_bytes: int = 32 << 20,
                   file_bytes: int = 256 << 20, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record a row of ``pages`` to ``folder``, which must be new and shared, and
    return the manifest: ``file``, ``records`` and ``bytes``.

    The payload is the text in UTF-8; a null one is empty.  Of records with equal
    payloads, that with the largest whole-number ``key`` is a response and the others
    revisit it.  Null keys come last in that order, and of rows that tie the first by
    url is the response.  Extra columns are left out.
    """
    pages = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(text, F.lit("")).cast("binary").alias("payload"))
    cuts = _cut_points(pages, shard_bytes)
    place = F.coalesce(F.col("key").cast("double"), F.lit(float("inf")))

    def with_shard(rows: DataFrame) -> DataFrame:
        if not cuts:
            return rows.withColumn("shard", F.lit(0))
        bounds = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="in_shard")
        return bounds.transform(rows.withColumn("place", place)).withColumn("shard", F.col("in_shard").cast("int")).drop("place", "in_shard")

    digests = pages.select("key", F.sha1("payload").alias("sha1"))
    largest = digests.groupBy("sha1").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A small row that tells what a page revisits is sorted just before the page.
    notes = (digests.join(largest, "sha1").distinct()
             .select("key", "sha1", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "first"))
    rows = pages.select("key", F.sha1("payload").alias("sha1"), F.lit(1).alias("kind"), "url", "payload", F.lit(None).cast("long").alias("first"))
    sorted_rows = with_shard(notes.union(rows)).repartitionByRange(len(cuts) + 1, "shard").sortWithinPartitions("shard", "key", "sha1", "kind", "url")
    attempt = uuid.uuid4().hex[:8]

    def write(batches):
        where, root = _open(folder)
        where.create_dir(root, recursive=True)
        out, now, entry = None, None, {}

        def close() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                yield pa.RecordBatch.from_pylist([entry])

        note, same, nth = None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                this = row["key"], row["sha1"]
                if row["kind"] == 0:
                    note = (*this, row["first"])
                    continue
                nth = nth + 1 if this == same else 0
                same = this
                revisits = note is not None and note[:2] == this and (nth or row["key"] != note[2])
                if not out or row["shard"] != now or entry["bytes"] >= file_bytes:
                    yield from close()
                    number = entry["number"] + 1 if out and row["shard"] == now else 0
                    now = row["shard"]
                    file = f"pages-{now:06d}-{number:04d}.warc.gz"
                    entry = {"temporary": f".{file}.{attempt}-{uuid.uuid4().hex[:8]}", "file": file, "records": 0, "bytes": 0, "number": number}
                    out = where.open_output_stream(f"{root}/{entry['temporary']}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                data = record(row["key"], row["url"], row["payload"], digest, (note[2],) if revisits else None, nth, date)
                out.write(data)
                entry |= {"records": entry["records"] + 1, "bytes": entry["bytes"] + len(data)}
        yield from close()

    def commit(batches):
        where, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                old, new = f"{root}/{row['temporary']}", f"{root}/{row['file']}"
                if where.get_file_info(old).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    where.move(old, new)
            yield batch.select(["file", "records", "bytes"])

    kept = lambda batches: (b.select(["temporary", "file", "records", "bytes"]) for b in write(batches))
    spark = pages.sparkSession
    sorted_rows.mapInArrow(kept, MANIFEST).write.parquet(f"{folder}/_written")
    spark.read.parquet(f"{folder}/_written").mapInArrow(commit, "file string, records long, bytes long").write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an open WARC file."""
    while line := stream.readline():
        if line.strip():
            headers = {}
            while line := stream.readline().strip():
                k, _, v = line.decode().partition(": ")
                headers[k] = v
            block = stream.read(int(headers["Content-Length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            headers["payload-length"] = http.rpartition(b"Content-Length: ")[2].decode()
            yield headers, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record that the manifest in ``folder`` counts: ``key``, ``url``,
    ``record_type``, ``payload`` (null for revisits), its full length and digest, and
    ``refers_to``, the key of the revisited record.  A payload that does not match its
    digest is an error."""

    def run(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                where, root = _open(folder)
                with where.open_input_stream(f"{root}/{file}", compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for headers, payload in records_of(stream):
                        digest, response = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
                        if response and _digest(payload) != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {file}")
                        of = lambda name: int(k) if name in headers and (k := headers[name].split(":")[2]) else None
                        rows.append((of("WARC-Record-ID"), headers["WARC-Target-URI"], headers["WARC-Type"], payload if response else None, int(headers["payload-length"]), digest, of("WARC-Refers-To")))
                        size += len(payload) + 500
                        if size > 8 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                    yield batch_of(rows)

    fields = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(fields), fields)], schema=fields)
    files = spark.read.parquet(f"{folder}/_manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        run, "key long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages in a new folder, read them back, and list the records."""
    archives = new_run_dir(spark, "archives")
    write_archives(read(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
