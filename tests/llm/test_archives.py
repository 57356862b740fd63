"""Archives: an exact round trip, one response for equal payloads, equal bytes on reruns."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from rostra.llm.archives import archive_report, read_archives, write_archives


def expected(pages):
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, h in pages.items()}
    first = {d: max(i for i in digest if digest[i] == d) for d in set(digest.values())}
    return sorted((i, len((h or "").encode()), digest[i], *(("response", -1) if first[digest[i]] == i else ("revisit", first[digest[i]]))) for i, h in pages.items())


def test_report_equals_plain_digests(spark, odd):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    rows = archive_report(spark, odd).na.fill(-1, ["refers_to"]).collect()
    assert sorted(map(tuple, rows)) == expected(pages) and any(r.record_type == "revisit" for r in rows)


def test_round_trip_and_rerun(spark, tmp_path):
    # Made up for the test: copies across shards, empty and null pages, repeated and null keys.
    rows = [(i, f"http://a.example/{i} x\r\ny", f"é page {i % 40}\r\n\r\n" * (i % 7)) for i in range(100)] + [(200, None, None), (201, None, ""), (99, None, "twice"), (99, None, "twice"), (None, "u", "no key"), (None, "u", "no key")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    for k, folder in enumerate(("a", "b")):
        manifest = write_archives(pages.repartition(k + 2), f"file://{tmp_path}/{folder}", shard_bytes=8000, file_bytes=3000).collect()
        assert len(manifest) > 5 and sum(m.records for m in manifest) == len(rows)
    files = [{p.name: p.read_bytes() for p in (tmp_path / f).glob("*.warc.gz")} for f in ("a", "b")]
    assert files[0] == files[1] and set(files[0]) == {m.file for m in manifest} and gzip.decompress(next(iter(files[0].values()))).startswith(b"WARC/1.1\r\n")
    got = read_archives(spark, f"file://{tmp_path}/a").collect()
    by_digest = {r.payload_digest: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    assert sum(r.record_type == "response" for r in got) == len({h or "" for *_, h in rows}) == len(by_digest)
    assert sorted((str(r.key), by_digest[r.payload_digest]) for r in got) == sorted((str(i), h or "") for i, _, h in rows)
    name = max(files[0], key=lambda n: len(files[0][n]))
    (tmp_path / "a" / name).write_bytes(gzip.compress(gzip.decompress(files[0][name]).replace(b"page", b"PAGE")))
    with pytest.raises(Exception, match="damaged record"):
        read_archives(spark, f"file://{tmp_path}/a").count()


def test_one_far_key_hardly_changes_the_files(spark, tmp_path):
    # Made up for the test.
    rows = [(i, "u", f"page {i} " * 20) for i in range(400)]
    files = []
    for name, more in (("near", []), ("far", [(10**15, "u", "far"), (-(10**17), "u", "far too")])):
        pages = spark.createDataFrame(rows + more, "page_id long, url string, html string")
        files.append(write_archives(pages, f"file://{tmp_path}/{name}", shard_bytes=20_000).collect())
        assert max(m.records for m in files[-1]) < 40
    assert len(files[0]) > 10 and abs(len(files[0]) - len(files[1])) <= 1


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert read_archives(spark, f"file://{tmp_path}/none").count() == 0
