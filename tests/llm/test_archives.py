"""Web archives read back as written; all pages are made up for the tests."""

import hashlib
import os

import pytest

from rillet.llm import warc

SCHEMA = "page_id long, url string, html string"


def _expected(rows):
    """Brute force: the records that the pages should read back as."""
    first = {}
    for page, _, html in rows:
        data = (html or "").encode()
        if len(data) >= 100 and page is not None:
            first[data] = min(first.get(data, page), page)
    found = []
    for page, _, html in rows:
        data = (html or "").encode()
        source = first.get(data, page) if page is not None else None
        again = source is not None and source < page
        found.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", source if again else None))
    return sorted(found, key=repr)


def _read(spark, path):
    return sorted((tuple(r) for r in warc.read_archives(spark, path).drop("url").collect()), key=repr)


@pytest.mark.parametrize("limits", [{}, {"file_bytes": 2000, "shard_bytes": 3000}])
def test_odd_pages_read_back_exactly(spark, limits):
    copies = [(i, f"http://site.example/{i}", "long text " * 20) for i in range(40, 10, -1)]
    rows = copies + [
        (None, None, "x" * 200), (3, "a b\r\nWARC-Type: none", "x" * 200), (3, None, "x" * 200), (5, "é", "x" * 200), (5, "u", None),
        (5, "u", "y" * 99), (7, "u", "y" * 99), (-2, "z", "é" * 50), (8, "z", "é" * 50), (8, "z", "é" * 50), (9, "", "a\r\n\r\nb" * 30_000),
    ]
    path = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), **limits)
    assert _read(spark, path) == _expected(rows)
    payloads = {(r["page_id"], r["payload_digest"]): r["payload"] for r in warc.read_archives(spark, path, payloads=True).collect() if r["payload"]}
    assert payloads[9, hashlib.sha256(rows[-1][2].encode()).hexdigest()] == rows[-1][2].encode()


def test_same_files_whatever_the_order(spark):
    pages = spark.range(300).selectExpr("id * id as page_id", "cast(id as string) as url", "repeat(cast(id % 50 as string), 200) as html")
    manifests = [
        sorted(spark.read.parquet(f"{warc.write_archives(p, file_bytes=500, shard_bytes=20_000)}/manifest").collect())
        for p in (pages.repartition(2), pages.repartition(7))
    ]
    assert manifests[0] == manifests[1]
    assert len({r["shard"] for r in manifests[0]}) > 3 and len(manifests[0]) > len({r["shard"] for r in manifests[0]})


def test_damage_is_noticed_and_unlisted_files_are_not_read(spark, tmp_path):
    path = warc.write_archives(spark.createDataFrame([(1, "u", "text")], SCHEMA), f"file:{tmp_path}/made")
    folder = f"{tmp_path}/made/archives"
    (name,) = os.listdir(folder)
    with open(f"{folder}/{name}", "rb") as whole, open(f"{folder}/left-over.warc.gz", "wb") as other:
        data = whole.read()
        other.write(data)
    assert len(_read(spark, path)) == 1
    with open(f"{folder}/{name}", "wb") as cut:
        cut.write(data[:-20])
    with pytest.raises(Exception, match="ends within a record"):
        _read(spark, path)


def test_no_pages(spark):
    assert _read(spark, warc.write_archives(spark.createDataFrame([], SCHEMA))) == []
