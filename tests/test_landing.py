"""Copies of remote files into the landing folder."""

from __future__ import annotations

from pathlib import Path

from roadflow.sources.landing import fetch_to_landing


def test_copies_come_whole_or_not_at_all(spark, scratch):
    def fetch(uri):
        if uri == "gone":
            raise FileNotFoundError(uri)
        yield b"first,"
        if uri == "cut":
            raise ConnectionError("the line went dead")
        yield b"last"

    manifest = spark.createDataFrame([("a.csv", "good"), ("b.csv", "gone"), ("c.csv", "cut"), ("a.csv", "good")],
                                     "file_name string, uri string")
    for folder in (f"{scratch}/plain", f"file://{scratch}/uri"):
        rows = fetch_to_landing(manifest, folder, fetch).collect()
        assert sorted((r.file_name, r.status, r.bytes) for r in rows) == [
            ("a.csv", "ok", 10), ("a.csv", "ok", 10), ("b.csv", "missing", 0), ("c.csv", "error", 0)]
        local = Path(folder.removeprefix("file://"))
        assert [p.name for p in local.iterdir()] == ["a.csv"]
        assert (local / "a.csv").read_bytes() == b"first,last"


def test_small_files_may_come_as_bytes(spark, scratch):
    manifest = spark.createDataFrame([("a.csv", "x")], "file_name string, uri string")
    row = fetch_to_landing(manifest, scratch, lambda uri: b"").first()
    assert (row.status, row.bytes, Path(row.target).read_bytes()) == ("ok", 0, b"")
