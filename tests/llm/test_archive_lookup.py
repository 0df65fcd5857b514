"""Records of a web archive found by page id, without unpacking the rest."""

from __future__ import annotations

from riverbank.llm import warc


def test_only_frames_of_wanted_records_are_unpacked(monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 100)
    records = [(n, bytes([n]) * 60) for n in range(20)]
    data = warc.bundle(records)
    first = min(frame for _, frame, _, _ in warc.read_bundle(data))
    size = int.from_bytes(data[-9 - 8 * 11 : -5 - 8 * 11], "little")  # ten frames and the index
    damaged = b"\0" * size + data[size:]  # the first frame can't be unpacked any more
    assert first == 0 and [(n, raw) for n, _, _, raw in warc.read_bundle(damaged, {19, 7, 99})] == [records[7], records[19]]


def test_pages_are_found_by_id(spark, scratch):
    # made-up pages: a repeated id, a missing one, and a copy
    rows = [(n, f"http://a/{n}", f"<p>{n}</p>") for n in range(50)] + [(7, "http://b/7", None), (None, "http://c/", "x"), (60, "http://a/60", "z" * 2000), (61, "http://a/61", "z" * 2000)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive", "2024-05-01T00:00:00Z")
    found = warc.read_archive(spark, f"{scratch}/archive", [7, 60, 1000, 0]).collect()
    assert sorted((r.page_id, r.url, r.record_type, r.refers_to) for r in found) == [
        (0, "http://a/0", "response", None), (7, "http://a/7", "response", None), (7, "http://b/7", "response", None), (60, "http://a/60", "revisit", 61)]
    assert warc.read_archive(spark, f"{scratch}/archive", []).count() == 0
