"""Archives written and read back."""

import hashlib

from specflow.llm import archives


def test_round_trip(spark, make, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1200
    # made up odd rows: no html, text like a record, equal payloads short and long, bad URLs
    pages = [(1, "http://a.example/1", long, 0), (5, "http://a.example/5", long, 0), (3, None, long, 0), (2, "http://a/ \r\nX: y", "short", 0),
             (4, "", "short", 0), (6, "http://b", None, 0), (7, "http://b", "", 0), (8, "http://c", "\r\n\r\n", 0),
             (9, "u", "é" * 500, 0), (10, "u", "é" * 500, 0), (11, "u", "a" * 999, 0), (12, "u", "a" * 999, 0)]
    path = str(tmp_path / "warc")
    archives.write_archives(make(pages, "page_id long, url string, html string, digest int"), path)
    records = archives.read_records(spark, path)
    got = {r.page_id: tuple(r)[1:] for r in archives.resolve_revisits(records).collect()}
    want = {}
    for i, _, html, _ in pages:
        data = (html or "").encode()
        original = max(j for j, _, h, _ in pages if h == html) if len(data) >= 1000 else i
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if original == i else ("revisit", original)))
    assert got == want
    assert {r.page_id: r.payload for r in records.where("record_type = 'response'").collect()} == {
        i: (h or "").encode() for i, _, h, _ in pages if want[i][2] == "response"}


def test_repeated_page_ids(spark, make, tmp_path):
    a, b, c = ("<p>" + x * 1200 for x in "abc")  # made up payloads; page 1 has two, and some rows are repeated
    pages = [(1, "u", a), (1, "u", b), (2, "u", b), (3, "u", c), (3, "u", c), (3, "u", c), (3, "v", c), (4, "u", "short"), (4, "u", "short"), (None, "u", a), (None, "u", a)]
    path = str(tmp_path / "warc")
    archives.write_archives(make(pages, "page_id long, url string, html string"), path)
    records = archives.read_records(spark, path)
    assert len({r.record_id for r in records.select("record_id").collect()}) == len(pages)
    got = archives.resolve_revisits(records).collect()
    key = lambda page, html: (page or 0, len(html), hashlib.sha1(html.encode()).hexdigest())
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in got) == sorted(key(i, html) for i, _, html in pages)
    assert sorted((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == [(1, 2), (3, 3), (3, 3), (3, 3)]


def test_empty_table(spark, make, tmp_path):
    path = str(tmp_path / "none")
    archives.write_archives(make([], "page_id long, url string, html string"), path)
    assert archives.resolve_revisits(archives.read_records(spark, path)).count() == 0
