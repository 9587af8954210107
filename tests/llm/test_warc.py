import gzip
from hashlib import sha1

from chordstats.llm import warc
from chordstats.session import work_dir

PAGES = "page_id long, url string, html string, digest string"


def archive(spark, rows):
    pages = spark.createDataFrame([(*row, "x") for row in rows], PAGES)
    return warc.write_archives(pages, work_dir(spark, "warc"))


def test_round_trip(spark):
    large, same = "é<p>" * 900_000, "<html>" + "same " * 300
    rows = [(1, "http://a.example/ü b\r\nX: y", same), (7, None, same), (3, "http://c.example", same), (4, "u", None),
            (5, "u", ""), (6, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (8, "u", large), (9, "u", "small"), (10, "u", "small"),
            (11, "u", "x" * 999), (12, "u", "x" * 999), (None, "u", "no id")]
    chunks = warc.read_archives(archive(spark, rows)).collect()
    html = {i: (text or "").encode() for i, _, text in rows}
    for page, payload in html.items():
        own = sorted((c for c in chunks if c.record_id == f"urn:x-page:{'' if page is None else page}"), key=lambda c: c.chunk)
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert own[-1].bytes_so_far == len(payload)
        assert own[-1].digest_so_far == sha1(payload).hexdigest()
        if page in (1, 3):
            assert (own[0].record_type, own[0].refers_to, own[0].content) == ("revisit", "urn:x-page:7", None)
        else:
            assert own[0].record_type == "response" and own[0].refers_to is None
            assert b"".join(c.content for c in own) == payload
    assert max(len(c.content or b"") for c in chunks) <= warc.CHUNK_BYTES
    assert len([c for c in chunks if c.record_id == "urn:x-page:8"]) == 5


def test_archives_are_compressed_record_by_record(spark):
    (path,) = [r.archive for r in archive(spark, [(1, "http://a.example", "text")]).collect()]
    storage, name = warc._storage(path)
    with storage.open_input_stream(name, compression=None) as stream:
        data = gzip.decompress(stream.read())
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert data.endswith(b"\r\n\r\ntext\r\n\r\n")


def test_empty_table(spark):
    assert warc.read_archives(archive(spark, [])).collect() == []


def record(kind, number, content, **fields):
    """A record as another program might write it; all of it is made up for the test."""
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:00000000-0000-4000-8000-{number:012d}>"),
            ("WARC-Date", "2024-05-01T00:00:00Z"), *((name.replace("_", "-"), value) for name, value in fields.items()),
            ("Content-Length", str(len(content)))]
    return "".join(["WARC/1.0\r\n", *(f"{name}: {value}\r\n" for name, value in head), "\r\n"]).encode() + content + b"\r\n\r\n"


def test_archives_of_other_programs(spark, tmp_path):
    first = "urn:uuid:00000000-0000-4000-8000-000000000003"
    request, response = (f"application/http; msgtype={kind}" for kind in ("request", "response"))
    records = [
        record("warcinfo", 1, b"software: none\r\n\r\nformat: x\r\n", Content_Type="application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", Content_Type=request),
        record("response", 3, b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n<p>\r\n\r\ntext", Content_Type=response, WARC_Target_URI="http://a.example"),
        record("revisit", 4, b"HTTP/1.1 200 OK\r\n\r\n", Content_Type=response, WARC_Refers_To=f"<{first}>", WARC_Payload_Digest="sha1:ABC"),
        record("resource", 5, b"", Content_Type="text/plain\r\n and more")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    for name in ("plain.warc", "packed.warc.gz"):
        rows = warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/{name}",)], "archive string")).collect()
        assert [(r.record_id[-1], r.record_type, r.content, r.refers_to) for r in rows] == [
            ("1", "warcinfo", b"software: none\r\n\r\nformat: x\r\n", None), ("2", "request", b"", None),
            ("3", "response", b"<p>\r\n\r\ntext", None), ("4", "revisit", None, first), ("5", "resource", b"", None)]
        assert rows[2].digest_so_far == sha1(b"<p>\r\n\r\ntext").hexdigest() and rows[3].digest_so_far == "ABC"
