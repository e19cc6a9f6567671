import json

from lakeworks.llm import archives

PAGE = '<html><head><title>A &amp; B</title><script>x</script></head><body><p>One <b>two</b></p><p>Ünï</p><a href="/next">go</a></body></html>'


def read_back(data):
    """(headers, block) of each record in WARC bytes."""
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        assert version == "WARC/1.0"
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        yield headers, data[:size]
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]


def test_records_link_and_round_trip(spark):
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nSet-Cookie: a\r\nSet-Cookie: b"
    rows = [("<urn:uuid:1>", "http://a/", "2023-01-01T00:00:00Z", head, "sha1:OLD", PAGE), ("<urn:uuid:2>", "http://b/", None, "HTTP/1.1 200 OK\r\nContent-Type: image/png", None, "x"),
            ("<urn:uuid:3>", None, None, "HTTP/1.1 404\r\nContent-Type: text/plain", None, ""), (None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload_digest string, payload string").selectExpr("*", "1 as type")
    made = [r.asDict() for r in archives.derive_records(table).collect()]
    assert [(r["refers_to"], r["type"]) for r in made] == [("<urn:uuid:1>", "metadata"), ("<urn:uuid:1>", "conversion"), ("<urn:uuid:2>", "metadata"), ("<urn:uuid:3>", "metadata"), ("<urn:uuid:3>", "conversion"), (None, "metadata")]
    meta, text = made[:2]
    assert text["block"] == "One two\nÜnï\ngo" and text["concurrent_to"] == meta["record_id"] and meta["concurrent_to"] == text["record_id"]
    about = json.loads(meta["block"])
    assert about["title"] == "A & B" and about["links"] == ["/next"] and about["headers"]["set-cookie"] == "a, b"
    assert {meta["payload_digest"], text["payload_digest"], about["payload-digest"]} == {"sha1:OLD"}
    for r, (headers, block) in zip(made, read_back(b"".join(map(archives.warc_bytes, made))), strict=True):
        assert block.decode() == r["block"] and archives.digest(block) == headers["WARC-Block-Digest"]
        assert headers.get("WARC-Refers-To") == r["refers_to"]
    assert archives.derive_records(table.limit(0)).count() == 0
    nameless = archives.derive_records(table.selectExpr("cast(null as string) as record_id", "target_uri", "date", "http_headers", "payload_digest", "payload")).collect()
    assert len({r.record_id for r in nameless}) == len(nameless) == 6
