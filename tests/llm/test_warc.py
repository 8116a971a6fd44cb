import gzip
import json

from meterbook.llm.warc import derivatives, digest, field, split_headers


def response(body, http="Content-Type: text/html; charset=latin-1", kind="response", name="<urn:uuid:1>"):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    return f"{head}WARC-Payload-Digest: {digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_both_derivatives_refer_to_their_source(spark):
    body = "<title>A  b</title><body><p>Café<p>two</body>".encode("latin-1")
    zipped = gzip.compress("<p>zipped é".encode())
    rows = [(1, response(body)), (2, response(zipped, "Content-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip", name="<urn:uuid:2>")),
            (3, response(b"5\r\nplain\r\n0\r\n\r\n", "Content-Type: text/plain\r\nTransfer-Encoding: chunked", name="<urn:uuid:3>")),
            (4, response(body, kind="request")), (5, None), (6, b""), (7, b"WARC/1.0\r\n"), (1, response(body))]
    found = derivatives(spark.createDataFrame(rows, "type int, record binary"), "type")
    assert found.count() == 8
    rows = found.toPandas()
    rows.columns = ["source", *rows.columns[1:]]
    made = {(r.source, r.type): r for r in rows.itertuples()}
    text = {k: split_headers(bytes(made[k, "conversion"].record))[2].removesuffix(b"\r\n\r\n").decode() for k in (1, 2, 3)}
    assert text == {1: "Café\ntwo", 2: "zipped é", 3: "plain"}
    for (source, kind), row in made.items():
        version, headers, rest = split_headers(bytes(row.record))
        assert version == "WARC/1.0" and field(headers, "WARC-Refers-To") == row.refers_to == f"<urn:uuid:{source}>"
        assert field(headers, "WARC-Type") == kind and field(headers, "WARC-Record-ID") == row.record_id
        assert len(rest) == int(field(headers, "Content-Length")) + 4 and digest(rest[:-4]) == field(headers, "WARC-Block-Digest")
    about = json.loads(split_headers(bytes(made[1, "metadata"].record))[2])
    assert about["title"] == "A b" and about["payload_intact"] and about["payload_digest"] == made[1, "metadata"].payload_digest == digest(body)


def test_no_rows(spark):
    assert derivatives(spark.createDataFrame([], "id long, record binary"), "id").collect() == []
