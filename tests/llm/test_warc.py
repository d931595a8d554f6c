"""Test derived WARC metadata and conversion records. All inputs are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib
import json

import pytest

from railclock.llm.warc import (
    derive_records,
    format_record,
    read_records,
    write_derived_records,
)
from railclock.llm.web_pages import headers_to_dict, parse_html, split_message
from tests.llm.corpora import documents

SAMPLE_HTML = """<!DOCTYPE html><title>Caf&eacute; </title><style>p{}</style><script>var t="</p>";</script><!-- <p>no -->
<h1 title="a>b">Über <b>uns</b></h1><p>1 < 2<br>see <A HREF='/x?a=1&amp;copy=2'>this</A><img src=i.png>""".encode()
EXPECTED_TEXT = "Café\nÜber uns\n1 < 2\nsee this".encode()


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    record_id, body=SAMPLE_HTML, http="Content-Type: text/html", kind="response"
):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    warc_headers = {
        "Type": kind,
        "Record-ID": f"<urn:test:{record_id}>",
        "Date": "2026-01-02T03:04:05Z",
    }
    warc_headers |= {"Target-URI": "http://a.test/"}
    warc_headers |= {
        "Block-Digest": sha1(block),
        "Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return format_record(
        [(f"WARC-{name}", value) for name, value in warc_headers.items()], block
    )


def derive(spark, *records):
    return derive_records(
        documents(spark, enumerate(records), "number long, record binary")
    )


def parse_warc_record(row):
    _, fields, body = split_message(bytes(row.record))
    headers = headers_to_dict(fields)
    assert body[int(headers["content-length"]) :] == b"\r\n\r\n"
    assert headers["warc-block-digest"] == row.block_digest == sha1(body[:-4])
    return headers, body[:-4]


def test_response_yields_two_linked_records_preserving_headers_and_digests(spark):
    source = response(
        1,
        http="Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n Secure",
    )
    metadata, conversion = derive(spark, source).collect()
    source_fields = split_message(source)[1]
    for row, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        headers = parse_warc_record(row)[0]
        assert headers["warc-type"] == row.warc_type == warc_type
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert (headers["warc-date"], headers["warc-target-uri"]) == (
            "2026-01-02T03:04:05Z",
            "http://a.test/",
        )
        assert (
            row.source_block_digest
            == headers_to_dict(source_fields)["warc-block-digest"]
        )
        assert (
            row.source_payload_digest
            == headers_to_dict(source_fields)["warc-payload-digest"]
        )
        assert (row.problem, row.key) == (None, "extra")
    assert parse_warc_record(conversion)[1] == EXPECTED_TEXT
    metadata_payload = json.loads(parse_warc_record(metadata)[1])
    assert metadata_payload["warc_headers"] == [list(field) for field in source_fields]
    assert metadata_payload["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Secure"],
    ]
    assert metadata_payload["conversion"] == {
        "record_id": conversion.record_id,
        "block_digest": sha1(EXPECTED_TEXT),
    }
    assert metadata_payload["title"] == "Café"
    links = [tuple(link.values()) for link in metadata_payload["links"]]
    assert links == [("a", "/x?a=1&copy=2", "this"), ("img", "i.png", "")]


def test_encoded_bodies_are_converted(spark):
    compressed = gzip.compress(SAMPLE_HTML)
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        response(1, chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
        response(
            2,
            SAMPLE_HTML.decode().encode("latin-1"),
            "content-type: TEXT/HTML; charset=ISO-8859-1",
        ),
        response(3, SAMPLE_HTML, "Content-Type: text/html; charset=nonsense"),
        response(4, EXPECTED_TEXT, "Content-Type: text/plain"),
    ]
    assert [
        parse_warc_record(row)[1]
        for row in derive(spark, *records).filter("warc_type = 'conversion'").collect()
    ] == [EXPECTED_TEXT] * 4


def test_handles_edge_case_records(spark):
    cases = [
        (None, [(None, "malformed")]),
        (b"", [(None, "malformed")]),
        (b"WARC/1.1\r\nContent-Length: x\r\n\r\n\xff", [(None, "malformed")]),
        (response(1, kind="request"), []),
        (response(2, b"\x89PNG", "Content-Type: image/png"), [("metadata", None)]),
        (
            response(3, b"not gzip", "Content-Encoding: gzip"),
            [("metadata", "undecodable")],
        ),
        (response(4)[:-30], [("metadata", "truncated"), ("conversion", "truncated")]),
        (
            response(5).replace(b"uns", b"UNS"),
            [("metadata", "digest_mismatch"), ("conversion", "digest_mismatch")],
        ),
        (response(6, b""), [("metadata", None), ("conversion", None)]),
        (
            response(7, b"<p>long</p>" * 500_000),
            [("metadata", None), ("conversion", None)],
        ),
    ]
    rows = derive(spark, *(record for record, _ in cases)).collect()
    for case_index, (_, expected) in enumerate(cases):
        assert [
            (row.warc_type, row.problem) for row in rows if row.number == case_index
        ] == expected
    assert parse_warc_record(rows[-1])[1].count(b"long") == 500_000
    assert (
        derive(spark, response(1), response(1)).drop("number").distinct().count() == 2
    )
    assert derive(spark).collect() == []


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", '<a href="', "<a ", "<", "<a b=' c=\""]
)
def test_parses_unclosed_markup_in_one_pass(opening):
    assert parse_html("start" + opening * 200_000).text.startswith("start")


def test_archive_round_trip_preserves_records(spark, tmp_path):
    records = [
        response(record_id, b"WARC/1.1\r\n\r\n" + SAMPLE_HTML) for record_id in range(4)
    ]
    truncated_gzip = gzip.compress(records[0])[:40]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(
        records[0] + b"stray\r\nlines\r\n" + records[1]
    )
    (tmp_path / "in/cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:])) + truncated_gzip
    )
    derived = derive_records(read_records(spark, str(tmp_path / "in")))
    assert dict(derived.groupBy("problem").count().collect()) == {
        None: 8,
        "malformed": 2,
    }
    write_derived_records(derived, str(tmp_path / "out"))
    written = read_records(spark, str(tmp_path / "out")).select("record")
    assert sorted(written.collect()) == sorted(
        derived.select("record").dropna().collect()
    )
