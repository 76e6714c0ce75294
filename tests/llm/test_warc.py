"""Tests for WARC I/O and WAT/WET derivatives. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from adtally.llm.warc import header_field, read_archives, write_archives
from adtally.llm.warc_derivatives import derive_records, run_warc_derivatives
from adtally.llm.web_pages import Header, Page, Response
from adtally.session import settings
from tests.llm.support import table_of
from tests.support import bag

RECORDS_SCHEMA = "header STRING, block BINARY"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SAMPLE_HTML = (
    b"<title>Caf&eacute;</title><p>One <a href='/x?a=1&amp;b=2'>link</a><p>Two"
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *header_fields):
    return "\r\n".join(["HTTP/1.1 200 OK", *header_fields, "", ""]).encode() + body


def record(record_id, block, *header_fields, warc_type="response"):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2026-01-02T03:04:05Z",
        f"WARC-Target-URI: http://site.test/{record_id}",
        *header_fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines), block


def serialize_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


EDGE_CASE_RECORDS = [
    record(1, http(SAMPLE_HTML)),
    record(2, b""),
    record(3, bytes(range(256)) * 10_000 + b"\r\n\r"),
    record(
        4,
        b"\r\n\r\n"
        + serialize_record(*record(5, b"an archive inside a block"))
        + b"\r\n",
    ),
]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_preserves_records(spark, tmp_path, compression):
    write_archives(
        table_of(spark, [*EDGE_CASE_RECORDS, (None, b"x")], RECORDS_SCHEMA),
        f"{tmp_path}/a",
        compression,
    )
    records_df = read_archives(spark, f"{tmp_path}/a").select(
        "header", "block", "error"
    )
    assert bag(records_df) == bag((*row, None) for row in EDGE_CASE_RECORDS)


def test_reads_multi_member_gzip_and_corrupt_files(spark, tmp_path):
    gzip_members = [gzip.compress(serialize_record(*row)) for row in EDGE_CASE_RECORDS]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(gzip_members))
    valid_record = serialize_record(*EDGE_CASE_RECORDS[0])
    (tmp_path / "damaged.warc").write_bytes(
        b"junk\nWARC/1.0\r\n\r\nlost\n" + valid_record + valid_record[:-9]
    )
    records_df = read_archives(spark, str(tmp_path))
    assert bag(
        records_df.filter("archive LIKE '%.gz'").select("header", "block")
    ) == bag(EDGE_CASE_RECORDS)
    corrupt_file_df = records_df.filter("archive LIKE '%.warc'").select(
        "offset", "error"
    )
    assert bag(corrupt_file_df) == bag(
        [(5, "no_length"), (22, None), (22 + len(valid_record), "truncated")]
    )


def write_uncompressed_warc(path, records):
    """Write the records to a single WARC file and return the rows expected when reading it back."""
    serialized = [serialize_record(*row) for row in records]
    path.write_bytes(b"".join(serialized))
    offsets = accumulate(map(len, serialized[:-1]), initial=0)
    return [
        (f"file:{path}", offset, *row, None)
        for offset, row in zip(offsets, records, strict=True)
    ]


def test_splits_uncompressed_file_across_partitions(spark, tmp_path):
    records = [record(i, http(SAMPLE_HTML * (i % 7) + b"\xff")) for i in range(2000)]
    expected = write_uncompressed_warc(tmp_path / "a b+c%20.warc", records)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "64k"}):
        records_df = read_archives(spark, str(tmp_path))
        rows_per_partition = bag(records_df.select(F.spark_partition_id()))
        assert bag(records_df) == bag(expected)
    assert max(rows_per_partition.values()) < len(records) / 10
    assert records_df.sparkSession is spark


@pytest.mark.parametrize("split_bytes", ["331", "2000", "1m"])
def test_nested_archive_can_span_input_splits(spark, tmp_path, split_bytes):
    pages = [record(i, http(SAMPLE_HTML)) for i in range(12)]
    nested_archive = record(
        12, b"\n" + b"".join(serialize_record(*row) for row in pages)
    )
    expected = write_uncompressed_warc(
        tmp_path / "nested.warc", [*pages, nested_archive, *pages]
    )
    expected += write_uncompressed_warc(tmp_path / "pages.warc", pages)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        assert bag(read_archives(spark, str(tmp_path))) == bag(expected)


def test_preserves_partial_block_of_truncated_uncompressed_file(spark, tmp_path):
    header, block = record(1, b"a\r\n\r\nWARC/1.0\r\nb")
    for size in range(len(block)):
        (tmp_path / f"{size}.warc").write_bytes(
            serialize_record(header, block[:size])[:-4]
        )
    records_df = read_archives(spark, str(tmp_path)).select("block", "error")
    assert bag(records_df) == bag(
        (block[:size], "truncated") for size in range(len(block))
    )


def test_uncompressed_file_splits_are_stable_after_config_change(spark, tmp_path):
    write_uncompressed_warc(
        tmp_path / "a.warc", [record(i, http(SAMPLE_HTML)) for i in range(12)]
    )
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "200"}):
        records_df = read_archives(spark, str(tmp_path))
    assert len(bag(records_df.select(F.spark_partition_id()))) == 12


def test_derivatives_preserve_ids_headers_and_digests(spark):
    block = http(SAMPLE_HTML, "Content-Type: text/html", "Vary: a", "Vary: b,\r\n c")
    digest_fields = [
        f"WARC-Block-Digest: {sha1(block)}",
        f"WARC-Payload-Digest: {sha1(SAMPLE_HTML)}",
    ]
    source_record = record(1, block, "WARC-IP-Address: 192.0.2.1", *digest_fields)
    derived_rows = derive_records(
        table_of(spark, [source_record] * 2, RECORDS_SCHEMA)
    ).collect()
    conversion, metadata = sorted(set(derived_rows), key=lambda row: row.warc_type)
    for row in derived_rows:
        fields = Header.parse(row.header).by_name
        assert fields["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert fields["warc-target-uri"] == "http://site.test/1"
        assert fields["warc-date"] == "2026-01-02T03:04:05Z"
        assert fields["warc-source-payload-digest"] == sha1(SAMPLE_HTML)
        assert fields["warc-block-digest"] == sha1(row.block)
        assert fields["content-length"] == str(len(row.block))
    assert conversion.block == b"One link\nTwo"
    assert f"WARC-Concurrent-To: {conversion.record_id}" in metadata.header
    assert json.loads(metadata.block) == {
        "warc_headers": [
            line.split(": ") for line in source_record[0].split("\r\n")[1:]
        ],
        "block_digest": sha1(block),
        "payload_digest": sha1(SAMPLE_HTML),
        "digests_match": True,
        "http_status": 200,
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Vary", "a"],
            ["Vary", "b, c"],
        ],
        "title": "Café",
        "links": ["/x?a=1&b=2"],
    }


def test_flags_malformed_and_non_text_responses(spark):
    records = [
        record(1, http(SAMPLE_HTML), f"WARC-Payload-Digest: {sha1(b'something else')}"),
        record(2, http(b"\x89PNG", "Content-Type: image/png")),
        record(3, http(b"not gzip", "Content-Encoding: gzip")),
        (record(4, b"")[0], None),
        record(5, b"GET / HTTP/1.1", warc_type="request"),
        ("WARC/1.1\r\nwarc-type: Response", http(b"")),
        (None, None),
    ]
    derived_df = derive_records(table_of(spark, records, RECORDS_SCHEMA))
    assert bag(
        derived_df.selectExpr("right(target_uri, 1)", "warc_type", "problem")
    ) == bag(
        [
            ("1", "conversion", "digest_mismatch"),
            ("1", "metadata", "digest_mismatch"),
            ("2", "metadata", "not_text"),
            ("3", "metadata", "undecodable"),
            ("4", "metadata", "not_http"),
            (None, "conversion", None),
            (None, "metadata", None),
        ]
    )


def test_job_writes_wat_and_wet_files(spark, tmp_path, store):
    (tmp_path / "crawl.warc").write_bytes(
        serialize_record(*record(1, http(SAMPLE_HTML)))
    )
    run_warc_derivatives(spark, str(tmp_path / "crawl.warc"), store.location)
    (output_dir,) = store.table("warc_derivatives").current_folders()
    for subdir, warc_type in [("_wat", "metadata"), ("_wet", "conversion")]:
        records_df = read_archives(spark, f"{output_dir}/{subdir}")
        assert bag(records_df.select(header_field("WARC-Type"))) == {(warc_type,): 1}


def test_decodes_transfer_content_and_character_encodings():
    compressed = gzip.compress("<meta charset=latin-1>é".encode("latin-1"))
    chunked_body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    response = Response.parse(
        http(chunked_body, "Transfer-Encoding: chunked", "Content-Encoding: gzip")
    )
    assert response.payload() == compressed and response.text().endswith(">é")
    unknown_charset = http(b"\xc3\xa9\xff", "Content-Type: text/html; charset=none")
    assert Response.parse(unknown_charset).text() == "é\ufffd"


@pytest.mark.parametrize(
    "markup, text",
    [
        ('a<script>x="</p><p>y"</script>b<STYLE>p{}</STYLE >c<!-- <p>d -->e', "abce"),
        ('<a title="1 > 0">x\n y</a><br/>2 < 3 &amp;lt; &#233;', "x y\n2 < 3 &lt; é"),
        ("<ul><li>a<li><b>b</ul>c<script>never closed", "a\nb\nc"),
        pytest.param("text" + "<a <!--" * 100_000, "text", id="unclosed tags"),
        pytest.param("&#" + "1" * 5000, "&#" + "1" * 5000, id="huge reference"),
    ],
)
def test_extracts_text_from_malformed_html(markup, text):
    assert Page.parse(markup).text == text
