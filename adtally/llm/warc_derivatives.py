"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.batches import SMALL_BATCH_CONF, map_rows
from adtally.llm.warc import header_field, read_archives, write_archives
from adtally.llm.web_pages import Header, Page, Response
from adtally.session import settings
from adtally.sources.tables import Store

METADATA, CONVERSION = "metadata", "conversion"

_DERIVATIVE_SCHEMA = (
    "record_id STRING, warc_type STRING, refers_to STRING, target_uri STRING, "
    "source_digest STRING, problem STRING, header STRING, block BINARY"
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata and a conversion record for each response in the ``header, block`` rows.

    The metadata record contains JSON with the response's WARC and HTTP headers in their original
    order, its digests, and the page title and links. The conversion record contains the page text.
    Both reference the response in ``WARC-Refers-To`` and preserve its URI, date and payload digest;
    the metadata record also references the conversion record. Output rows have ``record_id``,
    ``warc_type``, ``refers_to``, ``target_uri``, ``source_digest``, ``problem``, ``header`` and
    ``block`` columns.

    Responses flagged ``not_http``, ``not_text`` or ``undecodable`` produce only a metadata record.
    Those flagged ``digest_mismatch`` are still converted. Null blocks are treated as empty, missing
    IDs and digests are computed, and non-response rows are skipped. IDs are derived from the
    content, so duplicate rows and reruns produce identical records.
    """
    responses = records.filter(F.lower(header_field("WARC-Type")) == "response").select(
        F.make_valid_utf8("header").alias("header"),
        F.coalesce("block", F.lit(b"")).alias("block"),
    )
    return map_rows(responses, _derive_partition, _DERIVATIVE_SCHEMA)


def _derive_partition(responses: Iterable[dict]) -> Iterator[dict]:
    for response in responses:
        yield from _derive_from_response(response["header"], response["block"])


def _derive_from_response(header: str, block: bytes) -> Iterator[dict]:
    warc_header = Header.parse(header)
    response = Response.parse(block)
    source_fields = warc_header.by_name
    # Crawlers differ in whether the payload digest includes chunked transfer framing.
    payloads = [response.payload(), response.body] if response else [block]
    block_digest = source_fields.get("warc-block-digest") or _compute_digest(block)
    payload_digest = source_fields.get("warc-payload-digest") or _compute_digest(
        payloads[0]
    )
    digests_match = _digest_matches(block_digest, block) and any(
        _digest_matches(payload_digest, p) for p in payloads
    )
    page, parse_error = _parse_page(response)
    refers_to = source_fields.get("warc-record-id") or _make_record_id(
        header, block_digest
    )
    problem = parse_error or (None if digests_match else "digest_mismatch")

    def build_record(
        warc_type: str, content_type: str, content: str, extra_fields: Mapping[str, str]
    ) -> dict:
        content_bytes = content.encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _make_record_id(refers_to, block_digest, warc_type),
            "WARC-Date": source_fields.get("warc-date"),
            "WARC-Target-URI": source_fields.get("warc-target-uri"),
            "WARC-Refers-To": refers_to,
            **extra_fields,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": _compute_digest(content_bytes),
            "Content-Type": content_type,
            "Content-Length": len(content_bytes),
        }
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return {
            "record_id": fields["WARC-Record-ID"],
            "warc_type": warc_type,
            "refers_to": refers_to,
            "target_uri": fields["WARC-Target-URI"],
            "source_digest": payload_digest,
            "problem": problem,
            "header": "\r\n".join(["WARC/1.1", *lines]),
            "block": content_bytes,
        }

    metadata = {
        "warc_headers": warc_header.fields,
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "digests_match": digests_match,
    }
    extra_fields = {}
    if response:
        metadata |= {
            "http_status": response.status,
            "http_headers": response.head.fields,
        }
    if page:
        conversion = build_record(
            CONVERSION, "text/plain; charset=utf-8", page.text, {}
        )
        metadata |= {"title": page.title, "links": page.links}
        extra_fields = {"WARC-Concurrent-To": conversion["record_id"]}
        yield conversion
    yield build_record(METADATA, "application/json", json.dumps(metadata), extra_fields)


def _parse_page(response: Response | None) -> tuple[Page | None, str | None]:
    """Return ``(page, None)``, or ``(None, reason)`` if the response has no parseable page."""
    if not response:
        return None, "not_http"
    media_type = (
        response.head.by_name.get("content-type", "").partition(";")[0].strip().lower()
    )
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, "not_text"
    if (text := response.text()) is None:
        return None, "undecodable"
    return Page.parse(text) if media_type in _HTML_TYPES else Page(None, text, []), None


def _make_record_id(*parts: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Check a hex or Base32 digest against the content. Unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().rstrip("=").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def run_warc_derivatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a directory of WARC files into a table of derived records plus WAT and WET files.

    The files are written to the ``_wat`` and ``_wet`` directories of the current table version.
    """
    table = Store(spark, output_dir).table("warc_derivatives")
    with settings(spark, SMALL_BATCH_CONF):
        derived = table.replace(derive_records(read_archives(spark, data_dir)))
    for warc_type, subdir in ((METADATA, "_wat"), (CONVERSION, "_wet")):
        archive_dir = f"{table.current_folders()[0]}/{subdir}"
        write_archives(derived.filter(F.col("warc_type") == warc_type), archive_dir)
    return derived
