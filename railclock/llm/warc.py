"""Derive metadata and plain-text records from the responses in web archives (WARC, ISO 28500).

Each record is one row, so no shuffle is needed. New record ids are derived from the response id and dates are copied
from the response, so task retries produce identical bytes.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from railclock.llm.arrays import slice_texts_by_bytes
from railclock.llm.corpus import configure_for_text
from railclock.llm.web_pages import (
    Fields,
    Page,
    decode_body,
    headers_to_dict,
    parse_html,
    split_message,
)

_RECORD_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20
_FIELDS = "warc_type record_id refers_to target_uri block_digest source_block_digest source_payload_digest problem"
_DERIVED_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _FIELDS.split()), ("record", pa.binary())]
)


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with an algorithm prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _is_digest_mismatch(stated: str | None, content: bytes) -> bool:
    """Return whether a hex or base32 digest fails to match the content. Unknown algorithms are not checked."""
    algorithm, _, expected = (stated or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def format_record(fields: Fields, block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding ``Content-Length``."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
        if value
    ]
    return _RECORD_TERMINATOR.join(
        (
            "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode(),
            block,
            b"",
        )
    )


def _parse_content_length(headers: dict[str, str]) -> int | None:
    return (
        int(length)
        if re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", ""))
        else None
    )


def _parse_page(http_headers: dict[str, str], payload: bytes) -> Page | None:
    media_type = (
        http_headers.get("content-type", "text/html").partition(";")[0].strip().lower()
    )
    if media_type in ("text/html", "application/xhtml+xml"):
        return parse_html(decode_body(http_headers, payload))
    return (
        Page(decode_body(http_headers, payload), None, [])
        if media_type == "text/plain"
        else None
    )


def _build_derived_record(
    source_headers: dict[str, str], warc_type: str, content_type: str, text: str
) -> dict:
    block = text.encode(errors="replace")
    refers_to = source_headers["warc-record-id"]
    row = {
        "warc_type": warc_type,
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}')}>",
        "refers_to": refers_to,
        "target_uri": source_headers.get("warc-target-uri"),
        "block_digest": digest(block),
    }
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", source_headers.get("warc-date")),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Refers-To", refers_to),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Content-Type", content_type),
    ]
    return row | {"record": format_record(fields, block)}


def _derive_from_record(record: bytes | None) -> list[dict]:
    version, warc_fields, body = split_message(record or b"")
    headers = headers_to_dict(warc_fields)
    if (
        not version.startswith("WARC/")
        or not headers.get("warc-record-id")
        or _parse_content_length(headers) is None
    ):
        return [{"problem": "malformed"}]
    if headers.get("warc-type", "").lower() != "response":
        return []
    block = body[: _parse_content_length(headers)]
    status, http_fields, payload = (
        split_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    declared_digests = headers.get("warc-block-digest"), headers.get(
        "warc-payload-digest"
    )
    problem = (
        "digest_mismatch"
        if any(map(_is_digest_mismatch, declared_digests, (block, payload)))
        else None
    )
    problem = "truncated" if len(block) < _parse_content_length(headers) else problem
    try:
        page = _parse_page(headers_to_dict(http_fields), payload) if status else None
    except ValueError:
        page, problem = None, problem or "undecodable"

    provenance = {
        "source_block_digest": declared_digests[0] or digest(block),
        "source_payload_digest": declared_digests[1] or digest(payload),
        "problem": problem,
    }
    metadata = provenance | {
        "warc_headers": warc_fields,
        "http_status": status,
        "http_headers": http_fields,
    }
    derived_rows = []
    if page:
        derived_rows.append(
            conversion := _build_derived_record(
                headers, "conversion", "text/plain; charset=utf-8", page.text
            )
        )
        conversion_ref = {
            name: conversion[name] for name in ("record_id", "block_digest")
        }
        metadata |= {
            "conversion": conversion_ref,
            "title": page.title,
            "links": page.links,
        }
    metadata_row = _build_derived_record(
        headers, "metadata", "application/json", json.dumps(metadata)
    )
    return [row | provenance for row in (metadata_row, *derived_rows)]


def _derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_texts_by_bytes(batch["record"], _BATCH_BYTES):
            rows_by_record = [
                _derive_from_record(record)
                for record in batch["record"][batch_slice].to_pylist()
            ]
            source_idx = pa.array(
                [i for i, rows in enumerate(rows_by_record) for _ in rows], pa.int32()
            )
            passthrough = batch[batch_slice].drop_columns("record").take(source_idx)
            derived = pa.RecordBatch.from_pylist(
                [row for rows in rows_by_record for row in rows], _DERIVED_SCHEMA
            )
            yield pa.record_batch(
                passthrough.columns + derived.columns,
                names=passthrough.schema.names + derived.schema.names,
            )


def derive_records(records: DataFrame) -> DataFrame:
    """Turn each response ``record`` into a ``metadata`` record and, for HTML and plain text, a ``conversion`` record.

    Both reference the response by id. The conversion holds the full text. The metadata is JSON with all WARC and HTTP
    headers in order, the response's block and payload digests, the title, the links, and the conversion's id and
    digest. Each output row has the new ``record`` and its main fields as columns. Input columns with the same names
    are replaced; all others pass through.

    ``problem`` flags a response as ``truncated``, ``digest_mismatch`` or ``undecodable`` (which gets no conversion).
    A null, empty or unparseable record produces one ``malformed`` row with a null record.
    Other record types are dropped. Duplicate responses produce duplicate output rows.
    """
    configure_for_text(records.sparkSession)
    records = records.drop(*_FIELDS.split()).withColumn(
        "record", col("record").cast("binary")
    )
    # Temporarily rename passthrough columns, because mapInArrow treats a dot in a name as nested field access.
    renamed_df = records.toDF(
        *(
            name if name == "record" else f"column_{i}"
            for i, name in enumerate(records.columns)
        )
    )
    schema = StructType(
        [
            *renamed_df.drop("record").schema.toNullable(),
            *from_arrow_schema(_DERIVED_SCHEMA),
        ]
    )
    return renamed_df.mapInArrow(_derive_batches, schema).toDF(
        *records.drop("record").columns, *_DERIVED_SCHEMA.names
    )


def _read_record(stream: io.BufferedIOBase, first_line: bytes) -> bytes:
    """Read the record starting with the already consumed ``first_line``, up to its declared length or EOF."""
    parts = [first_line]
    while parts[-1].strip(b"\r\n"):
        parts.append(stream.readline())
    remaining = (
        _parse_content_length(headers_to_dict(split_message(b"".join(parts))[1])) or 0
    )
    while remaining and (part := stream.read(min(remaining, _BATCH_BYTES))):
        parts.append(part)
        remaining -= len(part)
    return b"".join(parts) + (b"" if remaining else _RECORD_TERMINATOR)


def _split_file(content: bytes) -> Iterator[tuple[int, bytes | None]]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    offset, in_malformed_region = 0, False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield offset, _read_record(stream, line)
                in_malformed_region = False
            elif line.strip() and not in_malformed_region:
                yield offset, line
                in_malformed_region = True
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("path", pa.string()), ("offset", pa.int64()), ("record", pa.binary())]
    )
    rows, buffered_bytes = [], 0
    for path, content in (
        file for batch in batches for file in zip(batch["path"], batch["content"])
    ):
        for offset, record in _split_file(content.as_py()):
            rows.append({"path": path.as_py(), "offset": offset, "record": record})
            if (buffered_bytes := buffered_bytes + len(record or b"")) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, uncompressed ``offset`` and ``record`` bytes.

    Each file is read by a single task. Every region of non-record data, and the point where a gzip stream is
    truncated or corrupt, produces a row that ``derive_records`` reports as malformed.
    """
    files = (
        configure_for_text(spark)
        .read.format("binaryFile")
        .load(path)
        .select("path", "content")
    )
    return files.mapInArrow(_split_files, "path string, offset long, record binary")


def write_derived_records(derived_df: DataFrame, path: str) -> None:
    """Write gzipped archives of the metadata and of the conversions, each type in a folder of its own."""
    body_expr = (
        f"string(substring(record, 1, length(record) - {len(_RECORD_TERMINATOR)}))"
    )
    records = derived_df.where("record IS NOT NULL").selectExpr("warc_type", body_expr)
    records.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=_RECORD_TERMINATOR.decode()
    )
