"""Write pages to WARC files and read WARC records. The `captures` module joins related records."""

import datetime
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from kitsplit.llm import warc_format
from kitsplit.llm.batches import iter_slices
from kitsplit.llm.columns import text_or_empty
from kitsplit.operators.skew import MaterializedTable

PAGE_ID_FIELD = "page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# RFC 3986 reserved characters and the percent sign are not percent-encoded in URLs.
_URL_SAFE = ":/?#[]@!$&'()*+,;=%"
_BATCH_BYTES = 4 << 20

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "first_line": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 5000,
) -> None:
    """Write each page as a request, a response and a metadata record to a new directory.

    The payload is `html` in UTF-8, empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the minimum `page_id` gets the response record and the others get
    revisit records. The metadata stores the `page_id`; a page without one always gets a response.
    A null or empty `url` is written as about:blank. Duplicate rows produce records with the same
    ids. Other columns are ignored, and empty input produces no records.

    Each record is gzipped separately. Files are written with Spark's text writer, whose commit
    protocol makes retries safe on any storage, so their names end in `.txt`.
    """
    timestamp = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = MaterializedTable(
        payloads.where(isnotnull("page_id") & (length("payload") >= min_revisit_bytes))
        .groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where("last > original.page_id")
    )
    with_originals = originals.attach(
        payloads, ["content"], "left", spread_by=["page_id"]
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id > original.page_id, original, NULL) AS original",
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"], _BATCH_BYTES):
                # A short gzip member ends in a zero byte. The writer restores it as the line separator.
                lines = [
                    _format_page_records(date, **page)[:-1]
                    for page in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch([pa.array(lines, pa.binary())], ["line"])

    lines = with_originals.mapInArrow(serialize_pages, "line binary").select(
        col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", pages_per_file).text(
        path, "none", lineSep="\0"
    )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the uncompressed or gzipped WARC files at `path`, one row per record.

    For an HTTP message, `first_line` and `fields` are its start line and headers, and the payload
    is its body. For other records the payload is the content block, and `fields` holds its entries
    if it is a field list. `payload_bytes` and `payload_digest` are computed from the data read. If
    `payloads` is False, `payload` is null, which reduces the data volume downstream.

    A task loads one whole file at a time, so files must be under 2 GB. A corrupt file fails the job
    with an error that names the file, and an empty file yields no records.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for fields, block in _parse_archive_file(file_path, content.as_py()):
                    rows.append(_record_to_row(file_path, fields, block, payloads))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(_RECORD_SCHEMA))


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URL_SAFE)


def _format_page_records(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Serialize a page's three records. Their ids are deterministic, so a retry reproduces them."""
    digest = warc_format.compute_digest(payload)
    uri = _encode_uri(url)

    def make_record_id(record_type: str, page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {page_id} {date} {digest} {url}').urn}>"

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return warc_format.format_record(fields | extra_fields, block)

    request_id, response_id, metadata_id = (
        make_record_id(record_type, page_id, url)
        for record_type in ("request", "response", "metadata")
    )
    host, _, resource = uri.partition("://")[2].partition("#")[0].partition("/")
    request = warc_format.format_message(f"GET /{resource} HTTP/1.1", {"Host": host})
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = warc_format.format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )
    response_fields = {
        "WARC-Concurrent-To": request_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        response_fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        response_fields["WARC-Refers-To"] = make_record_id("response", **original)
        response_fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        response_fields["WARC-Refers-To-Date"] = date
    record_type = "revisit" if original else "response"
    metadata_fields = {"WARC-Concurrent-To": response_id}
    metadata = warc_format.format_fields({PAGE_ID_FIELD: page_id})
    return (
        build_record(
            "request", request_id, "application/http; msgtype=request", request, {}
        )
        + build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            response,
            response_fields,
        )
        + build_record(
            "metadata",
            metadata_id,
            "application/warc-fields",
            metadata,
            metadata_fields,
        )
    )


def _parse_archive_file(
    file_path: str, archive: bytes
) -> Iterator[tuple[warc_format.Fields, bytes]]:
    try:
        yield from warc_format.parse_records(archive)
    except warc_format.CorruptArchiveError as error:
        raise warc_format.CorruptArchiveError(f"{file_path}: {error}") from error


def _record_to_row(
    file_path: str, header: warc_format.Fields, block: bytes, payloads: bool
) -> dict:
    content_type = header.get("content-type", "").lower()
    first_line, fields, payload = None, None, block
    if content_type.startswith("application/http"):
        first_line, fields, payload = warc_format.parse_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields = warc_format.parse_fields(block)
    concurrent_to = header.get("warc-concurrent-to")
    return {
        "file": file_path,
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type", "").lower(),
        "target_uri": header.get("warc-target-uri", "").strip("<>") or None,
        "date": header.get("warc-date"),
        "concurrent_to": concurrent_to.split(", ") if concurrent_to else [],
        "refers_to": header.get("warc-refers-to"),
        "first_line": first_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": warc_format.compute_digest(payload),
        "payload": payload if payloads else None,
    }
