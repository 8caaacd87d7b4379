"""Write web pages to dictionary-compressed WARC files and read them back.

Each record is a separate Zstandard frame, which allows random access. A dictionary stored in the file's leading
skippable frame recovers the compression ratio otherwise lost by compressing small frames independently.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from viewmart.functions.expressions import named_columns
from viewmart.llm import warc_format
from viewmart.llm.workers import prepare_workers
from viewmart.operators.combine import run_concurrently
from viewmart.operators.skew import lookup_join
from viewmart.sources import files
from viewmart.sources.scratch import materialize

_SUFFIX = ".warc.zst"
_PART_SUFFIX = ".txt"
_RENAME_BATCH_SIZE = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 110 << 10,
    level: int = 6,
    rename: bool = True,
) -> None:
    """Write one record per (page_id, url, html) row to ``.warc.zst`` files in ``folder``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id is written as the
    response and the others as revisit records. A null html becomes an empty payload, and a missing url becomes
    ``about:blank``. Spaces and control characters in a url are percent-encoded. Duplicate rows each produce a
    record, a row with a null page_id is always a response, and other columns are ignored. Empty input produces a
    folder with no archives.

    Spark writes ``.txt`` part files, which the driver then renames. Where a rename requires a copy, as on an
    object store, pass ``rename=False``: the content is identical, and ``read_archives`` accepts either suffix.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in warc_format.build_archives(
            records, archive_bytes, dictionary_bytes, level
        ):
            yield pa.record_batch(
                {"archive": [archive + warc_format.build_padding_header(1)]}
            )

    # Spark's text writer preserves raw bytes, supports any file system, and commits only one attempt per task.
    # The newline it appends falls inside the padding frame.
    prepare_workers(spark)
    archives = _with_revisits(pages, min_revisit_bytes).mapInArrow(
        encode_partition, "archive binary"
    )
    writer = archives.selectExpr("CAST(archive AS STRING)").write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep="\n")
    if rename:
        for part_paths in batched(
            _list_archive_parts(spark, folder), _RENAME_BATCH_SIZE
        ):
            run_concurrently(
                spark,
                [partial(_rename_part_to_archive, spark, path) for path in part_paths],
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder`` into one row per response or revisit record, with its file and offset.

    A revisit has a null ``payload``; its digest and length describe the referenced payload. Corrupt archives
    raise an error.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _read_record_batches(path, memoryview(content.as_buffer()))

    prepare_workers(spark)
    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"{{*{_SUFFIX},part-*{_PART_SUFFIX}}}"
    )
    return (
        archives.where("length > 0")
        .select("path", "content")
        .mapInArrow(decode_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return the page_id, url and html of each record, resolving revisits to the referenced response's payload."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    join_keys = ["refers_to", "payload_digest"]
    revisits = materialize(revisits.select("page_id", "url", *join_keys))
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    )
    originals = materialize(
        originals.join(
            revisits.select(*join_keys).distinct(), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
    )
    columns = ["page_id", "url", "CAST(payload AS STRING) AS html"]
    resolved = lookup_join(revisits, originals, join_keys, "left", spread_by="page_id")
    return responses.selectExpr(*columns).union(resolved.selectExpr(*columns))


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Mark duplicate payloads as revisits by setting ``refers_to`` to the original's page_id.

    Groups by digest rather than by payload. Uses SHA-256 because SHA-1 collisions can be crafted.
    """
    payloads = pages.select(
        *named_columns(
            page_id="CAST(page_id AS BIGINT)",
            url="CAST(url AS STRING)",
            payload="CAST(coalesce(html, '') AS BINARY)",
        )
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    by_digest = payloads.where(f"length(payload) >= {min_bytes}").groupBy("content")
    originals = (
        by_digest.agg(*named_columns(original="max(page_id)", copies="count(*)"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        payloads, materialize(originals), "content", "left", spread_by="page_id"
    )
    return joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id < original, original, NULL) AS refers_to",
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = warc_format.sha1_base32(payload)

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(refers_to),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.compose_message(
        "HTTP/1.1 200 OK", http_fields, payload if refers_to is None else b""
    )
    return warc_format.compose_record(fields, block)


def _list_archive_parts(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield part file paths from a paginated listing, skipping zero-byte files left by empty partitions."""
    file_system, folder_path = files.resolve_hadoop_path(spark, folder)
    listing = file_system.listStatusIterator(folder_path)
    while listing.hasNext():
        status = listing.next()
        if status.getLen() and (name := status.getPath().getName()).endswith(
            _PART_SUFFIX
        ):
            yield f"{folder}/{name}"


def _rename_part_to_archive(spark: SparkSession, path: str) -> None:
    file_system, part_path = files.resolve_hadoop_path(spark, path)
    _, archive_path = files.resolve_hadoop_path(
        spark, path.removesuffix(_PART_SUFFIX) + _SUFFIX
    )
    if not file_system.rename(part_path, archive_path):
        raise OSError(f"could not rename {path}")


def _read_record_batches(path: str, archive: memoryview) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, record in warc_format.read_records(archive):
        fields, block = warc_format.parse_record(record)
        if fields["warc-type"] in ("response", "revisit"):
            rows.append(
                {"archive": path, "offset": offset, **_parse_capture(fields, block)}
            )
            buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_fields, payload = warc_format.parse_message(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response and digest != warc_format.sha1_base32(payload):
        raise warc_format.ArchiveError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["content-length"])
        ),
        "payload": payload if is_response else None,
    }
