"""Read and write WARC 1.1 archives with deduplicated payloads.

Only headers are shuffled by payload digest, so a heavily duplicated payload does not overload a task. Records are
built with column expressions and committed by Spark's own writer, so executor loss leaves no partial archive.
Each record is a separate gzip member, allowing random access by offset. ``WARC-Page-ID`` stores the page id.
"""

import gzip
import io
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from studymart.operators.joins import lookup_join, union_all
from studymart.operators.skew import HotKeys
from studymart.sources.files import Folder
from studymart.sources.scratch import ScratchScope, observe_metrics, stage

ARCHIVE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HEADER_BYTES = 600
_BATCH_BYTES = 4 << 20
# Maps ``read_records`` output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "original_record_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _HEADER_FIELDS), ("payload", pa.binary())]
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, the encoding used by WARC."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    written_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``payload``) to the new folder ``path``.

    Among identical payloads of at least ``min_revisit_bytes``, the largest ``page_id`` becomes the response and the
    rest become revisit records that refer to it. A null payload is written as empty, a null URL as ``about:blank``,
    and whitespace in URLs is percent-encoded. Null ids sort first. Duplicate rows produce duplicate records.
    The record count per archive is capped at ``archive_bytes`` divided by the estimated mean record size.
    """
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    captures = captures.withColumns(
        {"size": length("payload"), "digest": payload_digest(col("payload"))}
    )
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    captures = captures.withColumn(
        "content", concat_ws(":", "digest", xxhash64("payload"))
    )
    captures = captures.withColumn(
        "record_id",
        _build_uuid_urn(concat_ws(" ", lit(date), "content", "url", "page_id")),
    )

    with ScratchScope():
        headers, metrics = observe_metrics(
            captures.drop("payload"), mean_size=avg("size")
        )
        headers = stage(headers)
        revisits = stage(
            _find_revisits(headers.filter(col("size") >= min_revisit_bytes))
        )
        records = lookup_join(
            captures,
            revisits,
            ["record_id"],
            "left",
            hot=HotKeys(headers, ["record_id"]),
        )
        records_per_archive = math.ceil(
            archive_bytes / ((metrics.get["mean_size"] or 0) + _HEADER_BYTES)
        )
        _write_gzip_members(records, _format_record(date), path, records_per_archive)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the plain or gzipped archives under ``path``, one archive per task.

    Each row has ``record_type``, ``record_id``, ``page_id``, ``url``, ``date``, ``declared_digest``,
    ``original_record_id`` (for revisits) and the stored ``payload``. A corrupt archive fails the read.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    records = archives.mapInArrow(
        _parse_archives, " string, ".join([*_HEADER_FIELDS, "payload binary"])
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_columns`` from its response, and add that response's page id as ``refers_to``.

    Revisits are matched by the record id they reference. If the reference is missing or unmatched, the fallback is
    the response with the same declared payload digest and the largest page id. If that also fails, the columns
    are null. The records are staged, so reduce large payloads to the data you need first.
    """
    records = stage(records)
    responses = records.filter("record_type = 'response'")
    originals = responses.dropDuplicates(["record_id"]).select(
        col("record_id").alias("original_record_id"),
        col("page_id").alias("refers_to"),
        *inherited_columns,
    )
    revisits = _resolve_by_digest(
        records.filter("record_type = 'revisit'"), responses
    ).drop(*inherited_columns)
    return responses.unionByName(
        lookup_join(revisits, originals, ["original_record_id"], "left"),
        allowMissingColumns=True,
    )


def deduplicate_archives(
    spark: SparkSession, source_path: str, target_path: str, min_revisit_bytes: int = 0
) -> None:
    """Rewrite archives with new headers and deduplicated payloads. Fails if a revisit cannot be resolved."""
    unresolved_error = raise_error(
        concat_ws(" ", lit("no response for the revisit"), "record_id")
    )
    with ScratchScope():
        pages = resolve_revisits(read_records(spark, source_path)).withColumn(
            "payload", coalesce("payload", unresolved_error)
        )
        write_archives(pages, target_path, min_revisit_bytes)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each record with a duplicate payload, and the header of its ``original``."""
    original = F.max(struct("page_id", "url", "record_id")).alias("original")
    originals = (
        headers.groupBy("content")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(
        headers.select("content", "record_id"), originals, ["content"]
    )
    return (
        duplicates.filter("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _resolve_by_digest(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Match revisits by payload digest when they reference no known response. Only headers are shuffled."""
    response_ids = responses.select(
        col("record_id").alias("original_record_id"), lit(True).alias("_is_known")
    ).distinct()
    is_unmatched = col("_is_known").isNull()
    revisits, metrics = observe_metrics(
        lookup_join(revisits, response_ids, ["original_record_id"], "left"),
        strays=count_if(is_unmatched),
    )
    revisits = stage(revisits)
    if metrics.get["strays"]:
        latest_id = F.max(struct("page_id", "record_id"))["record_id"].alias(
            "original_record_id"
        )
        unmatched = revisits.filter(is_unmatched).drop("original_record_id")
        unmatched = lookup_join(
            unmatched,
            responses.groupBy("declared_digest").agg(latest_id),
            ["declared_digest"],
            "left",
        )
        revisits = stage(union_all([revisits.filter(~is_unmatched), unmatched]))
    return revisits.drop("_is_known")


def _build_uuid_urn(name: Column) -> Column:
    """Build a name-based (version 3) UUID URN."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html"), "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    return concat(
        _format_header("WARC/1.1", fields), http_header, body, lit(2 * _CRLF)
    ).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format the non-null fields as a header block, including the terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _write_gzip_members(
    df: DataFrame, record: Column, path: str, records_per_archive: int
) -> None:
    """Write each row's ``record`` as one gzip member of a ``.warc.gz`` file.

    Spark's text writer appends a separator to every row, so each member's final zero byte is written as that separator.
    """

    @arrow_udf("binary")
    def compress_without_last_byte(records: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_record(record.as_buffer())[:-1] for record in records],
            pa.binary(),
        )

    writer = df.select(compress_without_last_byte(record).cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    Folder(df.sparkSession, path).change_suffix(".txt", ".warc.gz")


def _compress_record(record: bytes | pa.Buffer) -> bytes:
    """Gzip a record so it ends in a zero byte, appending an empty member if its size trailer does not (16 MiB and up)."""
    member = zlib.compress(record, wbits=_GZIP_FORMAT)
    return member + _compress_record(b"") if member[-1] else member


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (
        archive.as_py() for batch in batches for archive in batch["content"]
    ):
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        for fields, block in _parse_records(stream):
            if fields.get("warc-type") in ("response", "revisit"):
                is_http = fields.get("content-type", "").startswith("application/http")
                payload = (
                    b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:])
                    if is_http
                    else block
                )
                rows.append(
                    {
                        column: fields.get(name)
                        for column, name in _HEADER_FIELDS.items()
                    }
                    | {"payload": payload}
                )
                buffered_bytes += len(payload) + _HEADER_BYTES
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block."""
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"damaged archive: no record header at {version[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(
                f"damaged archive: record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block
