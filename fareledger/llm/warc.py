"""Write web pages to WARC archives with payload deduplication, and read archives that may be corrupt."""

from __future__ import annotations

import base64
import logging
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    lit,
    sha1,
    sha2,
    struct,
)

from fareledger.llm.batches import SLICE_BYTES, SLICE_ROWS, iter_slices
from fareledger.llm.files import create_output_dir, open_file, published_file
from fareledger.llm.frames import Columns, map_batches, utf8
from fareledger.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    build_compressed_record,
    scan_archive,
    sha1_base32,
)
from fareledger.operators.changes import skew_safe_except_all
from fareledger.operators.frames import union_all
from fareledger.operators.joins import salted_join
from fareledger.scratch import materialize, materialized

log = logging.getLogger(__name__)

RESPONSE = "response"
REVISIT = "revisit"

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY_COLUMNS = {
    "file": "string",
    "start": "long",
    "end": "long",
    "fault": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "page_id": "string",
    "url": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


@dataclass(frozen=True)
class ArchiveReadResult:
    """Valid `records` and quarantined `gaps` read from archives. Each gap has a file, byte range and failure reason."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new folder, and return each `file` with its number of `records`.

    Payloads of at least `min_revisit_bytes` are deduplicated. The row with the largest ID, then the largest URL
    (nulls lowest), is written as a response. All others, including exact duplicates of that row, become revisits.
    Smaller payloads are always responses. Each task deduplicates its payloads before the shuffle, and revisits are
    shuffled without payloads.

    Null payloads are treated as empty, and long payloads are not truncated. A null or empty URL becomes
    `about:blank`; whitespace, control and non-ASCII characters in other URLs are percent-encoded. Non-null IDs are
    written to the `Page-ID` header. Other columns are ignored, and empty input produces no files.
    """
    payload = utf8(payload_column)
    df = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
    )
    # The WARC digests use SHA-1, which has known collisions, so deduplicate on SHA-256.
    df = df.withColumns(
        {
            "sha256": sha2("payload", 256),
            "sha1": sha1("payload"),
            "size": length("payload"),
        }
    )
    should_dedup = col("size") >= min_revisit_bytes
    dedup_keys = ["sha256", "sha1", "size"]

    def deduplicate(candidates: DataFrame, *columns: str) -> DataFrame:
        return (
            candidates.groupBy(dedup_keys)
            .agg(F.max(struct(*columns)).alias("last"))
            .select(*dedup_keys, "last.*")
        )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_file, folder=create_output_dir(pages.sparkSession, folder), date=date
    )
    with materialized(df.filter(should_dedup).drop("payload"), "captures") as captures:
        records = [
            deduplicate(df.filter(should_dedup), "id", "url", "payload").withColumn(
                "is_original", lit(True)
            ),
            skew_safe_except_all(captures, deduplicate(captures, "id", "url")),
            *([df.filter(~should_dedup)] if min_revisit_bytes > 0 else []),
        ]
        return materialize(
            map_batches(union_all(records), write, "file string, records long"),
            "archive-files",
        )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> ArchiveReadResult:
    """Read all `*.warc` and `*.warc.gz` files under `path` in one pass, quarantining and logging corrupt ranges.

    Each task streams whole files, parsing one record at a time. `payload_bytes` and `payload_digest` are computed
    from the payload as read, and are null for revisits, which have no payload. If `with_payloads` is false, records
    are still validated but `payload` is null. Empty files and folders produce no rows.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read = partial(
        _read_files, with_payloads=with_payloads, max_record_bytes=max_record_bytes
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY_COLUMNS.items()
    )
    uris = files.select(col("_metadata.file_path").alias("file"))
    entries = materialize(map_batches(uris, read, schema), "records")
    gaps = entries.filter(isnotnull("fault")).select("file", "start", "end", "fault")
    for gap_stats in (
        gaps.groupBy("fault")
        .agg(F.count("*"), F.sum(col("end") - col("start")))
        .collect()
    ):
        log.warning(
            "Quarantined under %s for '%s': %d gaps of %d bytes in all",
            path,
            *gap_stats,
        )
    return ArchiveReadResult(entries.filter(isnull("fault")).drop("fault"), gaps)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload_bytes`, `payload_digest` and `refers_to` (page ID) from the referenced response.

    All three are null if the response is missing.
    """
    metadata = F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    responses = records.filter(col("record_type") == RESPONSE)
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        metadata
    )
    is_revisit = col("record_type") == REVISIT
    revisits = salted_join(
        records.filter(is_revisit),
        originals,
        ["refers_to_record"],
        "left",
        spread_by=["record_id"],
    )
    payload_columns = {
        name: col("original")[name] for name in ("payload_bytes", "payload_digest")
    }
    resolved = revisits.withColumns(
        {**payload_columns, "refers_to": col("original.page_id")}
    ).drop("original")
    return union_all([records.filter(~is_revisit), resolved])


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for chunk in iter_slices(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with published_file(folder, filename) as archive:
        for count, row in enumerate(chain([first_row], rows), 1):
            archive.write(_build_page_record(row, folder, f"{filename}/{count}", date))
    yield {"file": [f"{folder}/{filename}"], "records": [count]}


def _build_page_record(row: dict, folder: str, location: str, date: str) -> bytes:
    """Build a page's WARC record. Deduplicated responses derive their ID from the payload hash to avoid a lookup."""

    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{name}').urn}>"

    is_revisit = row["payload"] is None
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(
            row["sha256"] if row["is_original"] else location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(row["sha256"]) if is_revisit else None,
        "Page-ID": None if row["id"] is None else quote(str(row["id"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return build_compressed_record(
        fields, http_header.encode() + (row["payload"] or b"")
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], with_payloads: bool, max_record_bytes: int
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        with open_file(uri) as file:
            for entry in scan_archive(file, max_record_bytes):
                row = (
                    entry._asdict()
                    if isinstance(entry, Gap)
                    else _record_to_row(entry, with_payloads)
                )
                rows.append({"file": uri, **row})
                buffered_bytes += len(row.get("payload") or b"")
                if len(rows) >= SLICE_ROWS or buffered_bytes >= SLICE_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    row = {
        "start": record.start,
        "end": record.end,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": fields.get("page-id") and unquote(fields["page-id"]),
        "url": fields.get("warc-target-uri"),
    }
    if row["record_type"] == REVISIT:
        return row
    payload_metadata = {
        "payload_bytes": len(record.payload),
        "payload_digest": sha1_base32(record.payload),
    }
    return {
        **row,
        **payload_metadata,
        "payload": record.payload if with_payload else None,
    }


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in _ENTRY_COLUMNS}
