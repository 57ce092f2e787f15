"""Write web pages to compressed WARC files, and read those files in parallel splits.

Tasks open the files through ``pyarrow.fs``, so the folder must be on a mounted file system, HDFS, S3, GCS or Azure.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermocast.llm.batches import iter_text_batches
from thermocast.llm.columns import column, text_or_empty
from thermocast.llm.warc_format import ArchiveReader, Record, encode_record
from thermocast.operators.skew import join_skewed
from thermocast.session import get_target_parallelism
from thermocast.sources.paths import join_path, list_descending, escape_glob
from thermocast.sources.workspace import materialize

SUFFIX = ".warc.gz"
SPLIT_BYTES = 64 * 2**20

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

# The WARC standard's profile for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Non-alphanumeric characters that RFC 3986 allows in a URI.
_URI_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to a folder with no existing archives. Return each file's ``path`` and ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    a response record and the rest become revisit records. The id is stored in the ``WARC-Page-ID`` header. Each task
    writes one hidden temporary file and renames it, so retries overwrite their output and no partial file is read.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null or empty URL becomes ``about:blank``,
    and invalid URI characters are percent-encoded. A page with a null id is always a response and is never referenced
    by a revisit. Duplicate rows are all written. Empty input produces no files. Other columns are ignored.
    """
    if any(list_descending(pages.sparkSession, _archive_glob(folder))):
        raise ValueError(f"{folder} already holds archives")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty(html_col).cast("binary")
    with_digest = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        F.coalesce(F.nullif(column(url_col), F.lit("")), F.lit("about:blank")).alias(
            "url"
        ),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    eligible = with_digest.where(
        F.col("page_id").isNotNull() & (F.octet_length("payload") >= min_revisit_bytes)
    )
    original = F.min(F.struct("page_id", "url")).alias("original")
    originals = materialize(
        eligible.groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_text_batches(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        if (first := next(rows, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
            n_records = _write_atomically(
                folder,
                name,
                (_encode_page_record(date, **row) for row in chain([first], rows)),
            )
            yield pa.record_batch(
                {"path": [join_path(folder, name)], "n_records": [n_records]}
            )

    with_original = join_skewed(with_digest, originals, ["digest"], "left")
    return materialize(
        with_original.mapInArrow(write_partition, "path STRING, n_records BIGINT")
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the folder's ``*.warc.gz`` files, which must have one gzip member per record.

    Returns ``path``, the member's ``offset`` and ``length``, ``record_type``, ``headers`` with lowercase names,
    and ``payload``. Files are divided into splits of ``split_bytes``. A task scans its split for the gzip magic bytes,
    validates each match by decoding it, and reads every record that starts in the split, even if it ends beyond it.

    Corrupt data fails the job. With ``strict=False`` it becomes a row of type ``damaged`` instead, spanning the bytes
    up to the next verified record. Empty files and folders without archives produce no rows.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be at least 1, not {split_bytes}")
    if not any(list_descending(spark, _archive_glob(folder))):
        return spark.createDataFrame(_RECORD_SCHEMA.empty_table())
    files = (
        spark.read.format("binaryFile").load(_archive_glob(folder)).where("length > 0")
    )
    splits = files.selectExpr(
        "path", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_system, fs_path = _resolve_filesystem(split["path"])
            with file_system.open_input_file(fs_path) as file:
                records = ArchiveReader(file).records(
                    split["start"], split["start"] + split_bytes
                )
                yield from _record_batches(split["path"], records, strict)

    return splits.repartition(get_target_parallelism(spark)).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Return the page metadata of each response and revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    Size and SHA-256 are computed from the payload as read. A revisit takes both from the response it references,
    with that response's page id in ``refers_to``; all three are null if the response is missing from ``records``.
    """
    metadata = materialize(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
            "bigint(octet_length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "headers[if(record_type = 'response', 'warc-record-id', 'warc-refers-to')] AS response_id",
        )
    )
    responses = metadata.where("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved = join_skewed(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    def make_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"

    is_revisit = original is not None and page_id not in (None, original["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if not is_revisit:
        return encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(**original),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_CHARACTERS),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_header)


def _write_atomically(folder: str, name: str, members: Iterable[bytes]) -> int:
    """Write gzip members to a file atomically and return the number written."""
    file_system, fs_folder = _resolve_filesystem(folder)
    file_system.create_dir(fs_folder)
    temp_path = join_path(fs_folder, f".{uuid.uuid4().hex}.open")
    n_members = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for member in members:
            file.write(member)
            n_members += 1
    file_system.move(temp_path, join_path(fs_folder, name))
    return n_members


def _record_batches(
    path: str, records: Iterable[Record], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        if record.headers is None and strict:
            raise ValueError(
                f"{path} is damaged at bytes {record.offset} to {record.end}"
            )
        record_type = record.headers.get("warc-type") if record.headers else "damaged"
        rows.append(
            (
                path,
                record.offset,
                record.end - record.offset,
                record_type,
                record.headers,
                record.payload,
            )
        )
        n_bytes += len(record.block) + record.end - record.offset
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _archive_glob(folder: str) -> str:
    return join_path(escape_glob(os.fspath(folder)), f"*{SUFFIX}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to an Arrow file system and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:([a-z0-9]+):(?://([^/]*))?)?(.*)", os.fspath(path)
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(fs_path)}"
    )
