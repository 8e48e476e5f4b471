"""Write, read and replicate WARC archives (ISO 28500) with one gzip member per record.

Tasks stream their own files to and from a shared file system, one record at a time.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import shutil
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from taktline.llm.batches import Batches, to_batch
from taktline.workspace import qualify_uri, make_folder, materialize_as_table

TARGET_FILE_BYTES = 256 * 1024**2
SUFFIX = ".warc.gz"

# Files are opened through Arrow, so map Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_READ_BYTES = 2**16
_BATCH_BYTES = 2**24
_LOCATION_FIELDS = {
    "file": pa.utf8(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "digest": pa.binary(),
}
_INDEX_SCHEMA = pa.schema({"page_id": pa.int64(), **_LOCATION_FIELDS})
_RECORD_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "headers": pa.map_(pa.utf8(), pa.utf8()), "block": pa.binary()}
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write each row's ``html`` as a WARC record and return an index of the records.

    The index has each record's ``page_id``, file, offset, length and ``digest`` (the SHA-256 of the
    stored bytes). ``captured_at`` is in UTC. Null HTML is written as empty and a null ``url`` as
    ``about:blank``. Rows are not deduplicated. A file is renamed to its content-based name only once
    complete, so failed or retried tasks leave no partial archives. The index is the source of truth
    for which files belong to the output.
    """
    uri = _prepare_folder(pages.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Batches:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (
            (row["page_id"], _serialize_record(**row, captured_at=captured_at))
            for row in rows
        )
        for file_idx, first_record in enumerate(records):
            stem = f"{TaskContext.get().partitionId():06}-{file_idx:03}"
            yield _write_file(
                uri, stem, chain([first_record], records), target_file_bytes
            )

    html = coalesce(col("html").cast("binary"), lit(b"")).alias("html")
    rows = pages.select(col("page_id").cast("long"), "url", html)
    return materialize_as_table(
        rows.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the location, ``digest``, ``headers`` and ``block`` of every record in a directory.

    The result also serves as an index for externally written archives. A corrupt file fails the
    job; use ``fixity.audit_replicas`` to locate the corruption.
    """
    uri = to_arrow_uri(spark, input_dir)

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        records, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with fs.open_input_file(f"{root}/{name}") as file:
                for *metadata, content in _iter_gzip_members(file):
                    records.append((name, *metadata, *_parse_record(content)))
                    buffered_bytes += len(content)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_batch(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield to_batch(records, _RECORD_SCHEMA)

    return _list_files(spark, input_dir).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def replicate(spark: SparkSession, source_dir: str, replica_dir: str) -> int:
    """Copy the archives missing from ``replica_dir`` and return the number copied."""
    source_uri = to_arrow_uri(spark, source_dir)
    target_uri = _prepare_folder(spark, replica_dir)

    def copy_missing_files(batches: Batches) -> Batches:
        source_fs, source_root = FileSystem.from_uri(source_uri)
        target_fs, target_root = FileSystem.from_uri(target_uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            if not target_fs.get_file_info(f"{target_root}/{name}").is_file:
                temp_path = _make_temp_path(target_root)
                with (
                    source_fs.open_input_file(f"{source_root}/{name}") as source_file,
                    target_fs.open_output_stream(
                        temp_path, compression=None
                    ) as target_file,
                ):
                    shutil.copyfileobj(source_file, target_file)
                target_fs.move(temp_path, f"{target_root}/{name}")
                yield pa.record_batch({"file": [name]})

    return (
        _list_files(spark, source_dir)
        .mapInArrow(copy_missing_files, "file string")
        .count()
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark directory path to a URI that tasks can open with Arrow."""
    scheme, _, rest = path.partition("://")
    if scheme in ARROW_SCHEMES:
        return f"{ARROW_SCHEMES[scheme]}://{quote(rest.rstrip('/'))}"
    scheme, _, rest = qualify_uri(spark, path).partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _prepare_folder(spark: SparkSession, path: str) -> str:
    make_folder(spark, path)
    return to_arrow_uri(spark, path)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select(substring_index("path", "/", -1).alias("file"))


def _make_temp_path(root: str) -> str:
    return f"{root}/_{uuid.uuid4().hex}.open"


def _serialize_record(
    page_id: int | None, url: str | None, html: bytes, captured_at: dt.datetime
) -> bytes:
    target_uri = quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")
    digest = hashlib.sha256(html).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + html + b"\r\n\r\n", 6, mtime=0
    )


def _write_file(
    uri: str,
    stem: str,
    records: Iterator[tuple[int | None, bytes]],
    target_file_bytes: int,
) -> pa.RecordBatch:
    """Write records until the file reaches its target size, and return its index rows."""
    fs, root = FileSystem.from_uri(uri)
    temp_path = _make_temp_path(root)
    file_hash = hashlib.sha256()
    entries = []
    offset = 0
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for page_id, record in records:
            digest = hashlib.sha256(record).digest()
            entries.append((page_id, offset, len(record), digest))
            file_hash.update(digest)
            offset += file.write(record)
            if offset >= target_file_bytes:
                break
    name = f"{stem}-{file_hash.hexdigest()[:16]}{SUFFIX}"
    fs.move(temp_path, f"{root}/{name}")
    rows = [(page_id, name, *metadata) for page_id, *metadata in entries]
    return to_batch(rows, _INDEX_SCHEMA)


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Yield the offset, compressed length, digest and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        member_hash = hashlib.sha256()
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise EOFError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            consumed = len(buffer) - len(decompressor.unused_data)
            member_hash.update(buffer[:consumed])
            length = length + consumed
            buffer = decompressor.unused_data
        yield offset, length, member_hash.digest(), b"".join(chunks)
        offset += length


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers and block, lowercasing the case-insensitive header names."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    return headers, body[: int(headers["content-length"])]
