"""Unpack input log files (plain, gzip or zip) into blocks of complete lines.

A gzip file or zip member can only be decompressed sequentially, so its task does nothing else. The
blocks are then shuffled so that splitting and parsing a large file can use the whole cluster.
"""

from __future__ import annotations

import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from clickyield.operators.skew import apply_join_hint
from clickyield.session import get_shuffle_partitions
from clickyield.workspace import materialize, scratch_folder, ship_package

_LISTING_COLUMNS = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PART_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "part": pa.int32(),
        "members": pa.map_(pa.int64(), pa.string()),
        "content": pa.binary(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "is_readable": pa.bool_(),
        "member_name": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)
_BATCH_CHARACTERS = 8 * 2**20
_BATCH_ROWS = 4096

# Standard library exceptions for truncated, corrupt, encrypted or undecodable content.
_CORRUPTION_ERRORS = (
    EOFError,
    RuntimeError,
    ValueError,
    gzip.BadGzipFile,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List the files under ``paths`` as input for ``unpack``, without reading their content."""
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select(F.col("path").alias("file_name"))
    )


def stream_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the names of files arriving in ``folder``, with the same schema as ``list_files``."""
    files_df = reader.format("binaryFile").schema(_LISTING_COLUMNS).load(folder)
    return files_df.select(F.col("path").alias("file_name"))


def unpack(files_df: DataFrame, block_bytes: int = 2**19) -> DataFrame:
    """Split log files into blocks of about ``block_bytes``, distributed across the cluster.

    ``files_df`` has ``file_name`` and ``content``; without ``content``, tasks stream each file from
    the URI in ``file_name``, regardless of size. In a zip archive, only members ending in ``.csv``
    are treated as logs.

    Every file produces one status row with only ``file_name`` and ``is_readable`` set. If it can be
    fully decompressed and decoded, each of its logs also produces at least one row with
    ``member_name``, ``header``, ``first_line_no`` and ``text``, which holds the block's lines with
    LF line endings.

    In batch mode, zip members are distributed across tasks and decompressed once into a temporary
    table. A stream cannot persist intermediate blocks, so a single task validates the whole file
    and then unpacks it.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    num_partitions = get_shuffle_partitions(spark)
    # Compressed files are small relative to their processing cost, so a scan packs too many per task.
    if files_df.isStreaming:
        repartitioned_df = files_df.repartition(num_partitions, "file_name")
        blocks_df = _flat_map_in_arrow(
            repartitioned_df,
            lambda file: _read_verified_blocks(file, block_bytes),
            _BLOCK_SCHEMA,
        )
    else:
        parts_df = _flat_map_in_arrow(
            files_df, lambda file: _parts(file, num_partitions), _PART_SCHEMA
        )
        repartitioned_df = parts_df.repartition(num_partitions, "file_name", "part")
        blocks_df = _collapse_corrupt_files(
            _flat_map_in_arrow(
                repartitioned_df,
                lambda part: _read_part_blocks(part, block_bytes),
                _BLOCK_SCHEMA,
            )
        )
    return blocks_df.repartition("file_name", "member_name", "first_line_no")


def _flat_map_in_arrow(
    df: DataFrame, expand_row: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, char_count = [], 0
        for input_row in (record for batch in batches for record in batch.to_pylist()):
            for row in expand_row(input_row):
                rows.append(row)
                char_count += len(row.get("text") or row.get("content") or "")
                if char_count >= _BATCH_CHARACTERS or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, char_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(expand_batches, from_arrow_schema(schema))


def _collapse_corrupt_files(blocks_df: DataFrame) -> DataFrame:
    """Materialize the blocks and replace each corrupt file's rows with a single status row."""
    path = f"{scratch_folder(blocks_df.sparkSession)}/blocks"
    # Keep row groups small: the text values are large and a scan holds a whole row group in memory.
    blocks_df.write.option("parquet.block.size", _BATCH_CHARACTERS).parquet(path)
    stored_df = blocks_df.sparkSession.read.schema(blocks_df.schema).parquet(path)
    corrupt_df = materialize(
        stored_df.where(~F.col("is_readable")).select("file_name").distinct()
    )
    return stored_df.join(
        apply_join_hint(corrupt_df), "file_name", "left_anti"
    ).unionByName(
        corrupt_df.withColumn("is_readable", F.lit(False)), allowMissingColumns=True
    )


def _get_corruption_errors(content: bytes | None) -> tuple[type[Exception], ...]:
    # A storage error must fail the task so that it is retried, not mark the file as corrupt.
    return _CORRUPTION_ERRORS if content is None else (*_CORRUPTION_ERRORS, OSError)


def _parts(file: dict, max_parts: int) -> Iterator[dict]:
    """Assign zip members round-robin to at most ``max_parts`` parts, as (index, name) pairs."""
    name, content, members = file["file_name"], file.get("content"), []
    if name.endswith(".zip"):
        with _open(name, content) as stream:
            members = _list_zip_members(stream, content)
    if len(members) < 2:
        yield {"file_name": name, "part": 0, "content": content}
        return
    end_offsets = dict(
        pairwise([*sorted({member.header_offset for member in members}), None])
    )
    for part in range(min(max_parts, len(members))):
        part_members = members[part::max_parts]
        indices = (
            range(part, len(members), max_parts)
            if content is None
            else range(len(part_members))
        )
        indexed_names = list(zip(indices, [member.filename for member in part_members]))
        sub_archive = (
            None
            if content is None
            else _build_sub_archive(content, part_members, end_offsets)
        )
        yield {
            "file_name": name,
            "part": part,
            "members": indexed_names,
            "content": sub_archive,
        }


def _list_zip_members(file: BinaryIO, content: bytes | None) -> list[zipfile.ZipInfo]:
    """List zip members. A corrupt listing returns ``[]``, so the unsplit archive fails to unpack."""
    try:
        with zipfile.ZipFile(file) as archive:
            if content is not None:
                # Opening a member validates its offset and header, which sub-archives rely on.
                for member in archive.infolist():
                    archive.open(member).close()
            return archive.infolist()
    except _get_corruption_errors(content):
        return []


def _build_sub_archive(
    content: bytes, members: list[zipfile.ZipInfo], end_offsets: dict
) -> bytes:
    """Build a zip archive of only ``members``, copying their bytes without decompressing them."""
    buffer = io.BytesIO()
    for member in members:
        start, member.header_offset = member.header_offset, buffer.tell()
        member.filename = member.orig_filename
        buffer.write(content[start : end_offsets[start]])
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.filelist.extend(members)
    return buffer.getvalue()


def _read_part_blocks(part: dict, block_bytes: int) -> Iterator[dict]:
    """Yield the blocks of a file or part, then a status row if it is corrupt or the first part."""
    name = part["file_name"]
    content = part.get("content")
    with _open(name, content) as file:
        try:
            yield from _blocks(
                name, _iter_log_streams(name, file, part.get("members")), block_bytes
            )
        except _get_corruption_errors(content):
            yield {"file_name": name, "is_readable": False}
            return
    if not part.get("part"):
        yield {"file_name": name, "is_readable": True}


def _read_verified_blocks(file: dict, block_bytes: int) -> Iterator[dict]:
    # Read the file twice so that corruption near its end is detected before any row is emitted.
    (status_row,) = (
        row for row in _read_part_blocks(file, block_bytes) if "is_readable" in row
    )
    yield from (
        _read_part_blocks(file, block_bytes)
        if status_row["is_readable"]
        else [status_row]
    )


def _open(name: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    uri = quote(name.replace("s3a://", "s3://", 1), safe="/:@")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)


def _iter_log_streams(
    name: str, file: BinaryIO, members: list | None
) -> Iterator[tuple[str, BinaryIO]]:
    if not name.endswith(".zip"):
        yield "", (
            gzip.GzipFile(fileobj=file, mode="rb") if name.endswith(".gz") else file
        )
        return
    with zipfile.ZipFile(file) as archive:
        for index, member_name in members or enumerate(archive.namelist()):
            with archive.open(archive.infolist()[index]) as stream:
                if member_name.endswith(".csv"):
                    yield member_name, stream
                # Read non-CSV members to EOF as well to verify their checksums.
                while stream.read(2**20):
                    pass


def _blocks(
    name: str, streams: Iterator[tuple[str, BinaryIO]], block_bytes: int
) -> Iterator[dict]:
    for member_name, stream in streams:
        first_line = _decode(stream.readline())
        if not first_line:
            continue
        metadata = {"file_name": name, "member_name": member_name}
        header, line_no = first_line.removesuffix("\n"), 2
        while True:
            data = stream.read(block_bytes) + stream.readline()
            yield {
                **metadata,
                "header": header,
                "first_line_no": line_no,
                "text": _decode(data),
            }
            if len(data) < block_bytes:
                break
            line_no += data.count(b"\n")


def _decode(data: bytes) -> str:
    return data.replace(b"\r\n", b"\n").decode("utf-8")
