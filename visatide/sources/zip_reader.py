"""Read zip archives inside a task, since Spark has no built-in reader for them.

Decompression is sequential, so this module only decompresses members and splits them into blocks of complete
CSV records. Spark then distributes and parses the blocks.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

BLOCK_CHARS = 1 << 19
# Short records take several times their raw size in memory as Python strings.
MOST_BUFFERED_BYTES = 1 << 22

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# A record ends at the next unquoted line break. A quote opens a quoted field only at the start of the field.
_RECORD_PATTERN = re.compile(r'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"?|")++')
_COMPLETE_RECORD_PATTERN = re.compile(
    r'(?:[^"]++|(?<![^,])"(?:[^"]++|"")*+"|(?<=[^,])")*+'
)


def open_verified_archive(
    body: bytes,
) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]] | None:
    """Verify the archive by decompressing every file once, and return it with its file entries.

    Returns None if ``body`` is not a zip archive or any member is corrupt.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
        files = [info for info in archive.infolist() if not info.is_dir()]
        for info in files:
            with archive.open(info) as stream:
                while stream.read(BLOCK_CHARS):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive, files


def file_count(body: bytes) -> Iterator[dict]:
    """Yield one row with the file count, which is null for a corrupt archive."""
    verified = open_verified_archive(body)
    yield {"file_count": verified and len(verified[1])}


def member_chunks(body: bytes) -> Iterator[dict]:
    """Yield every file in chunks of bounded size, or a single error row if the archive is empty or corrupt."""
    archive, files = open_verified_archive(body) or (None, [])
    if not files:
        yield {"problem": "empty" if archive else "bad_zip"}
    for index, info in enumerate(files):
        with archive.open(info) as stream:
            digest = hashlib.file_digest(stream, "sha256").hexdigest()
        metadata = {
            "member_idx": index,
            "member": info.filename,
            "size_bytes": info.file_size,
            "sha256": digest,
        }
        with archive.open(info) as stream:
            for chunk_no in range(info.file_size // BLOCK_CHARS + 1):
                yield {
                    **metadata,
                    "chunk_no": chunk_no,
                    "content": stream.read(BLOCK_CHARS),
                }


def record_blocks(body: bytes) -> Iterator[dict]:
    """Yield the records of every CSV member in blocks, and an error row for each unreadable archive or member.

    Every archive and CSV member yields at least one row. If members share a path, only the last one is read.
    """
    archive, files = open_verified_archive(body) or (None, [])
    members = _get_csv_members(files)
    if not members:
        yield {"problem": "no_csv" if files else "empty" if archive else "bad_zip"}
    for name, info in members.items():
        for block in _iter_member_blocks(archive, info):
            yield {"member": name, **block}


def member_headers(body: bytes) -> Iterator[dict]:
    """Yield only the header of each CSV member that ``record_blocks`` can read."""
    archive, files = open_verified_archive(body) or (None, [])
    for name, info in _get_csv_members(files).items():
        if header := next(_iter_member_blocks(archive, info)).get("header"):
            yield {"member": name, "header": header}


def _get_csv_members(files: list[zipfile.ZipInfo]) -> dict[str, zipfile.ZipInfo]:
    return {
        info.filename: info for info in files if info.filename.lower().endswith(".csv")
    }


def _iter_member_blocks(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo
) -> Iterator[dict]:
    """Validate the entire member before yielding blocks, to avoid partial output. Large members are read twice."""
    try:
        buffered = (
            list(_iter_record_batches(archive, info))
            if info.file_size <= MOST_BUFFERED_BYTES
            else None
        )
        record_count = (
            sum(map(len, buffered or _iter_record_batches(archive, info))) - 1
        )
    except UnicodeDecodeError:
        yield {"problem": "not_utf8"}
        return
    except EOFError:
        yield {"problem": "unclosed_quote"}
        return
    if record_count < 0:
        yield {"problem": "no_header"}
        return

    header, records_before = None, 0
    for records in buffered or _iter_record_batches(archive, info):
        header = header or records.pop(0)
        if records or not record_count:
            yield {
                "header": header,
                "record_count": record_count,
                "records_before": records_before,
                "records": records,
            }
        records_before += len(records)


def _iter_record_batches(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo
) -> Iterator[list[str]]:
    """Yield non-empty lists of complete records, skipping blank lines."""
    with io.TextIOWrapper(
        archive.open(info), encoding="utf-8-sig", newline=""
    ) as stream:
        remainder = ""
        while text := stream.read(max(BLOCK_CHARS, len(remainder))):
            # The sentinel comma attaches to the last record if and only if the next read could continue it.
            *records, last = _RECORD_PATTERN.findall(f"{remainder}{text},")
            remainder = last[:-1]
            if records:
                yield records
    if not _COMPLETE_RECORD_PATTERN.fullmatch(remainder):
        raise EOFError("the member ends inside a quoted field")
    if remainder:
        yield [remainder]
