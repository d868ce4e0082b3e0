"""WARC records (ISO 28500) as bytes, and the files that tasks read and write them in."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24


class ArchiveError(ValueError):
    """An archive is cut short, is no WARC file, or does not hold what its digests say."""


@dataclass(frozen=True)
class Record:
    """A record's head as written, its fields under lower-case names, and its block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """The whole record."""
        return self.head + self.block + _RECORD_END


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A record with these fields, but for those that are None."""
    named = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in named.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream, one at a time. Their stated lengths delimit them."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"Expected the start of a record, found {line[:40]!r}")
        head = bytearray(line)
        while line.rstrip(b"\r\n") and len(head) < _MAX_HEADER_BYTES:
            head += (line := stream.readline(_MAX_HEADER_BYTES))
        fields = parse_fields(bytes(head))
        length = fields.get("content-length", "")
        if not length.isdecimal() or line not in (b"\r\n", b"\n"):
            raise ArchiveError("A record's head is incomplete")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ArchiveError("A record's block is cut short")
        yield Record(bytes(head), fields, block)


def parse_fields(head: bytes) -> dict[str, str]:
    """The fields under the first line of a WARC or HTTP head. An indented line continues one."""
    text = head.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as archives customarily give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(path: str) -> pa.NativeFile:
    """A file to read, at an absolute path or a URI."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A file to write. It is named only when complete, so a lost task leaves no half archive."""
    file_system, location = _resolve_filesystem(path)
    folder, _, name = location.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(draft)
        raise
    file_system.move(draft, location)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = f"file://{path}" if path.startswith("/") else path
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
