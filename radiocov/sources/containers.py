"""Opening one zip or gzip container inside a task, as a stream of any length."""

import gzip
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY = """struct<name string, start bigint, length bigint, packed_size bigint, size bigint,
                  method int, flags int, crc bigint>"""
"""What a zip's central directory says of an entry, which is enough to read it on its own."""

DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The leading bytes of a gzip stream, of a zip's entry, and of a zip without entries.
_GZIP = b"\x1f\x8b"
_ZIP_ENTRY = b"PK\x03\x04"
_EMPTY_ZIP = b"PK\x05\x06"
# An entry's own header, its flags for encrypted or patched data, and that for a name in UTF-8.
_ENTRY_HEADER = "<4s2xH18xHH"
_UNREADABLE_FLAGS = 0x61
_UTF8_FLAG = 0x800

_CHUNK_BYTES = 1 << 20
_HELD_BYTES = 16 << 20

Opener = Callable[[], BinaryIO]
"""Gives a stream at its start, each time it is called."""

Content = Callable[[], Iterable[bytes]]
"""Gives a document's bytes in chunks, from the start each time it is called."""


class UnreadableArchiveError(Exception):
    """A container is cut off, corrupt or without entries."""


def base_name(name: str) -> str:
    return name.rpartition("/")[2]


def _rewind(stream: BinaryIO) -> BinaryIO:
    stream.seek(0)
    return stream


def is_zip(stream: BinaryIO) -> bool:
    return _rewind(stream).read(4) in (_ZIP_ENTRY, _EMPTY_ZIP)


def directory(stream: BinaryIO) -> Iterator[tuple[str, dict | None]]:
    """Each entry's name and ``ENTRY``, read from the end of a zip.

    An entry that would reach into the next one, or out of the file, has no ``ENTRY``.
    """
    listed = zipfile.ZipFile(stream).infolist()
    size = stream.seek(0, io.SEEK_END)
    starts = {info.header_offset for info in listed if 0 <= info.header_offset < size}
    lengths = {start: stop - start for start, stop in pairwise([*sorted(starts), size])}
    for info in listed:
        entry = {
            "name": info.orig_filename,
            "start": info.header_offset,
            "length": lengths.get(info.header_offset, 0),
            "packed_size": info.compress_size,
            "size": info.file_size,
            "method": info.compress_type,
            "flags": info.flag_bits,
            "crc": info.CRC,
        }
        fits = info.compress_size < entry["length"] and info.file_size < 1 << 63
        yield info.filename, entry if fits else None


def open_entry(stream: BinaryIO, entry: dict | None) -> BinaryIO:
    """An entry's content, without another look at the directory. Its checksum is verified."""
    if entry is None or entry["flags"] & _UNREADABLE_FLAGS:
        raise zipfile.BadZipFile("the entry cannot be read")
    stream.seek(entry["start"])
    header = stream.read(struct.calcsize(_ENTRY_HEADER))
    magic, flags, name_bytes, extra_bytes = struct.unpack(_ENTRY_HEADER, header)
    name = stream.read(name_bytes).decode("utf-8" if flags & _UTF8_FLAG else "cp437")
    if (magic, name) != (_ZIP_ENTRY, entry["name"]):
        raise zipfile.BadZipFile("the directory points to something else")
    stream.read(extra_bytes)
    info = zipfile.ZipInfo(name)
    info.compress_type, info.CRC = entry["method"], entry["crc"]
    info.compress_size, info.file_size = entry["packed_size"], entry["size"]
    return zipfile.ZipExtFile(stream, "r", info)


def _buffer_and_peek(stream: BinaryIO) -> tuple[BinaryIO, bytes]:
    """A stream and its first bytes. A short one is kept in memory, where seeking is cheap."""
    held = io.BytesIO()
    while held.tell() <= _HELD_BYTES:
        if not held.write(stream.read(_CHUNK_BYTES)):
            return _rewind(held), held.getvalue()
    return _rewind(stream), held.getvalue()


def _gunzipped(stream: BinaryIO) -> BinaryIO:
    return gzip.open(_rewind(stream))


def _iter_chunks(opener: Opener | None) -> Iterator[bytes]:
    if opener is None:
        raise UnreadableArchiveError
    try:
        yield from iter(partial(opener().read, _CHUNK_BYTES), b"")
    except DAMAGE as error:
        raise UnreadableArchiveError from error


def extract_document_by_name(
    opener: Opener, name: str
) -> Iterator[tuple[str, Content]]:
    """The content of a ``.gz`` file, or else the name and content of a zip's first entry."""
    try:
        stream, head = _buffer_and_peek(opener())
        if name.lower().endswith(".gz") and head:
            inner = partial(_gunzipped, stream)
        else:
            name, first = [*directory(stream)][0]
            inner = partial(open_entry, stream, first)
    except DAMAGE:
        inner = None
    yield base_name(name), partial(_iter_chunks, inner)


def _list_container_entries(stream: BinaryIO, name: str) -> list[tuple[str, Opener]]:
    """What a container holds, last first."""
    if not is_zip(stream):
        return [(name, partial(_gunzipped, stream))]
    entries = [
        (name, entry) for name, entry in directory(stream) if not name.endswith("/")
    ]
    return [
        (name, partial(open_entry, stream, entry)) for name, entry in reversed(entries)
    ]


def extract_documents_by_content(
    opener: Opener, name: str
) -> Iterator[tuple[str, Content]]:
    """Every document at any depth, with formats told from their leading bytes.

    A document is named after the innermost zip entry that holds it. A container that is damaged,
    has no entries, or holds itself gives one unreadable content.
    """
    pending = [(name, opener, frozenset())]
    while pending:
        name, opener, around = pending.pop()
        try:
            stream, head = _buffer_and_peek(opener())
            inner = partial(_rewind, stream)
            if head.startswith((_GZIP, _ZIP_ENTRY, _EMPTY_ZIP)):
                inner, inside = None, (
                    []
                    if hash(head) in around
                    else _list_container_entries(stream, name)
                )
                around |= {hash(head)}
                pending += ((*entry, around) for entry in inside)
                if inside:
                    continue
        except DAMAGE:
            inner = None
        yield base_name(name), partial(_iter_chunks, inner)
