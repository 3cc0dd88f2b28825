"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table lists the frame sizes and is stored as a skippable frame, so any Zstandard tool can
still read the file sequentially.
"""

import struct

import numpy as np
import zstandard
from pyarrow import NativeFile

# Magic numbers for the seek table's header and footer, and the flag for entries with checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Appends compressed frames to a file, each with a content checksum."""

    def __init__(self, file: NativeFile, level: int):
        self._file, self._entries = file, []
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def add(self, content: bytes) -> int:
        """Write a frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join((*self._entries, footer))
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


def read_frame_offsets(file: NativeFile) -> list[int]:
    """Return each frame's start offset and the last frame's end, using two reads of the file tail."""
    end = file.size() - _FOOTER_BYTES
    footer = (
        file.read_at(_FOOTER_BYTES, end)
        if end >= _HEADER_BYTES
        else bytes(_FOOTER_BYTES)
    )
    num_frames, flags, magic = struct.unpack(_FOOTER, footer)
    fields_per_entry = 3 if flags & _HAS_CHECKSUMS else 2
    start = end - 4 * fields_per_entry * num_frames - _HEADER_BYTES
    if magic != _SEEKABLE_MAGIC or start < 0:
        raise ValueError("the file does not end in a seek table")
    seek_table = np.frombuffer(file.read_at(end - start, start), "<u4")
    offsets = [0, *seek_table[2::fields_per_entry].cumsum().tolist()]
    if seek_table[0] != _SKIPPABLE_MAGIC or offsets[-1] != start:
        raise ValueError("the seek table does not match its file")
    return offsets


def read_frame(file: NativeFile, start: int, stop: int) -> bytes:
    return zstandard.decompress(file.read_at(stop - start, start))
