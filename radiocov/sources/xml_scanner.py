"""Streaming XML parser that extracts a report's file headers, section headers and objects.

Elements are matched at any depth, so wrappers are ignored and the text needs no preprocessing.
A small report produces a single output row, or piece. A large report's objects are emitted as they
are parsed, followed by a final piece with the validation result for the whole report, so memory
usage does not grow with report size.
"""

import io
import re
import sys
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched, count
from xml.parsers import expat

from pyspark import cloudpickle

from radiocov.sources.containers import Content
from radiocov.sources.stores import open_seekable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SECTION = """struct<
    section_no int, names array<string>, is_primary boolean,
    objects array<struct<
        key struct<ue string, stamp string, cell string>, object_no int, rows array<string>>>>"""

PIECE = {
    "fault": "string",
    "headers": "array<struct<starttime string, endtime string>>",
    "totals": "struct<objects bigint, value_rows bigint>",
    "sections": f"array<{_SECTION}>",
    "loose": _SECTION,
    "text_bytes": "bigint",
}
"""Schema of a piece. Piece 0 is emitted last and lists all of a report's ``sections``. For a large
report, their objects are in the ``loose`` column of the other pieces instead, and piece 0 has an
empty ``loose`` section as a marker."""

WHOLE_BYTES = 4 << 20
"""Maximum size of a report that is emitted as a single piece."""

_LOOSE_OBJECTS = 32
_PRIMARY_FIELD = "LteScRSRP"
_SPACE = " \t\r\n"
_INTEGER = re.compile(r"\s*([+-]?)0*([0-9]{1,19})\s*", re.ASCII)


def _is_bigint(text: str) -> bool:
    match = _INTEGER.fullmatch(text)
    return bool(match) and -(2**63) <= int(match[1] + match[2]) < 2**63


class _ReportHandler:
    """Expat event handlers. Objects before the first ``smr`` are validated, then discarded."""

    def __init__(self):
        self.faults = set()
        self.headers = []
        self.sections = []
        self.text = []
        self.objects = 0
        self.value_rows = 0
        self._rows = None
        self._section = {"names": [], "is_primary": False, "objects": deque(maxlen=0)}

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self.text.clear()
        if tag == "object":
            key, self._rows = (
                tuple(map(attributes.get, ("MmeUeS1apId", "TimeStamp", "id"))),
                [],
            )
            if None in key or (self._section["is_primary"] and not _is_bigint(key[2])):
                self.faults.add("bad_object")
            self._section["objects"].append((key, self.objects, self._rows))
            self.objects += 1
        elif tag == "fileHeader":
            self.headers.append(
                (attributes.get("startTime"), attributes.get("endTime"))
            )

    def end(self, tag: str) -> None:
        if tag == "v" and self._rows is not None:
            row = "".join(self.text).strip(_SPACE)
            if row.count(" ") + 1 < len(self._section["names"]):
                self.faults.add("short_row")
            self._rows.append(row)
            self.value_rows += 1
        elif tag == "object":
            self._rows = None
        elif tag == "smr":
            field_names = "".join(self.text).strip(_SPACE).replace("MR.", "").split(" ")
            section_header = {
                "names": field_names,
                "is_primary": _PRIMARY_FIELD in field_names,
            }
            self._section = {
                "section_no": len(self.sections),
                **section_header,
                "objects": [],
            }
            self.sections.append(self._section)

    def take_finished(self) -> Iterator[tuple]:
        """Flush fully parsed objects from the buffer as ``loose`` pieces, without piece numbers."""
        for section in (section for section in self.sections if section["objects"]):
            objects = section["objects"]
            section["objects"] = [objects.pop()] if objects[-1][2] is self._rows else []
            for batch in batched(() if self.faults else objects, _LOOSE_OBJECTS):
                batch_size = sum(sum(map(len, (*key, *rows))) for key, _, rows in batch)
                yield None, None, None, None, section | {"objects": batch}, batch_size


def scan_report(content: Content) -> Iterator[tuple]:
    """Parse a UTF-8 report into numbered pieces. Piece 0 of an invalid report has no sections."""
    handler = _ReportHandler()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = handler.start, handler.end
    parser.CharacterDataHandler = handler.text.append

    chunks = iter(content())
    bytes_read = 0
    piece_numbers = count(1)
    is_last = False
    try:
        while not is_last:
            chunk = next(chunks, b"")
            bytes_read, is_last = bytes_read + len(chunk), not chunk
            parser.Parse(chunk, is_last)
            if bytes_read > WHOLE_BYTES:
                yield from (
                    (next(piece_numbers), *piece) for piece in handler.take_finished()
                )
    except expat.ExpatError:
        # Drain the stream so that archive corruption, the likelier root cause, raises here.
        deque(chunks, maxlen=0)
        yield 0, "bad_xml", None, None, None, None, 0
        return

    if handler.faults:
        fault = "bad_object" if "bad_object" in handler.faults else "short_row"
        yield 0, fault, handler.headers, None, None, None, 0
    else:
        loose_marker = (
            handler.sections[-1]
            if handler.sections and bytes_read > WHOLE_BYTES
            else None
        )
        totals = handler.objects, handler.value_rows
        yield 0, None, handler.headers, totals, handler.sections, loose_marker, bytes_read


def scan_text(text: bytes | str | None) -> Iterator[tuple]:
    """Parse an uncompressed report, given as bytes or a file URI, into numbered pieces."""
    with open_seekable(text) if isinstance(text, str) else io.BytesIO(text) as stream:
        yield from scan_report(lambda: iter(partial(stream.read, 1 << 20), b""))


def text_bytes(piece: tuple) -> int:
    return piece[-1] or 0
