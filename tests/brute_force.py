"""Independent row-by-row Python reference implementations of jobs that SQL cannot express."""

import csv
import gzip
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from posixpath import basename
from xml.etree import ElementTree

import pyarrow.parquet as pq

from radiocov.config import VENDOR_LAYOUTS
from radiocov.schemas import CSV_LAYOUTS, NEIGHBOUR_FIELDS, SERVING_FIELDS


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def call_or_none(func, *args):
    """Return ``func(*args)``, or None if it raises an exception."""
    try:
        return func(*args)
    except Exception:
        return None


def registry(lines: list[dict]) -> list[tuple]:
    servers = []
    for line in sorted(lines, key=lambda line: line["line_no"]):
        fields = next(csv.reader([line["raw_line"].decode("gbk")]))
        if len(fields) >= 11 and re.fullmatch("[0-9]+", fields[0]):
            selected_fields = [
                fields[position] or None for position in (0, 2, 8, 9, 10)
            ]
            servers.append(
                (
                    line["line_no"],
                    *selected_fields,
                    *VENDOR_LAYOUTS.get(fields[2], [None] * 3),
                )
            )
    return servers


def build_manifest(listing: list[dict], registry_lines: list[dict]) -> set[tuple]:
    servers = {server[1]: server for server in reversed(registry(registry_lines))}
    files = set()
    for item in listing:
        source = item["source_id"]
        folder = item["folder"]
        name = item["file_name"]
        if item["kind"] != "file" or source not in servers:
            continue
        *_, root, _, date_format, depth, extension = servers[source]
        levels = folder.removeprefix(f"{root}/").split("/")
        if not folder.startswith(f"{root}/") or len(levels) != depth:
            continue
        timestamps = re.findall(r"(?<=._)\d{14}(?=[_.].)", name)
        parts = re.findall(r"^\d{4}|\d\d", timestamps[-1])[:5] if timestamps else []
        hour = call_or_none(lambda: datetime(*map(int, parts)).replace(minute=0))
        pattern = "%Y-%m-%d" if "-" in date_format else "%Y%m%d"
        tokens = name.split("_")
        errors = {
            "other_kind": "MRO" not in name,
            "extension": not name.endswith(extension),
            "stamp": hour is None,
            "folder": hour and hour.strftime(pattern) not in levels[0],
            "tokens": len(tokens) < 4,
        }
        status = next((error for error, failed in errors.items() if failed), "ok")
        route = "single" if tokens[2:3] in (["ERICSSON"], ["NSN"]) else "bundle"
        files.add(
            (source, folder, name, hour, status, route if status == "ok" else None)
        )
    return files


def valid_files(data_dir: str) -> list[tuple]:
    """Return ``(staging path, nid, hour, route, source path)`` for every valid file."""
    manifest = build_manifest(
        read_records(data_dir, "remote_listing"),
        read_records(data_dir, "source_registry"),
    )
    source_paths = {}
    for source, folder, name, hour, status, route in manifest:
        if status == "ok":
            item = (f"/stage/{hour:%Y%m%d}/{source}/{name}", int(source), hour, route)
            source_paths.setdefault(item, []).append(f"{folder}/{name}")
    return [(*item, min(paths)) for item, paths in source_paths.items()]


def unseen_files(data_dir: str) -> list[tuple]:
    seen = {row["filename"] for row in read_records(data_dir, "filelist")}
    return [file for file in valid_files(data_dir) if file[0] not in seen]


@dataclass
class Report:
    status: str
    enbid: int | None = None
    starttime: datetime | None = None
    endtime: datetime | None = None
    # Each section is (field names, objects), and each object is (key, value rows).
    sections: list[tuple[list[str], list[tuple]]] = field(default_factory=list)

    def is_current(self, as_of: datetime) -> bool:
        midnight = self.starttime and datetime(*self.starttime.timetuple()[:3])
        return self.status == "ok" and midnight + timedelta(days=93) > as_of

    def samples(self) -> list[dict]:
        samples_by_key = {}
        objects = [(names, *item) for names, items in self.sections for item in items]
        for object_no, (names, key, rows) in enumerate(objects):
            values = [
                {n: call_or_none(int, row[names.index(n)]) for n in names}
                for row in rows
            ]
            if not rows:
                continue
            if key in samples_by_key and "LteScRSRP" in names:
                samples_by_key[key]["repeats"] += 1
            elif key in samples_by_key:
                samples_by_key[key]["updates"] += 1
                samples_by_key[key] |= {
                    n.lower(): v for n, v in values[-1].items() if n in SERVING_FIELDS
                }
            elif "LteScRSRP" in names:
                samples_by_key[key] = {
                    "object_no": object_no,
                    "starttime": self.starttime,
                    "enbid": self.enbid,
                    "eci": int(key[0]),
                    "ue_id": call_or_none(int, key[1]),
                    "ts": call_or_none(datetime.fromisoformat, key[2]),
                    "repeats": 0,
                    "updates": 0,
                    "neighbours": [
                        {n.lower(): v.get(n) for n in NEIGHBOUR_FIELDS} for v in values
                    ],
                } | {name.lower(): values[0].get(name) for name in SERVING_FIELDS}
        return list(samples_by_key.values())

    def extra_fields(self) -> list[tuple]:
        """Return ``(object_no, name, text, number, section_no)`` per non-standard sample field."""
        standard_fields = {
            name.lower() for name in (*SERVING_FIELDS, *NEIGHBOUR_FIELDS)
        }
        objects = [
            (n, names, *o)
            for n, (names, items) in enumerate(self.sections)
            for o in items
        ]
        first_objects, values = {}, {}
        for object_no, (section_no, names, key, rows) in enumerate(objects):
            is_primary = "LteScRSRP" in names
            if rows and is_primary != (key in first_objects):
                for name in (
                    name for name in names if name.lower() not in standard_fields
                ):
                    text = rows[0 if is_primary else -1][names.index(name)]
                    raw = None if text == "NIL" else text
                    values[key, name] = raw, call_or_none(int, text), section_no
                first_objects.setdefault(key, object_no)
        return [
            (first_objects[key], name, *value) for (key, name), value in values.items()
        ]


def read_report(name: str, text: str) -> Report:
    station = basename(name).split("_")[4:5]
    if not (station and re.fullmatch("[0-9]+", station[0])):
        return Report("bad_name")
    root = call_or_none(ElementTree.fromstring, text)
    if root is None:
        return Report("bad_xml")
    header = next(root.iter("fileHeader"), {})
    times = [
        call_or_none(datetime.fromisoformat, header.get(attr))
        for attr in ("startTime", "endTime")
    ]
    if None in times:
        return Report("bad_header")
    sections = []
    for element in root.iter():
        if element.tag == "smr":
            sections.append(
                ((element.text or "").strip().replace("MR.", "").split(" "), [])
            )
        elif element.tag == "object":
            key = tuple(map(element.get, ("id", "MmeUeS1apId", "TimeStamp")))
            sections[-1][1].append(
                (key, [(v.text or "").strip().split(" ") for v in element])
            )
    objects = [(names, *item) for names, items in sections for item in items]
    for names, key, _ in objects:
        if None in key or ("LteScRSRP" in names and call_or_none(int, key[0]) is None):
            return Report("bad_object")
    if any(len(row) < len(names) for names, _, rows in objects for row in rows):
        return Report("short_row")
    return Report("ok", int(station[0]), *times, sections)


def read_reports(data_dir: str) -> dict[int, Report]:
    records = read_records(data_dir, "xml_reports")
    return {
        row["report_id"]: read_report(row["file_name"], row["xml_text"])
        for row in records
    }


@dataclass
class Document:
    archive: dict
    member_no: int | None
    name: str | None = None
    content: bytes | None = None
    fault: str | None = None

    @property
    def path(self) -> str:
        return self.archive["file_path"]

    def report(self) -> Report:
        return (
            Report(self.fault)
            if self.fault
            else read_report(self.name, self.content.decode())
        )


def _extract_first_document(name: str, packed: bytes) -> tuple[str, bytes]:
    if name.lower().endswith(".gz") and packed:
        return basename(name), gzip.decompress(packed)
    inner_zip = zipfile.ZipFile(io.BytesIO(packed))
    return basename(inner_zip.infolist()[0].filename), inner_zip.read(
        inner_zip.infolist()[0]
    )


def _iter_documents(archive: dict):
    name = basename(archive["file_path"])
    if name.lower().endswith(".gz") or name.split("_")[2:3] in (["ERICSSON"], ["NSN"]):
        extracted = call_or_none(_extract_first_document, name, archive["content"])
        yield Document(
            archive, None, *extracted or (), fault=None if extracted else "bad_archive"
        )
        return
    outer_zip = call_or_none(zipfile.ZipFile, io.BytesIO(archive["content"]))
    if not (outer_zip and outer_zip.infolist()):
        yield Document(archive, None, fault="bad_archive")
        return
    for member_no, member in enumerate(outer_zip.infolist()):
        if member.is_dir():
            continue
        if not re.search(r"(?i)\.(gz|zip)$", member.filename):
            yield Document(archive, member_no, fault="skipped_member")
        elif extracted := call_or_none(
            _extract_first_document,
            member.filename,
            call_or_none(outer_zip.read, member),
        ):
            yield Document(archive, member_no, basename(member.filename), extracted[1])
        else:
            yield Document(archive, member_no, fault="bad_member")


def unpack(archives: list[dict]) -> list[Document]:
    return [document for archive in archives for document in _iter_documents(archive)]


def by_content(name: str, content: bytes | None) -> list[tuple[str, bytes | None]]:
    """Recursively extract ``(name, bytes)`` documents, detecting formats by magic bytes.

    An unreadable archive is returned with None in place of its bytes.
    """
    if content and content.startswith(b"\x1f\x8b"):
        return by_content(name, call_or_none(gzip.decompress, content))
    if content and content.startswith(b"PK"):
        documents = [
            document
            for _, *entry in read_zip_entries(content)
            for document in by_content(*entry)
        ]
        return documents or [(name, None)]
    return [(basename(name), content)]


def read_zip_entries(content: bytes) -> list[tuple[int, str, bytes | None]]:
    """Return ``(index, name, bytes)`` for each non-directory entry in a ZIP archive."""
    zip_file = call_or_none(zipfile.ZipFile, io.BytesIO(content))
    entries = enumerate(zip_file.infolist() if zip_file else ())
    return [
        (n, e.filename, call_or_none(zip_file.read, e))
        for n, e in entries
        if not e.is_dir()
    ]


def build_sample_rows(reports: dict[int, Report]) -> list[dict]:
    """Flatten reports into ``ue_samples`` rows, using each report's dict key as ``doc_id``."""
    rows = [
        {**s, "doc_id": doc_id}
        for doc_id, report in reports.items()
        for s in report.samples()
    ]
    return [{**row, "sample_id": sample_id} for sample_id, row in enumerate(rows)]


def _parse_csv_value(column: str, data_type: str, text: str):
    if text == "NIL" or (column, text) == ("nc_operator", "None"):
        return None
    if data_type in ("int", "bigint"):
        return int(text.removesuffix(".0"))
    return text if data_type == "string" else datetime.fromisoformat(text)


def load_csv(path: str, text: str) -> tuple:
    table = next((name for name in CSV_LAYOUTS if path.endswith(f".{name}.csv")), None)
    if table is None:
        return path, None, "skipped", 0, 0, 0
    columns = CSV_LAYOUTS[table].items()
    try:
        lines = [next(csv.reader([line])) for line in re.split("\r?\n", text) if line]
        rows = [
            [_parse_csv_value(*c, f) for c, f in zip(columns, line, strict=True)]
            for line in lines
        ]
    except ValueError:
        return path, table, "rejected", 0, 0, 0
    null_count = sum(row.count(None) for row in rows)
    last_column_sum = sum(row[-1] or 0 for row in rows)
    return path, table, "loaded", len(rows), null_count, last_column_sum
