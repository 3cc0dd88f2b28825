"""Builders for small test inputs. All names, IDs and measurements are synthetic."""

import gzip
import io
import warnings
import zipfile
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiocov.schemas import INPUT_LAYOUTS, to_ddl

NOW = datetime(2024, 2, 3, 1, 20)
START = datetime(2024, 1, 30, 10)
STATION = 1001
CELL = STATION * 256 + 1
OWN, CHUN, CHTE = 38400, 1650, 1825


def _to_struct_type(schema: str) -> StructType:
    return StructType.fromDDL(
        to_ddl(INPUT_LAYOUTS[schema]) if schema in INPUT_LAYOUTS else schema
    )


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def frame(schema: str, records) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), _to_struct_type(schema)
    )


def entry(carrier=None, level_dbm=None, pci=1, **fields) -> dict:
    rsrp_code = None if level_dbm is None else level_dbm + 141
    return {"ltencearfcn": carrier, "ltencrsrp": rsrp_code, "ltencpci": pci, **fields}


def sample(level_dbm=-90, *neighbours: dict, **fields) -> dict:
    return {
        "doc_id": 1,
        "starttime": START,
        "arrived_at": START,
        "enbid": STATION,
        "eci": CELL,
        "ue_id": 7,
        "ts": START,
        "ltescrsrp": None if level_dbm is None else level_dbm + 141,
        "neighbours": list(neighbours),
        **fields,
    }


def samples(*records: dict) -> DataFrame:
    return frame(
        "ue_samples", [{"sample_id": n, **r} for n, r in enumerate(records, start=1)]
    )


def make_counter(count=None, weak=None, **fields) -> dict:
    return {
        "starttime": START,
        "enbid": STATION,
        "eci": CELL,
        "rsrp_count_cmcc": count,
        "rsrp_weak_cmcc": weak,
        "arfcn_str": "{}",
        "loaded_at": START,
        **fields,
    }


def counters(*records: dict) -> DataFrame:
    return frame("cmpcounter", records)


def make_inventory_cell(eci=CELL, city="North", country="Hill", **fields) -> dict:
    return {
        "eci": eci,
        "city": city,
        "country": country,
        "atu_database": True,
        **fields,
    }


def inventory(*records: dict) -> DataFrame:
    return frame("eutrancell_res", records)


def make_site(enbid=STATION, x=0.0, y=0.0, city="North", **fields) -> dict:
    location = {"enbid": enbid, "city": city, "x": x, "y": y}
    return {**location, "origin_x": 0.0, "origin_y": 0.0, "sectors": [], **fields}


def make_sites_df(*records: dict) -> DataFrame:
    return frame("enb_sites", records)


def make_xml_object(*rows: str, ue=1, cell=CELL, second=1) -> str:
    attributes = (
        f'id="{cell}" MmeUeS1apId="{ue}" TimeStamp="2024-01-30T10:00:{second:02}.000"'
    )
    return f"<object {attributes}>{''.join(f'<v>{row}</v>' for row in rows)}</object>"


def section(fields: str, *objects: str) -> str:
    names = " ".join(f"MR.{name}" for name in fields.split())
    return f"<measurement><smr>{names}</smr>{''.join(objects)}</measurement>"


def report(*sections: str, start="2024-01-30T10:00:00.000") -> str:
    header = f'<fileHeader startTime="{start}" endTime="2024-01-30T10:15:00.000"/>'
    body = f'<report>\n{header}\n<eNB id="9">{"".join(sections)}</eNB>\n</report>\n'
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{body}'


def make_simple_report(**header) -> str:
    fields = "LteScRSRP LteNcRSRP LteNcEarfcn LteNcPci"
    objects = (
        make_xml_object("51 45 1650 3", "51 40 1825 4"),
        make_xml_object("21 NIL NIL NIL", ue=2),
    )
    return report(section(fields, *objects), **header)


def make_report_name(vendor="NSN", station=STATION, stamp="20240130100000") -> str:
    return f"TD-LTE_MRO_{vendor}_OMC1_{station}_{stamp}.xml"


def gzip_text(text: str) -> bytes:
    return gzip.compress(text.encode(), mtime=0)


def zip_members(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as zip_file:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(
    name: str, content: bytes, landed_at=datetime(2024, 1, 30, 11), nid=11
) -> dict:
    path = f"/stage/20240130/{nid}/{name}"
    return {"file_path": path, "nid": nid, "landed_at": landed_at, "content": content}


def single(text: str, station=STATION, **fields) -> dict:
    return archive(f"{make_report_name(station=station)}.gz", gzip_text(text), **fields)


def bundle(*members: tuple[str, bytes | str], part=1, **fields) -> dict:
    return archive(
        f"TD-LTE_MRO_ZTE_OMC1_20240130100000_{part}.zip",
        zip_members(*members),
        **fields,
    )


def archives(*records: dict) -> DataFrame:
    return frame("landed_archives", records)
