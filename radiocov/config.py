"""Radio constants, report thresholds, the carrier plan and vendor folder layouts."""

from dataclasses import dataclass
from typing import NamedTuple

# A level in dBm is the reported RSRP code minus this offset.
RSRP_OFFSET = 141
# Metres of range per timing-advance step.
RANGE_STEP_M = 78.07095260416666
# The low byte of a cell id is the cell's number within its station.
CELLS_PER_STATION = 256
SECTORS_PER_STATION = 3

# A level below WEAK_DBM is weak. Rivals are also evaluated against the more lenient VERY_WEAK_DBM.
WEAK_DBM = -110
VERY_WEAK_DBM = -113
# A neighbour is close if it is at most CLOSE_GAP_DB below the serving level. A sample with at
# least MIN_OVERLAP_NEIGHBOURS close neighbours has overlapping coverage.
CLOSE_GAP_DB = 6
MIN_OVERLAP_NEIGHBOURS = 4

# A cell needs more samples than this for its coverage rate to be considered reliable.
EFFECTIVE_SAMPLE_THRESHOLD = 300
# The target coverage rate per cell, and the rate difference above which a rival has a clear lead.
TARGET_RATE = 0.8
RIVAL_LEAD_MARGIN = 0.05

# Coverage type values used in the cell inventory.
OUTDOOR = "室外"
INDOOR = "室内"

GRID_SIZE_M = 100
RETENTION_DAYS = 93
LOOK_BACK_HOURS = 4
REPAIR_LOOK_BACK_HOURS = 168

# Column names use "cmcc" for our own network and "chun" and "chte" for the rivals. An operator's
# id is its index in this tuple.
OPERATORS = ("cmcc", "chun", "chte")
RIVALS = OPERATORS[1:]


class CarrierPlan(NamedTuple):
    """The carriers (EARFCN) of each operator."""

    cmcc: tuple[int, ...]
    chun: tuple[int, ...]
    chte: tuple[int, ...]


# The LTE carriers licensed to China Mobile, China Unicom and China Telecom.
CARRIER_PLAN = CarrierPlan(
    cmcc=(
        38400,
        38098,
        37900,
        38950,
        38544,
        39148,
        40936,
        39292,
        3660,
        36275,
        39150,
        39300,
    ),
    chun=(1650, 400, 401, 450, 500, 1500, 3770, 40340),
    chte=(1825, 100, 2452, 2440, 2446, 41140),
)


class VendorLayout(NamedTuple):
    """The date folder format, directory depth and file extension used on a vendor's servers."""

    date_format: str
    depth: int
    extension: str


VENDOR_LAYOUTS = {
    "HUAWEI": VendorLayout("yyyyMMdd", 1, ".zip"),
    "ZTE": VendorLayout("yyyy-MM-dd", 1, ".zip"),
    "POTEVO": VendorLayout("yyyy-MM-dd", 1, ".zip"),
    "ERICSSON": VendorLayout("yyyyMMdd", 1, ".zip"),
    "NSN": VendorLayout("yyyyMMdd", 2, ".gz"),
    "DATANG": VendorLayout("yyyy-MM-dd", 2, ".gz"),
}

# Vendors whose files are routed as single reports; all others are routed as bundles.
SINGLE_REPORT_VENDORS = ("ERICSSON", "NSN")

STAGING_ROOT = "/stage"
BACKUP_ROOT = "/backup"


@dataclass(frozen=True)
class Rules:
    """Settings that affect how report metrics are calculated.

    The legacy rules keep metrics comparable with existing warehouse data. Setting ``corrected``
    fixes their known quirks:

    * a count with no matching rows is 0, not null, so a cell with no weak samples has a rate of 1;
    * a null serving level gives a null gap to a neighbour, instead of defaulting to 0 dBm;
    * an operator's best level ignores null levels, instead of letting them discard other values;
    * the daily roll-up keeps the carrier sets and ``rsrp_maxavg_cmcc``;
    * the smallest lead over a rival is a true minimum that ignores nulls;
    * grid indices are floored, so that square 0 has the same width as the others.
    """

    carriers: CarrierPlan = CARRIER_PLAN
    corrected: bool = False


LEGACY_RULES = Rules()
CORRECTED_RULES = Rules(corrected=True)
